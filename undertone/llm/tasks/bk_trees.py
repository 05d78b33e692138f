"""BK-trees over 64-bit fingerprints. All trees in a batch are built and searched level by level.

A tree is stored as a list of members, root first, and a parallel list of parent indices.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from undertone.llm.tasks.arrays import (
    bounded_slices,
    list_lengths,
    concat_ranges,
    run_offsets,
)
from undertone.llm.tasks.forest import build_star_edges
from undertone.tasks.batches import Batches, to_list_array

# Edge key = parent index * _EDGE_KEYS + Hamming distance between child and parent.
_EDGE_KEYS = 256
# Searches are batched up to this worst-case total number of node visits.
MAX_VISITS = 2**20


def build(fingerprints: pa.Array) -> pa.Array:
    """Build a BK-tree per fingerprint list and return its parent indices (-1 for the root)."""
    sizes = list_lengths(fingerprints)
    values = _to_uint64(fingerprints.flatten())
    roots = np.repeat(run_offsets(sizes), sizes)
    parents = np.full(len(values), -1, np.int32)
    pending = np.flatnonzero(roots != np.arange(len(values)))
    current = roots[pending]
    while len(pending):
        edge_keys = current * _EDGE_KEYS + np.bitwise_count(
            values[pending] ^ values[current]
        )
        _, first_indices, edge_ids = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        parents[pending[first_indices]] = (current - roots[pending])[first_indices]
        current = pending[first_indices][edge_ids]
        pending, current = pending[current != pending], current[current != pending]
    return to_list_array(parents, sizes)


def link_visitors(radius: int, batches: Batches) -> Batches:
    """Yield star edges connecting each row's ``visitors`` to its ``members`` within ``radius``."""
    for batch in batches:
        worst_case_visits = list_lengths(batch["members"]) * list_lengths(
            batch["visitors"]
        )
        for rows in bounded_slices(worst_case_visits, MAX_VISITS):
            yield build_star_edges(*np.hstack(list(_search(batch[rows], radius))))


def _search(trees: pa.RecordBatch, radius: int) -> Iterator[np.ndarray]:
    """Yield the matching (query, member) node pairs at each tree depth.

    By the triangle inequality, a query at distance d from a member can have matches only under
    the children whose distance to that member is within ``radius`` of d.
    """
    members = trees["members"].flatten()
    queries = trees["visitors"].flatten()
    member_fps, query_fps = (
        _to_uint64(side.field("fingerprint")) for side in (members, queries)
    )
    member_nodes, query_nodes = (
        side.field("node").to_numpy() for side in (members, queries)
    )
    sizes = list_lengths(trees["members"])
    edge_keys, children = _build_edges(
        member_fps, trees["parents"].flatten().to_numpy(), sizes
    )

    query_indices = np.arange(len(query_fps))
    current = np.repeat(run_offsets(sizes), list_lengths(trees["visitors"]))
    while len(query_indices):
        distances = np.bitwise_count(query_fps[query_indices] ^ member_fps[current])
        is_match = distances <= radius
        yield np.array(
            [query_nodes[query_indices[is_match]], member_nodes[current[is_match]]]
        )
        centres = current * _EDGE_KEYS + distances
        starts = np.searchsorted(edge_keys, centres - radius)
        counts = np.searchsorted(edge_keys, centres + radius, "right") - starts
        query_indices = np.repeat(query_indices, counts)
        current = children[concat_ranges(starts, counts)]


def _build_edges(
    values: np.ndarray, parents: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted edge keys and the child index of each edge."""
    children = np.flatnonzero(parents >= 0)
    parent_indices = (parents + np.repeat(run_offsets(sizes), sizes))[children]
    keys = parent_indices * _EDGE_KEYS + np.bitwise_count(
        values[children] ^ values[parent_indices]
    )
    order = np.argsort(keys)
    return keys[order], children[order]


def _to_uint64(fingerprints: pa.Array) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)
