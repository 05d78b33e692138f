"""Connected components within a batch of edges, using vectorised union-find."""

import numpy as np
import pyarrow as pa

from undertone.tasks.batches import Batches


def find_component_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes and the smallest node in each one's connected component."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[roots]


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return a minimal set of ``(node, root)`` edges with the same connectivity as the input."""
    nodes, roots = find_component_roots(left, right)
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )


def contract(limit: int, batches: Batches) -> Batches:
    """Contract ``(node, root)`` edges into star graphs, buffering about ``limit`` at a time."""
    buffer = []
    for batch in batches:
        buffer.append(np.array([batch["node"], batch["root"]]))
        if sum(edges.shape[1] for edges in buffer) >= limit:
            yield build_star_edges(*np.hstack(buffer))
            buffer.clear()
    if buffer:
        yield build_star_edges(*np.hstack(buffer))
