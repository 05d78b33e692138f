"""Binary vector codes from iterative quantisation (ITQ), and block-wise similarity search."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from undertone.llm.tasks.arrays import list_lengths, run_ids, concat_ranges
from undertone.llm.tasks.forest import find_component_roots
from undertone.tasks.batches import (
    Batches,
    to_list_array,
    list_array_to_matrix,
    matrix_to_list_array,
)

MAX_CODE_BITS = 1024
MAX_TABLES = 64
_ROTATED_AXES = 64
_ITQ_ITERATIONS = 20
_CALIBRATION_PAIRS = 4000
_SIDES = ("members", "visitors")


@dataclass(frozen=True)
class Quantizer:
    """Maps a vector to one substring of ``bits`` bits per hash table.

    Two vectors are candidates if their codes share a substring and are within Hamming distance
    ``radius``.
    """

    mean: np.ndarray
    projection: np.ndarray
    bits: int
    radius: int

    def encode(self, vectors: pa.Array) -> pa.Array:
        """Encode each vector as a list of substrings, one per hash table."""
        signs = (
            to_unit_vectors(vectors, len(self.mean)) - self.mean
        ) @ self.projection > 0
        substrings = signs.reshape(-1, self.bits) @ (
            1 << np.arange(self.bits, dtype=np.int32)
        )
        return matrix_to_list_array(substrings.reshape(-1, signs.shape[1] // self.bits))


def to_unit_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """Zero-pad or wrap vectors to ``dim`` dimensions, then L2-normalise them."""
    sizes = list_lengths(vectors)
    flat_indices = run_ids(sizes) * dim + concat_ranges(0, sizes) % dim
    matrix = np.bincount(flat_indices, vectors.flatten().to_numpy(), len(sizes) * dim)
    return _l2_normalize(matrix.reshape(-1, dim))


def fit_quantizer(
    sample: np.ndarray, min_cosine: float, bits: int, recall: float, seed: int
) -> Quantizer:
    """Fit ITQ rotations on a sample's principal axes, adding tables until ``recall`` is reached.

    Recall is measured on synthetic pairs at exactly ``min_cosine``, which is the worst case.
    If it cannot be reached within the table and code size limits, ``bits`` is reduced.
    """
    rng = np.random.default_rng(seed)
    mean = sample.mean(axis=0)
    centred = sample - mean
    axes = np.linalg.eigh(centred.T @ centred)[1][:, -_ROTATED_AXES:]
    left, right = _make_calibration_pairs(sample, min_cosine, rng) - mean
    projection, n_tables = np.zeros((len(mean), 0)), 1
    while True:
        while projection.shape[1] < n_tables * bits:
            projection = np.hstack(
                [projection, axes @ learn_rotation(centred @ axes, rng)]
            )
            bit_flips = (left @ projection > 0) != (right @ projection > 0)
        distances = (
            bit_flips[:, : n_tables * bits].reshape(-1, n_tables, bits).sum(axis=2)
        )
        at_limit = n_tables >= min(MAX_TABLES, MAX_CODE_BITS // bits)
        if (distances.min(axis=1) == 0).mean() >= recall or (at_limit and bits == 1):
            radius = int(distances.sum(axis=1).max())
            return Quantizer(mean, projection[:, : n_tables * bits], bits, radius)
        bits, n_tables = (bits - 1, n_tables) if at_limit else (bits, n_tables + 1)


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn the ITQ rotation for centred points (Gong and Lazebnik, 2011).

    Starting from a random rotation, alternate between assigning points to their nearest hypercube
    vertices and solving the orthogonal Procrustes problem for that assignment.
    """
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))[0]
    for _ in range(_ITQ_ITERATIONS):
        u, _, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vt
    return rotation


def shortlist(radius: int, batches: Batches) -> Batches:
    """For each block pair, yield the nodes on each side that have at least one candidate match."""
    for batch in batches:
        side_nodes = [batch[side].flatten().field("node").to_numpy() for side in _SIDES]
        matched = [
            (
                side_nodes[0][left][mask.any(axis=1)],
                side_nodes[1][right][mask.any(axis=0)],
            )
            for left, right, mask in _iter_candidate_pairs(batch, radius)
        ]
        lists = [
            to_list_array(np.concatenate(ids), list(map(len, ids)))
            for ids in zip(*matched)
        ]
        if matched:
            yield pa.record_batch(
                [batch["table"], batch["own"], *lists], ["table", "own", *_SIDES]
            )


def rerank(radius: int, min_cosine: float, batches: Batches) -> Batches:
    """Verify candidate pairs by exact cosine similarity.

    Yield each matched node with its component ``root`` and link count within the block pair.
    """
    for batch in batches:
        members, visitors = (batch[side].flatten() for side in _SIDES)
        results = [np.zeros((3, 0), np.int64)]
        for left, right, mask in _iter_candidate_pairs(batch, radius):
            left_ids, left_counts, left_vectors = _unpack_entries(members[left])
            right_ids, right_counts, right_vectors = _unpack_entries(visitors[right])
            rows, cols = np.nonzero(
                mask & (left_vectors @ right_vectors.T >= min_cosine)
            )
            nodes, roots = find_component_roots(left_ids[rows], right_ids[cols])
            endpoints = np.searchsorted(
                nodes, np.concatenate([left_ids[rows], right_ids[cols]])
            )
            degree = np.bincount(
                endpoints, np.concatenate([right_counts[cols], left_counts[rows]])
            )
            results.append(np.array([nodes, roots, degree.astype(np.int64)]))
        yield pa.record_batch(list(np.hstack(results)), ["node", "root", "n_links"])


def _iter_candidate_pairs(
    block_pairs: pa.RecordBatch, radius: int
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield the ``members`` slice, ``visitors`` slice and candidate mask of each block pair.

    To avoid duplicates, a pair counts only in the first hash table where it collides, and in only
    one direction when a block is compared with itself.
    """
    nodes, codes, offsets = [], [], []
    for side in _SIDES:
        entries = block_pairs[side].flatten()
        nodes.append(entries.field("node").to_numpy())
        code = entries.field("code")
        codes.append(list_array_to_matrix(code, list_lengths(code).max(initial=0)))
        offsets.append([0, *np.cumsum(list_lengths(block_pairs[side])).tolist()])
    for row, table in enumerate(block_pairs["table"].to_pylist()):
        left, right = (slice(side[row], side[row + 1]) for side in offsets)
        distances = np.bitwise_count(codes[0][left, None] ^ codes[1][right])
        mask = (distances.argmin(axis=2) == table) & (distances.sum(axis=2) <= radius)
        if block_pairs["own"][row].as_py():
            mask &= nodes[0][left, None] < nodes[1][right]
        yield left, right, mask


def _unpack_entries(
    entries: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values = entries.field("embedding").flatten().to_numpy().astype(np.float64)
    vectors = _l2_normalize(values.reshape(len(entries), -1))
    return entries.field("node").to_numpy(), entries.field("n_rows").to_numpy(), vectors


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row without overflowing on extreme magnitudes. Zero rows are unchanged."""
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.where(norms > 0, norms, 1)


def _make_calibration_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Build pairs with similarity ``cosine`` by rotating sampled vectors roughly towards others."""
    left, targets = sample[rng.integers(len(sample), size=(2, _CALIBRATION_PAIRS))]
    targets = targets + 0.1 * _l2_normalize(rng.normal(size=targets.shape))
    orthogonal = _l2_normalize(
        targets - (targets * left).sum(axis=1, keepdims=True) * left
    )
    return np.array([left, cosine * left + np.sqrt(1 - cosine**2) * orthogonal])
