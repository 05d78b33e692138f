"""Helpers for splitting Arrow batches and converting between list columns and NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]


def split_by_corpus(batches: Batches) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield ``(corpus, rows)`` for each corpus in each batch. Also accepts Arrow tables."""
    for batch in batches:
        for corpus in pc.unique(batch["corpus"]):
            yield corpus.as_py(), batch.filter(pc.equal(batch["corpus"], corpus))


def drop_repeats(column: str, batches: Batches) -> Batches:
    """Deduplicate each batch on ``column``, keeping the first row for each value."""
    for batch in batches:
        yield batch.take(pc.index_in(pc.unique(batch[column]), value_set=batch[column]))


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def list_array_to_matrix(
    list_array: pa.Array | pa.ChunkedArray, width: int
) -> np.ndarray:
    """Convert an array of numeric lists, each of length ``width``, to a matrix."""
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), width)
