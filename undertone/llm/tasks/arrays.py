"""Helpers for ragged arrays, size-bounded slicing and hashing byte ranges."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``limit``. Oversized items get their own slice."""
    ends, start = np.cumsum(sizes), 0
    while start < len(ends):
        stop = int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right"))
        stop = max(stop, start + 1)
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, given the lengths of consecutive runs."""
    return np.cumsum(lengths) - lengths


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    return np.repeat(starts - run_offsets(lengths), lengths) + np.arange(lengths.sum())


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    run_starts = np.flatnonzero(run_start_mask(sorted_values))
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))


def concat_bytes(texts: pa.Array) -> bytes:
    """Concatenate string or binary values into bytes. The input must not contain nulls."""
    single_list = pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.binary()))
    return pc.binary_join(single_list, b"")[0].as_py()


def sliding_view(data: bytes, dtype: str, beyond: int = 0) -> np.ndarray:
    """View zero-padded ``data`` as one value per byte offset, plus ``beyond`` past the end."""
    count = len(data) + beyond
    padded = data + bytes(beyond + np.dtype(dtype).itemsize)
    return np.ndarray(count, dtype, padded, strides=(1,))


def leading_bytes(
    u64_view: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack up to the first eight bytes of each range into a uint64.

    ``u64_view`` must be ``sliding_view(data, "<u8")``.
    """
    return u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    return mixed


def hash_ranges(
    u64_view: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each full byte range to 64 bits. ``u64_view`` must be ``sliding_view(data, "<u8")``."""
    hashes = mix64(leading_bytes(u64_view, starts, lengths))
    long_ranges = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_ranges] - 1) // 8
    range_ids = np.repeat(long_ranges, n_extra_chunks)
    offset = 8 * concat_ranges(1, n_extra_chunks)
    chunks = leading_bytes(
        u64_view, starts[range_ids] + offset, lengths[range_ids] - offset
    )
    chunk_hashes = mix64(chunks + offset.astype(np.uint64) * GOLDEN_RATIO_64)
    hashes[long_ranges] += np.add.reduceat(chunk_hashes, run_offsets(n_extra_chunks))
    return hashes


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)
