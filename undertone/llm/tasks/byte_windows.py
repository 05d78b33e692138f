"""Content-defined anchors (minimisers) for sliding byte windows, and span removal."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from undertone.llm.tasks import arrays
from undertone.tasks.batches import Batches

SLICE_BYTES = 2**17
# Periodic text has the same anchor throughout, so segments are also split after this many windows.
_SEGMENT_WINDOWS = 256
_POSITION = np.uint64(2**32 - 1)


def anchor_segments(window: int, batches: Batches) -> Batches:
    """Group the windows of ``(doc_id, base, data)`` chunks into segments sharing an ``anchor``.

    A window's anchor is the hash of its minimiser: the substring, about a third of the window
    long, whose first eight bytes hash lowest. Equal windows therefore have equal anchors, and
    adjacent windows usually share one. ``places`` counts the anchor's positions in a segment.
    """
    anchor_bytes = max(8, window // 24 * 8)
    for batch in batches:
        sizes = arrays.byte_lengths(batch["data"])
        for rows in arrays.bounded_slices(sizes, SLICE_BYTES):
            u64_view = arrays.sliding_view(
                arrays.concat_bytes(batch["data"][rows]), "<u8"
            )
            sort_keys = (
                u64_view + arrays.GOLDEN_RATIO_64
            ) * arrays.GOLDEN_RATIO_64 & ~_POSITION
            sort_keys |= np.arange(len(u64_view), dtype=np.uint64)
            min_keys = _sliding_minimum(sort_keys, window - anchor_bytes + 1)

            offsets = arrays.run_offsets(sizes[rows])
            limits = offsets + sizes[rows] - window + 1
            is_run_start = arrays.run_start_mask(min_keys)
            is_run_start[offsets] = True
            starts = np.flatnonzero(is_run_start)
            chunks = np.searchsorted(offsets, starts, "right") - 1
            starts, chunks = (
                starts[starts < limits[chunks]],
                chunks[starts < limits[chunks]],
            )
            positions = (min_keys[starts] & _POSITION).view(np.int64)
            anchors = arrays.hash_ranges(
                u64_view, positions, np.full(len(positions), anchor_bytes)
            )

            bins = (starts - offsets[chunks]) // _SEGMENT_WINDOWS
            is_new = np.any(
                [arrays.run_start_mask(key) for key in (anchors, chunks, bins)], axis=0
            )
            starts, chunks = starts[is_new], chunks[is_new]
            ends = np.minimum(np.append(starts[1:], len(u64_view)), limits[chunks])
            shifts = (batch["base"][rows].to_numpy() - offsets)[chunks]
            yield pa.record_batch(
                {
                    "anchor": anchors[is_new].view(np.int64),
                    "doc_id": batch["doc_id"][rows].take(chunks),
                    "start": (starts + shifts).astype(np.int32),
                    "length": (ends - starts).astype(np.int32),
                    "places": np.diff(
                        np.flatnonzero(is_new), append=len(is_new)
                    ).astype(np.int32),
                }
            )


def cut_spans(data: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove each row's ``(start, end)`` byte spans, which must be sorted and disjoint."""

    def remove_spans(value: bytes, row_spans: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in row_spans)]
        ends = [*(span["start"] for span in row_spans), len(value)]
        return b"".join(value[start:end] for start, end in zip(starts, ends))

    mask = arrays.list_lengths(spans) > 0
    cleaned = map(
        remove_spans, data.filter(mask).to_pylist(), spans.filter(mask).to_pylist()
    )
    return pc.replace_with_mask(data, mask, pa.array(cleaned, data.type))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
