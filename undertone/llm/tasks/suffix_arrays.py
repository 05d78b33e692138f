"""Suffix arrays for finding duplicate byte windows within and across text shards."""

from collections import deque
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from undertone.llm.tasks import arrays
from undertone.tasks.batches import Batches, to_list_array

# Each 64-bit sort key packs a position with either two ranks or the initial prefix bytes.
_POSITION_BITS = 21
_INITIAL_PREFIX_BYTES = 5
MAX_SHARD_BYTES = 2**20
_LANE_LENGTH = 64

# Duplicate spans populate only the first three columns. Sorted runs also carry the bytes of their
# span and the offsets of their windows in sorted order.
FINDINGS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "anchor": pa.int64(),
        "part": pa.int64(),
        "data": pa.binary(),
        "order": pa.list_(pa.int32()),
    }
)


def build_suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Sort suffixes by their first ``depth`` bytes using Larsson-Sadakane prefix doubling.

    Suffixes with equal prefixes form a group, ranked by its start in the array. Each round sorts
    the tied groups by the rank of the suffix after the shared prefix, doubling the prefix length.
    """
    size = len(data)
    shift = _POSITION_BITS
    position_mask = 2**_POSITION_BITS - 1
    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + depth, np.int32)
    suffixes = slots = np.arange(size)
    keys = (
        arrays.sliding_view(data, ">u8") >> np.uint64(64 - 8 * _INITIAL_PREFIX_BYTES)
    ).astype(np.int64)
    prefix_len = _INITIAL_PREFIX_BYTES
    while len(slots):
        packed = np.sort(keys << shift | suffixes)
        suffix_array[slots] = suffixes = packed & position_mask
        if prefix_len >= depth:
            break
        is_group_start = arrays.run_start_mask(packed >> shift)
        ranks[suffixes] = groups = np.maximum.accumulate(slots * is_group_start) + 1
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        step = min(prefix_len, depth - prefix_len)
        keys = groups[tied] << shift | ranks[suffixes + step]
        prefix_len = prefix_len + step
    return suffix_array


def build_lcp_array(data: bytes, suffix_array: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) with its predecessor, capped at ``depth``.

    This is Kasai's algorithm, vectorised over many lanes of the text: the LCP drops by at most
    one at the next position. After a tie at full depth, that holds only if the predecessor also
    advanced by one.
    """
    size = len(data)
    u64_view = arrays.sliding_view(data, "<u8", beyond=depth + 8)
    predecessors = np.empty(size, np.int64)
    predecessors[suffix_array] = np.append(size, suffix_array[:-1])
    lcp = np.zeros(size, np.int32)
    for step in range(_LANE_LENGTH):
        pos = np.arange(step, size, _LANE_LENGTH)
        pred_pos = predecessors[pos]
        prev_lcp = lcp[pos - 1]
        can_reuse = (prev_lcp > 0) & (
            (prev_lcp < depth) | (pred_pos == predecessors[pos - 1] + 1)
        )
        lengths = np.where(can_reuse, prev_lcp - 1, 0)
        active = np.arange(len(pos))
        while len(active):
            n_matched = lengths[active]
            difference = (
                u64_view[pos[active] + n_matched]
                ^ u64_view[pred_pos[active] + n_matched]
            )
            equal_bytes = (
                np.bitwise_count(~difference & (difference - np.uint64(1))) // 8
            )
            lengths[active] = n_matched = n_matched + equal_bytes
            active = active[(equal_bytes == 8) & (n_matched < depth)]
        lcp[pos] = np.minimum(lengths, depth)
    lcp[suffix_array[:1]] = 0
    return lcp[suffix_array]


def search_shards(
    window: int, shard_bytes: int, merge_windows: int, batches: Batches
) -> Batches:
    """Index regions by shard, yielding local duplicate spans and runs to merge across shards."""
    for batch in batches:
        for rows in arrays.bounded_slices(
            arrays.byte_lengths(batch["data"]), shard_bytes
        ):
            shard = _ConcatenatedTexts(batch[rows], window)
            segments = batch["segments"][rows]
            segment_ids = shard.segment_of_windows(segments)
            suffix_array = build_suffix_array(shard.data, window)
            group_ids = np.cumsum(
                build_lcp_array(shard.data, suffix_array, window) < window
            )
            is_window = segment_ids[suffix_array] >= 0
            windows = suffix_array[is_window]
            is_first = arrays.run_start_mask(group_ids[is_window])
            yield shard.spans(windows[~(is_first & np.append(is_first[1:], True))])
            distinct = windows[is_first]
            yield shard.runs(
                distinct, segment_ids[distinct], segments.flatten(), merge_windows
            )


def merge_runs(window: int, batches: Batches) -> Batches:
    """Merge each row's sorted ``runs`` pairwise and yield the spans of duplicate windows."""
    for batch in batches:
        runs = batch["runs"].flatten()
        texts = _ConcatenatedTexts(pa.RecordBatch.from_struct_array(runs), window)
        strings = arrays.sliding_view(texts.data, f"S{window}")
        counts = arrays.list_lengths(runs.field("order"))
        positions = runs.field("order").flatten().to_numpy() + np.repeat(
            texts.offsets, counts
        )
        pending_runs = iter(np.split(positions, np.cumsum(counts)))
        is_duplicate = np.zeros(len(strings), bool)
        for n_runs in arrays.list_lengths(batch["runs"]):
            queue = deque(islice(pending_runs, n_runs))
            while len(queue) > 1:
                left, right = queue.popleft(), queue.popleft()
                left_keys = strings[left]
                right_keys = strings[right]
                insert_at = left_keys.searchsorted(right_keys)
                is_match = left_keys.take(insert_at, mode="clip") == right_keys
                is_duplicate[left[insert_at[is_match]]] = is_duplicate[
                    right[is_match]
                ] = True
                if queue:
                    queue.append(
                        np.insert(left, insert_at[~is_match], right[~is_match])
                    )
        yield texts.spans(np.flatnonzero(is_duplicate)).select(
            ["doc_id", "start", "end"]
        )


class _ConcatenatedTexts:
    """Document regions ``(doc_id, start, data)`` concatenated into a single buffer."""

    def __init__(self, regions: pa.RecordBatch, window: int):
        self.window = window
        self.data = arrays.concat_bytes(regions["data"])
        self.offsets = arrays.run_offsets(arrays.byte_lengths(regions["data"]))
        self._doc_ids = regions["doc_id"].to_numpy()
        self._shifts = regions["start"].to_numpy() - self.offsets

    def segment_of_windows(self, segments: pa.ListArray) -> np.ndarray:
        """Map each byte offset to the segment of the window starting there, or -1 if none does."""
        starts, ends = (
            segments.flatten().field(name).to_numpy() for name in ("start", "end")
        )
        offsets = starts - np.repeat(self._shifts, arrays.list_lengths(segments))
        segment_ids = np.full(len(self.data), -1, np.int32)
        segment_ids[arrays.concat_ranges(offsets, ends - starts)] = arrays.run_ids(
            ends - starts
        )
        return segment_ids

    def spans(self, windows: np.ndarray) -> pa.RecordBatch:
        """Return the byte spans covered by ``windows``, merging those at consecutive offsets."""
        ordered = np.sort(windows)
        is_span_start = arrays.run_start_mask(ordered - np.arange(len(ordered)))
        return self._rows(ordered[is_span_start], ordered[np.roll(is_span_start, -1)])

    def runs(
        self,
        windows: np.ndarray,
        seg_ids: np.ndarray,
        segments: pa.StructArray,
        merge_windows: int,
    ) -> pa.RecordBatch:
        """Build per-segment runs of the sorted distinct windows whose anchor spans several shards.

        Windows of a hot anchor are hash-partitioned across several ``part`` values to limit skew.
        """
        anchors, totals = (
            segments.field(name).to_numpy() for name in ("anchor", "n_windows")
        )
        sizes = pc.subtract(segments.field("end"), segments.field("start")).to_numpy()
        anchor_ids = np.unique(anchors, return_inverse=True)[1]
        is_cross_shard = (np.bincount(anchor_ids, sizes)[anchor_ids] < totals)[seg_ids]
        windows = windows[is_cross_shard]
        seg_ids = seg_ids[is_cross_shard].astype(np.int64)

        partitions = (totals[seg_ids] - 1) // merge_windows
        skewed = np.flatnonzero(partitions)
        u64_view = arrays.sliding_view(self.data, "<u8")
        for chunk in np.array_split(
            skewed, len(skewed) * self.window // MAX_SHARD_BYTES + 1
        ):
            hashes = arrays.hash_ranges(
                u64_view, windows[chunk], np.full(len(chunk), self.window)
            )
            partitions[chunk] = hashes.view(np.int64) % (partitions[chunk] + 1)

        keys = partitions << _POSITION_BITS | seg_ids
        by_run = np.argsort(keys, kind="stable")
        windows = windows[by_run]
        starts = np.flatnonzero(arrays.run_start_mask(keys[by_run]))
        firsts = np.minimum.reduceat(windows, starts)
        lasts = np.maximum.reduceat(windows, starts)
        counts = np.diff(starts, append=len(windows))
        return self._rows(
            firsts,
            lasts,
            anchor=anchors[seg_ids[by_run[starts]]],
            part=partitions[by_run[starts]],
            data=[
                self.data[a : b + self.window]
                for a, b in zip(firsts.tolist(), lasts.tolist())
            ],
            order=to_list_array(
                (windows - np.repeat(firsts, counts)).astype(np.int32), counts
            ),
        )

    def _rows(
        self, firsts: np.ndarray, lasts: np.ndarray, **run_columns
    ) -> pa.RecordBatch:
        region_ids = np.searchsorted(self.offsets, firsts, "right") - 1
        columns = (
            dict.fromkeys(FINDINGS_SCHEMA.names, pa.nulls(len(firsts))) | run_columns
        )
        columns["doc_id"] = self._doc_ids[region_ids]
        columns["start"] = firsts + self._shifts[region_ids]
        columns["end"] = lasts + self._shifts[region_ids] + self.window
        return pa.record_batch(columns).cast(FINDINGS_SCHEMA)
