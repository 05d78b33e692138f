"""BM25 index over short entries, with batched passage search using block-max WAND."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from undertone.llm.tasks.arrays import (
    bounded_slices,
    run_ids,
    concat_ranges,
    run_start_mask,
    unique_counts,
)
from undertone.llm.tasks.words import HashIndex

K1, B = 1.2, 0.75
BLOCK_ENTRIES = 4
# Approximate limit on the posting list blocks visited per batch of passages.
MAX_BLOCK_VISITS = 2**17


class CollectionStats(NamedTuple):
    """Collection-wide statistics: sorted term hashes, their IDF, and the mean entry length."""

    terms: np.ndarray
    idf: np.ndarray
    mean_length: float


class Bm25Index:
    """Posting lists sorted by entry and split into blocks, with the maximum impact per block.

    An impact is a term's BM25 weight divided by its entry's total, so a passage containing all of
    an entry's terms scores 1. Block boundaries are aligned on the same entries in every list.
    """

    def __init__(self, entries: list[np.ndarray], stats: CollectionStats):
        self.vocabulary = HashIndex(stats.terms)
        lengths = np.array([len(entry) for entry in entries])
        term_ids = np.searchsorted(stats.terms, np.concatenate(entries))
        self._postings, counts = unique_counts(term_ids << 32 | run_ids(lengths))
        terms, self._entries = np.divmod(self._postings, 2**32)
        length_norms = K1 * (1 - B + B * lengths[self._entries] / stats.mean_length)
        weights = stats.idf[terms] * counts * (K1 + 1) / (counts + length_norms)
        self._impacts = weights / np.bincount(self._entries, weights)[self._entries]

        block_starts = np.flatnonzero(run_start_mask(self._postings // BLOCK_ENTRIES))
        self._borders = np.append(block_starts, len(terms))
        self._maxima = np.maximum.reduceat(self._impacts, block_starts)
        self._ranges = self._entries[block_starts] // BLOCK_ENTRIES
        self._n_ranges = self._ranges.max() + 1
        self._first_block = np.searchsorted(
            terms[block_starts], np.arange(len(stats.terms) + 1)
        )

    def search(
        self, passages: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield each ``(passage, entry, score)`` reaching the threshold, given the passages' terms.

        An entry range is skipped if the sum of its block maxima is below the threshold.
        """
        passages, terms = np.divmod(unique_counts(passages << 32 | terms)[0], 2**32)
        first_blocks = self._first_block[terms]
        n_blocks = self._first_block[terms + 1] - first_blocks
        visits = np.bincount(passages, n_blocks) + self._n_ranges
        for batch in bounded_slices(visits, MAX_BLOCK_VISITS):
            rows = slice(*np.searchsorted(passages, [batch.start, batch.stop]))
            blocks = concat_ranges(first_blocks[rows], n_blocks[rows])
            lanes = np.repeat(
                (passages[rows] - batch.start) * self._n_ranges, n_blocks[rows]
            )
            lanes += self._ranges[blocks]
            active = np.flatnonzero(
                (np.bincount(lanes, self._maxima[blocks]) >= threshold)[lanes]
            )
            for lane, entry, score in self._wand(
                lanes[active], blocks[active], threshold
            ):
                yield batch.start + lane // self._n_ranges, entry, score

    def _wand(
        self, lanes: np.ndarray, blocks: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Run vectorized WAND with one cursor per block and one lane per (passage, entry range).

        With a lane's cursors sorted by entry, the pivot is the first entry where the running sum of
        block maxima reaches the threshold. No earlier entry can qualify, so the cursors skip to it.
        """
        cursors = self._borders[blocks]
        while len(lanes):
            order = np.argsort(lanes << 32 | self._entries[cursors])
            lanes, blocks, cursors = lanes[order], blocks[order], cursors[order]
            is_start = run_start_mask(lanes)
            bounds = self._maxima[blocks]
            lane_idx, cum_bounds = np.cumsum(is_start) - 1, np.cumsum(bounds)
            candidates = np.flatnonzero(
                cum_bounds - (cum_bounds - bounds)[is_start][lane_idx]
                >= threshold - 1e-6
            )
            candidates = candidates[run_start_mask(lane_idx[candidates])]
            pivots = np.full(lane_idx[-1] + 1, -1)
            pivots[lane_idx[candidates]] = self._entries[cursors[candidates]]

            active = np.flatnonzero(pivots[lane_idx] >= 0)
            lanes, blocks, cursors, lane_idx = (
                a[active] for a in (lanes, blocks, cursors, lane_idx)
            )
            targets = (
                self._postings[cursors] - self._entries[cursors] + pivots[lane_idx]
            )
            before_pivot = self._postings[cursors] < targets
            cursors[before_pivot] = np.searchsorted(
                self._postings, targets[before_pivot]
            )
            at_pivot = np.flatnonzero(
                self._postings.take(cursors, mode="clip") == targets
            )
            scores = np.bincount(
                lane_idx[at_pivot], self._impacts[cursors[at_pivot]], len(pivots)
            )
            hits = at_pivot[
                run_start_mask(lane_idx[at_pivot])
                & (scores[lane_idx[at_pivot]] >= threshold)
            ]
            yield from zip(lanes[hits], pivots[lane_idx[hits]], scores[lane_idx[hits]])

            cursors[at_pivot] += 1
            in_block = cursors < self._borders[blocks + 1]
            lanes, blocks, cursors = (
                lanes[in_block],
                blocks[in_block],
                cursors[in_block],
            )
