"""Benchmark contamination detection: retrieve items per passage, then verify n-gram overlap."""

from collections.abc import Iterator
from functools import cache, partial
from operator import itemgetter

import numpy as np
import pyarrow as pa

from undertone.llm.tasks.arrays import list_lengths, run_offsets
from undertone.llm.tasks.wand import Bm25Index, CollectionStats
from undertone.llm.tasks.words import ngram_hashes, split_words, text_slices
from undertone.tasks.batches import Batches, to_list_array

# Items are indexed in entries of up to this many words. Passages are twice as long and use this
# as their stride, so a quoted entry is always fully contained in one passage.
ENTRY_WORDS = 64

MATCHES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item": pa.int64(),
        "first_word": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
        "overlap": pa.float64(),
    }
)
_OVERLAP_AND_SCORE = itemgetter(
    *map(MATCHES_SCHEMA.get_field_index, ("overlap", "score"))
)


def word_hashes(texts: pa.Array) -> pa.Array:
    """Return the list of word hashes for each text."""
    words = split_words(texts)
    return to_list_array(
        words.hashes.view(np.int64), np.bincount(words.rows, minlength=len(texts))
    )


class ItemIndex:
    """BM25 index of benchmark items: ``item`` keys with ``question`` and ``answer`` word hashes."""

    def __init__(self, items: pa.Table, statistics: CollectionStats, ngram_size: int):
        self._keys = items["item"].to_pylist()
        self._questions, self._answers = (
            _to_numpy_arrays(items[name]) for name in ("question", "answer")
        )
        self._grams = [
            [_hash_ngrams(part, ngram_size) for part in parts]
            for parts in zip(self._questions, self._answers)
        ]
        # Entries of similar length have similar impact scores, which keeps block-max bounds tight.
        entries = sorted(self._entries(), key=lambda entry: len(entry[1]))
        self._owners, words = zip(*entries)
        self._index = Bm25Index(list(words), statistics)

    def matches(self, min_score: float, batches: Batches) -> Batches:
        """For each ``(doc_id, text)`` row, yield the highest-overlap match per retrieved item."""
        for batch in batches:
            best = {}
            for chunk in text_slices(batch["text"]):
                for match in self._search(batch[chunk], min_score):
                    best[match[:2]] = max(
                        best.get(match[:2], match), match, key=_OVERLAP_AND_SCORE
                    )
            if best:
                yield pa.record_batch(
                    list(map(list, zip(*best.values()))), schema=MATCHES_SCHEMA
                )

    def _entries(self) -> Iterator[tuple[int, np.ndarray]]:
        """Split each item into index entries.

        A question shorter than its answer is also indexed alone, as the answer would dominate it.
        """
        for item, (question, answer) in enumerate(zip(self._questions, self._answers)):
            question_only = [question] if 0 < len(question) < len(answer) else []
            for words in (np.concatenate([question, answer]), *question_only):
                for entry in np.array_split(words, (len(words) - 1) // ENTRY_WORDS + 1):
                    yield item, entry

    def _search(self, documents: pa.RecordBatch, min_score: float) -> Iterator[tuple]:
        words = split_words(documents["text"])
        sizes = np.bincount(words.rows, minlength=len(documents))
        n_passages = np.maximum((sizes - 1) // ENTRY_WORDS, 1)
        word_offsets = run_offsets(sizes)
        passage_offsets = run_offsets(n_passages)

        positions, terms = self._index.vocabulary.find(words.hashes)
        rows = words.rows[positions]
        strides = (positions - word_offsets[rows]) // ENTRY_WORDS
        passages = passage_offsets[rows] + strides
        in_first_half = strides < n_passages[rows]
        in_second_half = strides > 0
        hits = self._index.search(
            np.concatenate([passages[in_first_half], passages[in_second_half] - 1]),
            np.concatenate([terms[in_first_half], terms[in_second_half]]),
            min_score,
        )
        doc_ids = documents["doc_id"].to_pylist()
        get_ngrams = cache(partial(ngram_hashes, words.hashes))
        for passage, entry, score in hits:
            row, item = (
                passage_offsets.searchsorted(passage, "right") - 1,
                self._owners[entry],
            )
            question = self._questions[item]
            answer = self._answers[item]
            first_word = (passage - passage_offsets[row]) * ENTRY_WORDS
            length = len(question) + len(answer)
            start = word_offsets[row] + max(first_word - length, 0)
            stop = word_offsets[row] + min(
                first_word + 2 * ENTRY_WORDS + length, sizes[row]
            )
            question_hits, answer_hits = (
                _count_overlapping_words(
                    hashes, get_ngrams(n)[start : max(stop - n + 1, start)], n
                )
                for n, hashes in self._grams[item]
            )
            if total_hits := question_hits + answer_hits:
                ratios = question_hits / max(len(question), 1), answer_hits / max(
                    len(answer), 1
                )
                yield doc_ids[row], self._keys[
                    item
                ], first_word, score, *ratios, total_hits / length


def _hash_ngrams(words: np.ndarray, ngram_size: int) -> tuple[int, np.ndarray]:
    """Return the effective n-gram size and the hashes. A shorter text forms a single n-gram."""
    n = min(ngram_size, max(len(words), 1))
    return n, ngram_hashes(words, n)


def _count_overlapping_words(
    item_ngrams: np.ndarray, context_ngrams: np.ndarray, n: int
) -> int:
    """Count the item's words covered by an n-gram that also occurs in or around the passage."""
    context = set(context_ngrams.tolist())
    match_starts = (
        start for start, ngram in enumerate(item_ngrams.tolist()) if ngram in context
    )
    return len({start + offset for start in match_starts for offset in range(n)})


def _to_numpy_arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    lists = column.combine_chunks()
    return np.split(
        lists.flatten().to_numpy().view(np.uint64), np.cumsum(list_lengths(lists))[:-1]
    )
