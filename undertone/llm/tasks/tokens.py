"""Encoding texts as token ids with the ``tokenizers`` library."""

import os
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from tokenizers import Tokenizer

from undertone.llm.tasks.arrays import (
    bounded_slices,
    byte_lengths,
    concat_bytes,
    list_lengths,
    run_offsets,
)
from undertone.tasks.batches import Batches, to_list_array

SLICE_BYTES = 4 * 2**20
ENCODE_BATCH_BYTES = 2**16
MAX_CACHE_BYTES = 32 * 2**20

# Words are joined into lines, with a separator after each, as that is faster than one at a time.
_WORDS_PER_LINE = 100
_WORD_SEPARATOR = "\x01"


def encode_shard(shared: Broadcast, end_id: int, batches: Batches) -> Batches:
    """Encode a partition of ``(doc_id, text)`` as token ids, with each document's token offset.

    Workers retain the broadcast value between tasks, so the word cache stored in it is reused.
    """
    state = shared.value
    if "tokenizer" not in state:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        state["tokenizer"] = Tokenizer.from_str(state["definition"])
    encode_full_text = partial(_encode, state["tokenizer"])
    encode = partial(encode_by_word, state) if state["by_word"] else encode_full_text
    shard = np.int32(TaskContext.get().partitionId())
    token_offset = 0
    for batch in batches:
        for rows in bounded_slices(byte_lengths(batch["text"]), SLICE_BYTES):
            ids = encode(batch["text"][rows])
            lengths = list_lengths(ids)
            ids_with_eos = np.insert(
                ids.flatten().to_numpy(), np.cumsum(lengths), end_id
            )
            lengths += 1
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "shard": np.full(len(lengths), shard),
                    "offset": token_offset + run_offsets(lengths),
                    "n_tokens": lengths,
                    "ids": to_list_array(ids_with_eos, lengths),
                }
            )
            token_offset += len(ids_with_eos)
        pa.default_memory_pool().release_unused()


def checksums(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Compute the CRC-32 of each list of ids, serialised as little-endian uint32 values."""
    for ids in columns:
        values = ids.flatten().to_numpy().astype("<i4", copy=False)
        lists = np.split(values, np.cumsum(list_lengths(ids)))[:-1]
        yield pa.array(map(zlib.crc32, lists), pa.int64())


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    """Encode texts as token ids, in small batches because the tokenizer's results are large."""
    chunks = [pa.array([], pa.list_(pa.int32()))]
    for rows in bounded_slices(byte_lengths(texts), ENCODE_BATCH_BYTES):
        strings = texts[rows].to_numpy(zero_copy_only=False).tolist()
        lists = [
            e.ids
            for e in tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ]
        values = np.fromiter(chain.from_iterable(lists), np.int32)
        chunks.append(to_list_array(values, np.fromiter(map(len, lists), np.int64)))
    return pa.concat_arrays(chunks)


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode words in joined lines, or one at a time if the separator's token id is ambiguous."""
    delimited = pc.binary_join_element_wise(words, _WORD_SEPARATOR, " ")
    line_offsets = np.append(np.arange(0, len(words), _WORDS_PER_LINE), len(words))
    lines = pc.binary_join(pa.ListArray.from_arrays(line_offsets, delimited), " ")
    ids = _encode(tokenizer, lines).flatten().to_numpy()
    separator_ids = tokenizer.encode(_WORD_SEPARATOR, add_special_tokens=False).ids
    ends = np.flatnonzero(np.isin(ids, separator_ids))
    if len(separator_ids) != 1 or len(ends) != len(words):
        return _encode(tokenizer, words)
    return to_list_array(np.delete(ids, ends), np.diff(ends, prepend=-1) - 1)


def encode_by_word(state: dict, texts: pa.Array) -> pa.ListArray:
    """Encode each text by concatenating its words' ids, encoding each distinct word only once."""
    words = pc.ascii_split_whitespace(_separate_punctuation(texts))
    dict_encoded = words.flatten().dictionary_encode()
    ids_by_word = _encode_words_cached(state, dict_encoded.dictionary).take(
        dict_encoded.indices
    )
    return pa.ListArray.from_arrays(
        ids_by_word.offsets.take(words.offsets), ids_by_word.values
    )


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between ``[a-z]`` and a following ``.`` or ``,`` to reduce distinct words."""
    data = np.frombuffer(concat_bytes(texts), np.uint8)
    positions = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    positions = positions[
        (data[positions - 1] >= ord("a")) & (data[positions - 1] <= ord("z"))
    ]
    offsets = np.append(run_offsets(byte_lengths(texts)), len(data))
    offsets = (offsets + np.searchsorted(positions, offsets)).astype(np.int32)
    buffers = map(pa.py_buffer, (offsets, np.insert(data, positions, ord(" "))))
    return pa.StringArray.from_buffers(len(texts), *buffers)


def _encode_words_cached(state: dict, words: pa.Array) -> pa.ListArray:
    """Encode distinct words, caching the results up to ``MAX_CACHE_BYTES``.

    Nothing is evicted; common words tend to appear early and so are cached first.
    """
    tokenizer = state["tokenizer"]
    cached_words, cached_ids = state.get("memo") or (
        words[:0],
        _encode(tokenizer, words[:0]),
    )
    word_indices = pc.index_in(cached_words, value_set=words).fill_null(-1).to_numpy()
    cache_indices = np.full(len(words), -1)
    cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(word_indices >= 0)
    new_words = words.filter(cache_indices < 0)
    cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(new_words))
    ids = pa.concat_arrays([cached_ids, _encode_words(tokenizer, new_words)])
    if cached_words.nbytes + new_words.nbytes + ids.nbytes <= MAX_CACHE_BYTES:
        state["memo"] = (pa.concat_arrays([cached_words, new_words]), ids)
    return ids.take(cache_indices)
