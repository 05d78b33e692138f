"""Batch tokenization of texts into word hashes, and an index for hash lookups."""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from undertone.llm.tasks import arrays

SLICE_BYTES = 2**19

_SPACE, _MARK, _LETTER, _IDEOGRAPH = range(4)


class TokenizedTexts(NamedTuple):
    """A batch's words in order, each with its row index, hash and byte range in ``octets``."""

    rows: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    octets: np.ndarray


class HashIndex:
    """Constant-time lookup in a sorted hash array, using a bucket table keyed on leading bits."""

    def __init__(self, hashes: np.ndarray):
        bits = len(hashes).bit_length() + 3
        self._shift = np.uint64(64 - bits)
        self._first = np.searchsorted(
            hashes >> self._shift, np.arange(2**bits, dtype=np.uint64)
        )
        self._hashes = np.append(hashes, np.uint64(2**64 - 1))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching ``keys`` and their positions in the hash array."""
        slots = self._first[(keys >> self._shift).view(np.int64)]
        pending = np.flatnonzero(self._hashes[slots] < keys)
        while len(pending):
            slots[pending] += 1
            pending = pending[self._hashes[slots[pending]] < keys[pending]]
        matched = np.flatnonzero(
            (self._hashes[slots] == keys) & (slots < len(self._hashes) - 1)
        )
        return matched, slots[matched]


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch of texts into slices small enough for their words to fit in the CPU cache."""
    return arrays.bounded_slices(arrays.byte_lengths(texts), SLICE_BYTES)


def split_words(texts: pa.Array, marks: bool = False) -> TokenizedTexts:
    """Tokenize into lowercase alphanumeric runs, plus punctuation and symbol runs if ``marks``.

    CJK ideographs and kana produce one token per character. Null texts produce no tokens.
    """
    padded = pc.binary_join_element_wise(pc.utf8_lower(texts.fill_null("")), "", " ")
    data = arrays.concat_bytes(padded)
    octets = arrays.sliding_view(data, "<u8")
    classes, ideograph_starts = _classify_bytes(data, octets)
    is_boundary = arrays.run_start_mask(classes)
    is_boundary[ideograph_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(classes[boundaries] >= (_MARK if marks else _LETTER))
    starts = boundaries[token_runs]
    lengths = boundaries[token_runs + 1] - starts
    counts = np.diff(
        np.searchsorted(starts, np.cumsum(arrays.byte_lengths(padded))), prepend=0
    )
    hashes = arrays.hash_ranges(octets, starts, lengths)
    return TokenizedTexts(arrays.run_ids(counts), hashes, starts, lengths, octets)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of ``n`` words."""
    grams = hashes
    for offset in range(1, n):
        grams = arrays.mix64(grams[:-1]) + hashes[offset:]
    return grams


def ngrams(words: TokenizedTexts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each n-gram that does not cross a text boundary."""
    grams = ngram_hashes(words.hashes, n)
    rows = words.rows[: len(grams)]
    same_row = rows == words.rows[n - 1 :]
    return rows[same_row], grams[same_row]


def _char_class(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Lo" and unicodedata.name(character, "").startswith(
        ("CJK", "HIRA", "KATA")
    ):
        return _IDEOGRAPH
    return _LETTER if category[0] in "LMN" else _MARK if category[0] in "PS" else _SPACE


_ASCII_CHAR_CLASSES = bytes(
    _char_class(chr(code)) if code < 128 else _LETTER for code in range(256)
)


def _classify_bytes(data: bytes, octets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the character class of each byte and the start offsets of ideographs."""
    classes = np.frombuffer(bytearray(data).translate(_ASCII_CHAR_CLASSES), np.uint8)
    values = np.frombuffer(data, np.uint8)
    starts = np.flatnonzero(values >= 0xC0)
    widths = 2 + (values[starts] >= 0xE0) + (values[starts] >= 0xF0)
    codes, inverse = np.unique(
        arrays.leading_bytes(octets, starts, widths), return_inverse=True
    )
    lead_classes = np.array(
        [_char_class(code.decode()) for code in codes.view("S8")], np.uint8
    )[inverse]
    non_letter = lead_classes != _LETTER
    classes[arrays.concat_ranges(starts[non_letter], widths[non_letter])] = np.repeat(
        lead_classes[non_letter], widths[non_letter]
    )
    return classes, starts[lead_classes == _IDEOGRAPH]
