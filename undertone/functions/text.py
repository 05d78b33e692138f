"""Text cleaning and tokenization."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_size,
    coalesce,
    get,
    length,
    lower,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from undertone.functions.arrays import bind

WordPredicate = Callable[[Column], Column]

MIN_WORD_LENGTH = 4
# Words containing these substrings are treated as URLs or HTML entities.
BANNED_SUBSTRINGS = ("http", "&")
# Word delimiters. Excludes # and @ because hashtags and mentions carry meaning.
PUNCTUATION = ".,:;{}[]-_=+()*!$%^~`"
# Unicode whitespace, for use inside a regex character class. Java's \s misses most of it.
WHITESPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"


def split_words(text: Column) -> Column:
    """Split text on the ASCII space (U+0020) only."""
    return split(text, " ")


def filter_words(
    text: Column,
    is_stop_word: WordPredicate,
    min_length: int = MIN_WORD_LENGTH,
    banned_substrings: Sequence[str] = BANNED_SUBSTRINGS,
) -> Column:
    """Drop stop words, short words and words with a banned substring, then lowercase the rest.

    The filters apply to the original words, with case and punctuation intact.
    """

    def should_keep(word: Column) -> Column:
        condition = (length(word) >= min_length) & ~is_stop_word(word)
        for substring in banned_substrings:
            condition &= ~word.contains(substring)
        return condition

    return lower(array_join(F.filter(split_words(text), should_keep), " "))


def collapse_whitespace(text: Column, also: str = "") -> Column:
    """Replace each run of whitespace or characters in ``also`` with one space, then trim."""
    separator = f"[{WHITESPACE}{re.escape(also)}]"
    # Most separators are already a single space, so the pattern skips those.
    return trim(regexp_replace(text, f"{separator}(?:{separator}+|(?<! ))", " "))


def strip_punctuation(text: Column, punctuation: str = PUNCTUATION) -> Column:
    """Replace punctuation with spaces, then collapse and trim whitespace."""
    return collapse_whitespace(text, also=punctuation)


def remove_stop_words(words: Column, is_stop_word: WordPredicate) -> Column:
    """Drop stop words from an array, preserving order and duplicates."""
    return F.filter(words, lambda word: ~is_stop_word(word))


def is_tag(token: Column) -> Column:
    """Check whether a token is a hashtag or a mention."""
    return (token.startswith("#") | token.startswith("@")) & (length(token) >= 2)


def bag_of_words(tokens: Column) -> Column:
    """Return term frequencies as ``array<struct<term, tf>>``, sorted by term.

    Run-length encoding the sorted array counts a post's terms without a shuffle.
    """

    def count_terms(terms: Column) -> Column:
        run_starts = array_compact(
            transform(
                terms, lambda term, i: when(~term.eqNullSafe(get(terms, i - 1)), i)
            )
        )
        return bind(run_starts, lambda bound: _run_length_encode(terms, bound))

    return bind(sort_array(tokens), count_terms)


def _run_length_encode(sorted_terms: Column, run_starts: Column) -> Column:
    def encode_run(start: Column, run_index: Column) -> Column:
        end = coalesce(get(run_starts, run_index + 1), array_size(sorted_terms))
        return struct(get(sorted_terms, start).alias("term"), (end - start).alias("tf"))

    return transform(run_starts, encode_run)
