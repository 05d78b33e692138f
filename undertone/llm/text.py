"""Column expressions for word and sentence tokenization. Null text is treated as empty."""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    replace,
)

# Java regexes match enumerated characters with one table lookup, but test ranges sequentially.
_SEPARATORS = "".join(
    f"\\x{c:02x}" for c in range(128) if chr(c) not in ascii_lowercase + digits
)

ALPHANUMERIC_WORD_PATTERN = f"[^{_SEPARATORS}]+"
NON_WHITESPACE_PATTERN = r"\S+"

# A sentence ends at a newline, a full-width terminator, or terminal punctuation (plus any closing
# quotes or brackets) followed by whitespace. Trailing whitespace is part of the sentence.
_SENTENCE_END_PATTERN = r"""[.!?…]++["'”’»)\]]*+"""
SENTENCE_PATTERN = rf"(?!\z)(?:[^.!?…。！？\n]++|{_SENTENCE_END_PATTERN}(?=\S))*+(?:{_SENTENCE_END_PATTERN}|[。！？]++)?\s*+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def sanitize_utf8(text: Column | str) -> Column:
    """Make text safe for Arrow by replacing nulls and invalid UTF-8 sequences."""
    return make_valid_utf8(null_to_empty(text))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only. Chained ``replace`` calls are faster than ``translate``."""
    for upper, lower in zip(ascii_uppercase, ascii_lowercase):
        text = replace(text, lit(upper), lit(lower))
    return text


def extract_lowercase_words(text: Column | str, pattern: str) -> Column:
    """Extract all matches of ``pattern`` after lowercasing ASCII letters."""
    return regexp_extract_all(lower_ascii(null_to_empty(text)), lit(pattern), 0)


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(null_to_empty(text), lit(NON_WHITESPACE_PATTERN)).cast("long")


def split_sentences(text: Column | str) -> Column:
    """Split text into sentences. Concatenating them reproduces the original text."""
    return regexp_extract_all(null_to_empty(text), lit(SENTENCE_PATTERN), 0)
