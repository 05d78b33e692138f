"""Tests for cleaning, labelling, deduplication and tokenization. All posts are synthetic."""

import unicodedata
from fractions import Fraction
from itertools import groupby

import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql.functions import col

from tests.odd_tables import LEXICON, MAIN, STOP_WORDS, TEXTS
from tests.support import assert_rows, make_posts_df, collect_sorted_rows
from undertone.functions.text import PUNCTUATION, strip_punctuation
from undertone.operators import preparation, sentiment
from undertone.sources.word_lists import (
    ENGLISH_STOP_WORDS,
    english_lexicon,
    english_stop_words,
)

FRAGMENTS = [
    *[word for word, *_ in LEXICON],
    *[
        "this",
        "This",
        "them",
        "not",
        "Never",
        "isn't",
        "isn’t",
        "http",
        "HTTP",
        "&",
        "#",
        "@",
        "'",
    ],
    *[
        "ΟΔΟΣ",
        "İzmir",
        "ẞ",
        "𝐀𝐁",
        "🔥",
        "é",
        "7",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        " ",
        "\u200b",
    ],
    *PUNCTUATION,
    *[" "] * 30,
]
random_texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), min_size=6, max_size=30).map("".join),
    min_size=60,
)


def reference_clean_text(text):
    stop_words = {word for name, word in STOP_WORDS if name == "first"}
    long_words = [
        word for word in text.split(" ") if len(word) > 3 and word not in stop_words
    ]
    filtered = " ".join(
        word for word in long_words if not any(s in word for s in ("http", "&"))
    )
    return " ".join(
        filtered.lower().translate(dict.fromkeys(map(ord, PUNCTUATION), " ")).split()
    )


def reference_hit_values(text):
    polarity = {word: Fraction(number) for word, number, _ in LEXICON if number}
    intensity = {word: Fraction(number) for word, _, number in LEXICON if number}
    runs = groupby(
        text.lower(), lambda c: c == "'" or unicodedata.category(c).startswith("L")
    )
    words = ["", "", *["".join(run) for in_word, run in runs if in_word]]
    for second_previous, previous, word in zip(words, words[1:], words[2:]):
        if word in polarity:
            value = max(-1, min(1, polarity[word] * intensity.get(previous, 1)))
            context_word = second_previous if previous in intensity else previous
            negated = context_word in ("no", "not", "never") or context_word.endswith(
                "n't"
            )
            yield value * (Fraction(-1, 2) if negated else 1)


def test_strip_punctuation_matches_python_whitespace_splitting(spark):
    text = "x".join(
        chr(code) for code in range(1, 0x3100) if chr(code) not in PUNCTUATION
    )
    stripped = (
        make_posts_df(spark, [text]).select(strip_punctuation(col("text"))).first()[0]
    )
    assert stripped == " ".join(text.split())


def test_default_tokenization_matches_mllib(spark):
    stop_words = english_stop_words(spark)
    texts = [*TEXTS[MAIN], "They'll say it COULD happen. Cannot? We're sure, I'm.not"]
    cleaned = preparation.clean_posts(make_posts_df(spark, texts), stop_words)
    tokenized = Tokenizer(inputCol="clean_text", outputCol="words").transform(cleaned)
    expected = StopWordsRemover(inputCol="words", outputCol="tokens").transform(
        tokenized
    )
    columns = "doc_id", "words", "tokens"
    assert collect_sorted_rows(
        preparation.tokenize(cleaned, stop_words), *columns
    ) == collect_sorted_rows(expected, *columns)


def test_default_word_lists(spark):
    assert len(set(ENGLISH_STOP_WORDS)) == len(ENGLISH_STOP_WORDS) == 179
    posts = make_posts_df(spark, ["a superb speech", "not superb", "a speech"])
    scored = sentiment.score_polarity(posts, english_lexicon(spark))
    assert_rows(scored.select("doc_id", "polarity"), [(0, 1.0), (1, -0.5), (2, 0.0)])
