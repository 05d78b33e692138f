"""Lexicon-based sentiment scoring and labelling of raw text."""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_position,
    array_size,
    col,
    count_if,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    transform,
    when,
)

from undertone.columns import SENTIMENTS
from undertone.functions.arrays import bind

# Negation markers, and the multiplier they apply to the polarity of the word they negate.
NEGATIONS = ("no", "not", "never")
NEGATING_SUFFIX = "n't"
NEGATION_FACTOR = Decimal("-0.5")

# Scores are decimals because "neutral" means a sum of exactly zero.
LEXICON_NUMBER = "decimal(9,6)"
SCORE_SUM = "decimal(28,13)"


def extract_lexicon_words(text: Column) -> Column:
    """Lowercase the text and extract each run of letters and apostrophes."""
    # Matching a-z first avoids a Unicode category lookup for most letters.
    return regexp_extract_all(lower(text), lit(r"[a-z\p{L}']+"), 0)


def score_lexicon_hits(words: Column, get_entry: Callable[[Column], Column]) -> Column:
    """Score each word that has a polarity, applying any preceding intensifier and negation.

    ``get_entry`` returns a word's ``struct<polarity, intensity>``, or null for an unknown word.
    """

    def score_entries(tokens: Column, entries: Column) -> Column:
        def score_entry(entry: Column, position: Column) -> Column:
            polarity = entry["polarity"]
            intensity = get(entries, position - 1)["intensity"]
            intensified = greatest(least(polarity * intensity, lit(1)), lit(-1))
            return (
                when(polarity.isNull(), None)
                .when(
                    intensity.isNull(),
                    _apply_negation(get(tokens, position - 1), polarity),
                )
                .otherwise(_apply_negation(get(tokens, position - 2), intensified))
            )

        return array_compact(transform(entries, score_entry))

    def score_tokens(tokens: Column) -> Column:
        return bind(
            transform(tokens, get_entry), lambda entries: score_entries(tokens, entries)
        )

    return bind(words, score_tokens)


def _apply_negation(word: Column, score: Column) -> Column:
    is_negation = word.isin(*NEGATIONS) | word.endswith(NEGATING_SUFFIX)
    return when(is_negation, score * lit(NEGATION_FACTOR)).otherwise(score)


def mean_polarity(scores: Column) -> Column:
    """Return the mean score of a post's lexicon hits, or 0 if there are none."""
    total = aggregate(
        scores, lit(0).cast(SCORE_SUM), lambda acc, x: (acc + x).cast(SCORE_SUM)
    )
    return total.cast("double") / greatest(array_size(scores), lit(1))


def sentiment_label(polarity: Column) -> Column:
    """Map polarity to ``positive`` (> 0), ``negative`` (< 0) or ``neutral`` (exactly 0)."""
    return (
        when(polarity > 0, "positive")
        .when(polarity < 0, "negative")
        .when(polarity == 0, "neutral")
    )


def encode_sentiment(sentiment: Column) -> Column:
    """Encode a label as its zero-based index among the alphabetically sorted classes."""
    return (array_position(lit(list(SENTIMENTS)), sentiment) - 1).cast("int")


def count_by_sentiment() -> list[Column]:
    """Return the aggregate expressions ``n_negative``, ``n_neutral`` and ``n_positive``."""
    return [
        count_if(col("sentiment") == name).alias(f"n_{name}") for name in SENTIMENTS
    ]
