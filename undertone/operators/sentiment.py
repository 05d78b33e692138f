"""Lexicon-based sentiment labelling and label indexing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array_size, col, count, desc, row_number, struct

from undertone.functions.sentiment import (
    LEXICON_NUMBER,
    score_lexicon_hits,
    extract_lexicon_words,
    mean_polarity,
    sentiment_label,
)
from undertone.operators.lookups import join_lookup, build_word_entry_lookup
from undertone.sources.storage import stage


def score_polarity(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``n_hits`` and ``polarity``, the count and mean score of lexicon words in ``text``.

    ``lexicon`` has a ``word`` column and nullable ``polarity`` and ``intensity`` columns.
    """
    fields = [
        col(name).cast(LEXICON_NUMBER).alias(name) for name in ("polarity", "intensity")
    ]
    entries = lexicon.select("word", struct(*fields).alias("entry"))
    words = extract_lexicon_words(col("text"))
    df, get_entry = build_word_entry_lookup(posts, words, entries)
    return df.withColumn("_hits", score_lexicon_hits(words, get_entry)).select(
        *posts.columns,
        array_size("_hits").alias("n_hits"),
        mean_polarity(col("_hits")).alias("polarity"),
    )


def label_polarity(scored: DataFrame) -> DataFrame:
    """Add a ``sentiment`` label derived from the ``polarity`` column."""
    return scored.withColumn("sentiment", sentiment_label(col("polarity")))


def index_labels(posts: DataFrame) -> DataFrame:
    """Add ``class_size`` and ``sentiment_index``.

    Each corpus's classes are indexed from 0 by descending size, with ties broken by name.
    """
    size_window = Window.partitionBy("corpus").orderBy(desc("class_size"), "sentiment")
    classes = (
        posts.groupBy("corpus", "sentiment")
        .agg(count("*").alias("class_size"))
        .withColumn("sentiment_index", row_number().over(size_window) - 1)
    )
    return join_lookup(posts, stage(classes), ["corpus", "sentiment"])
