"""Clean, label, deduplicate and tokenize raw posts ``(corpus, doc_id, text)``.

``stop_words`` is a table ``(list_name, word)``. The ``first`` list filters raw words and the
``second`` list filters tokens. Rows that share a ``doc_id`` are duplicate deliveries of one post.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lower,
    min_by,
    when,
    xxhash64,
)

from undertone.columns import (
    POST_KEY,
    SENTIMENTS,
    TEXT_KEY,
    TOKEN_STOP_LIST,
    WORD_STOP_LIST,
)
from undertone.functions import text as T
from undertone.functions.sentiment import count_by_sentiment, sentiment_label
from undertone.operators.lookups import (
    broadcast_if_small,
    join_lookup,
    build_word_membership_lookup,
)
from undertone.operators.ranking import top_n
from undertone.operators.sentiment import label_polarity, score_polarity
from undertone.sources.storage import stage


def select_posts(
    records: DataFrame, text_col: str = "tweet", keep: Sequence[str] = ()
) -> DataFrame:
    """Project records to ``corpus``, ``doc_id``, ``text`` and the columns in ``keep``."""
    return records.select(*POST_KEY, col(text_col).alias("text"), *keep)


def drop_empty(df: DataFrame, column: str = "text") -> DataFrame:
    """Drop rows where ``column`` is null or the empty string. Whitespace-only values are kept."""
    return df.filter(col(column) != "")


def filter_words(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add ``filtered_text``: the lowercased text without stop words, short words and links."""
    text = col("text")
    stop_list = stop_words.filter(col("list_name") == WORD_STOP_LIST).select("word")
    df, is_stop_word = build_word_membership_lookup(
        posts, T.split_words(text), stop_list
    )
    return df.select(
        *posts.columns, T.filter_words(text, is_stop_word).alias("filtered_text")
    )


def clean_posts(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add ``clean_text``, the filtered text without punctuation, and drop posts left empty."""
    cleaned = array(T.strip_punctuation(col("filtered_text")))
    # A row filter would be pushed below the projection, and every text would be cleaned twice.
    non_empty = explode(F.filter(cleaned, lambda text: text != ""))
    return filter_words(posts, stop_words).select(
        *posts.columns, non_empty.alias("clean_text")
    )


def dedup_posts(cleaned: DataFrame) -> DataFrame:
    """Keep the post with the lowest ``doc_id`` for each corpus and cleaned text.

    Uses an aggregation so that heavily duplicated texts are combined map-side before the shuffle.
    """
    value_cols = [name for name in cleaned.columns if name not in (*TEXT_KEY, "doc_id")]
    return (
        cleaned.groupBy(*TEXT_KEY)
        .agg(
            F.min("doc_id").alias("doc_id"),
            *[min_by(name, "doc_id").alias(name) for name in value_cols],
        )
        .select(*cleaned.columns)
    )


def count_duplicates(cleaned: DataFrame) -> DataFrame:
    """Return the lowest ``doc_id`` and the distinct post count per corpus and cleaned text."""
    return (
        cleaned.groupBy(*TEXT_KEY)
        .agg(F.min("doc_id").alias("doc_id"), count_distinct("doc_id").alias("n_posts"))
        .select(*POST_KEY, "clean_text", "n_posts")
    )


def tokenize(cleaned: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add ``words``, ``tokens`` (the words with stop words removed) and ``doc_length``."""
    words = T.split_words(col("clean_text"))
    stop_list = stop_words.filter(col("list_name") == TOKEN_STOP_LIST)
    df, is_stop_word = build_word_membership_lookup(
        cleaned, words, stop_list.select(lower("word").alias("word"))
    )
    return (
        df.withColumn("words", words)
        .withColumn("tokens", T.remove_stop_words(col("words"), is_stop_word))
        .select(
            *cleaned.columns,
            "words",
            "tokens",
            array_size("tokens").alias("doc_length"),
        )
    )


def prepare_posts(
    posts: DataFrame, stop_words: DataFrame, lexicon: DataFrame | None = None
) -> DataFrame:
    """Clean, deduplicate and tokenize posts in one shuffle, and label them if given a lexicon.

    Returns ``corpus, doc_id, clean_text[, sentiment], tokens, doc_length``. The label comes from
    the raw text, because cleaning removes negations and short words. Posts without tokens are kept.
    """
    cleaned = clean_posts(posts, stop_words)
    if lexicon is None:
        deduplicated = dedup_posts(cleaned.select(*POST_KEY, "clean_text"))
    else:
        scored = score_polarity(cleaned, lexicon).select(
            *POST_KEY, "clean_text", "polarity"
        )
        deduplicated = label_polarity(dedup_posts(scored)).drop("polarity")
    return tokenize(deduplicated, stop_words).drop("words")


def preview_posts(posts: DataFrame, stop_words: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` cleaned posts with the lowest ids per corpus. Ranking shuffles only ids."""
    ids = clean_posts(posts, stop_words).select(*POST_KEY).distinct()
    preview_ids = stage(top_n(ids, ["corpus"], ["doc_id"], n))
    return clean_posts(
        join_lookup(posts, preview_ids, POST_KEY, "semi").distinct(), stop_words
    )


def cleaning_funnel(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count the records remaining per corpus after each preparation step, in one scan."""
    cleaned = filter_words(posts, stop_words).select(
        *POST_KEY,
        (col("text") != "").alias("has_text"),
        T.strip_punctuation(col("filtered_text")).alias("clean_text"),
    )
    text_counts = (
        cleaned.groupBy(*cleaned.columns)
        .agg(count("*").alias("n_rows"))
        .groupBy(*TEXT_KEY)
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_posts"),
            count_if("has_text").alias("n_with_text"),
        )
    )
    has_clean_text = col("clean_text") != ""
    length = when(has_clean_text, col("doc_length")).otherwise(0)
    return (
        tokenize(text_counts, stop_words)
        .groupBy("corpus")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_posts").alias("n_posts"),
            F.sum("n_with_text").alias("n_with_text"),
            F.sum(when(has_clean_text, col("n_posts")).otherwise(0)).alias("n_cleaned"),
            count_if(has_clean_text).alias("n_distinct"),
            count_if(length > 0).alias("n_with_tokens"),
            F.sum(length).alias("n_tokens"),
        )
    )


def label_conflicts(cleaned: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Find cleaned texts with conflicting sentiment labels, and the label deduplication keeps."""
    scored = score_polarity(cleaned, lexicon).select(
        *POST_KEY, "clean_text", "polarity"
    )
    n_labels = sum((col(f"n_{name}") > 0).cast("int") for name in SENTIMENTS)
    return (
        label_polarity(scored.distinct())
        .groupBy(*TEXT_KEY)
        .agg(
            F.min("doc_id").alias("doc_id"),
            sentiment_label(min_by("polarity", "doc_id")).alias("kept_sentiment"),
            *count_by_sentiment(),
        )
        .filter(n_labels > 1)
        .select(
            *POST_KEY,
            "clean_text",
            "kept_sentiment",
            *[f"n_{name}" for name in SENTIMENTS],
        )
    )


def merge_changes(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return the prepared ``source`` posts to upsert into ``target``: new texts or lower ids.

    Both ``target`` and the result have a ``merge_action``, the status of a text since the table
    was created: ``kept``, ``replaced`` or ``inserted``. ``source`` should be staged. If it is
    small, ``target`` is scanned but not shuffled.
    """
    text_hash = xxhash64(*TEXT_KEY).alias("text_hash")
    stored = target.select(
        *TEXT_KEY, col("doc_id").alias("stored_id"), "merge_action", text_hash
    )
    candidates = stored.join(
        broadcast_if_small(source.select(text_hash)), "text_hash", "semi"
    )
    is_original = col("merge_action").isin("kept", "replaced")
    return (
        source.join(candidates, TEXT_KEY, "left")
        .filter(col("stored_id").isNull() | (col("doc_id") < col("stored_id")))
        .withColumn("merge_action", when(is_original, "replaced").otherwise("inserted"))
        .select(*source.columns, "merge_action")
    )
