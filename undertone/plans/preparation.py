"""Jobs that label, clean, deduplicate and tokenize the ``tweets`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from undertone.columns import POST_KEY
from undertone.functions import text
from undertone.operators import preparation, sentiment
from undertone.plans.inputs import Inputs


def select_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the corpus, id and raw text of each input row with non-empty text."""
    return preparation.drop_empty(
        preparation.select_posts(Inputs(spark, data_dir).table("tweets"))
    )


def label_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lexicon score and sentiment label of each post with non-empty text."""
    inputs = Inputs(spark, data_dir)
    posts = preparation.drop_empty(inputs.posts())
    scored = sentiment.score_polarity(posts, inputs.table("lexicon"))
    return sentiment.label_polarity(scored.drop("text").distinct())


def filter_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the word filter to each row's text, to inspect what that step removes."""
    inputs = Inputs(spark, data_dir)
    return preparation.filter_words(inputs.posts(), inputs.table("stop_words")).drop(
        "text"
    )


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip punctuation and extra whitespace from the raw text, preserving ``#`` and ``@``."""
    stripped = text.strip_punctuation(col("text"))
    return (
        Inputs(spark, data_dir)
        .posts()
        .select(*POST_KEY, stripped.alias("stripped_text"))
    )


def clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each row's text and drop empty results, keeping duplicates."""
    return Inputs(spark, data_dir).cleaned().drop("text")


def dedup_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by corpus and cleaned text, returning the retained post and the group size."""
    return preparation.count_duplicates(Inputs(spark, data_dir).cleaned())


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words, tokens and token count of each cleaned row, keeping duplicates."""
    return (
        Inputs(spark, data_dir)
        .tokenized()
        .select(*POST_KEY, "words", "tokens", "doc_length")
    )


def prepare_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled, deduplicated, tokenized posts used to build all features and models."""
    return Inputs(spark, data_dir).labelled()


def preview_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and cleaned text of each corpus's first ten posts, for manual review."""
    inputs = Inputs(spark, data_dir)
    preview = preparation.preview_posts(inputs.posts(), inputs.table("stop_words"))
    return preview.withColumnRenamed("text", "tweet")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, posts, texts and tokens remaining through preparation, per corpus."""
    inputs = Inputs(spark, data_dir)
    return preparation.cleaning_funnel(inputs.posts(), inputs.table("stop_words"))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned texts with conflicting labels, of which deduplication keeps only one."""
    inputs = Inputs(spark, data_dir)
    return preparation.label_conflicts(inputs.cleaned(), inputs.table("lexicon"))
