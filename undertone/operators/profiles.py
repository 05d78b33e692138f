"""Corpus profiling: terms by sentiment class, and sketch-based estimates before a full run."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from undertone.columns import TERM_KEY
from undertone.functions.sentiment import count_by_sentiment
from undertone.functions.text import is_tag
from undertone.operators.features import term_frequencies
from undertone.operators.ranking import top_n
from undertone.settings import TOP_TERMS

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# A frequent-items sketch that tracks m items overcounts by at most this factor times total / m.
FREQUENT_ITEMS_ERROR = 3.5
# Number of intermediate groups per corpus in the two-level merge of frequent-term sketches.
MERGE_GROUPS = 256


def tag_sentiment(posts: DataFrame) -> DataFrame:
    """Count posts by sentiment for each hashtag and mention, counting a tag once per post."""
    tags = explode(array_distinct(F.filter("tokens", is_tag)))
    return (
        posts.select("corpus", "sentiment", tags.alias("tag"))
        .groupBy("corpus", "tag")
        .agg(count("*").alias("n_posts"), *count_by_sentiment())
        .withColumn(
            "net_sentiment", (col("n_positive") - col("n_negative")) / col("n_posts")
        )
    )


def class_top_terms(
    posts: DataFrame, vocabulary: DataFrame, n: int = TOP_TERMS
) -> DataFrame:
    """Return the top ``n`` vocabulary terms by total TF-IDF weight in each sentiment class."""
    weighted = (
        term_frequencies(posts, by=["sentiment"])
        .withColumnRenamed("term_count", "class_count")
        .join(vocabulary.select(*TERM_KEY, "idf"), TERM_KEY)
        .withColumn("weight", col("class_count") * col("idf"))
    )
    top_terms = top_n(weighted, ["corpus", "sentiment"], [desc("weight"), "term"], n)
    return top_terms.select(
        "corpus", "sentiment", "rank", "term", "class_count", "weight"
    )


def corpus_profile(tokenized: DataFrame) -> DataFrame:
    """Estimate distinct texts, distinct terms and length quantiles. Only sketches are shuffled."""
    # Explode each post into one row per token, plus a null-token row for post-level metrics.
    exploded = tokenized.select(
        "corpus", "doc_length", "tokens", xxhash64("clean_text").alias("text")
    ).withColumn("token", explode(array_append("tokens", lit(None).cast("string"))))
    is_post = col("token").isNull()

    def estimate_distinct(column):
        return hll_sketch_estimate(hll_sketch_agg(column, HLL_LOG_REGISTERS))

    length = when(is_post, col("doc_length"))
    quantiles = percentile_approx(length, [0.5, 0.95], QUANTILE_ACCURACY)
    return exploded.groupBy("corpus").agg(
        count_if(is_post).alias("n_rows"),
        estimate_distinct(when(is_post, col("text"))).alias("distinct_texts"),
        estimate_distinct("token").alias("distinct_terms"),
        quantiles[0].alias("median_length"),
        quantiles[1].alias("p95_length"),
    )


def frequent_terms(
    tokenized: DataFrame, min_support: float = 0.001, max_error: float = 0.0002
) -> DataFrame:
    """Find terms that make up at least ``min_support`` of a corpus's tokens.

    Only sketches are shuffled. ``est_count`` never undercounts, and overcounts by at most
    ``max_error`` times the total token count.
    """
    if not 0 < max_error < min_support:
        raise ValueError("The error must lie between 0 and the support.")
    max_tracked = math.ceil(FREQUENT_ITEMS_ERROR / max_error)
    max_terms = math.ceil(1 / (min_support - max_error))
    merge_group = spark_partition_id() % MERGE_GROUPS
    top_terms = call_function("approx_top_k_estimate", col("sketch"), lit(max_terms))
    return (
        tokenized.select("corpus", explode(coalesce("tokens", array())).alias("term"))
        .withColumn("group", merge_group)
        .groupBy("corpus", "group")
        .agg(
            expr(f"approx_top_k_accumulate(term, {max_tracked})").alias("sketch"),
            count("*").alias("n_tokens"),
        )
        .groupBy("corpus")
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
            F.sum("n_tokens").alias("n_tokens"),
        )
        .select("corpus", inline(top_terms).alias("term", "est_count"), "n_tokens")
        .filter(col("est_count") / col("n_tokens") >= min_support)
    )
