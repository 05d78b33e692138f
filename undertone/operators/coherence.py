"""Topic coherence (Mimno et al., 2011), based on co-occurrence of a topic's top terms in posts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    log,
    posexplode,
    sort_array,
)

from undertone.columns import POST_KEY, TERM_KEY, TOPIC_KEY
from undertone.operators.lookups import join_lookup
from undertone.settings import TOP_TERMS
from undertone.sources.storage import stage

_PAIR_KEY = ["corpus", "low", "high"]


def topic_coherence(
    top_terms: DataFrame, posts: DataFrame, n: int = TOP_TERMS
) -> DataFrame:
    """Compute the mean of ``ln((D(a, b) + 1) / D(a))`` over pairs of each topic's top ``n`` terms.

    ``D`` counts the posts containing the terms, and ``a`` is the term with the lower ``rank``. Terms
    absent from all posts are excluded. ``top_terms`` is read several times, so stage it first.
    """
    ranked = (
        top_terms.filter(col("rank") <= n).select(*TOPIC_KEY, "rank", "term").distinct()
    )
    counts = stage(_count_cooccurrences(ranked.select(*TERM_KEY).distinct(), posts))
    doc_freqs = counts.filter("low = high").selectExpr(
        "corpus", "low AS term", "n_posts AS alone"
    )
    following_ranks = Window.partitionBy(*TOPIC_KEY).orderBy("rank").rangeBetween(1, n)
    scores = (
        ranked.join(doc_freqs, TERM_KEY)
        .withColumn("partners", collect_list("term").over(following_ranks))
        .withColumn("partner", explode("partners"))
        .withColumns(
            {"low": least("term", "partner"), "high": greatest("term", "partner")}
        )
        .join(counts, _PAIR_KEY, "left")
        .fillna(0, "n_posts")
        .groupBy(*TOPIC_KEY)
        .agg(
            count("*").cast("int").alias("n_pairs"),
            avg(log((col("n_posts") + 1) / col("alone"))).alias("coherence"),
        )
    )
    return (
        ranked.select(*TOPIC_KEY)
        .distinct()
        .join(scores, TOPIC_KEY, "left")
        .fillna(0, "n_pairs")
    )


def _count_cooccurrences(terms: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute ``n_posts`` for each pair of co-occurring terms, with ``low`` <= ``high``.

    Counts are shared across topics, so a task keeps one counter per pair regardless of post count.
    """
    # Repartition before exploding: shuffling posts is cheaper than shuffling (post, term) rows.
    tokens = (
        posts.select(*POST_KEY, "tokens")
        .repartition(*POST_KEY)
        .select(*POST_KEY, explode(array_distinct("tokens")).alias("term"))
    )
    high_terms = F.slice("held", col("place") + 1, array_size("held"))
    return (
        join_lookup(tokens, terms, TERM_KEY, "semi")
        .groupBy(*POST_KEY)
        .agg(sort_array(collect_set("term")).alias("held"))
        .select("corpus", "held", posexplode("held").alias("place", "low"))
        .select("corpus", "low", explode(high_terms).alias("high"))
        .groupBy(*_PAIR_KEY)
        .agg(count("*").alias("n_posts"))
    )
