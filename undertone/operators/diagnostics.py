"""Topic model diagnostics: top terms, relevance, saliency and overlap.

All operators take *normalized* topics ``(corpus, k, term_id, weights, probs)``. A term's per-topic
values stay in one row for as long as possible, so that sums over topics need no shuffle.
Additional term columns listed in ``keep`` are passed through.
Relevance follows Sievert and Shirley (2014), and saliency Chuang, Manning and Heer (2012).
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    avg,
    coalesce,
    col,
    desc,
    explode,
    get,
    greatest,
    lag,
    least,
    lit,
    log,
    posexplode,
    posexplode_outer,
    row_number,
    try_divide,
    zip_with,
)

from undertone.columns import MODEL_KEY, TOPIC_KEY
from undertone.functions.arrays import array_sum, bind, collect_in_order, dot
from undertone.operators.lookups import join_salted
from undertone.operators.ranking import prefilter_top_n_candidates, top_n
from undertone.settings import TOP_TERMS
from undertone.tasks.layout import place_topics

# Relevance lambdas (probability vs. lift): the values ranked, in percent, and the value reported.
LAMBDA_PERCENTS = tuple(range(0, 101, 10))
REPORT_LAMBDA = 0.6
# Divergences equal to this many decimals are ties; further digits depend on summation order.
DIVERGENCE_DECIMALS = 12


def normalize_topics(topics: DataFrame) -> DataFrame:
    """Add ``probs``: a term's weights, each divided by the sum of its topic's weights."""
    totals = (
        topics.select(*MODEL_KEY, posexplode("weights").alias("topic", "weight"))
        .groupBy(*TOPIC_KEY)
        .agg(F.sum("weight").alias("total"))
        .groupBy(*MODEL_KEY)
        .agg(collect_in_order("topic", "total").alias("totals"))
    )
    probs = zip_with(
        "weights", "totals", lambda a, b: coalesce(try_divide(a, b), lit(0.0))
    )
    return join_salted(topics, totals, MODEL_KEY, salt_by="term_id").select(
        *MODEL_KEY, "term_id", "weights", probs.alias("probs")
    )


def explode_topic_terms(normalized: DataFrame) -> DataFrame:
    """Explode to one row per topic and term, with ``weight``, ``prob`` and any extra columns."""
    extra_cols = [
        c
        for c in normalized.columns
        if c not in (*MODEL_KEY, "term_id", "weights", "probs")
    ]
    entries = posexplode(arrays_zip("weights", "probs")).alias("topic", "entry")
    return normalized.select(*MODEL_KEY, "term_id", entries, *extra_cols).select(
        *TOPIC_KEY,
        "term_id",
        col("entry.weights").alias("weight"),
        col("entry.probs").alias("prob"),
        *extra_cols,
    )


def top_terms(terms: DataFrame, n: int = TOP_TERMS, by: str = "weight") -> DataFrame:
    """Return the top ``n`` rows per topic from ``explode_topic_terms`` or ``term_measures``."""
    return top_n(terms, TOPIC_KEY, [desc(by), "term_id"], n)


def weight_by_prevalence(normalized: DataFrame, prevalence: DataFrame) -> DataFrame:
    """Add the topic shares and token total, and each term's marginal probability and ``saliency``.

    ``prevalence`` has a ``share`` and a ``token_mass`` per topic. Models without shares are dropped.
    """
    model_prevalence = (
        prevalence.dropna(subset="share")
        .groupBy(*MODEL_KEY)
        .agg(
            collect_in_order("topic", "share").alias("topic_shares"),
            F.sum("token_mass").alias("n_tokens"),
        )
    )

    def saliency(term_prob: Column) -> Column:
        return array_sum(
            zip_with(
                "topic_shares",
                "probs",
                lambda share, p: share * _relative_entropy_term(p, term_prob),
            )
        )

    return (
        join_salted(normalized, model_prevalence, MODEL_KEY, salt_by="term_id")
        .withColumn("term_prob", dot(col("topic_shares"), col("probs")))
        .withColumn("saliency", bind(col("term_prob"), saliency))
    )


def term_saliency(
    weighted: DataFrame, n: int = TOP_TERMS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each model's ``n`` most salient terms from the output of ``weight_by_prevalence``."""
    terms = weighted.select(*MODEL_KEY, "term_id", *keep, "saliency")
    ranked = top_n(terms, MODEL_KEY, [desc("saliency"), "term_id"], n)
    return ranked.select(*MODEL_KEY, "rank", "term_id", *keep, "saliency")


def term_measures(weighted: DataFrame) -> DataFrame:
    """Explode the output of ``weight_by_prevalence`` into one row per topic and term.

    ``est_count`` is the number of the term's occurrences that the model assigns to the topic, and
    ``share`` is its fraction of the term's total. The log columns are null at probability 0.
    """
    joint_prob = col("topic_share") * col("prob")
    return (
        explode_topic_terms(weighted)
        .withColumn("topic_share", get("topic_shares", "topic"))
        .withColumns(
            {
                "est_count": col("n_tokens") * joint_prob,
                "share": try_divide(joint_prob, "term_prob"),
                "log_prob": log("prob"),
                "log_lift": log(try_divide("prob", "term_prob")),
            }
        )
        .drop("topic_shares", "n_tokens", "term_prob")
    )


def term_topic_shares(measures: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the distribution of each term's estimated occurrences across topics."""
    return measures.select(*MODEL_KEY, "term_id", *keep, "topic", "est_count", "share")


def relevance(weight: Column | float) -> Column:
    """Interpolate between a term's log probability (at ``weight`` 1) and its log lift (at 0)."""
    return weight * col("log_prob") + (1 - weight) * col("log_lift")


def prune_relevance_candidates(
    measures: DataFrame,
    lambda_percents: Sequence[int] = LAMBDA_PERCENTS,
    n: int = TOP_TERMS,
) -> DataFrame:
    """Prefilter ``term_measures`` to a small superset of the terms ``term_relevance`` returns."""
    scores = [relevance(percent / 100) for percent in lambda_percents]
    return prefilter_top_n_candidates(measures, TOPIC_KEY, scores, "term_id", n)


def term_relevance(
    measures: DataFrame,
    lambda_percents: Sequence[int] = LAMBDA_PERCENTS,
    n: int = TOP_TERMS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each topic's ``n`` most relevant terms for each lambda.

    Every row is sorted once per lambda, so run ``prune_relevance_candidates`` first on large models.
    """
    partition_cols = [*TOPIC_KEY, "lambda_pct"]
    scored = (
        measures.filter("weight > 0")
        .select(*TOPIC_KEY, "term_id", *keep, "log_prob", "log_lift")
        .withColumn("lambda_pct", explode(lit(list(lambda_percents))))
        .withColumn("relevance", relevance(col("lambda_pct") / 100))
    )
    ranked = top_n(scored, partition_cols, [desc("relevance"), "term_id"], n)
    return ranked.select(
        *partition_cols, "rank", "term_id", *keep, "log_prob", "log_lift", "relevance"
    )


def topic_distances(normalized: DataFrame) -> DataFrame:
    """Compute the pairwise Jensen-Shannon divergence (``jsd``) between each model's topics."""
    remaining_probs = F.slice("probs", col("topic_a") + 2, col("k"))
    return (
        normalized.select(
            *MODEL_KEY, "probs", posexplode_outer("probs").alias("topic_a", "p")
        )
        .select(
            *MODEL_KEY, "topic_a", "p", posexplode(remaining_probs).alias("gap", "q")
        )
        .groupBy(
            *MODEL_KEY, "topic_a", (col("topic_a") + col("gap") + 1).alias("topic_b")
        )
        .agg(_js_divergence(col("p"), col("q")).alias("jsd"))
    )


def nearest_distances(distances: DataFrame) -> DataFrame:
    """Compute ``nearest_jsd``, each topic's minimum divergence from another topic in its model."""
    return (
        distances.withColumn("topic", explode(array("topic_a", "topic_b")))
        .groupBy(*TOPIC_KEY)
        .agg(F.min("jsd").alias("nearest_jsd"))
    )


def topic_map(distances: DataFrame, prevalence: DataFrame) -> DataFrame:
    """Embed topics as ``x, y`` points with similar topics nearby, adding ``share`` if available."""
    schema = "corpus string, k int, topic int, x double, y double"
    points = distances.groupBy(*MODEL_KEY).applyInArrow(place_topics, schema)
    return points.join(prevalence.select(*TOPIC_KEY, "share"), TOPIC_KEY, "left")


def topic_separation(
    distances: DataFrame, decimals: int | None = DIVERGENCE_DECIMALS
) -> DataFrame:
    """Rank each corpus's models by minimum pairwise divergence; rank 1 has the least overlap.

    Divergences are rounded to ``decimals`` for comparison, or left unrounded if it is ``None``.
    """
    min_jsd = col("min_jsd") if decimals is None else F.round("min_jsd", decimals)
    rank_window = Window.partitionBy("corpus").orderBy(min_jsd.desc(), "k")
    return (
        distances.groupBy(*MODEL_KEY)
        .agg(
            F.min("jsd").alias("min_jsd"),
            greatest(avg("jsd"), F.min("jsd")).alias("mean_jsd"),
        )
        .withColumn("rank", row_number().over(rank_window))
    )


def topic_matches(normalized: DataFrame) -> DataFrame:
    """Match each topic to the closest topic in the next smaller model of the same corpus."""
    pair_key = [*MODEL_KEY, "parent_k"]
    model_pairs = (
        normalized.select(*MODEL_KEY)
        .distinct()
        .withColumn(
            "parent_k", lag("k").over(Window.partitionBy("corpus").orderBy("k"))
        )
        .dropna(subset="parent_k")
    )

    def select_probs(k_col: str, probs_col: str) -> DataFrame:
        terms = normalized.select("corpus", col("k").alias(k_col), "term_id", "probs")
        paired = join_salted(terms, model_pairs, ["corpus", k_col], salt_by="term_id")
        return paired.withColumnRenamed("probs", probs_col)

    def explode_probs(probs_col: str, k_col: str) -> Column:
        return posexplode(coalesce(probs_col, array_repeat(lit(0.0), k_col)))

    divergences = (
        select_probs("k", "own")
        .join(select_probs("parent_k", "parent"), [*pair_key, "term_id"], "full")
        .select(*pair_key, "parent", explode_probs("own", "k").alias("topic", "p"))
        .select(
            *pair_key,
            "topic",
            "p",
            explode_probs("parent", "parent_k").alias("parent_topic", "q"),
        )
        .groupBy(*TOPIC_KEY, "parent_k", "parent_topic")
        .agg(_js_divergence(col("p"), col("q")).alias("jsd"))
    )
    order_cols = [F.round("jsd", DIVERGENCE_DECIMALS), "parent_topic"]
    return top_n(divergences, TOPIC_KEY, order_cols, 1).drop("rank")


def _relative_entropy_term(p: Column, q: Column) -> Column:
    """Compute ``p * ln(p / q)``, defined as 0 when ``p`` is 0."""
    return coalesce(p * log(try_divide(p, q)), lit(0.0))


def _js_divergence(p: Column, q: Column) -> Column:
    """Aggregate the Jensen-Shannon divergence over terms, clamped to ``[0, ln 2]``."""
    mixture = (p + q) / 2
    total = (
        F.sum(_relative_entropy_term(p, mixture) + _relative_entropy_term(q, mixture))
        / 2
    )
    return least(greatest(total, lit(0.0)), lit(math.log(2)))
