"""Diagnostic jobs for the saved topic models and their logged mixtures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from undertone.columns import MODEL_KEY, POST_KEY, TOPIC_KEY
from undertone.operators import coherence, diagnostics, features, mixtures, preparation
from undertone.plans.inputs import Inputs
from undertone.sources.results import resolve_result_folder
from undertone.sources.storage import stage
from undertone.sources.tables import ensure_parallelism


def valid_mixtures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the distinct logged mixtures that are valid distributions, with values unchanged.

    Writes the number of excluded mixtures per model to the ``mixture_validity`` table.
    """
    inputs = Inputs(spark, data_dir)
    validity = mixtures.count_validity(inputs.table("logged_mixtures"))
    resolve_result_folder(spark, output_dir, "valid_mixtures").write(
        "mixture_validity", validity
    )
    return _valid_mixtures(inputs)


def topic_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's share of corpus tokens from valid mixtures weighted by post length."""
    return mixtures.topic_prevalence(_topic_totals(Inputs(spark, data_dir))).drop(
        "n_invalid"
    )


def topic_term_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the saved matrices into one row per topic and term, with weight and probability."""
    inputs = Inputs(spark, data_dir)
    with_terms = features.lookup_terms(
        _saved_topics(inputs), inputs.table("saved_terms")
    )
    return diagnostics.explode_topic_terms(with_terms).select(
        *TOPIC_KEY, "term_id", "term", "weight", "prob"
    )


def top_topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most probable terms for each saved topic."""
    inputs = Inputs(spark, data_dir)
    top_terms = diagnostics.top_terms(
        diagnostics.explode_topic_terms(_saved_topics(inputs))
    )
    return features.lookup_terms(
        top_terms.select(*TOPIC_KEY, "rank", "term_id", "prob"),
        inputs.table("saved_terms"),
    )


def term_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each saved topic's top 30 terms at 11 lambda values, from 0 (lift) to 1 (probability)."""
    inputs = Inputs(spark, data_dir)
    measures = diagnostics.term_measures(stage(_prevalence_weighted_topics(inputs)))
    ranked = diagnostics.term_relevance(
        diagnostics.prune_relevance_candidates(measures)
    )
    return features.lookup_terms(ranked, inputs.table("saved_terms"))


def term_saliency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's top 30 terms by saliency (frequency times distinctiveness)."""
    inputs = Inputs(spark, data_dir)
    ranked = diagnostics.term_saliency(_prevalence_weighted_topics(inputs))
    return features.lookup_terms(ranked, inputs.table("saved_terms"))


def term_topic_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each saved term's estimated count across topics."""
    measures = diagnostics.term_measures(
        _prevalence_weighted_topics(Inputs(spark, data_dir))
    )
    return diagnostics.term_topic_shares(measures)


def topic_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise Jensen-Shannon divergence between topics in each saved model."""
    return diagnostics.topic_distances(_saved_topics(Inputs(spark, data_dir)))


def topic_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute topic coordinates and sizes for each saved model's intertopic distance map."""
    prevalence = topic_prevalence(spark, data_dir)
    return diagnostics.topic_map(topic_distances(spark, data_dir), prevalence)


def topic_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each corpus's saved models by their minimum pairwise topic distance."""
    return diagnostics.topic_separation(topic_distances(spark, data_dir))


def topic_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each saved topic to the nearest one in the next smaller model, to trace topic splits."""
    return diagnostics.topic_matches(_saved_topics(Inputs(spark, data_dir)))


def topic_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved topic's coherence from top-term co-occurrence in the current posts."""
    top_terms = stage(top_topic_terms(spark, data_dir))
    return coherence.topic_coherence(top_terms, Inputs(spark, data_dir).prepared())


def topic_sentiment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's weight distribution across negative, neutral and positive posts."""
    inputs = Inputs(spark, data_dir)
    return mixtures.sentiment_profile(_valid_mixtures(inputs), inputs.labelled())


def topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each topic's share per posting date with its share over the previous seven days."""
    inputs = Inputs(spark, data_dir)
    tweets = inputs.table("tweets").withColumn("day", col("created_at").cast("date"))
    posts = preparation.drop_empty(
        ensure_parallelism(preparation.select_posts(tweets, keep=["day"]))
    )
    cleaned = preparation.clean_posts(posts, inputs.table("stop_words"))
    post_dates = preparation.dedup_posts(cleaned.drop("text")).select(*POST_KEY, "day")
    return mixtures.topic_trends(
        _valid_mixtures(inputs).join(post_dates, POST_KEY), "logged_length"
    )


def representative_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's top ten prepared posts by topic share, for manual review and naming."""
    inputs = Inputs(spark, data_dir)
    posts = stage(inputs.prepared().drop("tokens", "doc_length"))
    return mixtures.representative_posts(_valid_mixtures(inputs), posts)


def topic_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each saved model's top terms with their metrics, and return the stored table.

    Writes ``topic_report``, partitioned by corpus and k, and ``mixture_validity``, which counts
    the excluded mixtures.
    """
    inputs = Inputs(spark, data_dir)
    top_terms = diagnostics.top_terms(
        diagnostics.term_measures(_prevalence_weighted_topics(inputs))
    )
    with_counts = features.with_term_counts(
        features.lookup_terms(top_terms, inputs.table("saved_terms")),
        features.term_frequencies(inputs.prepared()),
    )
    nearest_distances = diagnostics.nearest_distances(topic_distances(spark, data_dir))
    report = with_counts.join(nearest_distances, TOPIC_KEY, "left").select(
        *TOPIC_KEY,
        *["rank", "term_id", "term", "prob", "topic_share", "est_count", "term_count"],
        diagnostics.relevance(diagnostics.REPORT_LAMBDA).alias("relevance"),
        *["saliency", "nearest_jsd"],
    )
    validity = mixtures.count_validity(inputs.table("logged_mixtures"))
    stored_tables = resolve_result_folder(spark, output_dir, "topic_report").write_all(
        {"topic_report": report, "mixture_validity": validity}, by=MODEL_KEY
    )
    return stored_tables["topic_report"]


def _valid_mixtures(inputs: Inputs) -> DataFrame:
    valid = mixtures.valid_mixtures(inputs.table("logged_mixtures"))
    return valid.select(*MODEL_KEY, "doc_id", "logged_length", "mixture").distinct()


def _topic_totals(inputs: Inputs) -> DataFrame:
    return mixtures.topic_totals(
        inputs.table("logged_mixtures").distinct(), "logged_length"
    )


def _saved_topics(inputs: Inputs) -> DataFrame:
    return diagnostics.normalize_topics(
        ensure_parallelism(inputs.table("saved_topics"))
    )


def _prevalence_weighted_topics(inputs: Inputs) -> DataFrame:
    prevalence = mixtures.topic_prevalence(_topic_totals(inputs))
    return diagnostics.weight_by_prevalence(_saved_topics(inputs), prevalence)
