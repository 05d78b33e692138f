"""Jobs that fit topic models to the posts' TF-IDF weights, or apply saved models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, zip_with

from undertone.columns import MODEL_KEY, POST_KEY, TOPIC_KEY
from undertone.operators import diagnostics, features, mixtures, topics
from undertone.operators.lookups import join_lookup, join_shuffled
from undertone.plans.inputs import Corpora, Inputs
from undertone.session import run_concurrently
from undertone.settings import (
    CLASSIFIER_TOPICS,
    DEFAULT_TOPICS,
    SWEEP_TOPICS,
    TopicSettings,
)
from undertone.sources.results import ResultFolder, resolve_result_folder
from undertone.sources.storage import stage, staging_scope

# Apply saved topics as is, without smoothing.
SAVED_MODEL_SETTINGS = TopicSettings(term_smoothing=0.0, tolerance=1e-12)
# Vocabulary columns included alongside term_id in reports for fitted models.
TERM_COLUMNS = ("term", "term_count")


@dataclass(frozen=True)
class TopicModels:
    """Staged feature vectors for all corpora and the topic models fitted to them."""

    vectors: DataFrame
    topics: DataFrame
    settings: TopicSettings

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        topic_counts: Sequence[int],
        settings: TopicSettings = topics.DEFAULTS,
    ) -> "TopicModels":
        vectors = stage(vectors.drop("counts"))
        return cls(
            vectors, topics.fit_topics(vectors, topic_counts, settings), settings
        )

    def mixtures(self, topic_counts: Sequence[int], *keep: str) -> DataFrame:
        """Infer each post's topic mixture for each ``k``, passing through the ``keep`` columns."""
        return topics.infer_mixtures(
            self.vectors, self.topics, topic_counts, keep, self.settings
        )


def write_topic_reports(
    results: ResultFolder,
    topics_df: DataFrame,
    mixtures_df: DataFrame,
    vocabulary: DataFrame,
) -> dict[str, DataFrame]:
    """Write the model diagnostic tables by corpus and k, and return them as read from storage.

    ``mixtures_df`` holds each post's mixture and ``doc_length``. Invalid mixtures are counted
    and excluded.
    """
    prevalence, weighted_terms = _compute_prevalence_and_term_weights(
        topics_df, mixtures_df, vocabulary
    )
    weighted_terms = stage(weighted_terms)
    term_metrics = diagnostics.term_measures(weighted_terms)

    def write(**tables: DataFrame) -> dict[str, DataFrame]:
        return results.write_all(tables, by=MODEL_KEY)

    def write_term_rankings() -> dict[str, DataFrame]:
        # One relevance weighting uses probability alone, so the candidates include the top terms.
        candidates = stage(diagnostics.prune_relevance_candidates(term_metrics))
        columns = [*TOPIC_KEY, "rank", "term_id", *TERM_COLUMNS, "prob", "topic_share"]
        return write(
            top_terms=diagnostics.top_terms(candidates, by="prob").select(*columns),
            term_relevance=diagnostics.term_relevance(candidates, keep=TERM_COLUMNS),
        )

    def write_term_saliency_and_shares() -> dict[str, DataFrame]:
        return write(
            term_saliency=diagnostics.term_saliency(weighted_terms, keep=TERM_COLUMNS),
            term_topic_shares=diagnostics.term_topic_shares(term_metrics, TERM_COLUMNS),
        )

    def write_topic_comparisons() -> dict[str, DataFrame]:
        reports = write(topic_distances=diagnostics.topic_distances(weighted_terms))
        coordinates = diagnostics.topic_map(reports["topic_distances"], prevalence)
        return reports | write(topic_prevalence=prevalence, topic_map=coordinates)

    report_groups = run_concurrently(
        topics_df.sparkSession,
        [write_term_rankings, write_term_saliency_and_shares, write_topic_comparisons],
    )
    return {name: table for group in report_groups for name, table in group.items()}


def fit_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a five-topic model per corpus and return the full topic-term matrix."""
    corpora = Corpora.fit(Inputs(spark, data_dir).prepared())
    topics_df = TopicModels.fit(corpora.vectors(), [DEFAULT_TOPICS]).topics
    topic_terms = features.lookup_terms(
        diagnostics.normalize_topics(topics_df), corpora.vocabulary
    )
    return diagnostics.explode_topic_terms(topic_terms).select(
        "corpus", "topic", "term_id", "term", "weight", "prob"
    )


def infer_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 15-topic model per corpus and return each prepared post's mixture and leading topic."""
    corpora = Corpora.fit(Inputs(spark, data_dir).prepared())
    models = TopicModels.fit(corpora.vectors("doc_length"), [CLASSIFIER_TOPICS])
    mixtures_df = models.mixtures([CLASSIFIER_TOPICS], "doc_length").drop("k")
    return mixtures_df.withColumn("leading_topic", topics.leading_topic(col("mixture")))


def topic_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sweep five topic counts per corpus, write the model reports and return the top terms."""
    corpora = Corpora.fit(Inputs(spark, data_dir).prepared())
    models = TopicModels.fit(corpora.vectors("doc_length"), SWEEP_TOPICS)
    reports = write_topic_reports(
        resolve_result_folder(spark, output_dir, "topic_sweep"),
        models.topics,
        models.mixtures(SWEEP_TOPICS, "doc_length"),
        corpora.vocabulary,
    )
    return reports["top_terms"].drop("term_id", "term_count")


def fitted_term_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit five models and report each term's observed count and estimated counts per topic.

    The report is written to ``term_report``, alongside the ``vocabulary``, ``topics`` and
    ``mixtures`` tables it is derived from.
    """
    results = resolve_result_folder(
        spark, output_dir, "fitted_term_report", whole_tables=True
    )
    with staging_scope(spark):
        corpora = Corpora.fit(Inputs(spark, data_dir).prepared())
        models = TopicModels.fit(corpora.vectors("doc_length"), SWEEP_TOPICS)
        mixtures_df = models.mixtures(SWEEP_TOPICS, "doc_length")
        _, weighted_terms = _compute_prevalence_and_term_weights(
            models.topics, mixtures_df, results.write("vocabulary", corpora.vocabulary)
        )
        estimated_counts = zip_with(
            "topic_shares", "probs", lambda share, prob: col("n_tokens") * share * prob
        )
        report = weighted_terms.select(
            *MODEL_KEY,
            "term_id",
            *TERM_COLUMNS,
            estimated_counts.alias("est_counts"),
            "saliency",
        )
        tables = {
            "topics": models.topics,
            "mixtures": mixtures_df,
            "term_report": report,
        }
        return results.write_all(tables, by=MODEL_KEY)["term_report"]


def choose_topic_count(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sweep five topic counts and flag the one with the least topic overlap for each corpus.

    The models are written to the ``topics`` table and their terms to ``vocabulary``.
    """
    results = resolve_result_folder(
        spark, output_dir, "choose_topic_count", whole_tables=True
    )
    corpora = Corpora.fit(Inputs(spark, data_dir).prepared())
    topics_df = TopicModels.fit(corpora.vectors(), SWEEP_TOPICS).topics
    results.write("vocabulary", corpora.vocabulary)
    saved_topics = results.write("topics", topics_df, by=MODEL_KEY)
    distances = diagnostics.topic_distances(diagnostics.normalize_topics(saved_topics))
    ranked_models = diagnostics.topic_separation(distances, decimals=None)
    return ranked_models.withColumn("chosen", col("rank") == 1).drop("rank")


def apply_saved_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer topic shares for the current posts using each corpus's saved five-topic model."""
    vectors, saved_topics = _load_vectors_and_saved_models(Inputs(spark, data_dir))
    mixtures_df = topics.infer_mixtures(
        vectors, saved_topics, [DEFAULT_TOPICS], settings=SAVED_MODEL_SETTINGS
    )
    return mixtures_df.select(*POST_KEY, posexplode("mixture").alias("topic", "share"))


def topic_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's perplexity on the current posts to help decide when to refit."""
    inputs = Inputs(spark, data_dir)
    vectors = stage(features.vectorize(inputs.prepared(), inputs.table("saved_terms")))
    return topics.perplexity(
        vectors, inputs.table("saved_topics"), SAVED_MODEL_SETTINGS
    )


def resume_topic_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the saved five-topic models for 20 more iterations on the current posts.

    The result is written to ``refreshed_topics``. Progress is checkpointed in the same output
    directory, so an interrupted job resumes when restarted with that directory.
    """
    results = resolve_result_folder(spark, output_dir, "resume_topic_fit")
    vectors, saved_topics = _load_vectors_and_saved_models(Inputs(spark, data_dir))
    refreshed_topics = topics.refine_topics(
        stage(vectors.drop("counts")),
        saved_topics,
        progress_dir=f"{results.path}/progress",
    )
    return (
        results.write("refreshed_topics", refreshed_topics, by=MODEL_KEY)
        .select("corpus", "term_id", posexplode("weights").alias("topic", "weight"))
        .select("corpus", "topic", "term_id", "weight")
    )


def _compute_prevalence_and_term_weights(
    topics_df: DataFrame, mixtures_df: DataFrame, vocabulary: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return topic prevalence over valid mixtures and the prevalence-weighted vocabulary terms."""
    prevalence = stage(
        mixtures.topic_prevalence(mixtures.topic_totals(mixtures_df, "doc_length"))
    )
    join_keys = ["corpus", "term_id"]
    terms = vocabulary.select(*join_keys, *TERM_COLUMNS)
    topic_terms = join_shuffled(
        diagnostics.normalize_topics(topics_df), terms, join_keys
    )
    return prevalence, diagnostics.weight_by_prevalence(topic_terms, prevalence)


def _load_vectors_and_saved_models(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Return post vectors for corpora with a saved five-topic model, along with those models."""
    saved_topics, vocabulary = inputs.saved_model(DEFAULT_TOPICS)
    posts = join_lookup(
        inputs.prepared(), saved_topics.select("corpus").distinct(), ["corpus"], "semi"
    )
    return features.vectorize(posts, vocabulary), saved_topics
