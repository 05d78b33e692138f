"""Jobs that evaluate the held-out scores logged by earlier cross-validations.

A run is identified by corpus, feature set and grid point. Scores are deduplicated, and rows with
a missing true label or an incomplete probability vector are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, explode, format_string

from undertone.operators import auc, metrics
from undertone.plans.inputs import Inputs
from undertone.sources.results import ResultFolder, resolve_result_folder
from undertone.sources.storage import stage

RUN_KEY = ["corpus", "feature_set", "grid_point"]
GRID_POINT_KEY = ["corpus", "grid_point"]


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix; the shares on the diagonal are per-class recall."""
    counts = metrics.confusion_counts(_distinct_scores(spark, data_dir), RUN_KEY)
    return metrics.confusion_matrix(counts, RUN_KEY)


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class-weighted F1 score per run and fold."""
    fold_key = [*RUN_KEY, "fold"]
    counts = metrics.confusion_counts(
        _distinct_scores(spark, data_dir, fold_key), fold_key
    )
    return metrics.weighted_f1(counts, fold_key)


def pick_grid_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grid point's mean F1 and flag the best one per corpus and feature set."""
    return metrics.select_best_grid_point(
        weighted_f1(spark, data_dir), ["corpus", "feature_set"]
    )


def multiclass_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-one, macro-averaged ROC AUC for each run."""
    return auc.multiclass_auc(_distinct_scores(spark, data_dir), RUN_KEY)


def approx_multiclass_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's AUC to within 0.003, without ranking all its scores."""
    return auc.approx_multiclass_auc(_distinct_scores(spark, data_dir), RUN_KEY)


def pairwise_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC for each ordered class pair, to show which classes a run confuses."""
    return auc.pairwise_auc(_distinct_scores(spark, data_dir), RUN_KEY)


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve for each ordered class pair, at threshold steps of 0.01."""
    return auc.roc_curves(_distinct_scores(spark, data_dir), RUN_KEY)


def prediction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the errors that topic features fix and introduce, per corpus and grid point."""
    paired_scores = metrics.pair_scores(_usable_scores(spark, data_dir), GRID_POINT_KEY)
    return metrics.prediction_changes(paired_scores, GRID_POINT_KEY)


def auc_gain_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC gain from topic features on the same posts, with its standard error."""
    paired_scores = metrics.pair_scores(_usable_scores(spark, data_dir), GRID_POINT_KEY)
    return auc.auc_gain_error(paired_scores, GRID_POINT_KEY)


def publish_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the AUC with and without topic features, and return the published table.

    Writes all corpora, then rewrites only the first corpus to simulate a correction.
    """
    results = resolve_result_folder(spark, output_dir, "publish_scores")
    scores = stage(auc.compare_auc(multiclass_auc(spark, data_dir), GRID_POINT_KEY))
    write_scores(results, scores)
    first_corpus = scores.agg(F.min("corpus")).first()[0]
    return write_scores(results, scores.filter(col("corpus") == first_corpus))


def write_scores(results: ResultFolder, scores: DataFrame) -> DataFrame:
    """Overwrite the given corpora in the ``scores`` table and regenerate the text ``summary``."""
    table = results.write("scores", scores)
    labels = [
        format_string(f"{name}=%s", name)
        for name in table.columns
        if name[:4] != "auc_"
    ]
    lines = [
        concat_ws(" ", *labels, format_string(f"{name}=%.6f", name))
        for name in table.columns
        if name.startswith("auc_")
    ]
    results.write_text("summary", table.select(explode(array(*lines))).coalesce(1))
    return table


def _usable_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_valid_scores(Inputs(spark, data_dir).table("logged_scores"))


def _distinct_scores(
    spark: SparkSession, data_dir: str, by: Sequence[str] = RUN_KEY
) -> DataFrame:
    return metrics.deduplicate_scores(_usable_scores(spark, data_dir), by)
