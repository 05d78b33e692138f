"""Classification metrics: confusion matrix, weighted F1 and paired outcomes.

*Scores* are rows with the true class ``sentiment_index`` and a ``probability`` for each class.
``by`` lists the columns that identify a run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from undertone.columns import SENTIMENTS, TFIDF, TOPICS
from undertone.functions.arrays import argmax, is_complete

CLASSES = range(len(SENTIMENTS))
# Mean scores within this tolerance of the best score count as ties.
TIE_TOLERANCE = 1e-12


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a valid true class and a numeric probability for every class."""
    has_valid_label = col("sentiment_index").isin(*CLASSES)
    return scores.filter(
        has_valid_label & is_complete(col("probability"), len(CLASSES))
    )


def deduplicate_scores(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Deduplicate valid scores by run and ``doc_id``, since they may have been logged twice."""
    return scores.groupBy(*by, "doc_id").agg(*_score_aggregates(lit(True), "{}"))


def pair_scores(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Deduplicate and pivot each post's valid scores, without and with topics, into one row.

    Score columns are prefixed ``tfidf_`` and ``topics_``, and are null for a missing feature set.
    """
    agg_exprs = [
        column
        for name in (TFIDF, TOPICS)
        for column in _score_aggregates(col("feature_set") == name, f"{name}_{{}}")
    ]
    filtered = scores.filter(col("feature_set").isin(TFIDF, TOPICS))
    return filtered.groupBy(*by, "doc_id").agg(*agg_exprs)


def _score_aggregates(condition: Column, alias_template: str) -> list[Column]:
    """Build aggregates that collapse duplicate scores. Scalars avoid a sort-based aggregation."""
    label = F.max(when(condition, col("sentiment_index")))
    probs = [F.max(when(condition, get("probability", c))) for c in CLASSES]
    return [
        label.alias(alias_template.format("sentiment_index")),
        when(label.isNotNull(), array(*probs)).alias(
            alias_template.format("probability")
        ),
    ]


def confusion_counts(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``n_posts`` per observed combination of run, true class and ``predicted_index``."""
    predicted = argmax(col("probability")).alias("predicted_index")
    return scores.groupBy(*by, "sentiment_index", predicted).agg(
        count("*").alias("n_posts")
    )


def _count(true: int | None = None, predicted: int | None = None) -> Column:
    """Aggregate confusion counts over one cell, row or column of the matrix."""
    condition = lit(True)
    if true is not None:
        condition &= col("sentiment_index") == true
    if predicted is not None:
        condition &= col("predicted_index") == predicted
    return F.sum(when(condition, col("n_posts")).otherwise(0))


def confusion_matrix(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Expand ``confusion_counts`` into dense matrices, with each cell's share of its true class."""
    cells = [
        struct(
            lit(true).alias("sentiment_index"),
            lit(predicted).alias("predicted_index"),
            _count(true, predicted).alias("n_posts"),
            try_divide(_count(true, predicted), _count(true)).alias("class_share"),
        )
        for true in CLASSES
        for predicted in CLASSES
    ]
    return (
        counts.groupBy(*by)
        .agg(array(*cells).alias("cells"))
        .select(*by, inline("cells"))
    )


def weighted_f1(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the F1 score weighted by class support from ``confusion_counts``."""

    def weighted_class_f1(c: int) -> Column:
        f1 = try_divide(2 * _count(c, c), _count(true=c) + _count(predicted=c))
        return _count(true=c) * coalesce(f1, lit(0.0))

    return counts.groupBy(*by).agg(
        (sum(map(weighted_class_f1, CLASSES)) / _count()).alias("f1"),
        _count().alias("n_posts"),
    )[[*by, "n_posts", "f1"]]


def select_best_grid_point(
    fold_scores: DataFrame, by: Sequence[str], tolerance: float = TIE_TOLERANCE
) -> DataFrame:
    """Average ``f1`` over folds and flag the best grid point (the lowest if tied) as ``chosen``."""
    run_window = Window.partitionBy(*by)
    is_best = F.max("mean_f1").over(run_window) - col("mean_f1") <= tolerance
    best_grid_point = F.min(when(col("is_best"), col("grid_point"))).over(run_window)
    return (
        fold_scores.groupBy(*by, "grid_point")
        .agg(
            count("f1").cast("int").alias("n_folds"),
            coalesce(avg("f1"), lit(0.0)).alias("mean_f1"),
        )
        .withColumn("is_best", is_best)
        .withColumn("chosen", col("grid_point") == best_grid_point)
        .drop("is_best")
    )


def prediction_changes(paired_scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the rows of ``pair_scores`` by which feature sets predict the true class."""
    tfidf_correct, topics_correct = (
        argmax(col(f"{feature_set}_probability"))
        == col(f"{feature_set}_sentiment_index")
        for feature_set in (TFIDF, TOPICS)
    )
    return paired_scores.groupBy(*by).agg(
        count_if(tfidf_correct & topics_correct).alias("both_right"),
        count_if(tfidf_correct & ~topics_correct).alias("only_tfidf_right"),
        count_if(~tfidf_correct & topics_correct).alias("only_topics_right"),
        count_if(~tfidf_correct & ~topics_correct).alias("both_wrong"),
        count_if(tfidf_correct.isNull() | topics_correct.isNull()).alias("n_unpaired"),
    )
