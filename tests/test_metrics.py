"""Tests for F1, exact and approximate AUC, and the standard error of the AUC gain."""

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql.functions import col

from tests.support import assert_rows, brute_force_auc
from undertone.functions.arrays import argmax
from undertone.operators import metrics
from undertone.plans.evaluation_sql import MULTICLASS_AUC

SCHEMA = "run int, feature_set string, doc_id long, sentiment_index int, probability array<double>"


def make_scores_df(spark, labels, probabilities, feature_set="tfidf"):
    pairs = zip(np.asarray(labels).tolist(), np.asarray(probabilities).tolist())
    rows = [(0, feature_set, doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    return spark.createDataFrame(rows, SCHEMA)


def make_noisy_scores(labels, signal_strength, rng):
    """Generate probabilities biased toward the true class, with a third of the posts tied."""
    exp_logits = np.exp(
        rng.normal(size=(len(labels), 3)) + signal_strength * np.eye(3)[labels]
    )
    exp_logits[::3] = 1
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def resampled_error(labels, baseline_probs, topic_probs, n_resamples):
    """Estimate the standard error of the AUC gain with a bootstrap stratified by class."""
    rng = np.random.default_rng(0)
    strata = [np.flatnonzero(labels == c) for c in np.unique(labels)]
    gains = []
    for _ in range(n_resamples):
        idx = np.concatenate([rng.choice(stratum, len(stratum)) for stratum in strata])
        baseline_auc, topic_auc = (
            brute_force_auc(labels[idx], p[idx]) for p in (baseline_probs, topic_probs)
        )
        gains.append(topic_auc - baseline_auc)
    return np.std(gains)


def test_weighted_f1_matches_mllib(spark):
    rng = np.random.default_rng(2)
    labels = rng.choice(2, 300)
    scores_df = make_scores_df(spark, labels, make_noisy_scores(labels, 1.0, rng))
    predictions_df = scores_df.select(
        col("sentiment_index").cast("double").alias("label"),
        argmax(col("probability")).cast("double").alias("prediction"),
    )
    expected = MulticlassClassificationEvaluator().evaluate(predictions_df)
    f1_df = metrics.weighted_f1(metrics.confusion_counts(scores_df, ["run"]), ["run"])
    assert_rows(f1_df, [(0, 300, expected)])
