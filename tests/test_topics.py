"""Tests for fitting, resuming and applying topic models."""

import numpy as np
import pytest

from tests import planted
from undertone.operators import features
from undertone.settings import TopicSettings
from undertone.sources.storage import stage

TOPICS_SCHEMA = "corpus string, k int, term_id int, weights array<double>"
FAST_SETTINGS = TopicSettings(iterations=5, save_interval=2)


@pytest.fixture(scope="module")
def vectors(spark):
    posts = spark.createDataFrame(planted.generate_planted_rows(), planted.SCHEMA)
    return stage(
        features.vectorize(posts, features.fit_vocabulary(posts), keep=["theme"])
    )


@pytest.fixture(scope="module")
def x(vectors):
    """Dense document-term weight matrix for corpus ``c``, with one row per post."""
    rows = vectors.filter("corpus = 'c'").collect()
    matrix = np.zeros((len(rows), rows[0].vector_size))
    for row in rows:
        matrix[row.doc_id, row.term_ids] = row.weights
    return matrix


@pytest.fixture(scope="module")
def start(spark):
    """Initial topic model for corpus ``c``, covering only its first 70 terms."""
    weights = np.random.default_rng(2).uniform(0.1, 9, (70, 4))
    rows = [("c", 4, term_id, row) for term_id, row in enumerate(weights.tolist())]
    return stage(spark.createDataFrame(rows, TOPICS_SCHEMA))


def collect_matrix(df, k, order_by="term_id", column="weights"):
    rows = df.filter(f"corpus = 'c' AND k = {k}").orderBy(order_by).collect()
    return np.array([row[column] for row in rows])


@pytest.mark.parametrize(
    "wrong", [{"iterations": 0}, {"term_smoothing": -1}, {"tolerance": 0}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        TopicSettings(**wrong)
