"""Tests that sketch-based profiles stay within their documented error bounds."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array, explode, expr, lit
from undertone.operators import profiles
from undertone.plans.preparation_sql import TOKENIZE_POSTS


def assert_frequent_terms(rows, counts):
    total = counts.total()
    assert {row.term for row in rows} >= {
        term for term, n in counts.items() if n >= total / 1000
    }
    for row in rows:
        assert row.n_tokens == total
        assert counts[row.term] >= 0.0008 * total
        assert abs(row.est_count - counts[row.term]) <= 0.0002 * total


def test_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    term = "CASE WHEN id % 1000 = 0 THEN 'spread' WHEN id < 500 THEN 'early' ELSE string(id) END"
    posts = spark.range(400_000, numPartitions=5).select(
        lit("c").alias("corpus"), array(expr(term)).alias("tokens")
    )
    counts = Counter(posts.select(explode("tokens")).toArrow()[0].to_pylist())
    assert_frequent_terms(profiles.frequent_terms(posts).collect(), counts)
