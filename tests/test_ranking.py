"""Tests for rankings and running totals over groups that span many partitions."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from tests.support import collect_sorted_rows
from undertone.operators import lookups, ranking

GROUP_SIZES = {"hot": 6000, "small": 40, "single": 1}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    return [
        (group, n, rng.randrange(2000))
        for group, size in GROUP_SIZES.items()
        for n in range(size)
    ]


@pytest.fixture(scope="module")
def frame(spark, rows):
    return spark.createDataFrame(rows, "group string, id long, score long").cache()


def reference_top_n(rows, n, sign=1):
    for group in GROUP_SIZES:
        group_rows = [row for row in rows if row[0] == group]
        yield from enumerate(
            sorted(group_rows, key=lambda row: (-sign * row[2], row[1]))[:n], 1
        )


@pytest.mark.parametrize("n", [10, 3000])
def test_top_n(frame, rows, many_partitions, n):
    top = ranking.top_n(frame, ["group"], [desc("score"), "id"], n)
    assert collect_sorted_rows(top) == sorted(
        (*row, rank) for rank, row in reference_top_n(rows, n)
    )


def test_prefilter_returns_small_superset_of_top_n(frame, rows):
    scores = [col("score"), -col("score")]
    candidates = set(
        collect_sorted_rows(
            ranking.prefilter_top_n_candidates(frame, ["group"], scores, "id", 10)
        )
    )
    assert {
        row for sign in (1, -1) for _, row in reference_top_n(rows, 10, sign)
    } <= candidates
    assert len(candidates) < 100


def test_add_exclusive_running_totals(frame, rows, many_partitions):
    totals = ranking.totals_before(frame, ["group"], ["id"], {"before": col("score")})
    expected = []
    for group in GROUP_SIZES:
        group_rows = [row for row in rows if row[0] == group]
        prefix_sums = accumulate((score for *_, score in group_rows), initial=0)
        expected += [
            (*row, prefix_sum) for row, prefix_sum in zip(group_rows, prefix_sums)
        ]
    assert collect_sorted_rows(totals) == sorted(expected)


def test_skewed_group_is_split_into_balanced_ranges(frame, many_partitions):
    sizes = (
        ranking.partition_by_range(frame, ["group"], ["id"]).groupBy("_range").count()
    )
    assert sizes.agg(F.max("count")).first()[0] < GROUP_SIZES["hot"] / 4


@pytest.mark.parametrize(
    "number",
    [
        lambda df: ranking.totals_before(df, ["group"], ["id"], {"rank": lit(1)}),
        lambda df: ranking.top_n(df, ["group"], ["id"], GROUP_SIZES["hot"]),
    ],
    ids=["totals_before", "top_n"],
)
def test_row_numbering_is_balanced_across_partitions(frame, many_partitions, number):
    numbered = number(frame).withColumn("task", spark_partition_id()).collect()
    partition_sizes = Counter(row.task for row in numbered)
    assert len(numbered) == sum(GROUP_SIZES.values())
    assert (
        len(partition_sizes) == 8
        and max(partition_sizes.values()) < 1.5 * len(numbered) / 8
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_salted_lookup_matches_unsalted_join(spark, frame, monkeypatch, how):
    lookup = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("absent", 3)], "group string, v int"
    )
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    salted = lookups.join_lookup(frame, lookup, ["group"], how, salt_by="id")
    assert collect_sorted_rows(salted) == collect_sorted_rows(
        frame.join(lookup, "group", how)
    )
