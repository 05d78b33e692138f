"""Tests that physical query plans scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from undertone.operators import coherence, lookups
from undertone.session import default_settings
from undertone.streaming.state import deduplicate_stream


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_stream_deduplication_uses_arrow_only_for_hot_keys(spark, plan_of):
    stream = spark.readStream.format("rate").load()
    assert "Arrow" not in plan_of(deduplicate_stream(stream, ["value"]))
    assert "Arrow" in plan_of(deduplicate_stream(stream, ["value"], hot=True))


def test_large_word_list_lookup_spreads_hot_key_across_tasks(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_INLINE_WORDS", 0)
    monkeypatch.setattr(lookups, "HOT_DELIVERIES", 100)
    posts = spark.range(800, numPartitions=16).selectExpr(
        "'teal' AS corpus", "id * (id % 2) AS doc_id", "array('the', 'vote') AS words"
    )
    word_list = spark.sql("SELECT 'the' AS word")
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with default_settings(spark, no_broadcast_conf):
        matched, is_listed = lookups.build_word_membership_lookup(
            posts, col("words"), word_list
        )
        result = matched.select(
            "doc_id", F.filter("words", is_listed), spark_partition_id()
        )
        rows = result.collect()
    assert [words for _, words, _ in rows] == [["the"]] * 800
    assert len({partition_id for doc_id, _, partition_id in rows if doc_id == 0}) > 4


def test_coherence_does_not_group_by_post_and_topic(spark, plan_of, monkeypatch):
    monkeypatch.setattr(coherence, "stage", lambda df: df, raising=False)
    top_terms = spark.range(6).selectExpr(
        "'c' AS corpus",
        "2 AS k",
        "id % 2 AS topic",
        "int(id / 2 + 1) AS rank",
        "hex(id) AS term",
    )
    posts = spark.range(9).selectExpr(
        "'c' AS corpus", "id AS doc_id", "array('0', '2') AS tokens"
    )
    plan = plan_of(coherence.topic_coherence(top_terms, posts))
    groupings = re.findall(r"Aggregate\(keys?=\[(.*?)\]", plan)
    assert groupings and not any(
        "doc_id" in keys and "topic" in keys for keys in groupings
    )
