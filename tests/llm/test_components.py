import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import least, lit, spark_partition_id

from tests.llm.support import reference_components
from undertone.llm.components import EDGE_SCHEMA, connected_components
from undertone.llm.groups import split_into_blocks, join_summary, summarize_groups
from undertone.llm.tasks.forest import find_component_roots


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_component_roots_match_reference(edges):
    nodes, roots = find_component_roots(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(nodes, roots)) == reference_components({*np.ravel(edges)}, edges)


@pytest.mark.parametrize("links_per_task", [60, 1000])
def test_resolves_chains_hubs_and_self_loops_across_tasks(
    spark, many_partitions, links_per_task
):
    chain = random.Random(1).sample(range(-50, 70), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((500, n) for n in range(400, 480)),
        (900, 900),
        (500, 400),
    ]
    random.Random(2).shuffle(edges)
    components_df = connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA), links_per_task
    )
    expected = reference_components({*np.ravel(edges)}, edges)
    assert sorted(components_df.collect()) == sorted(
        i for i in expected.items() if i[0] != i[1]
    )


def test_skewed_key_is_split_across_join_partitions_and_blocks(spark, many_partitions):
    df = spark.range(4000).withColumn("key", least("id", lit(100)))
    joined_df = join_summary(
        df.hint("merge"), summarize_groups(df, ["key"], "id"), ["key"], "id"
    )
    row_counts = (
        joined_df.filter("n_rows = 3900")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(n for _, n in row_counts) == 3900 and max(n for _, n in row_counts) < 1300
    )
    sizes = [
        len(block.members)
        for block in split_into_blocks(df, ["key"], "id", 200).collect()
    ]
    assert sum(sizes) == 3900 and max(sizes) < 260
