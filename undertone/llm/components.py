"""Connected components of a graph stored as an edge list."""

from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, when

from undertone.llm.groups import join_summary, summarize_groups
from undertone.llm.tables import working_space
from undertone.llm.tasks.forest import contract
from undertone.sources.storage import stage

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given edges ``(node, root)``, map each ``node`` to its component's minimum as ``root``.

    The minimum node itself has no output row. Tasks contract bounded batches of edges into stars,
    alternating with large-star and small-star rounds (Kiveris et al., 2014) that propagate minima
    across batches. Every round is materialized to shared storage.
    """
    with working_space(edges.sparkSession) as persist_result:
        while True:
            edges = stage(edges)
            n_partitions = max(1, ceil(edges.count() / edges_per_task))
            contracted = edges.coalesce(n_partitions).mapInArrow(
                partial(contract, edges_per_task), EDGE_SCHEMA
            )
            edges = stage(contracted)
            if _is_star_forest(edges):
                return persist_result(edges)
            edges = _small_star(stage(_large_star(edges)))


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component_id`` column to a DataFrame with one row per ``node``."""
    joined = nodes.join(connected_components(edges), "node", "left")
    return joined.withColumn("component_id", coalesce("root", "node")).drop("root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("root").alias("least"), count("*"))
    )
    return (
        not degrees.toDF("node", "least", "degree")
        .filter("least < node AND degree > 1")
        .count()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = _symmetrize_edges(edges)
    minima = summarize_groups(
        symmetric_edges, ["node"], "root", F.min(least("node", "root")).alias("least")
    )
    joined = join_summary(
        symmetric_edges.filter("root > node"), minima, ["node"], "root"
    )
    return joined.select("root", "least").toDF("node", "root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    minima = summarize_groups(edges, ["node"], "root", F.min("root").alias("least"))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = join_summary(edges, minima, ["node"], "root")
    return joined.select(source_node, "least").toDF("node", "root").distinct()
