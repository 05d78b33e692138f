"""Input table schemas, plus id handling and staging helpers shared by the operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, to_json

from undertone.columns import quoted
from undertone.operators.lookups import broadcast_if_small
from undertone.session import default_settings
from undertone.sources.storage import stage, staging_scope

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop null ids and deduplicate by id, keeping the row with the greatest ``order_by`` value.

    Duplicates are detected on the id column alone, so a table with unique ids is not shuffled.
    """
    non_null_df = df.filter(col(id_column).isNotNull())
    if not non_null_df.groupBy(id_column).count().filter("count > 1").count():
        return non_null_df
    row = struct(*map(quoted, df.columns))
    chosen = max_by(row, struct(order_by, to_json(row))).alias("chosen")
    return non_null_df.groupBy(id_column).agg(chosen).select("chosen.*")


def exclude_ids(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``documents`` against ``excluded`` on ``doc_id``, preserving all columns."""
    ids = broadcast_if_small(stage(excluded.select("doc_id")))
    return documents.join(ids, documents["doc_id"] == ids["doc_id"], "left_anti")


@contextmanager
def working_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a ``staging_scope`` that deletes each step's shuffle files once its table is written."""
    with staging_scope(spark) as keep, default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        yield keep
