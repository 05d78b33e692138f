"""Helpers for starting stateful queries and deduplicating streams."""

from collections.abc import Sequence
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, struct, to_json, unhex
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from undertone.session import default_settings
from undertone.tasks.batches import drop_repeats

# Duplicates can arrive arbitrarily late, so state never expires. Keep it on disk, not on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_QUERY_START_LOCK = Lock()


def start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with the RocksDB state store, unless the session config overrides it.

    A query copies the session config at startup, so the original values are restored immediately.
    """
    with _QUERY_START_LOCK, default_settings(spark, STATE_SETTINGS):
        return writer.start()


def deduplicate_stream(
    stream: DataFrame, key_cols: Sequence[str], hot: bool = False
) -> DataFrame:
    """Keep the first row per key, however late duplicates arrive. State holds one digest per key.

    Streaming deduplication shuffles all rows for a key to one task. Set ``hot`` for skewed keys,
    such as mass-posted texts, so that each task deduplicates locally before the shuffle.
    """
    digest = unhex(sha2(to_json(struct(*key_cols)), 256))
    with_digest = stream.withColumn("_digest", digest)
    if hot:
        with_digest = with_digest.mapInArrow(
            partial(drop_repeats, "_digest"), with_digest.schema
        )
    return with_digest.dropDuplicates(["_digest"]).drop("_digest")
