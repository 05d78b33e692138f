"""Token id storage in Parquet list columns, supporting selective reads of tokens or metadata."""

import json
import re
from dataclasses import dataclass
from functools import partial
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, greatest, least, lit

from undertone.llm.tasks import tokens
from undertone.llm.text import sanitize_utf8
from undertone.operators.lookups import join_lookup
from undertone.operators.ranking import exclusive_running_sum
from undertone.session import default_settings

TOKENS_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids array<int>"
)
MANIFEST_SCHEMA = (
    "shard int, first_doc_id bigint, last_doc_id bigint, n_documents bigint, shard_tokens bigint,"
    " shard_start bigint"
)
# A document has thousands of ids, so Spark's default batch sizes would use hundreds of megabytes.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}

# Normalizers that never depend on context across whitespace, and pre-tokenizers that drop
# whitespace and split letters from punctuation.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_PRE_TOKENIZERS = [
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


@dataclass(frozen=True)
class StorageLayout:
    """Parquet layout settings. Selective reads fetch pages, while tasks read row groups.

    The monotonically increasing ``doc_id`` and ``offset`` columns are delta-encoded. Token ids are
    dictionary-encoded, or delta-encoded if ``dictionary`` is disabled.
    """

    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 2**20
    page_rows: int = 256
    dictionary: bool = True
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        """Return the options for Spark's Parquet writer, which adds page indexes to every column."""
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.dictionary.page.size": 4 * 2**20,
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.dictionary,
        }


@dataclass(frozen=True)
class TokenStore:
    """A directory with a ``tokens`` table (one file per shard) and a ``manifest`` written last."""

    spark: SparkSession
    path: str

    def manifest(self) -> DataFrame:
        """Return one row per shard with its ``doc_id`` range, counts and global token offset."""
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.path}/manifest")

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its global token offset ``start``, ``n_tokens`` and ``ids``.

        Filtering on ``doc_id`` prunes row groups and pages. Omitting ``ids`` avoids reading tokens.
        """
        tokens_df = _read_tokens(self.spark, self.path)
        joined = join_lookup(
            tokens_df, self.manifest().select("shard", "shard_start"), ["shard"]
        )
        start = col("shard_start") + col("offset")
        return joined.select("doc_id", start.alias("start"), "n_tokens", "ids")

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the tokens in ``[start, stop)`` as per-document ``(doc_id, start, ids)`` slices.

        The metadata columns identify the overlapping documents, so only their id pages are read.
        """
        overlaps = (col("start") < stop) & (col("start") + col("n_tokens") > start)
        matching_docs = self.documents().filter(overlaps & lit(start < stop))
        min_doc_id, max_doc_id = matching_docs.agg(
            F.min("doc_id"), F.max("doc_id")
        ).first()
        slice_start = greatest("start", lit(start))
        offset = slice_start - col("start")
        length = least(stop - slice_start, "n_tokens")
        sliced_ids = F.slice("ids", offset.cast("int") + 1, length.cast("int"))
        return matching_docs.filter(
            col("doc_id").between(min_doc_id, max_doc_id)
        ).select("doc_id", slice_start.alias("start"), sliced_ids.alias("ids"))


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    layout: StorageLayout = StorageLayout(),
) -> TokenStore:
    """Tokenize each full text, append ``end_id`` and write the token ids in ``doc_id`` order.

    ``tokenizer_file`` is a ``tokenizers`` JSON file, needed only on the driver. Its truncation and
    padding settings are ignored, and no special tokens are added. ``path`` must not already contain
    a store. Null or empty texts produce only ``end_id``. Rows with a null ``doc_id`` are dropped.
    Rows with a duplicate ``doc_id``, such as repeats in a data mixture, are kept and sorted by text.
    """
    spark = documents.sparkSession
    config = json.loads(Path(tokenizer_file).read_text("utf-8"))
    config.update(truncation=None, padding=None)
    broadcast_config = spark.sparkContext.broadcast(
        {"definition": json.dumps(config), "by_word": supports_word_cache(config)}
    )
    encoded = (
        documents.filter(col("doc_id").isNotNull())
        .select(col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("text", sanitize_utf8("text"))
        .mapInArrow(
            partial(tokens.encode_shard, broadcast_config, end_id), TOKENS_SCHEMA
        )
    )
    with default_settings(spark, SMALL_BATCH_CONF):
        encoded.write.options(**layout.options()).parquet(f"{path}/tokens")
    broadcast_config.destroy()
    _write_manifest(spark, path)
    return TokenStore(spark, path)


def ids_crc32(ids: Column | str) -> Column:
    """Compute the CRC-32 of an array of ids encoded as little-endian unsigned 32-bit integers."""
    return arrow_udf(tokens.checksums, "long")(ids)


def supports_word_cache(config: dict) -> bool:
    """Return whether space-separated words encode independently, so their ids can be cached."""
    normalizers = _steps(config.get("normalizer"), "normalizers")
    splitter, *remaining_steps = _steps(
        config.get("pre_tokenizer"), "pretokenizers"
    ) or [None]
    added_tokens = [token["content"] for token in config.get("added_tokens", [])]
    return (
        all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and splitter in _WORD_PRE_TOKENIZERS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and not any(re.search(r"[\s.,]", content) for content in added_tokens)
        and not config["model"].get("dropout")
    )


def _steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TOKENS_SCHEMA).parquet(f"{path}/tokens")


def _write_manifest(spark: SparkSession, path: str) -> None:
    (
        _read_tokens(spark, path)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("n_documents"),
            F.sum("n_tokens").alias("shard_tokens"),
        )
        .withColumn(
            "shard_start",
            exclusive_running_sum(col("shard_tokens"), Window.orderBy("shard")),
        )
        .write.parquet(f"{path}/manifest")
    )
