"""Exact substring deduplication using suffix arrays."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    sequence,
    struct,
    substr,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from undertone.llm.groups import (
    join_summary,
    merge_intervals,
    summarize_groups,
    with_interval_group,
)
from undertone.llm.tables import deduplicate_by_id, working_space
from undertone.llm.tasks import byte_windows, suffix_arrays
from undertone.llm.text import null_to_empty
from undertone.sources.storage import stage

# Long documents are processed in overlapping chunks of this many windows.
WINDOWS_PER_CHUNK = 2**16
MIN_WINDOW, MAX_WINDOW = 8, 2**12


def remove_repeated_bytes(
    documents: DataFrame,
    window_size: int = 200,
    shard_bytes: int = 2**19,
    windows_per_merge: int = 2**17,
) -> DataFrame:
    """Remove every byte covered by a ``window_size``-byte substring that occurs more than once.

    Text is encoded as UTF-8. Substrings may overlap but never cross documents. They are matched
    against the original input, and all occurrences are removed. A suffix array is built for each
    shard of about ``shard_bytes``, in which identical windows are adjacent and have a long common
    prefix. The shards' sorted runs of distinct windows are then merged by binary search, up to
    roughly ``windows_per_merge`` windows at a time.

    Comparing all pairs of shards would be quadratic, so content-defined anchors are used to
    co-locate related regions in one shard, merge only runs with the same anchor, and skip windows
    whose anchor is unique. Every removal is verified by byte comparison.

    Returns ``doc_id``, ``n_bytes``, the merged ``removed`` spans as ``(start, end)`` with
    exclusive ends, and the ``kept`` bytes, which may contain partial UTF-8 characters. Null text
    is treated as empty, texts shorter than the window are unchanged, and ids follow
    ``deduplicate_by_id``.
    """
    if (
        not MIN_WINDOW <= window_size <= MAX_WINDOW
        or shard_bytes > suffix_arrays.MAX_SHARD_BYTES
    ):
        raise ValueError(
            f"Need a window of {MIN_WINDOW} to {MAX_WINDOW} and shards up to 1 MiB."
        )
    texts = deduplicate_by_id(documents.select("doc_id", "text")).select(
        col("doc_id").cast("long"), null_to_empty("text").cast("binary").alias("data")
    )
    with working_space(documents.sparkSession) as stage_result:
        search_shards = partial(
            suffix_arrays.search_shards, window_size, shard_bytes, windows_per_merge
        )
        shard_results = stage(
            _find_candidate_regions(texts, window_size)
            .repartitionByRange("home", "doc_id", "start")
            .sortWithinPartitions("home", "doc_id", "start")
            .mapInArrow(search_shards, from_arrow_schema(suffix_arrays.FINDINGS_SCHEMA))
        )
        intra_shard_spans = shard_results.where("anchor IS NULL").select(
            "doc_id", "start", "end"
        )
        cross_shard_spans = (
            shard_results.where("anchor IS NOT NULL")
            .repartition("anchor", "part")
            .groupBy("anchor", "part")
            .agg(collect_list(struct("doc_id", "start", "data", "order")).alias("runs"))
            .select("runs")
            .mapInArrow(
                partial(suffix_arrays.merge_runs, window_size), intra_shard_spans.schema
            )
        )
        removals = stage_result(
            merge_intervals(
                intra_shard_spans.union(cross_shard_spans), "doc_id", "removed"
            )
        )

    remove_spans_udf = arrow_udf(byte_windows.cut_spans, "binary")
    return (
        texts.join(removals, "doc_id", "left")
        .withColumn("removed", coalesce("removed", array()))
        .select(
            "doc_id",
            octet_length("data").cast("long").alias("n_bytes"),
            "removed",
            remove_spans_udf("data", "removed").alias("kept"),
        )
    )


def _split_into_chunks(texts: DataFrame, window_size: int) -> DataFrame:
    """Split ``data`` into chunks at ``base`` offsets so each window is in exactly one chunk."""
    last_start = octet_length("data") - window_size
    return (
        texts.where(last_start >= 0)
        .withColumn(
            "base", explode(sequence(lit(0), last_start, lit(WINDOWS_PER_CHUNK)))
        )
        .withColumn(
            "data",
            substr("data", col("base") + 1, lit(WINDOWS_PER_CHUNK + window_size - 1)),
        )
    )


def _find_candidate_regions(texts: DataFrame, window_size: int) -> DataFrame:
    """Return regions of windows with repeated anchors, with their bytes and a sort key, ``home``.

    Related regions share their minimum anchor. Longer regions tend to have a lower minimum, so it
    is rehashed to avoid skewing the first range partition.
    """
    chunks = _split_into_chunks(texts, window_size)
    extract_segments = partial(byte_windows.anchor_segments, window_size)
    with working_space(texts.sparkSession) as stage_result:
        segments = stage(
            chunks.mapInArrow(
                extract_segments,
                "anchor long, doc_id long, start int, length int, places int",
            )
        )
        aggregations = F.sum("length").alias("n_windows"), F.sum("places").alias(
            "n_places"
        )
        repeated_anchors = summarize_groups(
            segments, ["anchor"], "doc_id", *aggregations
        ).where("n_places > 1")
        candidate_segments = (
            join_summary(segments, stage(repeated_anchors), ["anchor"], "doc_id")
            .withColumn("end", col("start") + col("length"))
            .withColumn("base", col("start") - col("start") % WINDOWS_PER_CHUNK)
        )
        regions = (
            with_interval_group(candidate_segments, ["doc_id", "base"])
            .groupBy("doc_id", "base", "stretch")
            .agg(
                xxhash64(F.min("anchor")).alias("home"),
                F.min("start").alias("start"),
                (F.max("end") - F.min("start") + window_size - 1).alias("size"),
                collect_list(struct("start", "end", "anchor", "n_windows")).alias(
                    "segments"
                ),
            )
        )
        region_data = substr("data", col("start") - col("base") + 1, "size")
        regions_with_chunks = stage(regions).join(chunks, ["doc_id", "base"])
        return stage_result(
            regions_with_chunks.select(
                "home", "doc_id", "start", "segments", region_data.alias("data")
            )
        )
