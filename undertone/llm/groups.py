"""Helpers for skewed groups, where a single key may account for a large part of the table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from undertone.operators.lookups import broadcast_if_small

# Each salt maps to one bit of a 64-bit mask.
SALT_BUCKETS = 64


def summarize_groups(
    df: DataFrame, keys: Sequence[str], salt_by: str, *aggregations: Column
) -> DataFrame:
    """Return one row per group with ``n_rows`` and ``aggregations``, for use in ``join_summary``.

    Map-side partial aggregation means a hot key shuffles only one row per task.
    """
    salt_mask = bit_or(call_function("shiftleft", lit(1).cast("long"), _salt(salt_by)))
    return df.groupBy(*keys).agg(
        count("*").alias("n_rows"), *aggregations, salt_mask.alias("_salts")
    )


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Inner join each row to its group's summary, dropping rows whose group has none.

    The join is salted on the ``salt_by`` column. A summary row is replicated only for the salts
    present in its group, so small groups cost no more than in an unsalted join.
    """
    all_salts = sequence(lit(0), lit(SALT_BUCKETS - 1))
    salts = F.filter(all_salts, lambda salt: getbit("_salts", salt) == 1)
    salted_summary = summary.withColumn("_salt", explode(salts)).drop("_salts")
    return (
        df.withColumn("_salt", _salt(salt_by))
        .join(salted_summary, [*keys, "_salt"])
        .drop("_salt")
    )


def split_into_blocks(
    df: DataFrame, bucket_keys: Sequence[str], id_col: str, block_size: int
) -> DataFrame:
    """Split each bucket with multiple rows into blocks of up to roughly ``block_size`` rows.

    Returns the bucket keys, ``n_blocks``, ``block`` and the sorted array ``members``, whose
    structs contain ``id_col`` followed by the remaining input columns.
    """
    fields = [
        id_col,
        *(name for name in df.columns if name not in {*bucket_keys, id_col}),
    ]
    multi_row_buckets = summarize_groups(df, bucket_keys, id_col).filter("n_rows > 1")
    return (
        join_summary(df, multi_row_buckets, bucket_keys, id_col)
        .withColumn("n_blocks", ceil(col("n_rows") / block_size))
        .withColumn("block", pmod(xxhash64(id_col), "n_blocks"))
        .groupBy(*bucket_keys, "n_blocks", "block")
        .agg(sort_array(collect_list(struct(*fields))).alias("members"))
    )


def pair_blocks(blocks: DataFrame, bucket_keys: Sequence[str]) -> DataFrame:
    """Pair each block with itself and every later block in its bucket.

    ``visitors`` holds the paired block's members. Only multi-block buckets are joined, using a
    broadcast join if they are small enough and a shuffle otherwise. ``blocks`` is read several
    times, so stage it first.
    """
    join_keys = [*bucket_keys, "block"]
    n_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split_bucket_blocks = blocks.filter("n_blocks > 1")
    earlier_block = explode(sequence(lit(0), col("block") - 1))
    cross_block_pairs = (
        split_bucket_blocks.filter("block > 0")
        .select(
            *bucket_keys, earlier_block.alias("block"), col("members").alias("visitors")
        )
        .repartition(n_partitions, *join_keys)
        .join(broadcast_if_small(split_bucket_blocks), join_keys)
    )
    return blocks.withColumn("visitors", col("members")).unionByName(cross_block_pairs)


def with_interval_group(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a group id, ``stretch``, shared by adjacent or overlapping ``[start, end)`` intervals.

    All intervals for one key, such as a document, are sorted in a single task.
    """
    window_spec = Window.partitionBy(*keys).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn("stretch", col("start") > prev_max_end)
    return flagged.withColumn("stretch", count_if("stretch").over(window_spec))


def merge_intervals(intervals: DataFrame, key: str, output_col: str) -> DataFrame:
    """Merge adjacent or overlapping intervals into one sorted ``(start, end)`` array per key."""
    return (
        with_interval_group(intervals, [key])
        .groupBy(key, "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(key)
        .agg(sort_array(collect_list(struct("start", "end"))).alias(output_col))
    )


def _salt(salt_by: str) -> Column:
    return pmod(F.hash(salt_by), lit(SALT_BUCKETS))
