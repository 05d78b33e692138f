"""Ranks and running totals over groups that are too large for one task."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    lit,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
)

from undertone.operators.lookups import join_lookup
from undertone.sources.storage import stage

Order = Sequence[Column | str]

# Up to this many rows per group, Spark applies a window group limit map-side before the shuffle.
MAX_MAP_SIDE_LIMIT = 1000
BUCKETS_PER_WINNER = 8


def top_n(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with a 1-based ``rank``. ``order_by`` must break ties."""
    if n <= MAX_MAP_SIDE_LIMIT:
        rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
        return df.withColumn("rank", rank).filter(col("rank") <= n)
    partitioned, window = _partition_with_offsets(
        df, group_cols, order_by, {"rank": lit(1)}
    )
    return (
        partitioned.filter(col("rank") < n)
        .withColumn("rank", col("rank") + row_number().over(window))
        .filter(col("rank") <= n)
        .select(*df.columns, col("rank").cast("int"))
    )


def prefilter_top_n_candidates(
    df: DataFrame,
    group_cols: Sequence[str],
    scores: Sequence[Column],
    id_col: str,
    n: int,
) -> DataFrame:
    """Prune rows that cannot be in their group's top ``n`` for any score, without sorting them.

    Rows are hashed into buckets, and the ``n``-th highest bucket maximum is the threshold. At least
    ``n`` rows meet it, so no row below it can be in the top ``n``, and few extra rows exceed it.
    """
    names = [f"_bar_{i}" for i in range(len(scores))]
    bucket = pmod(F.hash(id_col), lit(BUCKETS_PER_WINNER * n))
    thresholds = (
        df.groupBy(*group_cols, bucket)
        .agg(*[F.max(score).alias(name) for score, name in zip(scores, names)])
        .groupBy(*group_cols)
        .agg(
            *[
                get(sort_array(collect_list(c), asc=False), n - 1).alias(c)
                for c in names
            ]
        )
    )
    filters = [
        col(name).isNull() | (score >= col(name)) for score, name in zip(scores, names)
    ]
    with_thresholds = join_lookup(df, stage(thresholds), group_cols, salt_by=id_col)
    return with_thresholds.filter(reduce(or_, filters)).select(*df.columns)


def totals_before(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a column per entry in ``values`` with its sum over the group's preceding rows."""
    partitioned, window = _partition_with_offsets(df, group_cols, order_by, values)
    return partitioned.select(
        *df.columns,
        *[
            (col(name) + exclusive_running_sum(value, window)).alias(name)
            for name, value in values.items()
        ],
    )


def partition_by_range(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Range-partition rows into similarly sized partitions and add the partition id as ``_range``.

    Spark resamples the range boundaries on every evaluation, so use the result once or stage it.
    """
    return df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_range", spark_partition_id()
    )


def exclusive_running_sum(value: Column, window: WindowSpec) -> Column:
    """Sum ``value`` over the preceding rows of an ordered window, returning 0 for the first row."""
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value).over(preceding_rows), lit(0))


def _partition_with_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    values: Mapping[str, Column],
) -> tuple[DataFrame, WindowSpec]:
    """Apply ``partition_by_range`` and add to each row the totals of its group's preceding ranges.

    Each range gets its own task; hash partitioning would assign several ranges to some tasks.
    """
    range_key = [*group_cols, "_range"]
    staged = stage(partition_by_range(df, group_cols, order_by))
    group_window = Window.partitionBy(*group_cols).orderBy("_range")
    offsets = (
        staged.groupBy(*range_key)
        .agg(*[F.sum(value).alias(name) for name, value in values.items()])
        .withColumns(
            {name: exclusive_running_sum(col(name), group_window) for name in values}
        )
    )
    n_ranges = (staged.agg(F.max("_range")).first()[0] or 0) + 1
    staged, offsets = (
        side.repartitionById(n_ranges, "_range") for side in (staged, offsets)
    )
    joined = staged.join(offsets.hint("shuffle_hash"), range_key)
    return joined, Window.partitionBy(*range_key).orderBy(*order_by)
