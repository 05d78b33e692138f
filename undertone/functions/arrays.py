"""Arithmetic on array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_size,
    coalesce,
    collect_list,
    forall,
    isnan,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)

SUM_TOLERANCE = 1e-9


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` evaluated once per row.

    An expression used inside a lambda is otherwise evaluated again for every array element, which
    makes the cost of a long post quadratic.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def array_sum(values: Column) -> Column:
    """Sum of an array of doubles; null if an entry is null."""
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def dot(left: Column, right: Column) -> Column:
    """Inner product of two arrays of the same length."""
    return array_sum(zip_with(left, right, lambda a, b: a * b))


def argmax(values: Column) -> Column:
    """Position of the largest entry, counted from 0; the lowest position on ties."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def is_complete(values: Column, length: Column | int) -> Column:
    """Whether an array has ``length`` entries, none of them null or NaN. Never null."""
    filled = forall(values, lambda value: value.isNotNull() & ~isnan(value))
    return coalesce((array_size(values) == length) & filled, lit(False))


def is_distribution(
    values: Column, length: Column | int, tolerance: float = SUM_TOLERANCE
) -> Column:
    """Whether an array is complete and sums to 1 within ``tolerance``. Never null."""
    return is_complete(values, length) & (F.abs(array_sum(values) - 1) <= tolerance)


def collect_in_order(position: str, value: str) -> Column:
    """Aggregate the ``value`` column of a small group into an array ordered by ``position``."""
    return sort_array(collect_list(struct(position, value)))[value]
