"""Helpers for column selection and multi-stage aggregation."""

from collections.abc import Mapping

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, row_number, struct, try_divide


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def with_optimizer_barrier(*columns: Column | str) -> Column:
    """Select expensive columns through a generator so they are not re-evaluated downstream.

    The optimizer cannot merge a filter or projection into a generator, even a single-row one.
    """
    return inline(array(struct(*columns)))


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, preserving its name."""
    return [F.sum(column).alias(column) for column in columns]


def total_usd(amount: Column | str) -> Column:
    """Sum USD amounts exactly, with a fixed decimal type that does not widen across stages."""
    return F.sum(amount).cast("decimal(22,6)")


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean, or null if the total weight is zero."""
    return try_divide(F.sum(value * weight), F.sum(weight))


def first_row_indicator(*keys: str, order: list[str]) -> Column:
    """Return 1 for the first row per key and 0 otherwise, so that summing gives a distinct count.

    Intended for pre-aggregated data with few rows per key.
    """
    return (row_number().over(Window.partitionBy(*keys).orderBy(*order)) == 1).cast(
        "bigint"
    )
