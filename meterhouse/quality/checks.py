"""Generic data quality checks. Each returns its violations, so an empty result is a pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, explode, isnull, when

from meterhouse.functions.cases import any_of
from meterhouse.operators.joins import join_lookup


def find_null_fields(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Count nulls per key and column, returning ``key``, ``column_name`` and ``n_rows``."""
    null_column_names = (when(col(column).isNull(), column) for column in columns)
    rows_with_nulls = df.filter(any_of(isnull(column) for column in columns))
    return (
        rows_with_nulls.select(
            key, explode(array(*null_column_names)).alias("column_name")
        )
        .dropna(subset="column_name")
        .groupBy(key, "column_name")
        .agg(count("*").alias("n_rows"))
    )


def find_duplicate_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``key_value`` and ``n_rows`` for each duplicated value."""
    values = {column: col(column) for column in columns}
    return _value_counts(df, values, "key_value").filter("n_rows > 1")


def find_unaccepted_values(
    df: DataFrame, accepted: Mapping[str, Sequence]
) -> DataFrame:
    """Return ``column_name``, ``bad_value`` and ``n_rows`` for each value not in ``accepted``."""
    conditions = {
        column: ~col(column).isin(*values) for column, values in accepted.items()
    }
    values = {
        column: when(is_invalid, col(column))
        for column, is_invalid in conditions.items()
    }
    invalid_rows = df.filter(any_of(conditions.values()))
    return _value_counts(invalid_rows, values, "bad_value")


def find_orphaned_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return child rows whose non-null ``key`` has no match in the parent.

    The child's first column must be its primary key.
    """
    rows_with_key = child.dropna(subset=key)
    parent_keys = parent.select(key).distinct()
    return join_lookup(
        rows_with_key, parent_keys, key, "left_anti", spread_by=child.columns[0]
    )


def _value_counts(
    df: DataFrame, values: Mapping[str, Column], value_name: str
) -> DataFrame:
    """Count the non-null values of several columns, cast to string, in a single scan."""
    string_values = df.select(
        *(value.cast("string").alias(name) for name, value in values.items())
    )
    return (
        string_values.unpivot([], list(values), "column_name", value_name)
        .dropna()
        .groupBy("column_name", value_name)
        .agg(count("*").alias("n_rows"))
    )
