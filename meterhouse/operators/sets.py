"""Helpers for unioning DataFrames and deduplicating by key."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(lambda acc, df: acc.unionByName(df), tables)


def union_labelled(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with each row's source table name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def latest_per_key(
    df: DataFrame, key: str | Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row that sorts last by ``order`` (nulls sort first).

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    value_cols = [column for column in df.columns if column not in (*keys, *order)]
    latest = df.groupBy(keys).agg(F.max(struct(*order, *value_cols)).alias("_latest"))
    return latest.select(*keys, "_latest.*").select(df.columns)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``n_rows`` for each table, counted in a single query."""
    counts = {name: df.agg(count("*").alias("n_rows")) for name, df in tables.items()}
    return union_labelled(counts, "table_name")
