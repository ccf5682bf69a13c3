"""Dimension keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    dayofmonth,
    expr,
    md5,
    month,
    to_json,
    year,
)


def surrogate_key(*columns: str) -> Column:
    """Return the hex MD5 of a natural key, independent of other rows and stable across rebuilds.

    A composite key is hashed as a JSON array to preserve nulls and field boundaries.
    """
    parts = [col(column).cast("string") for column in columns]
    return md5(parts[0] if len(parts) == 1 else to_json(array(*parts)))


def date_key(column: str) -> Column:
    """Convert a date or timestamp to a yyyymmdd integer key."""
    return month_key(column).cast("bigint") * 100 + dayofmonth(column)


def month_key(column: str) -> Column:
    """Convert a date or timestamp to a yyyymm integer key."""
    return year(column) * 100 + month(column)


def month_of_date_key(column: str = "date_key") -> Column:
    """Extract the yyyymm month key from a yyyymmdd date key."""
    return expr(f"cast({column} div 100 as int)")
