"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def utf8(column: str) -> Column:
    """Return a text column as UTF-8 bytes, with empty bytes for null."""
    return text_or_empty(column).cast("binary")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for every reference inside a lambda and every array element.
    """
    return transform(array(value), lambda x: body(x))[0]


def positions(count: Column) -> Column:
    """Return the array ``0 .. count - 1``. Unlike ``sequence``, it is empty when ``count < 1``."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def total(values: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each array element and return the sum as a long."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + func(x))


def evaluate_once(value: Column) -> Column:
    """Wrap an expression so downstream filters and projections do not re-evaluate it."""
    return explode(array(value))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that is not already in ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def row_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key that distinguishes different texts with the same id.

    Keys sort by id, with nulls last.
    """
    return struct(
        isnull(id_col).alias("unnamed"),
        col(id_col).alias("id"),
        xxhash64(text_col).alias("variant"),
    )
