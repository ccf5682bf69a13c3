"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc``, ``unix_seconds`` and ``timestampdiff`` first convert to the session time zone,
which shifts any time that falls in a daylight-saving gap. These expressions avoid that conversion.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, hour, lit, unix_date, weekday

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
HOURS_PER_WEEK = 168

_SECONDS_FROM_YEAR_ONE_TO_EPOCH = 719_162 * DAY


def interval_seconds(seconds: int) -> Column:
    """Return an interval literal of the given number of seconds."""
    return expr(f"INTERVAL {seconds} SECONDS")


def epoch_seconds(column: str) -> Column:
    """Return seconds since the Unix epoch, rounded down.

    Counting from year 1 prevents the cast from rounding pre-1970 timestamps up.
    """
    elapsed = col(column) - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return elapsed.cast("bigint") - _SECONDS_FROM_YEAR_ONE_TO_EPOCH


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since the Unix epoch to ``TIMESTAMP_NTZ``."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + interval_seconds(1) * seconds


def period_number(column: str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the epoch."""
    return floor(epoch_seconds(column) / period_seconds)


def period_start(column: str, period_seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``period_seconds``."""
    return from_epoch_seconds(period_number(column, period_seconds) * period_seconds)


def day_of(column: str) -> Column:
    """Cast a timestamp to a date."""
    return col(column).cast("date")


def hour_of_week(column: str) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    return weekday(column) * 24 + hour(column)


def midnight(day: date) -> Column:
    """Return the start of ``day`` as a ``TIMESTAMP_NTZ`` literal."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def days_since(start_date: date, column: str) -> Column:
    """Return the calendar days from ``start_date`` to a timestamp, negative for earlier dates."""
    return unix_date(day_of(column)) - (start_date - date(1970, 1, 1)).days
