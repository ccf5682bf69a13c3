"""The date dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    explode,
    get,
    lit,
    month,
    quarter,
    sequence,
    unix_date,
    weekday,
    weekofyear,
    year,
)

from meterhouse.functions.keys import date_key

# English names are hard-coded because ``date_format`` depends on the session time zone.
_DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
_MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()


def build_calendar(dates: DataFrame) -> DataFrame:
    """Build one row per day from the earliest to the latest date in a single-column DataFrame.

    The week is the ISO week but the year is the calendar year, so late December can be week 1.
    """
    date_col = dates.columns[0]
    full_date = col("full_date")
    date_range = dates.agg(
        sequence(unix_date(F.min(date_col)), unix_date(F.max(date_col))).alias("span")
    )
    return (
        date_range.select(explode("span").alias("day_number"))
        .select(date_from_unix_date("day_number").alias("full_date"))
        .select(
            date_key("full_date").alias("date_key"),
            full_date,
            get(lit(_DAY_NAMES), weekday(full_date)).alias("day_of_week"),
            (weekday(full_date) >= 5).alias("is_weekend"),
            weekofyear(full_date).cast("smallint").alias("week_of_year"),
            get(lit(_MONTH_NAMES), month(full_date) - 1).alias("month_name"),
            concat(lit("Q"), quarter(full_date)).alias("quarter"),
            year(full_date).cast("smallint").alias("year"),
        )
    )
