"""Rounding shares to integer percentages that sum to 100."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from meterhouse.functions.arithmetic import integer_divide


def apportion_percentages(
    df: DataFrame, group_cols: Sequence[str], count_col: str, tie_break: str
) -> DataFrame:
    """Add an integer ``pct`` that sums to 100 per group, using the largest-remainder method.

    Shares are rounded down, and the remaining points go to the largest remainders, with ties
    broken by lowest ``tie_break``. Rows with a zero count get 0, and groups with a zero total are
    dropped. Each group is expected to have few rows.
    """
    group_window = Window.partitionBy(*group_cols)
    scaled_count = col(count_col) * 100
    floored = (
        df.withColumn("_total", F.sum(count_col).over(group_window))
        .filter(col("_total") > 0)
        .withColumn("pct", integer_divide(scaled_count, col("_total")))
    )
    rank = row_number().over(
        group_window.orderBy((scaled_count % col("_total")).desc(), tie_break)
    )
    should_round_up = rank <= 100 - F.sum("pct").over(group_window)
    pct = (col("pct") + should_round_up.cast("int")).cast("int")
    return floored.withColumn("pct", pct).drop("_total")
