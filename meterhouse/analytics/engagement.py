"""Active user counts and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    month,
    sequence,
    trunc,
    try_divide,
    when,
    year,
)

from meterhouse.functions.clock import day_of

# Rolling window length in days for each active user metric.
ACTIVITY_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}


def rolling_active_users(requests: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute exact daily, weekly and monthly active user counts for every calendar day.

    Each user-day row covers the span until that user's next active day, so no user is counted
    twice on the same date. Spans are aggregated before they are exploded into daily rows.
    """
    max_window_days = max(ACTIVITY_WINDOWS.values())
    gap_days = datediff(
        lead("day").over(Window.partitionBy("user_id").orderBy("day")), "day"
    )
    spans = (
        requests.select("user_id", day_of("request_timestamp").alias("day"))
        .distinct()
        .withColumn("span", least(gap_days, lit(max_window_days)))
        .groupBy("day", "span")
        .agg(count("*").alias("n_users"))
    )
    count_exprs = (
        F.sum(when(col("age") < days, col("n_users"))).alias(name)
        for name, days in ACTIVITY_WINDOWS.items()
    )
    active_counts = (
        spans.withColumn("age", explode(sequence(lit(0), col("span") - 1)))
        .groupBy(date_add("day", "age").alias("full_date"))
        .agg(*count_exprs)
    )
    return (
        dates.select("full_date")
        .distinct()
        .join(active_counts, "full_date", "left")
        .fillna(0)
        .withColumn("stickiness", try_divide("dau", "mau"))
    )


def cohort_retention(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the monthly retention rate of each signup cohort, starting from its signup month."""
    cohorts = users.select(
        "user_id", trunc("signup_date", "month").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    activity_month = trunc(day_of("request_timestamp"), "month").alias("activity_month")
    months_since_signup = 12 * (year("activity_month") - year("cohort_month")) + (
        month("activity_month") - month("cohort_month")
    )
    return (
        requests.select("user_id", activity_month)
        .distinct()
        .join(cohorts, "user_id")
        .filter("activity_month >= cohort_month")
        .groupBy("cohort_month", "activity_month")
        .agg(count("*").alias("n_active"))
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month",
            "activity_month",
            months_since_signup.alias("months_since_signup"),
            "cohort_size",
            "n_active",
            (col("n_active") / col("cohort_size")).alias("retention"),
        )
    )
