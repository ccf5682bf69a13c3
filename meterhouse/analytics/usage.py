"""Usage analytics by customer segment, model and time."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from meterhouse.functions.aggregates import first_row_indicator, sum_columns, total_usd
from meterhouse.functions.clock import HOURS_PER_WEEK, hour_of_week
from meterhouse.functions.keys import month_of_date_key
from meterhouse.marts.mart import Mart
from meterhouse.operators.joins import join_lookup
from meterhouse.operators.segments import SEGMENT_COLUMNS, explode_segments

ACTIVITY_SUMS = ("n_requests", "n_users", "tokens_input", "tokens_output")


def day_of_month_bitmask() -> Column:
    """Encode the day of the month as a single bit, so sets of days can be merged with bitwise OR."""
    return expr("shiftleft(1L, cast(date_key % 100 AS int))")


def aggregate_user_activity(mart: Mart, *group_columns: str) -> DataFrame:
    """Aggregate facts by user, month and ``group_columns``, and join the user attributes.

    Distinct user and day counts stay exact in later rollups: ``n_users`` is 1 on exactly one row
    per user, and ``day_bits`` has a bit set for each day of the month with traffic.
    """
    activity = mart.per_user(
        month_of_date_key().alias("month_key"),
        *group_columns,
        n_requests=count("*"),
        tokens_input=F.sum("tokens_input"),
        tokens_output=F.sum("tokens_output"),
        day_bits=bit_or(day_of_month_bitmask()),
    )
    return activity.withColumn(
        "n_users", first_row_indicator("user_key", order=["month_key", *group_columns])
    )


def roll_up_monthly_activity(
    activity: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Roll up activity to one row per group and month."""
    return activity.groupBy(*group_columns, "month_key").agg(
        *sum_columns(*ACTIVITY_SUMS), bit_or("day_bits").alias("day_bits")
    )


def activity_totals(activity: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Count requests, tokens, distinct users and distinct days (``n_days``) per group."""
    n_days = F.sum(bit_count("day_bits")).alias("n_days")
    return (
        roll_up_monthly_activity(activity, group_columns)
        .groupBy(*group_columns)
        .agg(*sum_columns(*ACTIVITY_SUMS), n_days)
    )


def usage_stats(star: Mart) -> DataFrame:
    """Compute requests, users, active days and mean tokens overall, per industry and per company."""
    segments = explode_segments(
        aggregate_user_activity(star), industry="industry", company="company_name"
    )
    return activity_totals(segments, SEGMENT_COLUMNS).select(
        *SEGMENT_COLUMNS,
        "n_requests",
        "n_users",
        "n_days",
        (col("tokens_input") / col("n_requests")).alias("avg_tokens_input"),
        (col("tokens_output") / col("n_requests")).alias("avg_tokens_output"),
    )


def requests_by_model(star: Mart) -> DataFrame:
    """Count requests by model, overall and per company."""
    counts = star.with_models(
        star.totals("company_name", "model_key", n_requests=count("*"))
    )
    segments = explode_segments(counts, company="company_name")
    return segments.groupBy(*SEGMENT_COLUMNS, "model_id").agg(
        *sum_columns("n_requests")
    )


def deprecated_usage(star: Mart) -> DataFrame:
    """Summarize usage of retired models and deprecated endpoints for each affected company."""
    requests = join_lookup(
        star.with_models(star.requests),
        star.endpoints,
        "endpoint_key",
        spread_by="request_id",
    )
    is_retired = ~col("is_active")
    is_deprecated = col("is_deprecated")

    def value_if_exposed(column: str) -> Column:
        return when(is_retired | is_deprecated, col(column))

    count_exprs = {
        "n_requests": count("*"),
        "n_retired_model": count_if(is_retired),
        "n_deprecated_endpoint": count_if(is_deprecated),
        "n_exposed": count_if(is_retired | is_deprecated),
    }
    return (
        replace(star, requests=requests)
        .per_user(
            **count_exprs,
            cost=F.sum(value_if_exposed("cost_usd")),
            at=F.max(value_if_exposed("request_timestamp")),
        )
        .groupBy("company_name")
        .agg(
            *sum_columns(*count_exprs),
            count_if(col("n_exposed") > 0).alias("n_exposed_users"),
            total_usd("cost").alias("exposed_cost_usd"),
            F.max("at").alias("last_exposed_at"),
        )
        .filter("n_exposed > 0")
    )


def seasonality(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Compute load and mean latency per region for all 168 hours of the week, including idle hours."""
    weekly_profiles = (
        requests.groupBy("user_id", hour_of_week("request_timestamp").alias("slot"))
        .agg(count("*").alias("n"), *sum_columns("latency_ms"))
        .join(users, "user_id")
        .groupBy("region", "slot")
        .agg(struct(*sum_columns("n", "latency_ms")).alias("cell"))
        .groupBy("region")
        .agg(
            map_from_entries(collect_list(struct("slot", "cell"))).alias("cells"),
            (F.sum("cell.n") / HOURS_PER_WEEK).alias("mean_load"),
        )
    )
    hour_index = col("slot")
    hour_totals = try_element_at("cells", hour_index)
    all_hours = explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1)))
    return weekly_profiles.withColumn("slot", all_hours).select(
        "region",
        (floor(hour_index / 24) + 1).cast("int").alias("iso_weekday"),
        (hour_index % 24).alias("hour_of_day"),
        zeroifnull(hour_totals["n"]).alias("n_requests"),
        (zeroifnull(hour_totals["n"]) / col("mean_load")).alias("load_index"),
        (hour_totals["latency_ms"].cast("double") / hour_totals["n"]).alias(
            "avg_latency_ms"
        ),
    )
