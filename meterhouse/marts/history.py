"""Billing tier history (SCD Type 2), which the current-state user dimension does not retain."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    last,
    lit,
    max_by,
    when,
    xxhash64,
)

from meterhouse.functions.aggregates import sum_columns, total_usd
from meterhouse.functions.clock import day_of, period_number
from meterhouse.functions.keys import month_key
from meterhouse.operators.joins import join_lookup
from meterhouse.operators.ordered import TIME_BUCKET_WIDTH, window_in_blocks
from meterhouse.sources.scratch import materialize

CLOSED = "(closed)"
UNKNOWN = "(unknown)"


def filter_valid_tier_changes(changes: DataFrame) -> DataFrame:
    """Drop incomplete change events and set ``billing_tier`` to null for account deletions."""
    valid_changes = changes.dropna(
        subset=["user_id", "changed_at", "is_deleted"]
    ).filter(col("is_deleted") | col("billing_tier").isNotNull())
    return valid_changes.withColumn(
        "billing_tier", when(~col("is_deleted"), col("billing_tier"))
    )


def deduplicate_tier_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate valid changes by user and timestamp, keeping the highest ``change_id``."""
    latest_tier = max_by("billing_tier", "change_id").alias("billing_tier")
    return (
        filter_valid_tier_changes(changes)
        .groupBy("user_id", "changed_at")
        .agg(latest_tier)
    )


def build_tier_history(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Build each user's tier history as versioned ``[valid_from, valid_to)`` periods.

    A null bound is open-ended. Registered users start in the tier listed in ``users``, and a
    change to the same tier does not create a new version.
    """
    initial_tiers = users.select("user_id", "billing_tier")
    timeline = deduplicate_tier_changes(changes).unionByName(
        initial_tiers, allowMissingColumns=True
    )
    time_bucket = period_number("changed_at", TIME_BUCKET_WIDTH)
    tier = col("billing_tier")

    with_previous = window_in_blocks(
        timeline,
        ["user_id"],
        time_bucket,
        ["changed_at"],
        previous={"tier_before": tier},
    )
    transitions = materialize(
        with_previous.filter(~tier.eqNullSafe(col("tier_before"))).drop("tier_before")
    )
    periods = window_in_blocks(
        transitions,
        ["user_id"],
        time_bucket,
        ["changed_at"],
        running={"version_no": tier.isNotNull().cast("int")},
        following={"valid_to": col("changed_at")},
    )
    return periods.filter(tier.isNotNull()).select(
        "user_id",
        col("version_no").cast("int"),
        "billing_tier",
        col("changed_at").alias("valid_from"),
        "valid_to",
    )


def cost_by_effective_tier(
    requests: DataFrame, users: DataFrame, changes: DataFrame
) -> DataFrame:
    """Aggregate monthly requests, users and cost by the tier in effect at request time.

    The as-of join uses a union and windows instead of joining requests to individual changes.
    On days without changes, a user's requests are pre-aggregated into one row. Requests and
    changes are then sorted together per user and time bucket and aggregated again, and missing
    tiers are forward-filled from earlier buckets.
    """
    tier_changes = deduplicate_tier_changes(changes).select(
        "user_id",
        col("changed_at").alias("at"),
        coalesce("billing_tier", lit(CLOSED)).alias("new_tier"),
    )
    user_day = xxhash64("user_id", day_of("at")).alias("user_day")
    change_days = materialize(
        tier_changes.select(user_day, lit(True).alias("has_change")).distinct()
    )
    keyed_requests = requests.withColumnRenamed("request_timestamp", "at").select(
        "*", user_day
    )
    group_time = when(col("has_change"), col("at")).otherwise(
        day_of("at").cast("timestamp_ntz")
    )
    request_totals = (
        join_lookup(
            keyed_requests, change_days, "user_day", "left", spread_by="request_id"
        )
        .groupBy("user_id", group_time.alias("at"))
        .agg(count("*").alias("n_requests"), *sum_columns("cost_usd"))
    )
    is_request = col("new_tier").isNull()
    bucket_window = Window.partitionBy("stretch", "user_id").orderBy("at", is_request)
    bucket_totals = (
        request_totals.unionByName(tier_changes, allowMissingColumns=True)
        .withColumn("stretch", period_number("at", TIME_BUCKET_WIDTH))
        .withColumn("tier", last("new_tier", ignorenulls=True).over(bucket_window))
        .groupBy("user_id", "stretch", "tier")
        .agg(F.max("at").alias("at"), *sum_columns("n_requests", "cost_usd"))
    )
    filled_tier = last("tier", ignorenulls=True).over(
        Window.partitionBy("user_id").orderBy("at")
    )
    effective_tier = coalesce("tier", "billing_tier", lit(UNKNOWN))
    return (
        bucket_totals.withColumn("tier", filled_tier)
        .filter("n_requests > 0")
        .join(users.select("user_id", "billing_tier"), "user_id", "left")
        .groupBy(
            "user_id",
            month_key("at").alias("month_key"),
            effective_tier.alias("billing_tier"),
        )
        .agg(*sum_columns("n_requests", "cost_usd"))
        .groupBy("month_key", "billing_tier")
        .agg(
            *sum_columns("n_requests"),
            count("*").alias("n_users"),
            total_usd("cost_usd").alias("total_cost_usd"),
        )
    )
