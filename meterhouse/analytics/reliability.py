"""Reliability reports: rate limit breaches, peak concurrency and outages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from meterhouse.domain import RATE_LIMITS
from meterhouse.functions.aggregates import sum_columns, total_usd
from meterhouse.functions.cases import map_column_values
from meterhouse.functions.clock import (
    HOUR,
    MINUTE,
    day_of,
    from_epoch_seconds,
    period_number,
    period_start,
)
from meterhouse.functions.requests import is_server_error, is_throttled
from meterhouse.operators.joins import join_lookup
from meterhouse.operators.ordered import find_skewed_time_buckets
from meterhouse.operators.sizing import broadcast_if_small
from meterhouse.sources.scratch import materialize, inline_or_materialize

# Minimum request count and server error percentage for a period to be considered unhealthy.
MIN_REQUESTS = 5
MIN_ERROR_PERCENT = 20


def is_unhealthy(request_count_col: str, error_count_col: str) -> Column:
    """Return whether a period meets both the request count and server error rate thresholds."""
    total = col(request_count_col)
    errors = col(error_count_col)
    return (total >= MIN_REQUESTS) & (100 * errors >= MIN_ERROR_PERCENT * total)


def rate_limit_breaches(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Summarize requests that exceeded the tier's rolling one-minute limit, per user and day."""
    candidates = _find_rate_limit_breaches(requests, min(RATE_LIMITS.values()))
    # Aggregate against every tier's limit first, so only a few rows per day are joined to users.
    return (
        candidates.withColumn("billing_tier", explode(lit(list(RATE_LIMITS))))
        .withColumn("rate_limit_rpm", map_column_values("billing_tier", RATE_LIMITS))
        .filter("load > rate_limit_rpm")
        .withColumn("usage_date", day_of("request_timestamp"))
        .groupBy("user_id", "billing_tier", "usage_date", "rate_limit_rpm")
        .agg(
            F.max("load").alias("peak_load"),
            F.sum("n").alias("n_over"),
            *sum_columns("n_throttled"),
            F.min("request_timestamp").alias("first_over_at"),
        )
        .join(users.select("user_id", "billing_tier"), ["user_id", "billing_tier"])
        .drop("billing_tier")
    )


def peak_concurrency(requests: DataFrame) -> DataFrame:
    """Compute peak in-flight requests per model for each hour in which a request started.

    Uses a sweep line over start (+1) and end (-1) events. Each minute's local peak is computed
    from zero, then offset by the cumulative net change of all earlier minutes.
    """
    start = col("request_timestamp")
    end = start + expr("INTERVAL 1 MICROSECOND") * (col("latency_ms") * 1000).cast(
        "bigint"
    )
    events = (
        requests.filter("latency_ms > 0")
        .select("model_id", posexplode(array(end, start)).alias("n_started", "at"))
        .withColumn("net", 2 * col("n_started") - 1)
    )
    # Pre-aggregating by timestamp adds a shuffle, so it is only worthwhile for skewed data.
    if find_skewed_time_buckets(requests, "model_id", "request_timestamp"):
        events = events.groupBy("model_id", "at").agg(*sum_columns("n_started", "net"))
    minute_window = Window.partitionBy("minute", "model_id").orderBy("at")
    # The minimum of this struct is the peak concurrency, with ties broken by earliest timestamp.
    peak_sort_key = struct((-col("level")).alias("depth"), "at")
    per_minute = (
        events.withColumn("minute", period_number("at", MINUTE))
        .withColumn("level", F.sum("net").over(minute_window))
        .withColumn("top", when(col("n_started") > 0, peak_sort_key))
        .groupBy("minute", "model_id")
        .agg(*sum_columns("n_started", "net"), F.min("top").alias("top"))
    )
    offset = F.sum("net").over(Window.partitionBy("model_id").orderBy("minute")) - col(
        "net"
    )
    return (
        per_minute.withColumns(
            {"level": offset - col("top.depth"), "at": col("top.at")}
        )
        .filter("n_started > 0")
        .groupBy("model_id", period_start("at", HOUR).alias("hour_start"))
        .agg(
            *sum_columns("n_started"),
            F.max("level").alias("peak_in_flight"),
            F.min(peak_sort_key)["at"].alias("peak_at"),
        )
    )


def error_incidents(requests: DataFrame) -> DataFrame:
    """Group consecutive unhealthy hours into incidents per model, with affected users and cost."""
    with_hour = requests.withColumn("hour", period_number("request_timestamp", HOUR))
    row_num = row_number().over(Window.partitionBy("model_id").orderBy("hour"))
    incident_window = Window.partitionBy("model_id", "run")
    unhealthy_hours = inline_or_materialize(
        with_hour.groupBy("model_id", "hour")
        .agg(count("*").alias("n"), count_if(is_server_error()).alias("errors"))
        .filter(is_unhealthy("n", "errors"))
        .withColumn("run", col("hour") - row_num)
        .select(
            "model_id",
            "hour",
            from_epoch_seconds(F.min("hour").over(incident_window) * HOUR).alias(
                "started_at"
            ),
            from_epoch_seconds((F.max("hour").over(incident_window) + 1) * HOUR).alias(
                "ended_at"
            ),
            F.sum("n").over(incident_window).alias("n_requests"),
        )
    )
    return (
        with_hour.filter(is_server_error())
        .join(broadcast_if_small(unhealthy_hours), ["model_id", "hour"])
        .groupBy("model_id", "started_at", "ended_at", "n_requests")
        .agg(
            count("*").alias("n_errors"),
            count_distinct("user_id").alias("n_users_affected"),
            total_usd("cost_usd").alias("error_cost_usd"),
        )
    )


def _find_rate_limit_breaches(requests: DataFrame, limit: int) -> DataFrame:
    """Find timestamps where a user's trailing 60-second request count (``load``) exceeds ``limit``.

    The window spans two minute buckets, one of which must exceed half the limit, so requests are
    pre-filtered to such buckets and their neighbors. Each bucket is then sorted together with the
    previous one. The load is computed as the difference of two running sums, because a sliding
    frame would be re-aggregated for every row.
    """
    minute = period_number("request_timestamp", MINUTE)
    candidate_buckets = materialize(
        requests.groupBy("user_id", minute.alias("minute"))
        .count()
        .filter(2 * col("count") > limit)
        .select("user_id", expr("explode(sequence(minute - 1, minute + 1)) AS minute"))
        .select(xxhash64("user_id", "minute").alias("slot"))
    )
    bucketed = requests.withColumn("slot", xxhash64("user_id", minute))

    def sum_up_to(upper_bound: str) -> Column:
        window = "PARTITION BY minute, user_id ORDER BY request_timestamp"
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {upper_bound}"
        return zeroifnull(expr(f"sum(n) OVER ({window} {frame})"))

    return (
        join_lookup(
            bucketed, candidate_buckets, "slot", "left_semi", spread_by="request_id"
        )
        .groupBy("user_id", "request_timestamp")
        .agg(count("*").alias("n"), count_if(is_throttled()).alias("n_throttled"))
        .select(
            "*", posexplode(array(minute, minute + 1)).alias("is_context", "minute")
        )
        .withColumn(
            "load", sum_up_to("CURRENT ROW") - sum_up_to("INTERVAL 1 MINUTE PRECEDING")
        )
        .filter((col("is_context") == 0) & (col("load") > limit))
    )
