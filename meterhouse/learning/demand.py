"""Forecast hourly demand per region for capacity planning."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    hour,
    lead,
    least,
    lit,
    percentile,
    row_number,
    sequence,
    try_divide,
    when,
)

from meterhouse.functions.aggregates import sum_columns
from meterhouse.functions.clock import HOUR, days_since, midnight, interval_seconds
from meterhouse.learning.linear import smoothed_mean

_RECENT_HOURS = 28 * 24
# Prior strength: the request count at which an hourly, weekday or recent factor gets 50% weight.
_PRIOR_REQUESTS = 2000
# Counts above this quantile for the same region, hour and day type are capped as bursts.
_BURST_QUANTILE = 0.95


def forecast_hourly_demand(
    requests: DataFrame,
    users: DataFrame,
    start: date,
    cut_off: date,
    days_ahead: int = 14,
) -> DataFrame:
    """Train on requests from ``start`` until ``cut_off`` and forecast hourly for ``days_ahead`` days.

    The baseline is the region's mean load times an hourly seasonal index for weekdays or weekends.
    Low-traffic regions are shrunk toward the index pooled across all regions. Bursts are capped,
    and the result is adjusted for day of week and the level of the last four weeks.
    After the first aggregation, each region has one row per hour regardless of traffic volume.
    """
    training_hours = (cut_off - start).days * 24
    is_training = col("hour") < training_hours
    hourly_df = (
        _hourly_series(requests, users, start, cut_off + timedelta(days=days_ahead))
        .withColumn(
            "hour_start", midnight(start) + interval_seconds(HOUR) * col("hour")
        )
        .withColumn("seen", when(is_training, col("actual_requests")))
    )
    weekday = F.weekday("hour_start")
    region_window = Window.partitionBy("region")
    slot_keys = [weekday >= 5, hour("hour_start")]
    region_slot_window = Window.partitionBy("region", *slot_keys)
    pooled_window = Window.partitionBy(*slot_keys)
    burst_cap = greatest(
        percentile("seen", _BURST_QUANTILE).over(region_slot_window), lit(1)
    )
    capped_requests = when(is_training, least("seen", burst_cap))
    mean_load = when(is_training, col("mean_load"))
    pooled_seasonality = try_divide(
        F.sum("capped").over(pooled_window), F.sum(mean_load).over(pooled_window)
    )

    def estimate_factor(condition: Column, window: WindowSpec) -> Column:
        """Return the smoothed ratio of capped traffic to the baseline for the matching hours."""
        observed = F.sum(when(condition, col("capped"))).over(window)
        expected = F.sum(when(condition, col("normal"))).over(window)
        return smoothed_mean(observed, expected, 1.0, _PRIOR_REQUESTS)

    is_recent = is_training & (col("hour") >= training_hours - _RECENT_HOURS)
    weekday_factor = estimate_factor(is_training, Window.partitionBy("region", weekday))
    adjustment = (
        estimate_factor(is_training, region_slot_window)
        * weekday_factor
        * estimate_factor(is_recent, region_window)
    )
    predicted = F.round(col("normal") * adjustment, 6)
    return (
        hourly_df.withColumn("capped", capped_requests)
        .withColumn("mean_load", avg("capped").over(region_window))
        .withColumn("normal", col("mean_load") * coalesce(pooled_seasonality, lit(1)))
        .withColumns(
            {
                "predicted_requests": predicted,
                "n_seen": F.sum("seen").over(region_window),
            }
        )
        .filter(~is_training & (col("n_seen") > 0))
        .select("region", "hour_start", "actual_requests", "predicted_requests")
    )


def _hourly_series(
    requests: DataFrame, users: DataFrame, start: date, end: date
) -> DataFrame:
    """Count requests per region and hour offset from ``start``, zero-filling missing hours."""
    request_ts = col("request_timestamp")
    hour_offset = days_since(start, "request_timestamp") * 24 + hour(request_ts)
    counts_df = (
        requests.filter((request_ts >= midnight(start)) & (request_ts < midnight(end)))
        .groupBy("user_id", hour_offset.alias("busy_hour"))
        .agg(count("*").alias("n"))
        .join(users, "user_id")
        .groupBy("region", "busy_hour")
        .agg(*sum_columns("n"))
    )
    # Expand each row to fill the gap after it. A region's first row also fills the leading gap.
    region_window = Window.partitionBy("region").orderBy("busy_hour")
    first_hour = when(row_number().over(region_window) == 1, 0).otherwise(
        col("busy_hour")
    )
    last_hour = lead("busy_hour", 1, (end - start).days * 24).over(region_window) - 1
    actual = when(col("hour") == col("busy_hour"), col("n")).otherwise(0)
    return (
        counts_df.withColumn("hours", sequence(first_hour, last_hour))
        .withColumn("hour", explode("hours"))
        .select("region", "hour", actual.alias("actual_requests"))
    )
