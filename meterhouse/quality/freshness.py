"""Freshness metrics for a live feed, aggregated by arrival hour."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from meterhouse.domain import MAX_DELIVERY_DELAY_SECONDS
from meterhouse.functions.clock import HOUR, period_start, interval_seconds


def hourly_freshness(
    events: DataFrame, late_after_seconds: int = MAX_DELIVERY_DELAY_SECONDS
) -> DataFrame:
    """Compute delivery counts, distinct event counts and lag per arrival hour.

    Events with a null timestamp, or one later than their arrival, are counted but excluded from
    lag metrics. ``newest_request`` is the feed's high-water mark, a running maximum over the
    hourly rows.
    """
    event_time = col("request_timestamp")
    arrival_time = col("received_at")
    lag = arrival_time - event_time
    has_valid_time = event_time <= arrival_time
    hourly = (
        events.groupBy("event_id", arrival_time, event_time)
        .agg(count("*").alias("n_deliveries"))
        .groupBy(period_start("received_at", HOUR).alias("received_hour"))
        .agg(
            F.sum("n_deliveries").alias("n_deliveries"),
            count("*").alias("n_events"),
            count_if(event_time.isNull()).alias("n_untimed"),
            count_if(~has_valid_time).alias("n_future"),
            count_if(lag > interval_seconds(late_after_seconds)).alias("n_late"),
            F.max(when(has_valid_time, lag.cast("bigint"))).alias("max_lag_seconds"),
            F.max(when(has_valid_time, event_time)).alias("newest_request"),
        )
    )
    cumulative_window = Window.orderBy("received_hour")
    return hourly.withColumn(
        "newest_request", F.max("newest_request").over(cumulative_window)
    )
