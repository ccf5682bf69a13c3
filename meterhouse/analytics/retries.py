"""Retry chain detection. Every attempt is billed, so failed attempts count as wasted cost."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    pmod,
    struct,
    when,
)

from meterhouse.functions.aggregates import sum_columns, total_usd
from meterhouse.functions.clock import epoch_seconds, interval_seconds
from meterhouse.functions.requests import is_failure, is_server_error, is_throttled
from meterhouse.operators.ordered import TIME_BUCKET_WIDTH, split_timelines

RETRY_WITHIN_SECONDS = 60


def retry_chains(requests: DataFrame, max_gap: int = RETRY_WITHIN_SECONDS) -> DataFrame:
    """Return one row per retried call, with its attempt count and the cost of failed attempts.

    A retry is a user's next request after a 429 or 5xx, made within ``max_gap`` seconds with the
    same model, endpoint and prompt size. Chains are first built within short time buckets per
    user. Only partial chains at a bucket boundary are then merged across buckets.
    """
    calls = requests.drop("latency_ms", "tokens_output", "tokens_total", "safety_flag")
    attempts = split_timelines(
        calls, "user_id", "request_timestamp", "request_id"
    ).select(
        "user_id",
        col("block").alias("part"),
        "crowded",
        struct("model_id", "endpoint_path", "tokens_input").alias("call"),
        col("request_id").alias("first_request_id"),
        col("request_timestamp").alias("started_at"),
        col("request_timestamp").alias("ended_at"),
        "http_status",
        lit(1).alias("n_attempts"),
        when(is_failure(), col("cost_usd")).alias("wasted_cost_usd"),
    )
    window = _attempt_window()
    bucket_offset = pmod(epoch_seconds("started_at"), lit(TIME_BUCKET_WIDTH))
    near_start = col("crowded") | (bucket_offset <= max_gap)
    near_end = col("crowded") | (bucket_offset >= TIME_BUCKET_WIDTH - max_gap)
    is_first, is_last = (
        isnull(offset_fn("part").over(window)) for offset_fn in (lag, lead)
    )
    candidates = attempts.withColumns(
        {
            "opens": is_first & near_start,
            "closes": is_last & near_end & _is_retryable(),
            "adjoins": lag(_is_retryable()).over(window),
        }
    ).filter(_is_retryable() | col("adjoins") | col("opens"))

    # Chains away from a bucket boundary are complete, so each gets its own window partition.
    partial_chains = (
        _merge_retry_chains(candidates, max_gap)
        .filter("n_attempts > 1 OR opens OR closes")
        .withColumn(
            "part", when(~col("opens") & ~col("closes"), col("first_request_id"))
        )
        .withColumn("adjoins", col("opens") & lag("closes").over(window))
    )
    return (
        _merge_retry_chains(partial_chains, max_gap)
        .filter("n_attempts > 1")
        .select(
            "first_request_id",
            "user_id",
            "n_attempts",
            "started_at",
            "ended_at",
            col("http_status").alias("final_status"),
            "wasted_cost_usd",
        )
    )


def _merge_retry_chains(partial_chains: DataFrame, max_gap: int) -> DataFrame:
    """Merge consecutive partial chains that repeat the same call within ``max_gap`` seconds.

    A row is merged into the previous one only if ``adjoins`` is true, meaning that it directly
    follows a retryable failure.
    """
    window = _attempt_window()
    gap = col("started_at") - lag("ended_at").over(window)
    same_call = col("call") == lag("call").over(window)
    is_retry = (
        col("adjoins") & same_call & (gap <= interval_seconds(max_gap))
    ).eqNullSafe(True)
    sort_key = struct("started_at", "first_request_id")
    return (
        partial_chains.withColumn("head", when(~is_retry, col("first_request_id")))
        .withColumn("head", last("head", ignorenulls=True).over(window))
        .groupBy("user_id", "part", "head", "call")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            max_by("http_status", sort_key).alias("http_status"),
            *sum_columns("n_attempts"),
            total_usd("wasted_cost_usd").alias("wasted_cost_usd"),
            bool_or("opens").alias("opens"),
            bool_or("closes").alias("closes"),
        )
        .withColumnRenamed("head", "first_request_id")
    )


def _attempt_window() -> WindowSpec:
    return Window.partitionBy("part", "user_id").orderBy(
        "started_at", "first_request_id"
    )


def _is_retryable() -> Column:
    return is_throttled() | is_server_error()
