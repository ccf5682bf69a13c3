"""Approximate reports that shuffle a compact sketch per group instead of raw values."""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    unix_date,
    xxhash64,
)

from meterhouse.functions.clock import day_of

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# 2^14 HyperLogLog registers use 16 KB and give a standard error of 0.8%.
HLL_REGISTER_BITS = 14
# Enough counters to keep the error in a user's count below 0.1% of the model's requests.
HEAVY_USER_COUNTERS = 4000


def latency_quantiles(requests: DataFrame) -> DataFrame:
    """Estimate daily p50, p95 and p99 latency per model. Each estimate is an observed value."""
    levels = {"latency_p50": 0.5, "latency_p95": 0.95, "latency_p99": 0.99}
    quantiles = percentile_approx(
        "latency_ms", list(levels.values()), QUANTILE_ACCURACY
    )
    return _group_by_model_and_day(requests).agg(
        count("*").alias("n_requests"),
        *(quantiles[i].alias(name) for i, name in enumerate(levels)),
    )


def daily_user_sketches(requests: DataFrame) -> DataFrame:
    """Build HyperLogLog user sketches per model and day, which can be merged without a rescan."""
    sketch = hll_sketch_agg(xxhash64("user_id"), HLL_REGISTER_BITS)
    return _group_by_model_and_day(requests).agg(
        count("*").alias("n_requests"), sketch.alias("users")
    )


def active_users(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct users per model for each day and its trailing window of ``days`` days."""
    window = (
        Window.partitionBy("model_id")
        .orderBy(unix_date("usage_date"))
        .rangeBetween(1 - days, 0)
    )
    return sketches.select(
        "model_id",
        "usage_date",
        "n_requests",
        hll_sketch_estimate("users").alias("users_1d"),
        hll_sketch_estimate(hll_union_agg("users").over(window)).alias(
            f"users_{days}d"
        ),
    )


def heavy_users(requests: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find approximate heavy hitters per model.

    Includes every user with at least ``min_share`` of a model's requests, and none with less than
    half that share.
    """
    k = round(2 / min_share)
    top_k = expr(f"approx_top_k(user_id, {k}, {max(HEAVY_USER_COUNTERS, 20 * k)})")
    return (
        requests.groupBy("model_id")
        .agg(count("*").alias("model_requests"), top_k.alias("top"))
        .select("*", inline("top").alias("user_id", "estimated_requests"))
        .filter(col("estimated_requests") >= 0.75 * min_share * col("model_requests"))
        .select("model_id", "user_id", "model_requests", "estimated_requests")
    )


def _group_by_model_and_day(requests: DataFrame) -> GroupedData:
    return requests.groupBy("model_id", day_of("request_timestamp").alias("usage_date"))
