"""Data profiling for raw telemetry: latency, prompt sizes, statuses and safety flags."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, when

from meterhouse.functions.aggregates import sum_columns
from meterhouse.operators.quantiles import exact_quantiles
from meterhouse.operators.segments import SEGMENT_COLUMNS, explode_segments


def build_measure_histogram(requests: DataFrame, *group_cols: str) -> DataFrame:
    """Count occurrences (``n``) of each ``value`` per ``measure`` (latency_ms or tokens_input)."""
    measures = expr("map('latency_ms', latency_ms, 'tokens_input', tokens_input)")
    unpivoted = requests.select(
        *group_cols, explode(measures).alias("measure", "value")
    )
    return unpivoted.groupBy(*group_cols, "measure", "value").agg(count("*").alias("n"))


def numeric_profile(requests: DataFrame) -> DataFrame:
    """Compute exact latency percentiles and median and mean prompt size, overall and per model."""
    histogram = explode_segments(
        build_measure_histogram(requests, "model_id"), model="model_id"
    )
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

    def get_statistic(measure: str, statistic: str) -> Column:
        return F.max(when(col("measure") == measure, col(statistic)))

    return (
        exact_quantiles(histogram, [*SEGMENT_COLUMNS, "measure"], quantiles)
        .groupBy(SEGMENT_COLUMNS)
        .agg(
            F.max("n_values").alias("n_requests"),
            *(
                get_statistic("latency_ms", name).alias(f"latency_{name}")
                for name in quantiles
            ),
            get_statistic("tokens_input", "p50").alias("tokens_input_p50"),
            get_statistic("tokens_input", "mean").alias("tokens_input_mean"),
        )
    )


def status_distribution(requests: DataFrame) -> DataFrame:
    """Return the count and share of each HTTP status, overall and per endpoint."""
    counts = requests.groupBy("endpoint_path", "http_status").agg(
        count("*").alias("n_requests")
    )
    share = col("n_requests") / F.sum("n_requests").over(
        Window.partitionBy(SEGMENT_COLUMNS)
    )
    return (
        explode_segments(counts, endpoint="endpoint_path")
        .groupBy(*SEGMENT_COLUMNS, "http_status")
        .agg(*sum_columns("n_requests"))
        .withColumn("share", share)
    )


def safety_flag_rate(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the safety flag rate overall and, for known users, per tier and company."""
    per_user = (
        requests.groupBy("user_id")
        .agg(count("*").alias("n_requests"), count_if("safety_flag").alias("n_flagged"))
        .join(users, "user_id", "left")
    )
    return (
        explode_segments(per_user, tier="billing_tier", company="company_name")
        .dropna(subset="segment")
        .groupBy(SEGMENT_COLUMNS)
        .agg(*sum_columns("n_requests", "n_flagged"))
        .withColumn("flag_rate", col("n_flagged") / col("n_requests"))
    )
