"""Fit the distributions assumed by forecasts and load tests to each model's observed traffic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    lit,
    ln,
    sqrt,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from meterhouse.functions.aggregates import alias_columns, weighted_mean
from meterhouse.functions.arithmetic import to_wide_decimal
from meterhouse.operators.sizing import broadcast_if_small
from meterhouse.sources.scratch import materialize, inline_or_materialize

PARETO_SCALE = 50

# Prevents a mixture component from collapsing onto a single repeated latency value.
_MIN_LOG_STDDEV = 0.05
_COMPONENTS = (1, 2)


def fit_distributions(
    requests: DataFrame, pareto_scale: int = PARETO_SCALE
) -> DataFrame:
    """Fit log-normal latency and Pareto prompt size per model by maximum likelihood."""
    log_latency = when(col("latency_ms") > 0, ln("latency_ms"))
    tokens = col("tokens_input")
    log_excess = when(tokens >= pareto_scale, ln(tokens / pareto_scale))
    return requests.groupBy("model_id").agg(
        count(log_latency).alias("n_latency"),
        avg(log_latency).alias("latency_mu"),
        stddev_pop(log_latency).alias("latency_sigma"),
        count(log_excess).alias("n_tokens"),
        try_divide(count(log_excess), F.sum(log_excess)).alias("pareto_alpha"),
    )


def fit_output_token_regression(requests: DataFrame) -> DataFrame:
    """Fit an OLS regression of output on input tokens over each model's successful requests.

    Sums of squares are exact integers, avoiding catastrophic cancellation and row-order dependence.
    """
    x = col("tokens_input").cast("bigint")
    y = col("tokens_output").cast("bigint")

    def scaled_covariance(a: Column, b: Column) -> Column:
        return (
            count("*") * F.sum(to_wide_decimal(a * b))
            - to_wide_decimal(F.sum(a)) * F.sum(b)
        ).cast("double")

    moments = {
        "n_requests": count("*"),
        "mean_x": F.sum(x) / count("*"),
        "mean_y": F.sum(y) / count("*"),
        "xx": scaled_covariance(x, x),
        "xy": scaled_covariance(x, y),
        "yy": scaled_covariance(y, y),
    }
    return (
        requests.filter("http_status = 200 AND tokens_input > 0 AND tokens_output > 0")
        .groupBy("model_id")
        .agg(*alias_columns(moments))
        .filter("xx > 0")
        .selectExpr(
            "model_id",
            "n_requests",
            "xy / xx AS slope",
            "mean_y - xy / xx * mean_x AS intercept",
            "try_divide(xy * xy, xx * yy) AS r_squared",
        )
    )


def fit_latency_mixture(
    requests: DataFrame, iterations: int = 20, min_requests: int = 100
) -> DataFrame:
    """Fit a Gaussian mixture to each model's log latency: a main component (1) and a slow tail (2).

    Expectation-maximisation runs for all models together. Equal latencies get equal
    responsibilities, so it iterates over a histogram and scans the requests only once.
    """
    histogram_df = materialize(
        requests.filter("http_status = 200 AND latency_ms > 0")
        .groupBy("model_id", "latency_ms")
        .agg(count("*").alias("n"))
        .select("model_id", ln("latency_ms").alias("x"), "n")
    )
    mean, stddev = _weighted_moments(col("n"), around=lit(0.0))
    params_df = inline_or_materialize(
        histogram_df.groupBy("model_id")
        .agg(
            F.sum("n").alias("n_requests"),
            count("*").alias("n_distinct"),
            *_component_columns(1, lit(0.9), mean, stddev),
            *_component_columns(2, lit(0.1), mean + 2 * stddev, stddev),
        )
        .filter((col("n_requests") >= min_requests) & (col("n_distinct") > 1))
    )

    # Compute odds in log space so an extreme outlier cannot underflow both densities to zero.
    tail_odds = exp(_log_density(2) - _log_density(1))
    expected_counts = {
        "n_1": col("n") / (1 + col("odds")),
        "n_2": when(col("odds") > 0, col("n") / (1 + 1 / col("odds"))).otherwise(0.0),
    }
    m_step_aggs = [F.sum("n").alias("n_requests")]
    for k in _COMPONENTS:
        mean, stddev = _weighted_moments(col(f"n_{k}"), around=col(f"mean_{k}"))
        weight = F.sum(f"n_{k}") / F.sum("n")
        m_step_aggs += _component_columns(
            k, weight, mean, greatest(stddev, lit(_MIN_LOG_STDDEV))
        )

    for _ in range(iterations):
        scored_df = histogram_df.join(
            broadcast_if_small(params_df), "model_id"
        ).withColumn("odds", tail_odds)
        params_df = inline_or_materialize(
            scored_df.withColumns(expected_counts).groupBy("model_id").agg(*m_step_aggs)
        )

    stack_values = ", ".join(
        f"{k}, n_requests, weight_{k}, mean_{k}, stddev_{k}" for k in _COMPONENTS
    )
    output_columns = "component, n_requests, weight, log_mean, log_stddev"
    return params_df.selectExpr(
        "model_id", f"stack(2, {stack_values}) AS ({output_columns})"
    )


def _component_columns(
    k: int, weight: Column, mean: Column, stddev: Column
) -> list[Column]:
    return alias_columns(
        {f"weight_{k}": weight, f"mean_{k}": mean, f"stddev_{k}": stddev}
    )


def _weighted_moments(weight: Column, around: Column) -> tuple[Column, Column]:
    """Return the weighted mean and stddev of ``x``. Set ``around`` near the mean for precision."""
    offset = col("x") - around
    mean_offset = zeroifnull(weighted_mean(offset, weight))
    variance = weighted_mean(offset * offset, weight) - mean_offset * mean_offset
    return F.max(around) + mean_offset, sqrt(greatest(variance, lit(1e-30)))


def _log_density(k: int) -> Column:
    z = (col("x") - col(f"mean_{k}")) / col(f"stddev_{k}")
    coefficient = greatest(col(f"weight_{k}") / col(f"stddev_{k}"), lit(1e-300))
    return ln(coefficient) - z * z / 2
