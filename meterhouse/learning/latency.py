"""Predict request latency from historical traffic."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    exp,
    greatest,
    hour,
    lit,
    ln,
    log1p,
    sin,
    weekday,
    zeroifnull,
)

from meterhouse.functions.aggregates import sum_columns
from meterhouse.functions.clock import midnight
from meterhouse.learning.linear import fit_linear_regression, smoothed_mean
from meterhouse.operators.joins import join_lookup
from meterhouse.sources.scratch import inline_or_materialize

# Prior strength: the request count at which a model's or endpoint's own mean gets 50% weight.
_PRIOR_REQUESTS = 10


def predict_latency(requests: DataFrame, cut_off: date) -> DataFrame:
    """Fit log latency on requests before ``cut_off`` and predict latency for the rest.

    Models and endpoints are target-encoded as mean effects, which need no category list and are
    zero for unseen values. Other features come directly from token counts and request time.
    """
    valid_df = requests.filter("latency_ms > 0")
    is_training = col("request_timestamp") < midnight(cut_off)
    model_effects_df, endpoint_effects_df = _mean_effects(valid_df.filter(is_training))

    def join_effects(df: DataFrame) -> DataFrame:
        df = join_lookup(
            df, model_effects_df, "model_id", "left", spread_by="request_id"
        )
        return join_lookup(
            df, endpoint_effects_df, "endpoint_path", "left", spread_by="request_id"
        )

    log_latency = fit_linear_regression(
        join_effects(valid_df.filter(is_training)),
        _build_features(),
        ln("latency_ms"),
        0.0,
    )
    return join_effects(valid_df.filter(~is_training)).select(
        "request_id", "latency_ms", exp(log_latency).alias("predicted_latency_ms")
    )


def _mean_effects(training_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Estimate model effects relative to the global mean, then endpoint effects on the residuals."""
    route_stats_df = inline_or_materialize(
        training_df.groupBy("model_id", "endpoint_path").agg(
            F.count("*").alias("n"), F.sum(ln("latency_ms")).alias("total")
        )
    )
    count, total = route_stats_df.agg(*sum_columns("n", "total")).first()
    global_residual = col("total") - col("n") * (total / count if count else 0.0)

    def estimate_effect(residual: Column) -> Column:
        return F.round(
            smoothed_mean(F.sum(residual), F.sum("n"), 0.0, _PRIOR_REQUESTS), 6
        )

    model_effects_df = inline_or_materialize(
        route_stats_df.groupBy("model_id").agg(
            estimate_effect(global_residual).alias("model_effect")
        )
    )
    model_residual = global_residual - col("n") * col("model_effect")
    endpoint_effects_df = inline_or_materialize(
        route_stats_df.join(model_effects_df, "model_id")
        .groupBy("endpoint_path")
        .agg(estimate_effect(model_residual).alias("endpoint_effect"))
    )
    return model_effects_df, endpoint_effects_df


def _build_features() -> dict[str, Column]:
    log_input = log1p(greatest("tokens_input", lit(0)))
    log_output = log1p(greatest("tokens_output", lit(0)))
    phase = hour("request_timestamp") * (math.tau / 24)
    return {
        "model": zeroifnull("model_effect"),
        "endpoint": zeroifnull("endpoint_effect"),
        "log_input": log_input,
        "log_output": log_output,
        "log_output_squared": log_output * log_output,
        "day_sine": sin(phase),
        "day_cosine": cos(phase),
        "weekend": weekday("request_timestamp") >= 5,
    }
