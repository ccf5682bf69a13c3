"""Week-over-week distribution drift in each model's traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    explode,
    floor,
    lit,
    struct,
    weekday,
    when,
)

from meterhouse.functions.aggregates import sum_columns
from meterhouse.functions.clock import day_of
from meterhouse.operators.joins import join_lookup
from meterhouse.operators.ordered import window_in_blocks
from meterhouse.sources.scratch import materialize, inline_or_materialize

MEASURES = ["latency_ms", "tokens_input", "tokens_output"]

# Values are bucketed into ranges of this width to compute cumulative counts in parallel.
_BLOCK_WIDTH = 1000


def weekly_drift(requests: DataFrame) -> DataFrame:
    """Compute the exact week-over-week Kolmogorov-Smirnov distance per model and measure.

    Requests are pre-aggregated into a histogram, so later steps scale with the number of distinct
    values. Weeks start on Monday and are reported only if the model also had requests in the
    previous week.
    """
    monday = date_sub(day_of("request_timestamp"), weekday("request_timestamp"))
    week, n = col("week_start"), col("count")
    histogram = materialize(
        requests.unpivot(
            ["model_id", monday.alias("week_start")], MEASURES, "measure", "value"
        )
        .groupBy("model_id", "week_start", "measure", "value")
        .count()
    )
    is_previous = col("is_previous")
    comparison_week = when(is_previous, week + 7).otherwise(week).alias("week_start")
    paired = histogram.withColumn("is_previous", explode(lit([False, True]))).select(
        struct("model_id", comparison_week, "measure").alias("pair"),
        "value",
        when(is_previous, 0).otherwise(n).alias("n_now"),
        when(is_previous, n).otherwise(0).alias("n_then"),
    )
    totals = (
        paired.groupBy("pair")
        .sum("n_now", "n_then")
        .toDF("pair", "n_requests", "n_previous")
    )
    cumulative = window_in_blocks(
        paired.groupBy("pair", "value").agg(*sum_columns("n_now", "n_then")),
        ["pair"],
        floor(col("value") / _BLOCK_WIDTH).cast("long"),
        ["value"],
        running={"up_to_now": col("n_now"), "up_to_then": col("n_then")},
    )
    cdf_diff = col("up_to_now") / col("n_requests") - col("up_to_then") / col(
        "n_previous"
    )
    valid_pairs = inline_or_materialize(
        totals.filter("n_requests > 0 AND n_previous > 0")
    )
    return (
        join_lookup(cumulative, valid_pairs, "pair", spread_by="value")
        .groupBy("pair", "n_requests", "n_previous")
        .agg(F.max(F.abs(cdf_diff)).alias("distance"))
        .select("pair.*", "n_requests", "n_previous", "distance")
    )
