"""Calibration of forecast inputs from observed traffic, for any number of segments at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    bit_or,
    col,
    collect_list,
    concat_ws,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from meterhouse.analytics.usage import (
    ACTIVITY_SUMS,
    day_of_month_bitmask,
    roll_up_monthly_activity,
    aggregate_user_activity,
)
from meterhouse.forecasting.assumptions import INPUT_RANGES, TOKEN_STEP
from meterhouse.functions.aggregates import first_row_indicator, sum_columns
from meterhouse.functions.arithmetic import clamp, divide_half_even
from meterhouse.functions.keys import month_of_date_key
from meterhouse.marts.mart import Mart
from meterhouse.operators.apportion import apportion_percentages
from meterhouse.operators.segments import SEGMENT_COLUMNS, explode_segments
from meterhouse.operators.sizing import broadcast_if_small


def derive_forecast_inputs() -> dict[str, Column]:
    """Derive forecast inputs from group totals, rounded and clamped to planning steps and ranges.

    Requires ``n_requests``, ``n_users``, ``n_days`` and both token sums. Monthly active users are
    all users seen in the observation window, regardless of its length.
    """
    n_requests = col("n_requests")
    ratios = {
        "requests_per_user_day": (n_requests, col("n_users") * col("n_days"), 1),
        "avg_input_tokens": (col("tokens_input"), n_requests, TOKEN_STEP),
        "avg_output_tokens": (col("tokens_output"), n_requests, TOKEN_STEP),
    }
    return {"mau": col("n_users")} | {
        name: clamp(
            divide_half_even(total, count * step) * step, *INPUT_RANGES[name]
        ).cast("int")
        for name, (total, count, step) in ratios.items()
    }


def baselines_by(star: Mart, active_models: DataFrame, *attributes: str) -> DataFrame:
    """Compute baselines grouped by the given user attributes, such as ``company_name``."""
    monthly_activity = _monthly_activity(
        aggregate_user_activity(star, "model_key"), attributes
    )
    return _compute_baselines(star, monthly_activity, active_models, attributes)


def segment_baselines(
    star: Mart, active_models: DataFrame, **attributes: str
) -> DataFrame:
    """Compute the overall baseline and one per value of each ``segment_type=attribute`` given."""
    if not attributes:
        return _compute_baselines(
            star,
            explode_segments(_overall_activity(star)),
            active_models,
            SEGMENT_COLUMNS,
        )
    activity = explode_segments(
        aggregate_user_activity(star, "model_key"), **attributes
    )
    return _compute_baselines(
        star,
        _monthly_activity(activity, SEGMENT_COLUMNS),
        active_models,
        SEGMENT_COLUMNS,
    )


def format_model_mix() -> Column:
    """Format ``model_mix`` as a string such as ``m-a=40,m-b=60``."""
    shares = transform(
        "model_mix", lambda entry: concat_ws("=", entry.model_id, entry.pct)
    )
    return array_join(shares, ",")


def user_model_mix(star: Mart, active_models: DataFrame) -> DataFrame:
    """Compute each user's request share per active model, as integer percentages summing to 100."""
    counts = star.with_models(star.per_user("model_key", n_requests=F.count("*")))
    active_counts = counts.join(
        broadcast_if_small(active_models.select("model_id")), "model_id"
    )
    mix = apportion_percentages(
        active_counts, ["user_key"], "n_requests", tie_break="model_id"
    )
    return mix.select("user_id", "model_id", "n_requests", "pct")


def _monthly_activity(activity: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    return roll_up_monthly_activity(
        activity, [*group_columns, "model_key"]
    ).repartition(*group_columns)


def _overall_activity(star: Mart) -> DataFrame:
    """Compute ``_monthly_activity`` for all users combined, without a per-user window.

    Grouping sets aggregate the facts in one pass, both by user (to count users) and by model and
    month. The result is small enough to coalesce to one partition, so later steps need no shuffle.
    """
    group_columns = ["model_key", "month_key"]
    is_user_row = isnull("model_key")
    day_bits = bit_or("day_bits").alias("day_bits")
    agg_exprs = [*sum_columns("n_requests", "tokens_input", "tokens_output"), day_bits]
    facts = star.facts.withColumns(
        {
            "month_key": month_of_date_key(),
            "day_bits": day_of_month_bitmask(),
            "n_requests": lit(1),
        }
    )
    n_users = F.max(when(is_user_row, col("n_groups"))).over(Window.partitionBy())
    return (
        facts.groupingSets([["user_key"], group_columns], "user_key", *group_columns)
        .agg(*agg_exprs)
        .groupBy(group_columns)
        .agg(*agg_exprs, F.count("*").alias("n_groups"))
        .coalesce(1)
        .withColumn("is_user", is_user_row)
        .withColumn(
            "n_users", n_users * first_row_indicator("is_user", order=group_columns)
        )
        .filter("NOT is_user")
    )


def _compute_baselines(
    star: Mart,
    monthly_activity: DataFrame,
    active_models: DataFrame,
    group_columns: Sequence[str],
) -> DataFrame:
    """Return one row of forecast inputs per group with traffic on an active model.

    Request rates and token averages cover all of a group's traffic, while the model mix covers only
    active models. Both are computed in one pass: each group has one row per month and model, and
    each month's day count is assigned to a single row so it can be summed without double counting.
    """
    month_keys = [*group_columns, "month_key"]
    active_days = bit_count(bit_or("day_bits").over(Window.partitionBy(month_keys)))
    agg_exprs = sum_columns(*ACTIVITY_SUMS, "n_days")
    active_flags = broadcast_if_small(
        active_models.select("model_id", lit(True).alias("on_offer"))
    )
    per_model = (
        star.with_models(monthly_activity)
        .join(active_flags, "model_id", "left")
        .withColumn(
            "n_days", active_days * first_row_indicator(*month_keys, order=["model_id"])
        )
        .groupBy(*group_columns, "model_id", "on_offer")
        .agg(*agg_exprs)
        .withColumn("n_in_mix", when(col("on_offer"), col("n_requests")).otherwise(0))
    )
    mix_entry = when(col("on_offer"), struct("model_id", "pct"))
    inputs = derive_forecast_inputs()
    return (
        apportion_percentages(
            per_model, group_columns, "n_in_mix", tie_break="model_id"
        )
        .groupBy(*group_columns)
        .agg(*agg_exprs, sort_array(collect_list(mix_entry)).alias("model_mix"))
        .withColumns(inputs)
        .select(
            *group_columns,
            *inputs,
            "model_mix",
            "n_requests",
            col("n_days").alias("window_days")
        )
    )
