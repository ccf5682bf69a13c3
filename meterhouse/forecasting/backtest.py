"""Backtesting of forecasts against actual usage."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, try_divide

from meterhouse.analytics.usage import activity_totals, aggregate_user_activity
from meterhouse.forecasting.assumptions import DEFAULT_OUTLOOK
from meterhouse.forecasting.calibration import derive_forecast_inputs
from meterhouse.forecasting.projection import volumes_over_months
from meterhouse.functions.aggregates import first_row_indicator
from meterhouse.functions.clock import days_since
from meterhouse.marts.mart import Mart
from meterhouse.sources.scratch import inline_or_materialize


def backtest_by_industry(star: Mart, start: date, months: int = 3) -> DataFrame:
    """Compare forecast and actual usage per industry and 30-day month.

    Each industry's forecast is calibrated on the first 30 days from ``start``.
    """
    outlook = replace(DEFAULT_OUTLOOK, months=months)
    elapsed_days = days_since(start, "request_timestamp")
    month = (floor(elapsed_days / outlook.days_per_month) + 1).cast("int")
    requests = star.requests.withColumn("month", month).filter(
        col("month").between(1, months)
    )
    activity = aggregate_user_activity(
        replace(star, requests=requests), "month"
    ).withColumn(
        "n_users", first_row_indicator("user_key", "month", order=["month_key"])
    )
    observed = inline_or_materialize(activity_totals(activity, ["industry", "month"]))

    baselines = (
        observed.filter("month = 1").drop("month").withColumns(derive_forecast_inputs())
    )
    forecast = volumes_over_months(baselines, outlook).select(
        "industry",
        "month",
        col("active_users").alias("forecast_users"),
        col("monthly_requests").alias("forecast_requests"),
        col("total_tokens").cast("bigint").alias("forecast_tokens"),
    )
    actual = observed.select(
        "industry",
        "month",
        col("n_users").alias("actual_users"),
        col("n_requests").alias("actual_requests"),
        (col("tokens_input") + col("tokens_output")).alias("actual_tokens"),
    )
    return (
        forecast.join(actual, ["industry", "month"], "left")
        .fillna(0)
        .withColumn("token_ratio", try_divide("forecast_tokens", "actual_tokens"))
    )
