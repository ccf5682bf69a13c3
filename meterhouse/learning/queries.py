"""Model fitting and prediction queries over a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterhouse.learning import (
    abuse,
    churn,
    demand,
    fits,
    latency,
    safety,
    segmentation,
)
from meterhouse.sources.tables import RawTables

# By default, models train on winter traffic, with the final weeks held out for evaluation.
HISTORY_START = date(2025, 12, 1)
HOLD_OUT_FROM = date(2026, 2, 15)
CHURN_AS_OF = date(2026, 2, 1)


def traffic_distribution_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit log-normal latency and Pareto prompt size distributions to each model's traffic."""
    return fits.fit_distributions(RawTables.read(spark, data_dir).requests)


def output_token_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress output on input tokens per model, to estimate a request's cost before it runs."""
    return fits.fit_output_token_regression(RawTables.read(spark, data_dir).requests)


def latency_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each model's latency as a log-normal mixture of a main component and a slow tail."""
    return fits.fit_latency_mixture(RawTables.read(spark, data_dir).requests)


def latency_prediction(
    spark: SparkSession, data_dir: str, cut_off: date = HOLD_OUT_FROM
) -> DataFrame:
    """Return predicted and actual latency for each request on or after ``cut_off``."""
    return latency.predict_latency(RawTables.read(spark, data_dir).requests, cut_off)


def safety_flag_prediction(
    spark: SparkSession, data_dir: str, cut_off: date = HOLD_OUT_FROM
) -> DataFrame:
    """Predict the safety flag probability for each request on or after ``cut_off``."""
    raw = RawTables.read(spark, data_dir)
    return safety.predict_safety_flags(raw.requests, raw.users, cut_off)


def user_churn_prediction(
    spark: SparkSession, data_dir: str, as_of: date = CHURN_AS_OF
) -> DataFrame:
    """Predict each recently active user's probability of no requests in the next four weeks."""
    raw = RawTables.read(spark, data_dir)
    return churn.predict_churn(raw.requests, raw.users, as_of)


def user_usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of five usage segments."""
    return segmentation.segment_users(RawTables.read(spark, data_dir).requests)


def hourly_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    cut_off: date = HOLD_OUT_FROM,
) -> DataFrame:
    """Return predicted and actual hourly requests per region for the two weeks from ``cut_off``."""
    raw = RawTables.read(spark, data_dir)
    return demand.forecast_hourly_demand(raw.requests, raw.users, start, cut_off)


def abusive_account_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by a score combining bursts, authentication failures, safety flags and spend."""
    raw = RawTables.read(spark, data_dir)
    return abuse.rank_accounts(raw.requests, raw.users)
