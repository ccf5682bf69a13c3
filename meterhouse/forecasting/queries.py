"""Calibration and forecast queries over a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.forecasting import backtest, calibration
from meterhouse.forecasting.reweighting import reweight_to_plan
from meterhouse.ingest.catalog import (
    active_models,
    read_catalog_from_dir,
    traffic_weights,
)
from meterhouse.marts.mart import Mart, star_view
from meterhouse.plans import forecast
from meterhouse.sources.schemas import FORECAST_SCENARIOS
from meterhouse.sources.tables import RawTables, read_table
from meterhouse.sources.warehouse import Warehouse

BACKTEST_START = date(2025, 12, 1)


def model_mix_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's request share per active model, as integer percentages summing to 100."""
    return calibration.user_model_mix(
        _read_star_mart(spark, data_dir), _read_active_models(spark, data_dir)
    )


def usage_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive forecast inputs from observed traffic, overall and per company."""
    star = _read_star_mart(spark, data_dir)
    models = _read_active_models(spark, data_dir)
    baselines = calibration.segment_baselines(star, models, company="company_name")
    return baselines.withColumn("model_mix", calibration.format_model_mix())


def calibrated_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast twelve months of tokens, cost, revenue and margin from observed usage."""
    star = star_view(RawTables.read_if_present(spark, data_dir))
    return forecast.forecast_from_telemetry(
        star, read_catalog_from_dir(spark, data_dir)
    )


def forecast_backtest(
    spark: SparkSession, data_dir: str, start: date = BACKTEST_START
) -> DataFrame:
    """Compare a forecast calibrated on each industry's first 30 days with actual usage."""
    return backtest.backtest_by_industry(_read_star_mart(spark, data_dir), start)


def planned_mix_reweighting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate requests and cost per company and model under the catalog's planned model mix."""
    raw = RawTables.read(spark, data_dir)
    return reweight_to_plan(
        raw.requests, raw.users, traffic_weights(read_catalog_from_dir(spark, data_dir))
    )


def forecast_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast twelve months per valid saved scenario and report invalid ones with reasons."""
    scenarios = _read_saved_scenarios(spark, data_dir)
    catalog = read_catalog_from_dir(spark, data_dir)
    return forecast.publish_scenario_forecast(
        Warehouse.temporary(spark), scenarios, catalog
    )


def _read_star_mart(spark: SparkSession, data_dir: str) -> Mart:
    return star_view(RawTables.read(spark, data_dir))


def _read_active_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_models(read_catalog_from_dir(spark, data_dir))


def _read_saved_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FORECAST_SCENARIOS)
