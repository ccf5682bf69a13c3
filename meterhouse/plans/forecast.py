"""Forecast jobs based on saved scenarios, presets and the usage observed in a mart."""

from pyspark.sql import DataFrame

from meterhouse.forecasting import scenarios
from meterhouse.forecasting.assumptions import DEFAULT_OUTLOOK, Outlook
from meterhouse.forecasting.calibration import segment_baselines
from meterhouse.forecasting.projection import monthly_forecast
from meterhouse.ingest.catalog import require_active_models
from meterhouse.marts.mart import Mart
from meterhouse.operators.segments import SEGMENT_COLUMNS
from meterhouse.sources.warehouse import Warehouse

SCENARIO_FORECAST = "scenario_forecast"
UNUSABLE_SCENARIOS = "unusable_scenarios"


def publish_scenario_forecast(
    warehouse: Warehouse,
    saved_scenarios: DataFrame,
    catalog: DataFrame,
    outlook: Outlook = DEFAULT_OUTLOOK,
) -> DataFrame:
    """Publish a forecast for each valid scenario and the blocking violations for the rest."""
    active_models = require_active_models(catalog)
    forecast = monthly_forecast(saved_scenarios, active_models, outlook=outlook).drop(
        "token_cost_usd"
    )
    blocking_violations = (
        scenarios.violations(saved_scenarios, active_models)
        .filter("blocking")
        .drop("blocking")
    )
    warehouse.replace_all(
        {SCENARIO_FORECAST: forecast, UNUSABLE_SCENARIOS: blocking_violations}
    )
    return warehouse.read(SCENARIO_FORECAST)


def forecast_from_telemetry(
    star: Mart, catalog: DataFrame, outlook: Outlook = DEFAULT_OUTLOOK
) -> DataFrame:
    """Forecast from observed usage. An empty or missing mart returns no rows instead of raising."""
    active_models = require_active_models(catalog)
    observed = scenarios.from_baselines(segment_baselines(star, active_models))
    return monthly_forecast(observed, active_models, SEGMENT_COLUMNS, outlook).drop(
        *SEGMENT_COLUMNS, "token_cost_usd"
    )


def forecast_standard_scenarios(
    star: Mart, catalog: DataFrame, outlook: Outlook = DEFAULT_OUTLOOK
) -> DataFrame:
    """Forecast the presets whose models are active, plus observed usage if there is any."""
    active_models = require_active_models(catalog)
    standard_scenarios = scenarios.standard_scenarios(
        segment_baselines(star, active_models)
    )
    return monthly_forecast(
        standard_scenarios, active_models, ["scenario_name"], outlook
    ).drop("token_cost_usd")
