"""Test forecasts against manually calculated expected values."""

from decimal import Decimal

import pytest

from meterhouse.forecasting import queries
from meterhouse.forecasting.calibration import derive_forecast_inputs
from meterhouse.functions.aggregates import alias_columns
from meterhouse.marts.mart import read_star_mart
from meterhouse.plans import forecast
from meterhouse.sources.schemas import FORECAST_SCENARIOS, MODEL_CATALOG
from meterhouse.sources.tables import literal_table
from tests.compare import sorted_rows

BASE_SCENARIO = {
    "title": None,
    "mau": 200,
    "requests_per_user_day": 5,
    "avg_input_tokens": 300,
    "avg_output_tokens": 100,
    "model_mix": [("small", 100)],
    "revenue_per_user_month": 8,
    "infra_overhead": 770,
}


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [
        (2, "small", "x", Decimal("2e-6"), Decimal("4e-6"), 8, "true", None, "Small"),
        (
            3,
            "m-premium",
            "x",
            Decimal("2e-5"),
            Decimal("4e-5"),
            8,
            "true",
            None,
            "Large",
        ),
    ]
    return literal_table(spark, rows, MODEL_CATALOG.schema)


def scenarios(spark, *overrides: dict):
    rows = [
        (i, *(BASE_SCENARIO | override).values())
        for i, override in enumerate(overrides)
    ]
    return literal_table(spark, rows, FORECAST_SCENARIOS.schema)


def test_invalid_scenarios_are_reported_and_excluded(spark, warehouse, catalog):
    scenarios_df = scenarios(
        spark,
        {"mau": 1},
        {"mau": None},
        {"model_mix": [("small", 99)]},
        {"model_mix": [("small", 100), ("typo", 0)]},
    )
    forecast_df = forecast.publish_scenario_forecast(warehouse, scenarios_df, catalog)
    assert sorted_rows(forecast_df.groupBy("scenario_id").count()) == [(0, 12)]
    assert sorted_rows(warehouse.read(forecast.UNUSABLE_SCENARIOS)) == [
        (1, "missing", "mau"),
        (2, "mix_total", "model_mix"),
        (3, "unknown_model", "typo"),
    ]


def test_forecast_is_empty_without_telemetry(spark, tmp_path, warehouse, catalog):
    assert (
        forecast.forecast_from_telemetry(read_star_mart(warehouse), catalog).collect()
        == []
    )
    catalog.write.parquet(str(tmp_path / "model_catalog.parquet"))
    assert queries.calibrated_forecast(spark, str(tmp_path)).collect() == []


def test_derived_inputs_are_rounded_half_even_and_clamped(spark):
    totals = [
        (10, 2, 2, 1250, 1750),
        (14, 2, 2, 14, -14),
        (1, 1, 9, 10**9, 0),
        (999, 1, 1, 0, 0),
    ]
    schema = "n_requests long, n_users long, n_days long, tokens_input long, tokens_output long"
    inputs_df = literal_table(spark, totals, schema).select(
        alias_columns(derive_forecast_inputs())
    )
    expected = [(2, 2, 100, 200), (2, 4, 50, 50), (1, 1, 10_000, 50), (1, 100, 50, 50)]
    assert inputs_df.collect() == expected
