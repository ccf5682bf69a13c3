"""End-to-end CLI tests, from data generation to forecasting."""

import shutil
from pathlib import Path

import pytest

from meterhouse.cli import EXIT_CHECKS_FAILED, EXIT_REFUSED, main
from meterhouse.queries import all_queries
from meterhouse.sources.warehouse import Warehouse
from tests.datasets import malformed_files, write_files


@pytest.fixture
def run(spark, capsys):
    def run_cli(command: str, expected_exit_code: int = 0) -> str:
        assert main(command.split()) == expected_exit_code
        captured = capsys.readouterr()
        return captured.err if expected_exit_code == EXIT_REFUSED else captured.out

    return run_cli


def test_generate_load_build_and_forecast(spark, run, tmp_path, small_dir):
    catalog = f"{small_dir}/model_catalog.parquet"
    warehouse = tmp_path / "warehouse"
    size_args = "--requests 2000 --users 40 --days 5"
    delivery = run(
        f"generate --catalog {catalog} --output {tmp_path}/csv {size_args}"
    ).strip()
    run(f"load --delivery {delivery} --warehouse {warehouse}")
    run(f"build --warehouse {warehouse}")
    assert Warehouse(spark, str(warehouse)).read("fct_api_requests_sf").count() == 2000

    cost_lines = sorted(run(f"costs --warehouse {warehouse}").splitlines())
    rerun_lines = sorted(
        run(f"run --delivery {delivery} --warehouse {warehouse}").splitlines()
    )
    assert rerun_lines == cost_lines and any(
        "industry_snowflake" in line for line in cost_lines
    )
    assert "|18 " in run(
        f"forecast --warehouse {warehouse} --catalog {catalog} --months 18"
    )


def test_exit_code_distinguishes_failed_checks_from_invalid_settings(
    run, tmp_path, small_dir
):
    build_output = run(
        f"build --data {small_dir} --warehouse {tmp_path}", EXIT_CHECKS_FAILED
    )
    assert "accepted_http_status" in build_output
    load_error = run(
        f"load --delivery {tmp_path}/typo --warehouse {tmp_path}", EXIT_REFUSED
    )
    assert "no delivery" in load_error
    assert "does not exist" in run(
        f"query usage_stats --data {tmp_path}/typo", EXIT_REFUSED
    )

    delivery = write_files(tmp_path / "delivery", malformed_files())
    inspect_output = run(f"inspect --delivery {delivery}", EXIT_CHECKS_FAILED)
    assert "missing" in inspect_output and "malformed" in inspect_output


def test_preset_forecast_runs_without_telemetry(run, tmp_path, small_dir):
    catalog = f"{small_dir}/model_catalog.parquet"
    output = run(
        f"forecast --presets --months 1 --warehouse {tmp_path} --catalog {catalog}"
    )
    assert "STARTUP" in output and "HYPERSCALE" in output and "OBSERVED" not in output


def test_merges_and_streams_share_a_warehouse(spark, run, tmp_path, small_dir):
    warehouse_arg = f"--warehouse {tmp_path}/warehouse"
    events_dir = tmp_path / "feed"
    events_dir.mkdir()
    shutil.copyfile(
        f"{small_dir}/request_events.parquet", events_dir / "events.parquet"
    )
    run(f"build --data {small_dir} {warehouse_arg} --force", EXIT_CHECKS_FAILED)
    run(
        f"merge {warehouse_arg} --events {events_dir} --user-changes {small_dir}/user_changes.parquet"
    )
    run(f"stream hourly-usage --source {events_dir} --data {small_dir} {warehouse_arg}")
    run(f"stream sessions --source {events_dir} {warehouse_arg}")

    assert "industry_star" in run(f"costs {warehouse_arg}")
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    assert warehouse.progress == {"hourly_model_usage": 0, "user_sessions": 0}
    assert (
        not warehouse.read("fct_api_requests")
        .filter("merge_action = 'inserted'")
        .isEmpty()
    )


def test_every_query_is_documented():
    docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in all_queries() if f"| `{name}` |" not in docs] == []


def test_queries_can_be_listed_and_results_saved(spark, run, tmp_path, small_dir):
    listing = run("list")
    assert all(name in listing for name in all_queries())
    assert "m-fast" in run(
        f"query cost_by_model --data {small_dir} --warehouse {tmp_path}"
    )
    assert "cost_by_model" in Warehouse(spark, str(tmp_path)).tables
