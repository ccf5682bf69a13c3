"""Tests comparing each query with its reference SQL and checking its write and result plans."""

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from meterhouse import plain_sql
from meterhouse.queries import all_queries
from meterhouse.session import overriding
from tests.compare import assert_same_table, run_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if plain_sql.has_statement(name)]
UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")


def final_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def check_against_sql(spark, name: str, data_dir: str) -> DataFrame:
    result = QUERIES[name](spark, data_dir)
    assert_same_table(result, run_sql(plain_sql.load_statement(name), data_dir))
    return result


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_query_matches_plain_sql(spark, request, monkeypatch, folder, name):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(final_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    plans.append(
        final_plan(check_against_sql(spark, name, request.getfixturevalue(folder)))
    )
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        for plan in plans
        if operator in plan
    ]


@pytest.mark.parametrize(
    "name",
    [
        "check_relationships",
        "cost_by_industry_snowflake",
        "marts_incremental_refresh",
        "star_mart_build",
    ],
)
def test_query_needs_no_broadcast(spark, awkward_dir, no_broadcasts, name):
    assert "Broadcast" not in final_plan(check_against_sql(spark, name, awkward_dir))


@pytest.mark.parametrize(
    "name",
    [
        "cost_by_tier_as_of",
        "duplicate_billing",
        "peak_concurrency",
        "rate_limit_breaches",
        "retry_chains",
        "stream_spend_alerts",
    ],
)
def test_query_handles_timestamp_skew(spark, flooded_dir, name):
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        check_against_sql(spark, name, flooded_dir)


@pytest.mark.parametrize(
    "name",
    [
        "calendar_build",
        "calibrated_forecast",
        "check_distributions",
        "check_join_fanout",
        "cost_cube",
        "reconcile_marts",
        "recurring_revenue_bridge",
        "spend_concentration",
        "stream_user_sessions",
        "traffic_drift",
        "usage_stats",
    ],
)
def test_query_without_any_traffic(spark, idle_dir, name):
    check_against_sql(spark, name, idle_dir)


@pytest.mark.parametrize(
    "name", sorted(set(QUERIES) - set(QUERIES_WITH_SQL) - {"quality_report"})
)
def test_estimate_without_any_traffic_is_empty(spark, idle_dir, name):
    assert QUERIES[name](spark, idle_dir).collect() == []


def test_cost_query_prunes_unused_columns(spark, small_dir):
    result = QUERIES["cost_by_industry_star"](spark, small_dir)
    scans = [line for line in final_plan(result).splitlines() if "FileScan" in line]
    assert len(scans) == 5
    assert not [
        scan for scan in scans if "tokens_input" in scan or "company_name" in scan
    ]
