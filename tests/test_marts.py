"""Tests for mart builds, the data quality gate and incremental refreshes."""

import hashlib
from collections import Counter
from datetime import date, datetime
from uuid import uuid4

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from meterhouse import plain_sql
from meterhouse.analytics import cost, dashboard, usage
from meterhouse.errors import IntegrityError, SchemaDriftError
from meterhouse.ingest.catalog import read_catalog_from_dir
from meterhouse.marts import dimensions, specs
from meterhouse.marts.calendar import build_calendar
from meterhouse.marts.mart import (
    requests_with_industries,
    read_snowflake_mart,
    read_star_mart,
)
from meterhouse.operators.sizing import BROADCAST_LIMIT_SETTING
from meterhouse.plans import build, end_to_end, merge, pricing
from meterhouse.quality.checks import find_orphaned_rows
from meterhouse.quality.queries import reconcile_marts
from meterhouse.quality.suite import CHECK_KINDS, run_declared_checks
from meterhouse.session import overriding
from meterhouse.sources import warehouse as storage
from meterhouse.sources.schemas import REQUEST_EVENTS, USER_CHANGES
from meterhouse.sources.tables import RawTables, literal_table, read_table
from tests.compare import assert_same_table, sorted_rows, run_sql
from tests.datasets import calendar_rows, clean_tables, write_tables


@pytest.fixture
def clean(spark, tmp_path) -> RawTables:
    return RawTables.read(spark, write_tables(tmp_path / "clean", clean_tables()))


@pytest.fixture
def busy(spark, tmp_path) -> RawTables:
    """Return the clean tables with each request replicated 10,000 times under unique IDs."""
    tables = clean_tables()
    rows = tables["api_requests"]
    tables["api_requests"] = [
        (f"{key}_{n}", *rest) for key, *rest in rows for n in range(10_000)
    ]
    return RawTables.read(spark, write_tables(tmp_path / "busy", tables))


def collect_stage_metrics(spark, job) -> list:
    sc, group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stage_ids = {
        stage for info in jobs for stage in info.stageIds if tracker.getStageInfo(stage)
    }
    return [store.lastStageAttempt(stage) for stage in stage_ids]


def count_shuffled_rows(spark, job) -> int:
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, job)
    )


def count_input_scans(df, job) -> int:
    """Return the job's total input records as a rounded multiple of the row count of `df`."""
    rows_read = sum(
        stage.inputRecords() for stage in collect_stage_metrics(df.sparkSession, job)
    )
    return round(rows_read / df.count())


def make_correction_event(spark, request_id: str, ts: datetime, event_id: int = 1):
    event = (
        event_id,
        ts,
        request_id,
        "u1",
        "m-fast",
        "/v1/chat",
        ts,
        1,
        5,
        1,
        200,
        False,
    )
    return literal_table(spark, [event], REQUEST_EVENTS.schema)


def override_columns(raw: RawTables, table: str, **columns: str) -> RawTables:
    tables = raw.by_name()
    tables[table] = tables[table].withColumns(
        {name: expr(sql) for name, sql in columns.items()}
    )
    return RawTables(lambda spec: tables[spec.name])


def test_quality_gate_publishes_valid_marts_and_preserves_them_on_failure(
    spark, warehouse, clean
):
    report, passed = build.build_and_validate(warehouse, clean)
    names = [row.check_name for row in report.collect()]
    kinds = Counter(
        next((k for k in CHECK_KINDS if name.startswith(k)), "other") for name in names
    )
    assert kinds == {
        "not_null": 103,
        "unique": 20,
        "accepted": 10,
        "relationship": 10,
        "other": 2,
    }
    assert passed and spark.table("stg_api_requests").count() == 12
    published = {spec.name: warehouse.tables[spec.name] for spec in specs.MART_TABLES}

    inflated_cost = (
        "cast(cost_usd + if(request_id = 'r1', 0.000002, 0.000001) AS decimal(12,6))"
    )
    overbilled = override_columns(clean, "api_requests", cost_usd=inflated_cost)
    assert not build.build_and_validate(warehouse, overbilled).passed
    failures = warehouse.read(build.QUALITY_REPORT).filter("not passed")
    assert sorted_rows(failures) == [("fct_api_requests", "cost_reconciles", 1, False)]
    violations = warehouse.read(build.QUALITY_OFFENDERS)
    assert sorted_rows(violations) == [
        ("fct_api_requests", "cost_reconciles", "r1", "0.002252")
    ]
    assert published.items() <= warehouse.tables.items()


def test_dimensions_preserve_all_rows_and_rebuild_is_idempotent(warehouse, clean):
    def build_and_collect() -> dict[str, list]:
        build.build_tables(warehouse, clean, specs.MART_TABLES)
        return {
            spec.name: sorted_rows(warehouse.read(spec.name))
            for spec in specs.MART_TABLES
        }

    def add_surrogate_keys(rows: list[tuple]) -> list[tuple]:
        return sorted((hashlib.md5(row[0].encode()).hexdigest(), *row) for row in rows)

    stored, raw = build_and_collect(), clean_tables()
    for name in ("users", "models", "endpoints"):
        assert stored[f"dim_{name}"] == add_surrogate_keys(raw[f"api_{name}"])
    assert stored["dim_date"] == raw["calendar_days"]
    assert stored["dim_companies"] == add_surrogate_keys(
        [("Harbour Works", "Legal", "Small", "US")]
    )
    assert stored["dim_billing_tiers"] == add_surrogate_keys(
        [
            ("Free", 0, 60, False),
            ("Starter", 25, 300, False),
            ("Pro", 100, 1000, True),
            ("Enterprise", 500, 5000, True),
        ]
    )
    assert stored["fct_api_requests_sf"] == stored["fct_api_requests"]
    assert build_and_collect() == stored


def test_build_rejects_schema_drift(warehouse, clean):
    drifted = override_columns(
        clean, "api_users", signup_date="cast(signup_date AS string)"
    )
    with pytest.raises(
        SchemaDriftError, match="dim_users: signup_date is string, not date"
    ):
        build.build_tables(warehouse, drifted, specs.STAR_TABLES)
    assert not warehouse.tables

    renamed = clean.endpoints.withColumnRenamed("api_version", "version")
    assert specs.DIM_ENDPOINTS.drift(renamed.schema) == [
        "endpoint_key is missing",
        "api_version is missing",
        "version is not declared",
    ]


def test_users_with_orphaned_company_keys_are_not_published(
    warehouse, clean, monkeypatch
):
    original = dimensions.company_dimension
    monkeypatch.setattr(
        dimensions, "company_dimension", lambda users: original(users).limit(0)
    )
    with pytest.raises(IntegrityError, match="relationship_company_key"):
        build.build_user_hierarchy(warehouse, clean)
    assert not warehouse.tables


def test_each_check_kind_counts_failing_rows(spark):
    spec = specs.DIM_USERS_SNOWFLAKE
    day = date(2025, 1, 1)
    users = [
        ("k1", "u1", "known", "tier", day, "eu-west"),
        ("k1", "u2", "lost", "tier", None, "mars"),
        ("k1", None, "lost", "tier", day, None),
        ("k2", None, None, "tier", day, "eu-west"),
    ]
    tables = {
        spec.name: literal_table(spark, users, spec.schema),
        "dim_companies": literal_table(
            spark, [("known",), ("idle",)], "company_key string"
        ),
        "dim_billing_tiers": literal_table(
            spark, [("tier",)] * 2, "billing_tier_key string"
        ),
    }
    failed = run_declared_checks([spec], tables).filter("not passed")
    assert {row.check_name: row.n_failures for row in failed.collect()} == {
        "unique_user_key": 3,
        "not_null_user_id": 2,
        "not_null_company_key": 1,
        "not_null_signup_date": 1,
        "not_null_region": 1,
        "accepted_region": 1,
        "relationship_company_key": 2,
    }
    assert (
        find_orphaned_rows(
            tables[spec.name], tables["dim_companies"], "company_key"
        ).count()
        == 2
    )


def test_calendar_covers_leap_day_and_year_boundaries(spark):
    bounds = literal_table(
        spark, [(date(2025, 1, 3),), (date(2023, 12, 28),)], "day date"
    )
    assert sorted_rows(build_calendar(bounds)) == calendar_rows(date(2023, 12, 28), 373)


def test_reports_on_materialized_mart_match_plain_sql(spark, warehouse, awkward_dir):
    build.build_tables(warehouse, RawTables.read(spark, awkward_dir), specs.STAR_TABLES)
    star = read_star_mart(warehouse)
    reports = {
        "cost_cube": cost.cost_cube,
        "usage_stats": usage.usage_stats,
        "deprecated_usage": usage.deprecated_usage,
        "executive_daily_metrics": dashboard.daily_metrics,
    }
    for name, report in reports.items():
        assert_same_table(
            report(star), run_sql(plain_sql.load_statement(name), awkward_dir)
        )


def test_event_merge_is_order_independent_and_idempotent(spark, warehouse, awkward_dir):
    raw = RawTables.read(spark, awkward_dir)
    events = read_table(spark, awkward_dir, REQUEST_EVENTS)
    build.build_tables(warehouse, raw, specs.STAR_TABLES)
    for batch_filter in ("received_at >= '2026-01-01'", "received_at < '2026-02-01'"):
        merge.merge_request_events(warehouse, events.filter(batch_filter))
    merged = warehouse.tables[specs.STAR_FACT.name]
    merge.merge_request_events(warehouse, events)

    assert warehouse.tables[specs.STAR_FACT.name].folders == merged.folders
    expected = run_sql(plain_sql.load_statement("fact_incremental_merge"), awkward_dir)
    assert_same_table(
        merge.read_merged_facts(warehouse).select(expected.schema.names), expected
    )
    rejected = warehouse.read(merge.REJECTED_EVENTS).collect()
    assert len({row.event_id for row in rejected}) == len(rejected)
    assert {"missing_user_id", "not_in_calendar_days"} < {
        row.reason for row in rejected
    }


def test_date_correction_rewrites_only_old_and_new_partitions(spark, warehouse, clean):
    build.build_tables(warehouse, clean, specs.STAR_TABLES)
    folders_before = set(warehouse.tables[specs.STAR_FACT.name].folders)
    ts = datetime(2026, 1, 6)
    correction = (
        1,
        ts,
        "r0",
        "u1",
        "m-fast",
        "/v1/chat",
        ts,
        1,
        2**31 - 1,
        1,
        500,
        False,
    )
    merge.merge_request_events(
        warehouse, literal_table(spark, [correction], REQUEST_EVENTS.schema)
    )

    written = set(warehouse.tables[specs.STAR_FACT.name].folders) - folders_before
    assert sorted(folder[-8:] for folder in written) == ["20260101", "20260106"]
    counts = (
        merge.read_merged_facts(warehouse)
        .groupBy("merge_action", "tokens_total")
        .count()
    )
    assert sorted_rows(counts) == [("kept", 110, 11), ("updated", 2**31, 1)]


def test_merge_writes_each_partition_once_without_shuffling_unchanged_facts(
    spark, warehouse, busy, no_broadcasts
):
    build.build_tables(warehouse, busy, specs.STAR_TABLES)
    events = make_correction_event(spark, "r0_0", datetime(2026, 1, 2))
    assert (
        0
        < count_shuffled_rows(
            spark, lambda: merge.merge_request_events(warehouse, events)
        )
        < 5000
    )
    assert not [
        path for path in warehouse.unused_builds() if specs.STAR_FACT.name in path
    ]
    counts = merge.read_merged_facts(warehouse).groupBy("merge_action").count()
    assert sorted_rows(counts) == [("kept", 119_999), ("updated", 1)]


def test_merge_compacts_streaming_deltas(spark, warehouse, clean):
    build.build_tables(warehouse, clean, specs.STAR_TABLES)
    stream_events = make_correction_event(spark, "r0", datetime(2026, 1, 6))
    warehouse.publish(*merge.stage_request_merge(warehouse, stream_events, clean))
    merge.merge_request_events(
        warehouse, make_correction_event(spark, "r99", datetime(2026, 1, 3), 2)
    )

    assert not warehouse.tables[specs.STAR_FACT.name].deltas
    counts = merge.read_merged_facts(warehouse).groupBy("merge_action").count()
    assert sorted_rows(counts) == [("inserted", 1), ("kept", 11), ("updated", 1)]


def test_user_change_merge_is_order_independent(spark, warehouse, awkward_dir):
    changes = read_table(spark, awkward_dir, USER_CHANGES)
    build.build_tables(warehouse, RawTables.read(spark, awkward_dir), [specs.DIM_USERS])
    for batch_filter in ("is_deleted", "true", "NOT is_deleted"):
        merge.merge_user_changes(warehouse, changes.filter(batch_filter))

    expected = run_sql(plain_sql.load_statement("dim_users_upsert"), awkward_dir)
    assert_same_table(warehouse.read(specs.DIM_USERS.name), expected)
    rejected = warehouse.read(merge.REJECTED_USER_CHANGES).collect()
    assert len({row.change_id for row in rejected}) == len(rejected) > 0


def test_failed_build_reports_duplicates_nulls_and_orphaned_keys(
    warehouse, clean, monkeypatch
):
    original = dimensions.company_dimension
    monkeypatch.setattr(
        dimensions, "company_dimension", lambda users: original(users).limit(0)
    )
    null_flag = "if(request_id = 'r5', NULL, safety_flag)"
    duplicate_id = "if(request_id = 'r1', 'r0', request_id)"
    invalid = override_columns(
        clean, "api_requests", request_id=duplicate_id, safety_flag=null_flag
    )
    assert not build.build_and_validate(warehouse, invalid).passed

    company_key = hashlib.md5(b"Harbour Works").hexdigest()
    expected = [
        ("dim_users_sf", "relationship_company_key", f"u{n}", company_key)
        for n in range(3)
    ]
    for table in ("fct_api_requests", "fct_api_requests_sf", "stg_api_requests"):
        expected += [(table, "not_null_safety_flag", "r5", None)]
        expected += [(table, "unique_request_id", "r0", "r0")] * 2
    assert sorted_rows(warehouse.read(build.QUALITY_OFFENDERS)) == expected


def test_quality_report_and_violations_share_input_scans(warehouse, busy):
    status = "cast(if(request_id = 'r1_0', 418, http_status) AS smallint)"
    inflated_cost = "cast(cost_usd + if(request_id = 'r2_0', 1, 0) AS decimal(12,6))"
    invalid = override_columns(
        busy, "api_requests", http_status=status, cost_usd=inflated_cost
    )
    # Scans: 4 to build, 3 each for row and key checks, 1 for pricing, 2 to reconcile the marts.
    assert (
        count_input_scans(
            busy.requests, lambda: build.build_and_validate(warehouse, invalid)
        )
        <= 13
    )
    violations = (
        warehouse.read(build.QUALITY_OFFENDERS).groupBy("check_name", "row_key").count()
    )
    expected = [("accepted_http_status", "r1_0", 3), ("cost_reconciles", "r2_0", 1)]
    assert sorted_rows(violations) == expected


def test_each_null_key_row_is_reported_once_per_failed_check(warehouse, clean):
    is_target = "request_id IN ('r1', 'r2')"
    status = f"cast(if({is_target}, 418, http_status) AS smallint)"
    null_id = f"if({is_target}, NULL, request_id)"
    invalid = override_columns(
        clean, "api_requests", http_status=status, request_id=null_id
    )
    report, _ = build.build_and_validate(warehouse, invalid)

    tables = ("fct_api_requests", "fct_api_requests_sf", "stg_api_requests")
    failed = [
        (t, name)
        for t in tables
        for name in ("accepted_http_status", "not_null_request_id")
    ]
    assert sorted_rows(report.filter("not passed")) == [
        (*check, 2, False) for check in failed
    ]
    expected = {
        (t, name, None, "418" if "status" in name else None): 2 for t, name in failed
    }
    assert (
        Counter(map(tuple, warehouse.read(build.QUALITY_OFFENDERS).collect()))
        == expected
    )


def test_reconciliation_detects_fan_out_in_one_fact_table(spark, tmp_path, monkeypatch):
    original = build.facts_for

    def duplicate_snowflake_facts(spec, *inputs):
        facts = original(spec, *inputs)
        return facts.union(facts) if spec == specs.SNOWFLAKE_FACT else facts

    monkeypatch.setattr(build, "facts_for", duplicate_snowflake_facts)
    (result,) = reconcile_marts(spark, write_tables(tmp_path, clean_tables())).collect()
    assert (result.star_rows, result.snowflake_rows) == (12, 24)


def test_deleted_user_is_excluded_from_cost_breakdowns_until_restored(
    spark, warehouse, clean
):
    def merge_and_count_requests(change_id: int, is_deleted: bool) -> list[int]:
        attributes = ("Pro", "Harbour Works", "Media", date(2025, 1, 1), "eu-west")
        change = (
            change_id,
            "u1",
            datetime(2026, 2, change_id),
            is_deleted,
            *attributes,
        )
        merge.merge_user_changes(
            warehouse, literal_table(spark, [change], USER_CHANGES.schema)
        )
        totals = (
            end_to_end.build_cost_breakdowns(warehouse)
            .groupBy("question")
            .sum("n_requests")
        )
        return [total for _, total in totals.collect()]

    build.build_tables(warehouse, clean, specs.MART_TABLES)
    report = cost.cost_by_company_industry(read_snowflake_mart(warehouse))
    assert (
        report._jdf.queryExecution().executedPlan().toString().count("hashpartitioning")
        == 1
    )
    assert merge_and_count_requests(1, is_deleted=True) == [8, 8, 8]
    assert merge_and_count_requests(2, is_deleted=False) == [12, 12, 12]


def test_mart_refresh_is_independent_of_batching(spark, warehouse, awkward_dir):
    changes = read_table(spark, awkward_dir, USER_CHANGES)
    events = read_table(spark, awkward_dir, REQUEST_EVENTS)
    tables = [*specs.MART_TABLES, specs.HELD_FACTS]
    build.build_tables(warehouse, RawTables.read(spark, awkward_dir), tables)
    merge.refresh_marts(
        warehouse, changes.filter("is_deleted"), events.filter("event_id % 2 = 0")
    )
    merge.refresh_marts(warehouse, changes, events)

    result = requests_with_industries(
        read_star_mart(warehouse), read_snowflake_mart(warehouse)
    )
    assert_same_table(
        result,
        run_sql(plain_sql.load_statement("marts_incremental_refresh"), awkward_dir),
    )


def test_build_and_refresh_do_not_shuffle_unchanged_facts(spark, warehouse, busy):
    def build_and_refresh() -> None:
        build.build_tables(warehouse, busy, specs.MART_TABLES)
        changes = literal_table(spark, [], USER_CHANGES.schema)
        merge.refresh_marts(
            warehouse,
            changes,
            make_correction_event(spark, "r0_0", datetime(2026, 1, 2)),
        )

    # The dimensions are below this broadcast threshold and the fact tables are above it.
    with overriding(spark, {BROADCAST_LIMIT_SETTING: "20000"}):
        assert 0 < count_shuffled_rows(spark, build_and_refresh) < 5000
    for spec in (specs.STAR_FACT, specs.SNOWFLAKE_FACT):
        daily_counts = sorted_rows(
            warehouse.read(spec.name).groupBy("date_key").count()
        )
        assert [count for _, count in daily_counts] == [39_999, 30_001, 40_000, 10_000]


def test_fact_tables_share_write_planning_scans(spark, warehouse, busy):
    tables = [*specs.MART_TABLES, specs.HELD_FACTS]
    changes = literal_table(spark, [], USER_CHANGES.schema)
    events = make_correction_event(spark, "r0_0", datetime(2026, 1, 1))
    with overriding(spark, {BROADCAST_LIMIT_SETTING: "20000"}):
        # One scan to inspect the partition layout, then one per table written.
        assert (
            count_input_scans(
                busy.requests, lambda: build.build_tables(warehouse, busy, tables)
            )
            == 4
        )
        # Both fact tables are validated in full. The changed partition is scanned for the key
        # lookup, for sizing and for two rewrites.
        partition = warehouse.read(specs.STAR_FACT.name).filter("date_key = 20260101")
        assert (
            count_input_scans(
                partition, lambda: merge.refresh_marts(warehouse, changes, events)
            )
            == 10
        )


def test_refresh_routes_edge_case_events_and_rewrites_only_affected_partitions(
    spark, warehouse, clean, no_broadcasts
):
    def make_event(
        event_id: int, request_id: str | None, user_id: str | None, day: int
    ) -> tuple:
        ts = datetime(2026, 1, day)
        return (
            event_id,
            ts,
            request_id,
            user_id,
            "m-fast",
            "/v1/chat",
            ts,
            1,
            5,
            1,
            200,
            False,
        )

    # Synthetic events: a duplicate, an unknown user, an unknown tier and null keys.
    events = [make_event(1, "twice", "u1", 2)] * 2 + [make_event(2, "stray", "u9", 5)]
    events += [
        make_event(3, "untiered", "u8", 6),
        make_event(4, None, "u1", 1),
        make_event(5, "r0", None, 1),
    ]
    attributes = ("Trial", "Harbour Works", "Media", date(2025, 1, 1), "eu-west")
    changes = [(1, "u8", datetime(2026, 2, 1), False, *attributes)] * 2
    with overriding(spark, {BROADCAST_LIMIT_SETTING: "20000"}):
        build.build_tables(warehouse, clean, [*specs.MART_TABLES, specs.HELD_FACTS])
    tables_before = warehouse.tables
    merge.refresh_marts(
        warehouse,
        literal_table(spark, changes, USER_CHANGES.schema),
        literal_table(spark, events, REQUEST_EVENTS.schema),
    )

    def summarize_refresh(table: str) -> tuple[int, list[str]]:
        written = set(warehouse.tables[table].folders) - set(
            tables_before[table].folders
        )
        return warehouse.read(table).count(), sorted(folder[-2:] for folder in written)

    expected = [(14, ["02", "06"]), (13, ["02"]), (1, ["05"])]
    assert [summarize_refresh(spec.name) for spec in specs.FACTS] == expected
    assert warehouse.read(merge.REJECTED_EVENTS).count() == 2


def test_interleaved_partition_values_yield_too_few_rows_per_file(spark):
    df = spark.range(0, 100_000, 1, 4)
    assert storage.has_enough_rows_per_file(df.selectExpr("id div 25000 AS day"), "day")
    assert not storage.has_enough_rows_per_file(df.selectExpr("id % 4 AS day"), "day")
    assert not storage.has_enough_rows_per_file(df.limit(0), "id")


def test_price_restatement_reconciles_with_adjustments_and_is_idempotent(
    spark, warehouse, clean, awkward_dir
):
    def sum_costs() -> list:
        facts = (
            warehouse.read(spec.name)
            for spec in (specs.STAR_FACT, specs.SNOWFLAKE_FACT)
        )
        return [df.agg(F.sum("cost_usd")).first()[0] for df in facts]

    mispriced = override_columns(
        clean, "api_requests", cost_usd="cast(0.5 AS decimal(12,6))"
    )
    build.build_tables(warehouse, mispriced, [*specs.MART_TABLES, specs.HELD_FACTS])
    adjustments = pricing.restate_prices(
        warehouse, mispriced, read_catalog_from_dir(spark, awkward_dir)
    )
    restated = sum_costs()
    assert (
        restated == [6 + sum(row.adjustment_usd for row in adjustments.collect())] * 2
    )
    rerun = pricing.restate_prices(
        warehouse, mispriced, read_catalog_from_dir(spark, awkward_dir)
    )
    assert (
        sorted_rows(rerun) == sorted_rows(adjustments) != [] and sum_costs() == restated
    )
