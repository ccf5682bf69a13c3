"""Build the marts from the raw tables, optionally gated by data quality checks."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from meterhouse.errors import IntegrityError
from meterhouse.marts import dimensions, specs
from meterhouse.marts.facts import facts_for
from meterhouse.marts.staging import register_views, build_staging_tables
from meterhouse.operators.sizing import fits_broadcast
from meterhouse.quality.suite import (
    run_declared_checks,
    find_failing_rows,
    find_row_violations,
    build_quality_report,
)
from meterhouse.session import run_concurrently
from meterhouse.sources.scratch import ZSTD_WRITE_OPTIONS, materialize, scratch_scope
from meterhouse.sources.spec import TableSpec
from meterhouse.sources.tables import RawTables
from meterhouse.sources.warehouse import (
    Snapshot,
    Warehouse,
    has_enough_rows_per_file,
    limit_split_size,
)

QUALITY_REPORT = "quality_report"
QUALITY_OFFENDERS = "quality_offenders"

_DIMENSION_BUILDERS: dict[str, Callable[[RawTables], DataFrame]] = {
    specs.DIM_USERS.name: lambda raw: dimensions.build_user_dimension(raw.users),
    specs.DIM_MODELS.name: lambda raw: dimensions.build_model_dimension(raw.models),
    specs.DIM_ENDPOINTS.name: lambda raw: dimensions.build_endpoint_dimension(
        raw.endpoints
    ),
    specs.DIM_DATE.name: lambda raw: raw.dates,
    specs.DIM_BILLING_TIERS.name: lambda raw: dimensions.build_tier_dimension(
        raw.users.sparkSession
    ),
    specs.DIM_COMPANIES.name: lambda raw: dimensions.company_dimension(raw.users),
    specs.DIM_USERS_SNOWFLAKE.name: lambda raw: dimensions.build_normalised_user_dimension(
        raw.users
    ),
}


class BuildResult(NamedTuple):
    """The stored data quality report and whether all checks passed."""

    report: DataFrame
    passed: bool


def build_tables(
    warehouse: Warehouse, raw: RawTables, table_specs: Sequence[TableSpec]
) -> None:
    """Rebuild the given mart tables, such as ``STAR_TABLES``, validating only their schemas."""
    staging = build_staging_tables(raw)
    if any(spec.name not in _DIMENSION_BUILDERS for spec in table_specs):
        register_views(staging)
    if specs.STAR_FACT in table_specs and specs.HELD_FACTS.name in warehouse.tables:
        table_specs = [
            *(spec for spec in table_specs if spec != specs.HELD_FACTS),
            specs.HELD_FACTS,
        ]
    warehouse.publish(*_stage_tables(warehouse, staging, table_specs).values())


def build_user_hierarchy(warehouse: Warehouse, raw: RawTables) -> None:
    """Rebuild the snowflake user, company and tier dimensions if all user foreign keys resolve."""
    table_specs = (
        specs.DIM_BILLING_TIERS,
        specs.DIM_COMPANIES,
        specs.DIM_USERS_SNOWFLAKE,
    )
    snapshots = _stage_tables(warehouse, build_staging_tables(raw), table_specs)
    mart_dfs = {
        name: warehouse.read_snapshot(snapshot) for name, snapshot in snapshots.items()
    }
    checks = run_declared_checks(
        [specs.DIM_USERS_SNOWFLAKE], mart_dfs, kinds=["relationship"]
    )
    if failed_check := checks.filter("not passed").first():
        raise IntegrityError(
            f"{failed_check.table_name} fails {failed_check.check_name}"
        )
    warehouse.publish(*snapshots.values())


def build_and_validate(
    warehouse: Warehouse, raw: RawTables, gate: bool = True
) -> BuildResult:
    """Build both marts, run all data quality checks on the output, and publish the report.

    With ``gate``, the new marts replace the published ones only if every check passed. Either
    way, ``quality_offenders`` is overwritten with the rows that failed this build's checks.
    """
    staging = build_staging_tables(raw)
    views = register_views(staging)
    snapshots = _stage_tables(
        warehouse, staging, [*specs.MART_TABLES, specs.HELD_FACTS]
    )
    mart_dfs = {
        name: warehouse.read_snapshot(snapshot) for name, snapshot in snapshots.items()
    }

    tables = views | mart_dfs
    with scratch_scope():
        violations = materialize(
            find_row_violations(tables), options=ZSTD_WRITE_OPTIONS
        )
        report_snapshot = warehouse.stage(
            QUALITY_REPORT, build_quality_report(tables, violations)
        )
        report = warehouse.read_snapshot(report_snapshot)
        failed_checks = {
            (row.table_name, row.check_name)
            for row in report.filter("not passed").collect()
        }
        failures_snapshot = warehouse.stage(
            QUALITY_OFFENDERS, find_failing_rows(tables, failed_checks, violations)
        )
    warehouse.publish(
        report_snapshot,
        failures_snapshot,
        *(() if failed_checks and gate else snapshots.values()),
    )
    return BuildResult(report, not failed_checks)


def _stage_tables(
    warehouse: Warehouse, staging: RawTables, table_specs: Sequence[TableSpec]
) -> dict[str, Snapshot]:
    """Stage the dimensions, then build and stage the facts against those dimension snapshots."""
    snapshots: dict[str, Snapshot] = {}

    def read_staged_table(name: str) -> DataFrame:
        return warehouse.read_snapshot(snapshots[name])

    def stage_dimension(spec: TableSpec) -> Snapshot:
        return warehouse.stage(
            spec.name, spec.enforce(_DIMENSION_BUILDERS[spec.name](staging))
        )

    dimension_specs = [spec for spec in table_specs if spec.name in _DIMENSION_BUILDERS]
    fact_specs = [spec for spec in table_specs if spec.name not in _DIMENSION_BUILDERS]
    with scratch_scope(), limit_split_size(warehouse.spark):
        for snapshot in run_concurrently(
            warehouse.spark, stage_dimension, dimension_specs
        ):
            snapshots[snapshot.table] = snapshot
        for snapshot in _stage_facts(warehouse, staging, fact_specs, read_staged_table):
            snapshots[snapshot.table] = snapshot
    return snapshots


def _stage_facts(
    warehouse: Warehouse,
    staging: RawTables,
    fact_specs: Sequence[TableSpec],
    read_dimension: Callable[[str], DataFrame],
) -> list[Snapshot]:
    """Stage the fact tables, sharing the request scans needed to plan their writes.

    If a user dimension is too large to broadcast, the distinct user ids in the requests are
    materialized once. Both marts hold nearly the same facts, so the first one's layout determines
    the write strategy for both. Held requests are only a fraction of each date partition, so they
    are always shuffled.
    """
    mart_specs = [spec for spec in fact_specs if spec != specs.HELD_FACTS]
    user_id_dfs = (
        read_dimension(spec.foreign_keys["user_key"]).select("user_id")
        for spec in mart_specs
    )
    request_user_ids = None
    if len(fact_specs) > 1 and not all(map(fits_broadcast, user_id_dfs)):
        request_user_ids = materialize(staging.requests.select("user_id").distinct())

    def build_fact(spec: TableSpec) -> tuple[str, DataFrame]:
        return spec.name, spec.enforce(
            facts_for(spec, staging.requests, read_dimension, request_user_ids)
        )

    fact_dfs = dict(run_concurrently(warehouse.spark, build_fact, fact_specs))
    is_large = bool(mart_specs) and not fits_broadcast(staging.requests)
    is_date_clustered = is_large and has_enough_rows_per_file(
        fact_dfs[mart_specs[0].name], mart_specs[0].partition_by
    )

    def stage_fact(spec: TableSpec) -> Snapshot:
        in_place = is_date_clustered and spec in mart_specs
        return warehouse.stage(
            spec.name, fact_dfs[spec.name], spec.partition_by, in_place=in_place
        )

    return run_concurrently(warehouse.spark, stage_fact, fact_specs)
