"""Query wrappers that run each batch job in a temporary warehouse and return its output."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.ingest.catalog import read_catalog_from_dir
from meterhouse.marts import specs
from meterhouse.marts.mart import (
    requests_with_industries,
    read_snowflake_mart,
    read_star_mart,
)
from meterhouse.operators.joins import join_lookup
from meterhouse.plans import build, end_to_end, export, load, merge, pricing
from meterhouse.sources.schemas import (
    API_REQUESTS,
    LANDING_LINES,
    REQUEST_EVENTS,
    USER_CHANGES,
)
from meterhouse.sources.scratch import scratch_folder
from meterhouse.sources.spec import TableSpec
from meterhouse.sources.tables import RawTables, read_table, table_path
from meterhouse.sources.warehouse import Warehouse


def raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each landed file atomically into the raw tables and return one report row per file."""
    return load.load_files_atomically(
        Warehouse.temporary(spark), table_path(data_dir, LANDING_LINES)
    )


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star mart's user dimension."""
    return _build_warehouse(spark, data_dir, specs.DIM_USERS).read(specs.DIM_USERS.name)


def dim_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the company dimension, with one industry per company name."""
    return _build_warehouse(spark, data_dir, specs.DIM_COMPANIES).read(
        specs.DIM_COMPANIES.name
    )


def dim_users_snowflake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the normalised user dimension, validating its company and tier foreign keys."""
    warehouse = Warehouse.temporary(spark)
    build.build_user_hierarchy(warehouse, RawTables.read_as_stored(spark, data_dir))
    return warehouse.read(specs.DIM_USERS_SNOWFLAKE.name)


def star_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star mart and return its facts."""
    return _build_warehouse(spark, data_dir, *specs.STAR_TABLES).read(
        specs.STAR_FACT.name
    )


def snowflake_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the snowflake mart and return its facts, with each user's company and tier keys."""
    warehouse = _build_warehouse(spark, data_dir, *specs.SNOWFLAKE_TABLES)
    user_foreign_keys = list(specs.DIM_USERS_SNOWFLAKE.foreign_keys)
    users = warehouse.read(specs.DIM_USERS_SNOWFLAKE.name).select(
        "user_key", *user_foreign_keys
    )
    facts = warehouse.read(specs.SNOWFLAKE_FACT.name)
    joined = join_lookup(facts, users, "user_key", spread_by="request_id")
    return joined.select(*facts.columns, *user_foreign_keys)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both marts with the quality gate and return the results of all 145 checks."""
    raw = RawTables.read_as_stored(spark, data_dir)
    return build.build_and_validate(Warehouse.temporary(spark), raw).report


def warehouse_build_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both marts with the quality gate and return the checks that block publication."""
    failed_checks = quality_report(spark, data_dir).filter("not passed")
    return failed_checks.select("table_name", "check_name", "n_failures")


def quality_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both marts with the quality gate and return the failing rows for each check."""
    warehouse = Warehouse.temporary(spark)
    build.build_and_validate(warehouse, RawTables.read_as_stored(spark, data_dir))
    return warehouse.read(build.QUALITY_OFFENDERS)


def warehouse_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files, build both marts, and return the three cost breakdowns."""
    delivery_dir = table_path(data_dir, LANDING_LINES)
    return end_to_end.run_warehouse(
        spark, delivery_dir, scratch_folder(spark, "warehouse")
    )


def csv_snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw tables as CSV, read them back, and return requests joined to their accounts."""
    output_dir = scratch_folder(spark, "export")
    export.export_snapshot(spark, RawTables.read(spark, data_dir), output_dir)
    exported = export.read_export(spark, output_dir)
    account_columns = ["company_name", "industry", "signup_date"]
    accounts = exported.users.select("user_id", *account_columns)
    joined = join_lookup(
        exported.requests, accounts, "user_id", "left", spread_by="request_id"
    )
    return joined.select(*API_REQUESTS.columns, *account_columns)


def fact_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star mart, merge the gateway events into it, and return the merged facts."""
    warehouse = _build_warehouse(spark, data_dir, *specs.STAR_TABLES)
    merge.merge_request_events(warehouse, read_table(spark, data_dir, REQUEST_EVENTS))
    return merge.read_merged_facts(warehouse).select(
        *specs.STAR_FACT.columns, "merge_action"
    )


def dim_users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension, apply the account changes to it, and return the result."""
    warehouse = _build_warehouse(spark, data_dir, specs.DIM_USERS)
    merge.merge_user_changes(warehouse, read_table(spark, data_dir, USER_CHANGES))
    return warehouse.read(specs.DIM_USERS.name)


def marts_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both marts, apply account changes and events to them, and return the star's facts."""
    warehouse = _build_warehouse(spark, data_dir, *specs.MART_TABLES, specs.HELD_FACTS)
    change_feeds = (
        read_table(spark, data_dir, spec) for spec in (USER_CHANGES, REQUEST_EVENTS)
    )
    merge.refresh_marts(warehouse, *change_feeds)
    return requests_with_industries(
        read_star_mart(warehouse), read_snowflake_mart(warehouse)
    )


def price_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both marts, restate them with the catalog's prices, and return every adjustment."""
    warehouse = _build_warehouse(spark, data_dir, *specs.MART_TABLES)
    raw = RawTables.read(spark, data_dir)
    adjustments = pricing.restate_prices(
        warehouse, raw, read_catalog_from_dir(spark, data_dir)
    )
    old_cost = adjustments["old_cost_usd"].cast(API_REQUESTS.types["cost_usd"])
    return adjustments.withColumn("old_cost_usd", old_cost)


def _build_warehouse(
    spark: SparkSession, data_dir: str, *table_specs: TableSpec
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    build.build_tables(
        warehouse, RawTables.read_as_stored(spark, data_dir), table_specs
    )
    return warehouse
