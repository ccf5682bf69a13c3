"""Data quality queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.ingest.catalog import read_catalog_from_dir
from meterhouse.marts.mart import star_view, read_snowflake_mart, read_star_mart
from meterhouse.marts.specs import MART_TABLES
from meterhouse.operators.sets import union_labelled
from meterhouse.plans.build import build_tables
from meterhouse.quality import (
    checks,
    distributions,
    freshness,
    headers,
    orphans,
    reconcile,
)
from meterhouse.sources.schemas import (
    API_REQUESTS,
    API_USERS,
    LANDING_LINES,
    MODEL_CATALOG,
    REQUEST_EVENTS,
    USER_CHANGES,
)
from meterhouse.sources.tables import RawTables, read_table
from meterhouse.sources.warehouse import Warehouse


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in the gateway feed's required fields."""
    required = [name for name in REQUEST_EVENTS.columns if name in API_REQUESTS.columns]
    return checks.find_null_fields(
        read_table(spark, data_dir, REQUEST_EVENTS), "event_id", required
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the feeds and the catalog."""
    unique_keys = [
        (REQUEST_EVENTS, ["event_id", "request_id"]),
        (USER_CHANGES, ["change_id"]),
        (MODEL_CATALOG, ["model_id"]),
    ]
    violations = {
        spec.name: checks.find_duplicate_values(
            read_table(spark, data_dir, spec), columns
        )
        for spec, columns in unique_keys
    }
    return union_labelled(violations, "table_name")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statuses, tiers and regions that are not among their accepted values."""
    violations = {
        spec.name: checks.find_unaccepted_values(
            read_table(spark, data_dir, spec), spec.accepted
        )
        for spec in (API_REQUESTS, API_USERS)
    }
    return union_labelled(violations, "table_name")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that the marts would drop, and the dimension that each fails to match."""
    return orphans.find_foreign_key_violations(RawTables.read(spark, data_dir))


def check_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the requests and cost that four dimension joins would drop or duplicate."""
    return orphans.dimension_fanouts(
        RawTables.read(spark, data_dir), read_catalog_from_dir(spark, data_dir)
    )


def check_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed files whose header differs from their table's declared columns."""
    return headers.header_drift(read_table(spark, data_dir, LANDING_LINES))


def check_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate telemetry, accounts and the catalog against their expected statistical bounds."""
    raw = RawTables.read(spark, data_dir)
    return distributions.run_distribution_checks(
        raw.requests, raw.users, read_catalog_from_dir(spark, data_dir)
    )


def reconcile_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows whose billed cost differs from the cost computed from the price list."""
    return reconcile.find_cost_mismatches(star_view(RawTables.read(spark, data_dir)))


def reconcile_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both marts, and return one row if their fact tables differ in row count or cost."""
    warehouse = Warehouse.temporary(spark)
    build_tables(warehouse, RawTables.read(spark, data_dir), MART_TABLES)
    return reconcile.mart_disagreement(
        read_star_mart(warehouse), read_snowflake_mart(warehouse)
    )


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the gateway feed's hourly volume, redeliveries, lateness and high-water mark."""
    return freshness.hourly_freshness(read_table(spark, data_dir, REQUEST_EVENTS))
