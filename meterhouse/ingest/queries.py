"""Ingestion queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.ingest import catalog, records
from meterhouse.operators.sets import row_counts
from meterhouse.plans import pricing
from meterhouse.plans.load import load_valid_lines
from meterhouse.sources.schemas import (
    API_MODELS,
    API_REQUESTS,
    API_USERS,
    LANDING_LINES,
    REQUEST_EVENTS,
)
from meterhouse.sources.spec import TableSpec
from meterhouse.sources.tables import RawTables, read_table, table_path
from meterhouse.sources.warehouse import Warehouse


def request_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed request lines into typed rows, quarantining invalid and duplicate lines."""
    return _load_typed_table(spark, data_dir, API_REQUESTS)


def user_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed account lines into typed rows, quarantining invalid and duplicate lines."""
    return _load_typed_table(spark, data_dir, API_USERS)


def load_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report constraint violations in landed files so the upstream producer can fix them."""
    return records.constraint_violations(read_table(spark, data_dir, LANDING_LINES))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw table for reconciliation against the source."""
    return row_counts(RawTables.read(spark, data_dir).by_name())


def catalog_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed price list from the pricing catalog, including retired models."""
    catalog_df = catalog.read_catalog_from_dir(spark, data_dir)
    return pricing.publish_price_list(Warehouse.temporary(spark), catalog_df)


def catalog_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active models with the prices and labels used in forecasts."""
    return catalog.require_active_models(catalog.read_catalog_from_dir(spark, data_dir))


def price_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total tokens and cost per gateway event, quarantining unpriced events."""
    return pricing.publish_priced_events(
        Warehouse.temporary(spark),
        read_table(spark, data_dir, REQUEST_EVENTS),
        read_table(spark, data_dir, API_MODELS),
    )


def _load_typed_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    load_valid_lines(warehouse, table_path(data_dir, LANDING_LINES), [spec])
    return warehouse.read(spec.name)
