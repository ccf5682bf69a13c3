"""Read and deduplicate the hand-edited pricing catalog. Later lines override earlier ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from meterhouse.errors import CatalogError
from meterhouse.functions.cases import missing_column_reason
from meterhouse.operators.sets import latest_per_key
from meterhouse.sources.files import Location
from meterhouse.sources.schemas import API_MODELS, MODEL_CATALOG
from meterhouse.sources.scratch import inline_or_materialize
from meterhouse.sources.tables import table_path

PRICES = ["cost_per_input_token", "cost_per_output_token"]
_ACTIVE_MODEL_COLUMNS = ["model_id", "model_family", *PRICES, "display_label"]
_PRICE_LIST_REQUIRED_COLUMNS = ["model_id", "model_family", *PRICES, "context_window_k"]

# Truthy values of the active flag, matched ignoring case and surrounding whitespace.
_ACTIVE_FLAGS = ("true", "1", "yes")


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalog from Parquet or the hand-edited CSV file."""
    if not Location(spark, path).exists():
        raise CatalogError(f"there is no pricing catalog at {path}")
    if not path.endswith(".csv"):
        return spark.read.parquet(path)
    # A multi-line CSV file is read as a single split, so the IDs are consecutive in file order.
    raw_df = spark.read.csv(path, header=True, escape='"', multiLine=True)
    raw_df = raw_df.withColumn("line_no", monotonically_increasing_id() + 2)
    present_fields = [
        (name, dtype)
        for name, dtype in MODEL_CATALOG.types.items()
        if name in raw_df.columns
    ]
    return raw_df.select(*(col(name).try_cast(dtype) for name, dtype in present_fields))


def read_catalog_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog from the input data directory."""
    return read_catalog(spark, table_path(data_dir, MODEL_CATALOG))


def active_models(catalog: DataFrame) -> DataFrame:
    """Return the latest priced, active line per model, ignoring any later inactive lines."""
    _require_columns(catalog, [*_ACTIVE_MODEL_COLUMNS, "is_active"])
    active_df = catalog.dropna(subset=["model_id", *PRICES]).filter(_is_active())
    return inline_or_materialize(
        _get_latest_line_per_model(active_df).select(_ACTIVE_MODEL_COLUMNS)
    )


def require_active_models(catalog: DataFrame) -> DataFrame:
    """Return ``active_models``, raising ``CatalogError`` if there are none."""
    active_df = active_models(catalog)
    if active_df.isEmpty():
        raise CatalogError("the pricing catalog has no active model")
    return active_df


def latest_prices(catalog: DataFrame) -> DataFrame:
    """Return the latest input and output prices per model, including inactive models."""
    return _get_latest_line_per_model(
        catalog.dropna(subset=["model_id", *PRICES])
    ).select("model_id", *PRICES)


def build_price_list(catalog: DataFrame) -> DataFrame:
    """Build the warehouse model table from each model's latest complete line, even if retired."""
    return (
        _get_latest_complete_lines(catalog)
        .withColumn("is_active", _is_active())
        .select(API_MODELS.columns)
    )


def get_excluded_lines(catalog: DataFrame) -> DataFrame:
    """Return the incomplete or superseded lines excluded from the price list."""
    reason = coalesce(
        missing_column_reason(_PRICE_LIST_REQUIRED_COLUMNS), lit("superseded")
    )
    excluded_df = catalog.join(
        _get_latest_complete_lines(catalog), "line_no", "left_anti"
    )
    return excluded_df.select("line_no", "model_id", reason.alias("reason"))


def traffic_weights(catalog: DataFrame) -> DataFrame:
    """Return ``model_id`` and ``weight``, summing positive traffic weights across its lines."""
    weighted_df = catalog.filter(
        col("model_id").isNotNull() & (col("traffic_weight") > 0)
    )
    return inline_or_materialize(
        weighted_df.groupBy("model_id").agg(F.sum("traffic_weight").alias("weight"))
    )


def _get_latest_complete_lines(catalog: DataFrame) -> DataFrame:
    _require_columns(catalog, API_MODELS.columns)
    return _get_latest_line_per_model(
        catalog.dropna(subset=_PRICE_LIST_REQUIRED_COLUMNS)
    )


def _get_latest_line_per_model(lines: DataFrame) -> DataFrame:
    return latest_per_key(lines, "model_id", ["line_no"])


def _is_active() -> Column:
    flag = coalesce(col("is_active").cast("string"), lit(""))
    return flag.rlike(rf"(?i)^\s*(?:{'|'.join(_ACTIVE_FLAGS)})\s*\z")


def _require_columns(catalog: DataFrame, required_columns: Sequence[str]) -> None:
    if missing := [
        name for name in ["line_no", *required_columns] if name not in catalog.columns
    ]:
        raise CatalogError(f"the pricing catalog lacks {', '.join(missing)}")
