"""Resampling queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.randomness import DEFAULT_SEED, RandomColumnGenerator
from meterhouse.ingest.catalog import read_catalog_from_dir, traffic_weights
from meterhouse.sources.tables import RawTables
from meterhouse.synthetic import resampling


def assign_weighted_category(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each request a model sampled using the catalog's planned traffic weights."""
    requests = RawTables.read(spark, data_dir).requests.select("request_id", "model_id")
    weights = traffic_weights(read_catalog_from_dir(spark, data_dir))
    return resampling.assign_models(
        requests, weights, RandomColumnGenerator("request_id", seed)
    )


def assign_weighted_key(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each request a user sampled from all accounts, weighted by billing tier."""
    raw = RawTables.read(spark, data_dir)
    requests = raw.requests.select("request_id")
    return resampling.assign_users(
        requests, raw.users, RandomColumnGenerator("request_id", seed)
    )


def sample_weighted_seasonal(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a third of requests, favouring peak hours and weekdays, numbered in time order."""
    requests = RawTables.read(spark, data_dir).requests.select(
        "request_id", "request_timestamp"
    )
    return resampling.seasonal_sample(
        requests, requests.count() // 3, "request_id", seed
    )
