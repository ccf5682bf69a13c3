"""Query wrappers that replay the archived feed through a streaming job and return its table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterhouse.marts.specs import STAR_FACT
from meterhouse.sources.schemas import REQUEST_EVENTS
from meterhouse.sources.tables import RawTables, table_path
from meterhouse.sources.warehouse import Warehouse
from meterhouse.streaming import alerts, ingest, usage
from meterhouse.streaming.replay import replay


def stream_fact_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table built from validated, priced events, with one row per request."""
    job = partial(ingest.ingest_facts, raw=RawTables.read(spark, data_dir))
    facts = _replay_and_read(spark, data_dir, job, STAR_FACT.name)
    return facts.select("request_id", "event_id", *STAR_FACT.columns[1:])


def stream_hourly_model_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event, error, token and cost totals per model and hour."""
    job = partial(
        usage.hourly_model_usage, models=RawTables.read(spark, data_dir).models
    )
    return _replay_and_read(spark, data_dir, job, usage.HOURLY_USAGE).drop("date_key")


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, splitting on inactivity gaps of over 30 minutes."""
    return _replay_and_read(spark, data_dir, usage.user_sessions, usage.SESSIONS).drop(
        "date_key"
    )


def stream_usage_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast inputs for each industry, recalibrated as events arrive."""
    job = partial(usage.industry_baselines, users=RawTables.read(spark, data_dir).users)
    return _replay_and_read(spark, data_dir, job, usage.BASELINES)


def stream_error_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hour sliding windows in which a model's server error rate reached 20%."""
    error_alerts = _replay_and_read(
        spark, data_dir, alerts.error_rate_alerts, alerts.ERROR_ALERTS
    )
    return error_alerts.drop("date_key")


def stream_rate_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes in which a user exceeded their tier's rate limit."""
    job = partial(alerts.rate_limit_alerts, users=RawTables.read(spark, data_dir).users)
    return _replay_and_read(spark, data_dir, job, alerts.RATE_ALERTS).drop("date_key")


def stream_spend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events at which a user's monthly spend first reached 0.1, 1, 10 and 100 USD."""
    job = partial(alerts.spend_alerts, models=RawTables.read(spark, data_dir).models)
    return _replay_and_read(spark, data_dir, job, alerts.SPEND_ALERTS)


def _replay_and_read(
    spark: SparkSession, data_dir: str, job: Callable, table: str
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    replay(warehouse, table_path(data_dir, REQUEST_EVENTS), job)
    return warehouse.read(table)
