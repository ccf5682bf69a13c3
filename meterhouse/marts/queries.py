"""Staging, calendar and history queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.clock import day_of
from meterhouse.marts import history
from meterhouse.marts.calendar import build_calendar
from meterhouse.marts.staging import build_staging_tables
from meterhouse.sources.schemas import USER_CHANGES
from meterhouse.sources.tables import RawTables, read_table
from meterhouse.sources.warehouse import Warehouse


def stg_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests staging view: all raw rows, with the twelve declared columns."""
    return build_staging_tables(RawTables.read(spark, data_dir)).requests


def stg_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users staging view: all raw rows, with the six declared columns."""
    return build_staging_tables(RawTables.read(spark, data_dir)).users


def calendar_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contiguous date dimension covering all request and signup dates."""
    raw = RawTables.read(spark, data_dir)
    request_dates = raw.requests.select(day_of("request_timestamp"))
    return build_calendar(raw.users.select("signup_date").union(request_dates))


def user_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's billing tier history to a temporary warehouse and return it."""
    users = RawTables.read(spark, data_dir).users
    periods = history.build_tier_history(
        users, read_table(spark, data_dir, USER_CHANGES)
    )
    return Warehouse.temporary(spark).replace("user_tier_history", periods)


def cost_by_tier_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly cost by the billing tier in effect at request time."""
    raw = RawTables.read(spark, data_dir)
    changes = read_table(spark, data_dir, USER_CHANGES)
    return history.cost_by_effective_tier(raw.requests, raw.users, changes)
