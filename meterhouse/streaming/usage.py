"""Streaming usage aggregates, updated incrementally with each micro-batch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from meterhouse.forecasting.calibration import derive_forecast_inputs
from meterhouse.functions.aggregates import alias_columns, sum_columns
from meterhouse.functions.clock import (
    HOUR,
    MINUTE,
    day_of,
    period_number,
    period_start,
    interval_seconds,
)
from meterhouse.functions.keys import date_key
from meterhouse.functions.requests import is_failure, token_cost, total_tokens
from meterhouse.ingest.catalog import PRICES
from meterhouse.operators.joins import join_lookup, semi_join_batch
from meterhouse.sources.scratch import materialize
from meterhouse.sources.warehouse import Snapshot
from meterhouse.streaming.feed import is_on_time
from meterhouse.streaming.sink import WarehouseSink, add_to_daily_sums

HOURLY_USAGE = "hourly_model_usage"
REJECTED_EVENTS = "set_aside_events"
SESSIONS = "user_sessions"
BASELINES = "industry_baselines"
SESSION_GAP_SECONDS = 30 * MINUTE

_SEEN_USERS = "baseline_users"
_INDUSTRY_DAYS = "baseline_days"
_TOKENS = ["tokens_input", "tokens_output"]


def hourly_model_usage(
    events: DataFrame, sink: WarehouseSink, models: DataFrame
) -> None:
    """Incrementally aggregate event counts, errors, tokens and cost per model and hour.

    Events that fail the on-time check or reference an unknown model go to ``set_aside_events``.
    """
    warehouse = sink.warehouse
    prices = models.select("model_id", *PRICES)
    reason = when(~is_on_time(), "not_on_time").when(isnull(PRICES[0]), "unknown_model")
    measures = {"n_events": count("*"), "n_errors": count_if(is_failure())}

    def stage_batch(batch: DataFrame) -> list[Snapshot]:
        enriched = join_lookup(batch, prices, "model_id", "left", spread_by="event_id")
        batch_totals = (
            enriched.filter(reason.isNull())
            .fillna(0, _TOKENS)
            .withColumn("hour_start", period_start("request_timestamp", HOUR))
            .groupBy("hour_start", "model_id", *PRICES)
            .agg(*alias_columns(measures), *sum_columns(*_TOKENS))
            .withColumn("cost_usd", token_cost().cast("decimal(32,10)"))
            .withColumn("date_key", date_key("hour_start"))
            .drop(*PRICES)
        )
        hourly_totals, partitions = add_to_daily_sums(
            warehouse, HOURLY_USAGE, batch_totals, ["hour_start", "model_id"]
        )
        rejected = enriched.select(*batch.columns, reason.alias("reason")).dropna(
            subset="reason"
        )
        return [
            warehouse.stage_partitions(
                HOURLY_USAGE, hourly_totals, "date_key", partitions
            ),
            warehouse.stage_append(REJECTED_EVENTS, rejected),
        ]

    sink.publish_events(HOURLY_USAGE, events, events.columns, stage_batch)


def user_sessions(
    events: DataFrame, sink: WarehouseSink, gap: int = SESSION_GAP_SECONDS
) -> None:
    """Sessionize events per user, ending a session after more than ``gap`` seconds of inactivity.

    Open sessions are included. Events in the same ``gap``-second time bucket always share a
    session, so they are pre-aggregated per bucket to keep the sort small even for skewed users.
    Only stored sessions within ``gap`` of the time range of a user's new events are merged again;
    the rest are not rewritten.
    """
    warehouse = sink.warehouse

    def stage_batch(batch: DataFrame) -> list[Snapshot]:
        event_time = col("request_timestamp")
        buckets = materialize(
            batch.groupBy(
                "user_id", period_number("request_timestamp", gap).alias("slot")
            )
            .agg(
                F.min(event_time).alias("started_at"),
                F.max(event_time).alias("ended_at"),
                count("*").alias("n_events"),
                count_if(is_failure()).alias("n_errors"),
                F.sum(total_tokens()).alias("total_tokens"),
            )
            .withColumn("date_key", date_key("ended_at"))
            .drop("slot")
        )
        merge_bounds = buckets.groupBy("user_id").agg(
            (F.min("started_at") - interval_seconds(gap)).alias("since"),
            (F.max("ended_at") + interval_seconds(gap)).alias("until"),
        )
        stored_partitions = warehouse.partitions(SESSIONS)
        min_date_key = (
            stored_partitions and merge_bounds.agg(F.min(date_key("since"))).first()[0]
        )
        partitions = [
            day for day in stored_partitions if min_date_key and day >= min_date_key
        ]
        affected_sessions = (
            semi_join_batch(
                warehouse.read_partitions(SESSIONS, buckets.schema, partitions),
                buckets,
                "user_id",
            )
            .join(merge_bounds, "user_id")
            .filter("ended_at >= since AND started_at <= until")
            .select(buckets.columns)
        )
        merged = _merge_sessions(buckets.union(affected_sessions), gap)
        key_columns = ["user_id", "started_at", "date_key"]
        return [
            warehouse.stage_delta(
                SESSIONS, merged, key_columns, removed=affected_sessions
            )
        ]

    valid_events = (
        events.filter(is_on_time()).dropna(subset="user_id").fillna(0, _TOKENS)
    )
    required_columns = ["user_id", "request_timestamp", "http_status", *_TOKENS]
    sink.publish_events(SESSIONS, valid_events, required_columns, stage_batch)


def industry_baselines(
    events: DataFrame, sink: WarehouseSink, users: DataFrame
) -> None:
    """Incrementally update each industry's forecast inputs, calibrated on all events to date.

    Previously seen users are persisted, so distinct user counts stay exact without a full
    recount. The remaining state is one row per industry and day.
    """
    warehouse = sink.warehouse
    sum_exprs = sum_columns("n_requests", "n_users", *_TOKENS)

    def stage_batch(batch: DataFrame) -> list[Snapshot]:
        activity = materialize(
            batch.groupBy("user_id", "day")
            .agg(count("*").alias("n_requests"), *sum_columns(*_TOKENS))
            .join(
                semi_join_batch(users.select("user_id", "industry"), batch, "user_id"),
                "user_id",
            )
        )
        batch_users = activity.groupBy("user_id", "industry").agg(
            F.min("day").alias("day")
        )
        seen_users = semi_join_batch(
            warehouse.read(_SEEN_USERS, batch_users.schema), activity, "user_id"
        )
        new_users = materialize(batch_users.join(seen_users, "user_id", "left_anti"))
        batch_totals = (
            activity.unionByName(new_users.withColumn("n_users", lit(1)), True)
            .groupBy("industry", "day")
            .agg(*sum_exprs)
        )
        history = batch_totals.unionByName(
            warehouse.read(_INDUSTRY_DAYS, batch_totals.schema)
        )
        daily_snapshot = warehouse.stage(
            _INDUSTRY_DAYS, history.groupBy("industry", "day").agg(*sum_exprs)
        )
        n_days = count("*").alias("n_days")
        industry_totals = (
            warehouse.read_snapshot(daily_snapshot)
            .groupBy("industry")
            .agg(*sum_exprs, n_days)
        )
        return [
            warehouse.stage_append(_SEEN_USERS, new_users),
            daily_snapshot,
            warehouse.stage(BASELINES, _to_baselines(industry_totals)),
        ]

    required_columns = ["user_id", "day", *_TOKENS]
    valid_events = events.withColumn("day", day_of("request_timestamp")).dropna(
        subset=required_columns
    )
    sink.publish_events(BASELINES, valid_events, required_columns, stage_batch)


def _merge_sessions(sessions: DataFrame, gap: int) -> DataFrame:
    """Merge each user's partial sessions that overlap or are at most ``gap`` seconds apart."""
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "after_pause", col("started_at") - prev_max_end > interval_seconds(gap)
        )
        .withColumn("session", count_if("after_pause").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *sum_columns("n_events", "n_errors", "total_tokens"),
            F.max("date_key").alias("date_key"),
        )
        .drop("session")
    )


def _to_baselines(industry_totals: DataFrame) -> DataFrame:
    return industry_totals.withColumns(derive_forecast_inputs()).select(
        "industry",
        col("n_requests").alias("n_events"),
        "mau",
        col("n_days").alias("window_days"),
        "requests_per_user_day",
        "avg_input_tokens",
        "avg_output_tokens",
    )
