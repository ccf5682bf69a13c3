"""Streaming alerts on the event feed. Each job maintains a table with one row per alert."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit, struct

from meterhouse.analytics.reliability import is_unhealthy
from meterhouse.domain import RATE_LIMITS
from meterhouse.functions.aggregates import sum_columns, total_usd
from meterhouse.functions.cases import map_column_values
from meterhouse.functions.clock import MINUTE, period_start, interval_seconds
from meterhouse.functions.keys import date_key, month_key
from meterhouse.functions.requests import is_server_error
from meterhouse.ingest.events import with_prices
from meterhouse.operators.joins import semi_join_batch
from meterhouse.operators.ordered import window_in_blocks, split_timelines
from meterhouse.operators.sizing import broadcast_if_small
from meterhouse.sources.scratch import materialize
from meterhouse.sources.warehouse import Snapshot, Warehouse
from meterhouse.streaming.feed import is_on_time
from meterhouse.streaming.ledger import (
    LedgerBatch,
    distinct_values,
    time_partition_columns,
)
from meterhouse.streaming.sink import WarehouseSink, add_to_daily_sums

ERROR_ALERTS = "error_rate_alerts"
RATE_ALERTS = "rate_limit_alerts"
SPEND_ALERTS = "spend_alerts"
MONTHLY_SPEND = "monthly_spend"
SPEND_THRESHOLDS_USD = (Decimal("0.1"), Decimal(1), Decimal(10), Decimal(100))

_ERROR_WINDOWS = "error_rate_windows"
_MINUTE_REQUESTS = "rate_limit_requests"
_CHARGES = "spend_charges"
_QUARTER_HOUR_SECONDS = 15 * MINUTE
_ACCOUNT_MONTH_KEYS = ["user_id", "month_key"]
_ARRIVAL_ORDER = ["received_at", "event_id"]


def error_rate_alerts(events: DataFrame, sink: WarehouseSink) -> None:
    """Alert on high server error rates per model, in one-hour windows sliding every 15 minutes.

    An alert is emitted as soon as its window qualifies, and retracted if late-arriving successes
    bring the rate back below the threshold.
    """
    warehouse = sink.warehouse
    window_starts = array(
        *(
            col("quarter") - interval_seconds(offset * _QUARTER_HOUR_SECONDS)
            for offset in range(4)
        )
    )

    def stage_batch(batch: DataFrame) -> list[Snapshot]:
        counts = (
            batch.groupBy(
                "model_id",
                period_start("request_timestamp", _QUARTER_HOUR_SECONDS).alias(
                    "quarter"
                ),
            )
            .agg(
                count("*").alias("n_events"),
                count_if(is_server_error()).alias("n_errors"),
            )
            .select(
                "model_id",
                explode(window_starts).alias("window_start"),
                "n_events",
                "n_errors",
            )
            .withColumn("date_key", date_key("window_start"))
        )
        totals, days = add_to_daily_sums(
            warehouse, _ERROR_WINDOWS, counts, counts.columns[:2]
        )
        staged_windows = warehouse.stage_partitions(
            _ERROR_WINDOWS, totals, "date_key", days
        )
        error_rate = (col("n_errors") / col("n_events")).alias("error_rate")
        alerts = totals.filter(is_unhealthy("n_events", "n_errors"))
        alerts = alerts.select(*counts.columns[:-1], error_rate, "date_key")
        return [
            staged_windows,
            warehouse.stage_partitions(ERROR_ALERTS, alerts, "date_key", days),
        ]

    required_cols = ["model_id", "request_timestamp", "http_status"]
    valid_events = events.filter(is_on_time()).dropna(subset=required_cols)
    sink.publish_events(ERROR_ALERTS, valid_events, required_cols, stage_batch)


def rate_limit_alerts(events: DataFrame, sink: WarehouseSink, users: DataFrame) -> None:
    """Alert when a user exceeds their tier's rate limit in a one-minute tumbling window.

    Deduplicating request IDs within each minute handles both corrections and redeliveries.
    """
    warehouse = sink.warehouse
    window_keys = ["user_id", "minute_start"]

    def stage_batch(batch: DataFrame) -> list[Snapshot]:
        ledger_batch = LedgerBatch(
            warehouse, _MINUTE_REQUESTS, batch, batch.columns, "minute_start"
        )
        candidates = materialize(
            ledger_batch.fresh.select(*window_keys, lit(1).alias("n_fresh"))
            .union(ledger_batch.known.select(*window_keys, lit(0)))
            .groupBy(window_keys)
            .agg(count("*").alias("n_requests"), *sum_columns("n_fresh"))
            .filter(
                (col("n_fresh") > 0) & (col("n_requests") > min(RATE_LIMITS.values()))
            )
        )
        alerts = (
            candidates.join(semi_join_batch(users, candidates, "user_id"), "user_id")
            .withColumn(
                "rate_limit_rpm", map_column_values("billing_tier", RATE_LIMITS)
            )
            .filter("n_requests > rate_limit_rpm")
            .select(*window_keys, "billing_tier", "rate_limit_rpm", "n_requests")
            .withColumn("date_key", date_key("minute_start"))
        )
        return [
            ledger_batch.stage(),
            warehouse.stage_delta(RATE_ALERTS, alerts, [*window_keys, "date_key"]),
        ]

    requests = (
        events.filter(is_on_time())
        .withColumn("minute_start", period_start("request_timestamp", MINUTE))
        .select(*window_keys, "request_id")
        .dropna()
    )
    sink.publish(
        RATE_ALERTS, requests, stage_batch, prepare=lambda batch: batch.distinct()
    )


def spend_alerts(
    events: DataFrame,
    sink: WarehouseSink,
    models: DataFrame,
    thresholds: Sequence[Decimal] = SPEND_THRESHOLDS_USD,
) -> None:
    """Alert once per threshold, on the first event at which a user's monthly spend reaches it.

    Totals are stored in the ``monthly_spend`` table and loaded into each batch as opening
    balances. Per-user streaming state would route all of a high-volume user's events to one task.

    Spend accumulates in arrival order, regardless of file order. After an out-of-order event, only
    the later events are reprocessed, and alerts that reference them are corrected in place.
    """
    warehouse = sink.warehouse
    arrival_key = struct(*_ARRIVAL_ORDER)
    is_later = arrival_key > col("since")

    def stage_batch(batch: DataFrame) -> list[Snapshot]:
        charges = materialize(
            with_prices(batch, models, spread_by="event_id")
            .dropna(subset="cost_usd")
            .select(
                *_ACCOUNT_MONTH_KEYS,
                *_ARRIVAL_ORDER,
                col("cost_usd").alias("spend_usd")
            )
        )
        months = distinct_values(charges, "month_key")
        accounts = materialize(
            charges.groupBy(_ACCOUNT_MONTH_KEYS).agg(F.min(arrival_key).alias("since"))
        )

        def join_accounts(df: DataFrame) -> DataFrame:
            return df.join(broadcast_if_small(accounts), _ACCOUNT_MONTH_KEYS)

        balances = warehouse.read_partitions(
            MONTHLY_SPEND, _sum_monthly_spend(charges).schema, months
        )
        balances = join_accounts(balances).drop("since")
        later_charges = join_accounts(_read_charges_since(warehouse, charges)).filter(
            is_later
        )
        later_charges = later_charges.select(charges.columns)
        opening_balances = _sum_monthly_spend(
            balances.union(
                later_charges.select(*_ACCOUNT_MONTH_KEYS, -col("spend_usd"))
            )
        )
        ledger = materialize(
            charges.union(later_charges).unionByName(
                opening_balances, allowMissingColumns=True
            )
        )

        crossings = _first_threshold_crossings(ledger, thresholds)
        alert_keys = ["user_id", "threshold_usd", "month_key"]
        existing_alerts = join_accounts(
            warehouse.read_partitions(SPEND_ALERTS, crossings.schema, months)
        )
        upserts = crossings.join(
            existing_alerts.filter(~is_later), alert_keys, "left_anti"
        ).select(crossings.columns)
        closing_balances = _sum_monthly_spend(
            charges.unionByName(balances, allowMissingColumns=True)
        )
        charge_records = charges.select(*time_partition_columns("received_at"), "*")
        return [
            warehouse.stage_append(_CHARGES, charge_records, "date_key"),
            warehouse.stage_delta(MONTHLY_SPEND, closing_balances, _ACCOUNT_MONTH_KEYS),
            warehouse.stage_delta(
                SPEND_ALERTS,
                upserts,
                alert_keys,
                removed=existing_alerts.filter(is_later),
            ),
        ]

    required_cols = [*_ACCOUNT_MONTH_KEYS, "model_id", "tokens_input", "tokens_output"]
    billable_events = events.withColumn(
        "month_key", month_key("request_timestamp")
    ).dropna(subset=required_cols)
    sink.publish_events(SPEND_ALERTS, billable_events, required_cols, stage_batch)


def _read_charges_since(warehouse: Warehouse, charges: DataFrame) -> DataFrame:
    """Read the stored charges received in or after the earliest hour in ``charges``."""
    charge_records = charges.select(*time_partition_columns("received_at"), "*")
    stored_days = warehouse.partitions(_CHARGES)
    first_hour = (
        charge_records.agg(F.min("hour_key")).first()[0] if stored_days else None
    )
    days = [day for day in stored_days if first_hour and day >= first_hour // 100]
    stored_charges = warehouse.read_partitions(_CHARGES, charge_records.schema, days)
    return stored_charges.filter(col("hour_key") >= first_hour)


def _sum_monthly_spend(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy(_ACCOUNT_MONTH_KEYS).agg(
        total_usd("spend_usd").alias("spend_usd")
    )


def _first_threshold_crossings(
    ledger: DataFrame, thresholds: Sequence[Decimal]
) -> DataFrame:
    """Return the first charge to reach each threshold, per user and month.

    Opening balances have a null timestamp, so they sort first.
    """
    blocks = split_timelines(ledger, "user_id", *_ARRIVAL_ORDER)
    charge = col("spend_usd")
    total = col("total")
    threshold = col("threshold_usd")
    threshold_array = array(*(lit(usd).cast("decimal(10,2)") for usd in thresholds))
    return (
        window_in_blocks(
            blocks,
            _ACCOUNT_MONTH_KEYS,
            col("block"),
            _ARRIVAL_ORDER,
            running={"total": charge},
        )
        .dropna(subset="event_id")
        .withColumn("threshold_usd", explode(threshold_array))
        .filter((total - charge < threshold) & (threshold <= total))
        .withColumn("spend_usd", total.cast("decimal(22,6)"))
        .groupBy(*_ACCOUNT_MONTH_KEYS, "threshold_usd")
        .agg(F.min(struct(*_ARRIVAL_ORDER, "spend_usd")).alias("first"))
        .select("*", "first.*")
        .select(*_ACCOUNT_MONTH_KEYS, threshold, "event_id", "received_at", "spend_usd")
    )
