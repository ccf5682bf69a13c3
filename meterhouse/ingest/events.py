"""Validate and price raw gateway request events, which have at-least-once delivery."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, get, lit

from meterhouse.functions.cases import missing_column_reason
from meterhouse.functions.requests import billed_cost, total_tokens
from meterhouse.ingest.catalog import PRICES
from meterhouse.operators.joins import join_lookup
from meterhouse.quality.orphans import PARENT_TABLES, with_missing_parents
from meterhouse.sources.schemas import REQUEST_EVENTS
from meterhouse.sources.scratch import ZSTD_WRITE_OPTIONS, materialize
from meterhouse.sources.spec import TableSpec
from meterhouse.sources.tables import RawTables


class ValidationResult(NamedTuple):
    """Accepted rows, and rejected rows to quarantine with a ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def with_prices(rows: DataFrame, models: DataFrame, spread_by: str) -> DataFrame:
    """Add ``tokens_total`` and ``cost_usd``, rounding the cost once to six decimal places.

    Failed requests are also billed. The cost for an unknown model is null, never zero.
    """
    prices_df = models.select("model_id", *PRICES)
    billing_columns = {"tokens_total": total_tokens(), "cost_usd": billed_cost()}
    priced_df = join_lookup(rows, prices_df, "model_id", "left", spread_by=spread_by)
    return priced_df.withColumns(billing_columns).drop(*PRICES)


def price_events(events: DataFrame, models: DataFrame) -> ValidationResult:
    """Price and deduplicate events, rejecting those without token counts or a known model."""
    priced_df = with_prices(events, models, spread_by="event_id")
    is_unpriced = col("cost_usd").isNull()
    missing_reason = missing_column_reason(
        ["model_id", "tokens_input", "tokens_output"]
    )
    reason = coalesce(missing_reason, lit("unknown_model"))
    output_columns = [
        "event_id",
        "request_id",
        "model_id",
        "tokens_input",
        "tokens_output",
    ]
    return ValidationResult(
        priced_df.filter(~is_unpriced)
        .select(*output_columns, "tokens_total", "cost_usd")
        .distinct(),
        _to_quarantine_rows(priced_df.filter(is_unpriced), reason).distinct(),
    )


def validate_events(
    events: DataFrame, raw: RawTables, parents: Sequence[TableSpec] = PARENT_TABLES
) -> ValidationResult:
    """Deduplicate events and check completeness and referential integrity against ``parents``.

    Deduplication runs on read, so a caller that aggregates the events shuffles only once.
    """
    first_missing_parent = get("missing_parents", 0)
    reason = coalesce(
        missing_column_reason(events.columns),
        concat(lit("not_in_"), first_missing_parent),
    )
    checked_df = with_missing_parents(events, raw, "event_id", parents).withColumn(
        "reason", reason
    )
    materialized_df = materialize(
        checked_df.drop("missing_parents"), options=ZSTD_WRITE_OPTIONS
    )
    is_valid = col("reason").isNull()
    return ValidationResult(
        materialized_df.filter(is_valid).drop("reason").distinct(),
        _to_quarantine_rows(
            materialized_df.filter(~is_valid), col("reason")
        ).distinct(),
    )


def _to_quarantine_rows(events: DataFrame, reason: Column) -> DataFrame:
    return events.select(*REQUEST_EVENTS.columns, reason.alias("reason"))
