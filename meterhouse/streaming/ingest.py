"""Streaming ingestion of CSV files into the raw table and gateway events into the fact table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, zeroifnull

from meterhouse.functions.aggregates import total_usd
from meterhouse.ingest import records
from meterhouse.plans.merge import stage_request_merge
from meterhouse.sources.deliveries import with_line_numbers, with_positions
from meterhouse.sources.schemas import API_REQUESTS
from meterhouse.sources.tables import RawTables
from meterhouse.sources.warehouse import Snapshot, Warehouse
from meterhouse.streaming.sink import WarehouseSink

REQUEST_QUARANTINE = f"{API_REQUESTS.name}_quarantine"


def load_request_files(
    lines: DataFrame,
    sink: WarehouseSink,
    restore_source: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Append each incoming file's valid lines to ``api_requests`` and quarantine the rest.

    ``lines`` comes from ``deliveries.read_line_stream``. Keys are not checked across files. If
    files arrive in parts, each with a header, ``restore_source`` recovers the original
    ``file_name`` and ``line_no``.
    """

    def parse_batch(batch: DataFrame) -> DataFrame:
        return records.parse_lines(with_positions(batch), API_REQUESTS)

    def stage_batch(parsed: DataFrame) -> list[Snapshot]:
        classified = records.classify_lines(with_line_numbers(parsed))
        classified = restore_source(classified) if restore_source else classified
        append = sink.warehouse.stage_append
        return [
            append(API_REQUESTS.name, records.accepted_rows(classified, API_REQUESTS)),
            append(REQUEST_QUARANTINE, records.rejected_lines(classified)),
        ]

    sink.publish("request_files", lines, stage_batch, prepare=parse_batch)


def file_summary(warehouse: Warehouse) -> DataFrame:
    """Return loaded and quarantined line counts, total cost and request time range per file."""
    schema = API_REQUESTS.schema.add("file_name", "string")
    loaded = warehouse.read(API_REQUESTS.name, schema)
    lines = loaded.union(warehouse.read(REQUEST_QUARANTINE, schema))
    return lines.groupBy("file_name").agg(
        count("request_id").alias("n_loaded"),
        count_if(isnull("request_id")).alias("n_quarantined"),
        total_usd(zeroifnull("cost_usd")).alias("loaded_cost_usd"),
        F.min("request_timestamp").alias("first_request_at"),
        F.max("request_timestamp").alias("last_request_at"),
    )


def ingest_facts(events: DataFrame, sink: WarehouseSink, raw: RawTables) -> None:
    """Upsert the latest valid event for each request into the star schema's fact table.

    The merge compares event versions with the stored rows, so it needs no streaming state and
    handles late, duplicate and out-of-order events. Each batch reloads the current accounts and
    prices, and writes only the changed requests.
    """

    def stage_batch(batch: DataFrame) -> list[Snapshot]:
        return stage_request_merge(sink.warehouse, batch, raw.reopened())

    sink.publish("facts", events, stage_batch)
