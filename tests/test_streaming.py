"""Streaming jobs match the batch results regardless of batching, redelivery or failures."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from meterhouse import plain_sql
from meterhouse.errors import IntegrityError
from meterhouse.sources.deliveries import (
    is_readable,
    list_landed_files,
    read_line_stream,
)
from meterhouse.sources.schemas import REQUEST_EVENTS
from meterhouse.sources.tables import RawTables, literal_table, table_path
from meterhouse.sources.warehouse import Warehouse
from meterhouse.streaming import alerts, ingest, usage
from meterhouse.streaming.feed import read_feed
from meterhouse.streaming.replay import replay
from meterhouse.streaming.sink import WarehouseSink
from tests.compare import assert_same_table, sorted_rows, run_sql
from tests.datasets import (
    malformed_files,
    clean_tables,
    file_name_edge_cases,
    write_files,
    write_tables,
)

# Job name -> (output table, factory that builds the job from the raw tables).
JOBS = {
    "stream_fact_ingest": (
        "fct_api_requests",
        lambda raw: partial(ingest.ingest_facts, raw=raw),
    ),
    "stream_hourly_model_usage": (
        usage.HOURLY_USAGE,
        lambda raw: partial(usage.hourly_model_usage, models=raw.models),
    ),
    "stream_user_sessions": (usage.SESSIONS, lambda raw: usage.user_sessions),
    "stream_usage_baseline": (
        usage.BASELINES,
        lambda raw: partial(usage.industry_baselines, users=raw.users),
    ),
    "stream_error_rate_alerts": (
        alerts.ERROR_ALERTS,
        lambda raw: alerts.error_rate_alerts,
    ),
    "stream_rate_limit_alerts": (
        alerts.RATE_ALERTS,
        lambda raw: partial(alerts.rate_limit_alerts, users=raw.users),
    ),
    "stream_spend_alerts": (
        alerts.SPEND_ALERTS,
        lambda raw: partial(alerts.spend_alerts, models=raw.models),
    ),
}


class CrashingWarehouse(Warehouse):
    """Simulates a crash after a batch is published but before Spark commits it."""

    def publish(self, *snapshots, progress=None):
        super().publish(*snapshots, progress=progress)
        raise OSError("made-up crash")


class StreamingJobHarness:
    """Writes events to a feed directory and restarts the job to process each delivery."""

    def __init__(self, spark, folder: Path, job, compact_every: int = 100):
        self.spark = spark
        self.job = job
        self.compact_every = compact_every
        self.feed = folder / "feed"
        self.root = str(folder / "warehouse")
        self.feed.mkdir()

    def deliver(
        self, events: pa.Table, warehouse_cls: type[Warehouse] = Warehouse
    ) -> Warehouse:
        pq.write_table(events, self.feed / f"{len(list(self.feed.iterdir()))}.parquet")
        sink = WarehouseSink(
            warehouse_cls(self.spark, self.root), compact_every=self.compact_every
        )
        self.job(read_feed(self.spark, str(self.feed)), sink)
        sink.wait()
        return sink.warehouse


def make_events(spark, received_minute: int, *requests: tuple[int, int]) -> pa.Table:
    """Build test events for one user from (status, minutes after 23:00) pairs."""

    def to_timestamp(minute: int) -> datetime:
        return datetime(2026, 2, 1, 23) + timedelta(minutes=minute)

    rows = [
        (
            1000 * received_minute + n,
            to_timestamp(received_minute),
            f"r{n}",
            "u",
            "m",
            "/",
            to_timestamp(minute),
        )
        + (Decimal(1), 1, 1, status, False)
        for n, (status, minute) in enumerate(requests)
    ]
    return literal_table(spark, rows, REQUEST_EVENTS.schema).toArrow()


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_out_of_order_events_redelivery_crash_and_compaction(
    spark, tmp_path, medium_dir, name
):
    table, make_job = JOBS[name]
    harness = StreamingJobHarness(
        spark, tmp_path, make_job(RawTables.read(spark, medium_dir)), compact_every=3
    )
    events = pq.read_table(table_path(medium_dir, REQUEST_EVENTS))
    events = events.take(np.random.default_rng(0).permutation(events.num_rows))
    quarter = events.num_rows // 4

    harness.deliver(events[:quarter])
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        harness.deliver(events[quarter - 50 : 2 * quarter], CrashingWarehouse)
    harness.deliver(events[2 * quarter : 3 * quarter])
    warehouse = harness.deliver(events)

    expected = run_sql(plain_sql.load_statement(name), medium_dir)
    assert list(warehouse.progress.values()) == [3] and expected.num_rows > 0
    assert_same_table(warehouse.read(table).select(expected.schema.names), expected)


@pytest.mark.parametrize(
    "name",
    [
        "stream_fact_ingest",
        "stream_spend_alerts",
        "stream_user_sessions",
        "stream_usage_baseline",
    ],
)
def test_rows_written_per_batch_do_not_grow_with_state_size(spark, tmp_path, name):
    users = [
        (f"u{n}", "Pro", "Works", "Legal", date(2025, 1, 1), "eu-west")
        for n in range(2000)
    ]
    data_dir = write_tables(tmp_path / "data", clean_tables() | {"api_users": users})
    harness = StreamingJobHarness(
        spark, tmp_path, JOBS[name][1](RawTables.read(spark, data_dir))
    )

    def deliver_and_count_rows(event_ids: range) -> int:
        existing_files = set(Path(harness.root).rglob("*.parquet"))
        event_time = datetime(2026, 1, 2)
        request_fields = (
            "m-premium",
            "/v1/chat",
            event_time,
            Decimal(1),
            9000,
            9000,
            200,
            False,
        )
        events = [(n, event_time, f"r{n}", f"u{n}", *request_fields) for n in event_ids]
        harness.deliver(literal_table(spark, events, REQUEST_EVENTS.schema).toArrow())
        new_files = set(Path(harness.root).rglob("*.parquet")) - existing_files
        return sum(pq.read_metadata(path).num_rows for path in new_files)

    batches = [range(100), range(100, 110), range(110, 1100), range(1100, 1110)]
    _, small_state_writes, _, large_state_writes = map(deliver_and_count_rows, batches)
    assert 10 <= small_state_writes == large_state_writes < 100


def test_out_of_order_events_correct_spend_alert(spark, tmp_path):
    models = RawTables.read(
        spark, write_tables(tmp_path / "data", clean_tables())
    ).models
    harness = StreamingJobHarness(
        spark, tmp_path, partial(alerts.spend_alerts, models=models)
    )

    def deliver_and_get_alerts(event_id: int, minute: int, tokens: int) -> list[tuple]:
        event_time = datetime(2026, 2, 1, 12, minute)
        event = (
            event_id,
            event_time,
            "r",
            "u",
            "m-premium",
            "/",
            event_time,
            Decimal(1),
            tokens,
            0,
            200,
            False,
        )
        warehouse = harness.deliver(
            literal_table(spark, [event], REQUEST_EVENTS.schema).toArrow()
        )
        return sorted_rows(warehouse.read(alerts.SPEND_ALERTS).select("event_id"))

    assert deliver_and_get_alerts(2, 20, 10_000) == [(2,)]
    assert deliver_and_get_alerts(1, 10, 10_000) == [(1,)]
    assert deliver_and_get_alerts(0, 0, -19_000) == []


def test_restart_without_checkpoint_raises_integrity_error(spark, tmp_path, warehouse):
    warehouse.publish(progress={usage.SESSIONS: 7})
    with pytest.raises(IntegrityError, match="without its checkpoint"):
        usage.user_sessions(read_feed(spark, str(tmp_path)), WarehouseSink(warehouse))


def test_late_event_merges_stored_sessions_across_midnight(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, usage.user_sessions)
    warehouse = harness.deliver(make_events(spark, 200, (200, 20), (500, 80)))
    assert warehouse.read(usage.SESSIONS).count() == 2
    merged_df = harness.deliver(make_events(spark, 900, (200, 50))).read(usage.SESSIONS)
    start = datetime(2026, 2, 1, 23, 20)
    end = datetime(2026, 2, 2, 0, 20)
    assert sorted_rows(merged_df) == [("u", start, end, 3, 1, 6, 20260202)]


def test_late_successes_retract_error_alerts(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, alerts.error_rate_alerts)
    warehouse = harness.deliver(make_events(spark, 5, (500, 0), *[(200, 0)] * 4))
    assert warehouse.read(alerts.ERROR_ALERTS).count() == 4
    remaining_alerts_df = harness.deliver(make_events(spark, 600, (200, 15))).read(
        alerts.ERROR_ALERTS
    )
    assert sorted_rows(remaining_alerts_df.select("window_start")) == [
        (datetime(2026, 2, 1, 22, 15),)
    ]


def test_interrupted_replay_resumes(spark, tmp_path, warehouse, awkward_dir):
    job = partial(
        usage.hourly_model_usage, models=RawTables.read(spark, awkward_dir).models
    )
    archive_dir = str(tmp_path / "archive")
    events_df = spark.read.parquet(table_path(awkward_dir, REQUEST_EVENTS))
    events_df.repartition(3).write.parquet(archive_dir)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        replay(
            CrashingWarehouse(spark, warehouse.root),
            archive_dir,
            job,
            max_files_per_batch=1,
        )
    replay(warehouse, archive_dir, job, max_files_per_batch=1)

    expected = run_sql(
        plain_sql.load_statement("stream_hourly_model_usage"), awkward_dir
    )
    assert warehouse.progress[usage.HOURLY_USAGE] == 2
    assert_same_table(warehouse.read(usage.HOURLY_USAGE).drop("date_key"), expected)
    n_accepted = sum(expected["n_events"].to_pylist())
    assert n_accepted + warehouse.read(usage.REJECTED_EVENTS).count() == 2000


def test_only_completed_csv_files_are_ingested(spark, tmp_path, warehouse):
    folder = write_files(
        tmp_path / "landing",
        file_name_edge_cases() | {"bad.csv": ["header", "no record"]},
    )
    sink = WarehouseSink(warehouse)
    ingest.load_request_files(read_line_stream(spark, folder), sink)
    sink.wait()

    summary_df = ingest.file_summary(warehouse).select(
        "file_name", "n_loaded", "n_quarantined"
    )
    expected = [("B.CSV", 1, 0), ("a.csv", 1, 0), ("bad.csv", 0, 1), ("e.csv.gz", 1, 0)]
    assert sorted_rows(summary_df) == expected
    skipped_files = [
        name for name in list_landed_files(spark, folder) if not is_readable(name)
    ]
    assert skipped_files == ["_c.csv", "a.csv.tmp", "d.csv.bak"]


def test_each_landed_file_is_loaded_exactly_once(spark, tmp_path, awkward_dir):
    files = [
        item
        for item in malformed_files().items()
        if item[0].startswith("api_requests/")
    ]

    def ingest_files(
        new_files: list, warehouse_cls: type[Warehouse] = Warehouse
    ) -> Warehouse:
        folder = write_files(tmp_path / "landing", dict(new_files))
        sink = WarehouseSink(warehouse_cls(spark, str(tmp_path / "warehouse")))
        ingest.load_request_files(
            read_line_stream(spark, folder, max_files_per_batch=2), sink
        )
        sink.wait()
        return sink.warehouse

    with pytest.raises(StreamingQueryException, match="made-up crash"):
        ingest_files(files[:2], CrashingWarehouse)
    warehouse = ingest_files(files[2:])

    valid_sql = (
        "SELECT * EXCLUDE (is_valid, is_first) FROM (${request_lines}) WHERE is_valid"
    )
    invalid_sql = "SELECT file_name, line_no FROM (${request_lines}) WHERE NOT is_valid"
    quarantine_df = warehouse.read(ingest.REQUEST_QUARANTINE).select(
        "file_name", "line_no"
    )
    assert_same_table(
        warehouse.read("api_requests"),
        run_sql(plain_sql.expand_placeholders(valid_sql), awkward_dir),
    )
    assert_same_table(
        quarantine_df, run_sql(plain_sql.expand_placeholders(invalid_sql), awkward_dir)
    )
