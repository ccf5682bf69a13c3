"""Replay of archived events through a streaming job, for backfills and testing."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from meterhouse.sources.warehouse import Warehouse
from meterhouse.streaming.feed import read_feed
from meterhouse.streaming.sink import WarehouseSink


def replay(
    warehouse: Warehouse,
    archive_path: str,
    start_job: Callable[[DataFrame, WarehouseSink], None],
    max_files_per_batch: int | None = None,
) -> None:
    """Run a job over an archived file or directory. Call again to resume an interrupted run."""
    # The file stream source only accepts a single file if its path is a glob pattern.
    parent, _, name = archive_path.rstrip("/").rpartition("/")
    events = read_feed(
        warehouse.spark, f"{parent or '.'}/{{{name}}}", max_files_per_batch
    )
    sink = WarehouseSink(warehouse)
    start_job(events, sink)
    sink.wait()
