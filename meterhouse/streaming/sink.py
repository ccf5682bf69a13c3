"""Streaming sink with exactly-once writes to a warehouse."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterhouse.errors import IntegrityError
from meterhouse.session import run_concurrently
from meterhouse.sources.files import Location
from meterhouse.sources.scratch import materialize, scratch_scope
from meterhouse.sources.warehouse import Snapshot, Warehouse
from meterhouse.streaming.ledger import LedgerBatch, distinct_values

StageBatch = Callable[[DataFrame], Sequence[Snapshot]]

COMPACT_EVERY = 60


class WarehouseSink:
    """Manages a streaming job's output tables, checkpoints and trigger.

    With an ``interval`` such as ``"1 minute"``, the job runs until stopped. Without one, it
    processes the available data and terminates. In both modes, a restart resumes from the
    checkpoint. Batches only add small files, which are compacted every ``compact_every`` batches.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        interval: str | None = None,
        compact_every: int = COMPACT_EVERY,
    ):
        self.warehouse = warehouse
        self.queries: list[StreamingQuery] = []
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._compact_every = compact_every

    def publish(
        self,
        name: str,
        stream: DataFrame,
        stage_batch: StageBatch,
        prepare: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Start a query that publishes the snapshots ``stage_batch`` returns for each micro-batch.

        The batch ID is published with the snapshots, so an already published batch is skipped if
        Spark retries it after a failure. Each batch is materialized first, after ``prepare`` if
        given, so that its source files are read only once.
        """
        warehouse = self.warehouse
        checkpoint = f"{warehouse.root}/_checkpoints/{name}"
        if (
            name in warehouse.progress
            and not Location(warehouse.spark, checkpoint).exists()
        ):
            raise IntegrityError(
                f"{name} cannot resume without its checkpoint {checkpoint}"
            )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            warehouse.refresh()
            if batch_id <= warehouse.progress.get(name, -1):
                return
            with scratch_scope():
                df = materialize(
                    prepare(batch) if prepare else batch, reader=warehouse.spark
                )
                warehouse.publish(
                    *(staged := stage_batch(df)), progress={name: batch_id}
                )
            if (batch_id + 1) % self._compact_every == 0:
                for snapshot in staged:
                    warehouse.compact(snapshot.table)

        writer = stream.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", checkpoint
        )
        self.queries.append(writer.trigger(**self._trigger).start())

    def publish_events(
        self,
        name: str,
        events: DataFrame,
        columns: Sequence[str],
        stage_batch: StageBatch,
    ) -> None:
        """Like ``publish``, but deduplicate gateway events so each is processed exactly once.

        ``stage_batch`` receives ``event_id``, ``received_at`` and the given ``columns``.
        """

        def stage_new_events(batch: DataFrame) -> list[Snapshot]:
            ledger_batch = LedgerBatch(
                self.warehouse, f"{name}_seen", batch, ["event_id"], "received_at"
            )
            steps = [lambda: stage_batch(ledger_batch.fresh), ledger_batch.stage]
            tables, ledger = run_concurrently(
                self.warehouse.spark, lambda step: step(), steps
            )
            return [*tables, ledger]

        projected = events.select(*dict.fromkeys(["event_id", "received_at", *columns]))
        self.publish(
            name, projected, stage_new_events, prepare=lambda batch: batch.distinct()
        )

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        running = list(self.queries)
        try:
            while running:
                running = [query for query in running if not query.awaitTermination(5)]
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries. An interrupted batch is reprocessed on restart."""
        for query in self.queries:
            query.stop()


def add_to_daily_sums(
    warehouse: Warehouse, table: str, partial_sums: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, list[int]]:
    """Add partial sums to the stored totals of the affected ``date_key`` partitions.

    Return the merged totals and their date keys. This suits tables with few rows per day, since
    the affected partitions are then rewritten in full.
    """
    days = distinct_values(partial_sums, "date_key")
    measures = [
        column
        for column in partial_sums.schema
        if column.name not in (*keys, "date_key")
    ]
    sum_exprs = [
        F.sum(column.name).cast(column.dataType).alias(column.name)
        for column in measures
    ]
    combined = partial_sums.union(
        warehouse.read_partitions(table, partial_sums.schema, days)
    )
    return (
        combined.groupBy(*keys, "date_key")
        .agg(*sum_exprs)
        .select(partial_sums.columns),
        days,
    )
