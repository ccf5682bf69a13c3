"""Stream deduplication that handles arbitrarily late duplicates.

A watermark would bound the state by dropping late data, so processed keys are stored in a ledger
table instead. Duplicates share the original's timestamp, so a batch reads only the hours it covers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterhouse.functions.keys import date_key
from meterhouse.sources.scratch import materialize
from meterhouse.sources.warehouse import Snapshot, Warehouse


class LedgerBatch:
    """A micro-batch deduplicated against a ledger table of processed keys.

    ``keys`` must be unique within the batch and must determine ``time_col``. ``known`` holds the
    existing ledger entries for the batch's hours, and ``fresh`` the batch rows not seen before.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: str,
        batch: DataFrame,
        keys: Sequence[str],
        time_col: str,
    ):
        self._warehouse, self._table = warehouse, table
        self._recorded = [*time_partition_columns(time_col), *keys]
        entries = batch.select(self._recorded)
        hours = (
            distinct_values(entries, "hour_key") if table in warehouse.tables else []
        )
        ledger = warehouse.read_partitions(
            table, entries.schema, {hour // 100 for hour in hours}
        )
        self.known = ledger.filter(col("hour_key").isin(hours))
        new_rows = batch.join(self.known, list(keys), "left_anti")
        self.fresh = materialize(new_rows) if ledger.inputFiles() else batch

    def stage(self) -> Snapshot:
        """Stage an append of the new keys, to be published atomically with the batch's output."""
        return self._warehouse.stage_append(
            self._table, self.fresh.select(self._recorded), "date_key"
        )


def time_partition_columns(time_col: str) -> list[Column]:
    """Return ``hour_key`` (yyyymmddhh) for data skipping and ``date_key`` for partitioning."""
    day = date_key(time_col)
    return [(day * 100 + F.hour(time_col)).alias("hour_key"), day.alias("date_key")]


def distinct_values(df: DataFrame, period_col: str) -> list[int]:
    """Collect the distinct values of an hour, day or month key column."""
    return [row[period_col] for row in df.select(period_col).distinct().collect()]
