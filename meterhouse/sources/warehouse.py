"""Parquet tables updated with the write-audit-publish pattern.

Data is always staged in a new directory, ``<root>/<table>/build=<id>``, where it can be audited
while readers still see the previous version. Publishing records each table's directories in a
new release. An interrupted job therefore has no visible effect, multi-table updates are atomic,
and existing files are never overwritten or deleted.
"""

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, lit, spark_partition_id, zeroifnull
from pyspark.sql.types import StructType

from meterhouse.errors import SettingsError
from meterhouse.operators.sets import latest_per_key
from meterhouse.session import overriding, run_concurrently
from meterhouse.sources.files import Location
from meterhouse.sources.releases import ReleaseLog, new_build_id
from meterhouse.sources.scratch import ZSTD_WRITE_OPTIONS, scratch_folder
from meterhouse.sources.tables import literal_table

# Largest Parquet split a task can sort in memory, and minimum rows per file to avoid small files.
_MAX_SPLIT_BYTES = 32 << 20
_MIN_FILE_ROWS = 8192


@dataclass(frozen=True)
class Snapshot:
    """A version of a table: its JSON schema and data directories.

    ``deltas`` lists directories of later upserts and deletes, merged by ``key`` on read.
    """

    table: str
    schema: dict
    folders: list[str] = field(default_factory=list)
    partition_by: str | None = None
    key: list[str] = field(default_factory=list)
    deltas: list[str] = field(default_factory=list)


class Warehouse:
    """The tables under a root directory, as of the last open, refresh or publish.

    Jobs that write different tables may share a warehouse.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self._log = ReleaseLog(spark, self.root)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse for the lifetime of the Spark application."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    @property
    def tables(self) -> dict[str, Snapshot]:
        """The published snapshot of each table."""
        return {
            name: Snapshot(**entry) for name, entry in self._entries("table/").items()
        }

    @property
    def progress(self) -> dict[str, int]:
        """The ID of the last micro-batch published by each stream."""
        return self._entries("stream/")

    def refresh(self) -> None:
        """Reload the release log to pick up changes published by other jobs."""
        self._log.refresh()

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read a published table.

        If given, ``schema`` is used as the read schema and may be wider than the stored one. In
        that case, an unpublished table reads as empty instead of raising an error.
        """
        if schema is not None:
            return self.read_snapshot(self._current(table, schema))
        if table not in self.tables:
            raise SettingsError(f"{self.root} has no published table {table}")
        return self.read_snapshot(self.tables[table])

    def read_partitions(
        self, table: str, schema: StructType, partitions: Collection[int]
    ) -> DataFrame:
        """Read the given partitions, pruning the others before any files are listed."""
        return self.read_snapshot(
            _filter_partitions(self._current(table, schema), partitions)
        )

    def read_snapshot(self, snapshot: Snapshot) -> DataFrame:
        """Read a staged or published snapshot, merging in any deltas."""
        schema = StructType.fromJson(snapshot.schema)
        base = self._scan(snapshot.table, snapshot.folders, schema)
        if not snapshot.deltas:
            return base
        delta_schema = (
            StructType([*schema]).add("_version", "long").add("_present", "boolean")
        )
        deltas = self._scan(snapshot.table, snapshot.deltas, delta_schema)
        upserts = latest_per_key(deltas, snapshot.key, ["_version", "_present"]).filter(
            "_present"
        )
        unchanged = base.join(deltas, snapshot.key, "left_anti")
        return unchanged.select(schema.names).union(upserts.select(schema.names))

    def partitions(self, table: str) -> set[int]:
        """Return the partition values of a published table."""
        return set(map(_parse_partition_value, self._folders(table)))

    def partitions_with_deltas(self, table: str) -> set[int]:
        """Return the partitions of a published table that have uncompacted deltas."""
        return set(
            map(
                _parse_partition_value,
                self.tables.get(table, Snapshot(table, {})).deltas,
            )
        )

    def stage(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        *,
        order: Sequence = (),
        in_place: bool = False,
    ) -> Snapshot:
        """Stage a full table overwrite. If partitioned, each file is sorted by ``order``.

        With ``in_place``, the rebalance shuffle is skipped and each task writes its own rows.
        """
        build_dir = f"build={new_build_id()}"
        path = f"{self.root}/{table}/{build_dir}"
        if partition_by is None:
            df.write.options(**ZSTD_WRITE_OPTIONS).parquet(path)
            return Snapshot(table, df.schema.jsonValue(), [build_dir])
        # Rebalancing writes few files per partition while splitting large ones across tasks.
        output = df if in_place else df.hint("rebalance", partition_by)
        output = output.sortWithinPartitions(partition_by, *order)
        output.write.options(**ZSTD_WRITE_OPTIONS).partitionBy(partition_by).parquet(
            path
        )
        folders = [
            f"{build_dir}/{name}" for name in Location(self.spark, path).children()
        ]
        return Snapshot(table, df.schema.jsonValue(), folders, partition_by)

    def stage_all(self, tables: Mapping[str, DataFrame]) -> list[Snapshot]:
        """Stage multiple tables concurrently."""
        return run_concurrently(
            self.spark, lambda name: self.stage(name, tables[name]), tables
        )

    def stage_append(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> Snapshot:
        """Stage an append to a table. Empty input adds no directory to the snapshot."""
        staged = self.stage(table, df, partition_by)
        if partition_by is None and self.read_snapshot(staged).isEmpty():
            return replace(staged, folders=self._folders(table))
        return replace(staged, folders=self._folders(table) + staged.folders)

    def stage_delta(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        removed: DataFrame | None = None,
    ) -> Snapshot:
        """Stage an upsert on ``keys`` as a delta, without rewriting existing files.

        The last key is the partition column. Keys in ``removed`` are deleted unless they also
        appear in ``df``.
        """
        current = self._current(table, df.schema)
        partition_by = keys[-1]
        if not self._folders(table):
            return self.stage(table, df, partition_by)
        delta = df.withColumn("_present", lit(True))
        if removed is not None:
            delta = delta.unionByName(
                removed.select(*keys, lit(False).alias("_present")), True
            )
        delta = delta.withColumn("_version", lit(len(current.deltas)).cast("long"))
        deltas = current.deltas + self.stage(table, delta, partition_by).folders
        return replace(
            current, partition_by=partition_by, key=list(keys), deltas=deltas
        )

    def stage_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: str,
        partitions: Collection[int],
        *,
        in_place: bool = False,
    ) -> Snapshot:
        """Stage an overwrite of the given partitions, leaving the others unchanged.

        Rows are sorted by the first column to enable data skipping for lookups on it.
        """
        staged = self.stage(
            table, df, partition_by, order=df.columns[:1], in_place=in_place
        )
        unchanged = _filter_partitions(
            self._current(table, df.schema), self.partitions(table) - set(partitions)
        )
        return replace(
            unchanged,
            folders=unchanged.folders + staged.folders,
            partition_by=partition_by,
        )

    def publish(
        self, *snapshots: Snapshot, progress: dict[str, int] | None = None
    ) -> None:
        """Atomically publish staged snapshots and the corresponding stream progress."""
        tables = {f"table/{snapshot.table}": asdict(snapshot) for snapshot in snapshots}
        streams = {
            f"stream/{name}": batch_id for name, batch_id in (progress or {}).items()
        }
        self._log.publish(tables | streams)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Stage and publish a full table overwrite, then read the table back."""
        self.publish(self.stage(table, df))
        return self.read(table)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Stage multiple tables and publish them atomically."""
        self.publish(*self.stage_all(tables))

    def compact(self, table: str) -> None:
        """Compact a table's appends and deltas, rewriting only the affected partitions."""
        df = self.read(table)
        snapshot = self.tables[table]
        if snapshot.partition_by:
            counts = Counter(
                map(_parse_partition_value, snapshot.folders + 2 * snapshot.deltas)
            )
            if fragmented := [
                value for value, n_folders in counts.items() if n_folders > 1
            ]:
                df = self.read_snapshot(_filter_partitions(snapshot, fragmented))
                self.publish(
                    self.stage_partitions(table, df, snapshot.partition_by, fragmented)
                )
        elif len(snapshot.folders) > 1:
            self.replace(table, df.orderBy(df.columns[0]))

    def unused_builds(self) -> list[str]:
        """List build directories that no published table references, for retention cleanup."""
        return [
            f"{self.root}/{table}/{build_dir}"
            for table in Location(self.spark, self.root).children()
            for build_dir in Location(self.spark, f"{self.root}/{table}").children()
            if build_dir.startswith("build=")
            and not any(name.startswith(build_dir) for name in self._folders(table))
        ]

    def _entries(self, prefix: str) -> dict:
        entries = self._log.current.items()
        return {
            key.removeprefix(prefix): value
            for key, value in entries
            if key.startswith(prefix)
        }

    def _current(self, table: str, schema: StructType) -> Snapshot:
        return replace(
            self.tables.get(table, Snapshot(table, {})), schema=schema.jsonValue()
        )

    def _folders(self, table: str) -> list[str]:
        snapshot = self.tables.get(table)
        return snapshot.folders + snapshot.deltas if snapshot else []

    def _scan(
        self, table: str, folders: Sequence[str], schema: StructType
    ) -> DataFrame:
        if not folders:
            return literal_table(self.spark, [], schema)
        base_path = f"{self.root}/{table}"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{name}" for name in folders)).select(
            schema.names
        )


def has_enough_rows_per_file(df: DataFrame, partition_by: str) -> bool:
    """Return whether a write without a shuffle would average enough rows per output file."""
    file_keys = df.select(spark_partition_id().alias("_task"), partition_by)
    rows_per_file = file_keys.groupBy("_task", partition_by).count()
    return rows_per_file.agg(zeroifnull(avg("count"))).first()[0] >= _MIN_FILE_ROWS


def limit_split_size(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap the input split size so that tasks can sort without spilling."""
    split_bytes = min(spark._jconf.filesMaxPartitionBytes(), _MAX_SPLIT_BYTES)
    return overriding(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)})


def _filter_partitions(snapshot: Snapshot, partitions: Collection[int]) -> Snapshot:
    folders, deltas = (
        [name for name in names if _parse_partition_value(name) in partitions]
        for names in (snapshot.folders, snapshot.deltas)
    )
    return replace(snapshot, folders=folders, deltas=deltas)


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])
