"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from meterhouse.errors import SettingsError
from meterhouse.sources.files import TemporaryFolder

# Maximum number of rows to inline in a query plan instead of writing to storage.
MAX_INLINE_ROWS = 10_000
# For large tables, especially those with hexadecimal keys, which Snappy compresses poorly.
ZSTD_WRITE_OPTIONS = {"compression": "zstd"}
# For rows of about 1 MB. By default, Parquet buffers at least 100 rows before checking size.
WIDE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_cleanup", default=None
)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Make a new, empty folder under ``spark.checkpoint.dir``.

    It lasts until the enclosing ``scratch_scope`` ends, or else as long as the application.
    """
    return _create_temp_folder(spark, purpose).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit. Required for long-running streams."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def materialize(
    rows: DataFrame,
    reader: SparkSession | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, using the ``reader`` session if given.

    This truncates lineage and gives Spark accurate size statistics for planning the next join.
    ``options`` are passed to the Parquet writer.
    """
    spark = reader or rows.sparkSession
    return _write_and_read_back(
        rows, scratch_folder(spark, "rows"), spark, **(options or {})
    )


class RollingCheckpoint:
    """Checkpoints an iteratively updated DataFrame, retaining only the latest copy."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self._folder: TemporaryFolder | None = None

    def advance(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Checkpoint ``transform(rows)``, then delete its scratch data and the previous copy."""
        spark = self.rows.sparkSession
        folder = _create_temp_folder(spark, "rows")
        with scratch_scope():
            self.rows = _write_and_read_back(transform(self.rows), folder.path, spark)
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return self.rows


def inline_or_materialize(
    rows: DataFrame, max_inline_rows: int = MAX_INLINE_ROWS
) -> DataFrame:
    """Materialize a result that is usually small, such as fitted model parameters.

    Results of up to ``max_inline_rows`` rows are inlined; larger ones are written to storage.
    """
    head = rows.limit(max_inline_rows + 1).toArrow()
    if head.num_rows > max_inline_rows:
        return materialize(rows)
    return rows.sparkSession.createDataFrame(head, rows.schema)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise SettingsError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterhouse-"))
    return sc.getCheckpointDir()


def _create_temp_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark), f"meterhouse-{purpose}")
    if (stack := _cleanup_stack.get()) is not None:
        stack.callback(folder.remove)
    return folder


def _write_and_read_back(
    rows: DataFrame, folder: str, reader: SparkSession, **options: str
) -> DataFrame:
    rows.write.options(**options).parquet(f"{folder}/data")
    return reader.read.schema(rows.schema).parquet(f"{folder}/data")
