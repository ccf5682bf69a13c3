"""Load a delivery of CSV files into the raw tables.

There are two policies for an invalid line: reject the whole file, or quarantine only that line.
Both replace the tables atomically, and only after their row counts have been verified.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from meterhouse.errors import IntegrityError, SettingsError
from meterhouse.ingest import records
from meterhouse.operators.joins import join_lookup
from meterhouse.operators.sets import union_all
from meterhouse.session import run_concurrently
from meterhouse.sources.deliveries import (
    is_readable,
    read_lines,
    require_delivery,
    list_table_files,
)
from meterhouse.sources.files import Location
from meterhouse.sources.schemas import RAW_TABLES
from meterhouse.sources.scratch import (
    scratch_scope,
    inline_or_materialize,
    get_checkpoint_dir,
)
from meterhouse.sources.spec import TableSpec
from meterhouse.sources.tables import RawTables, literal_table
from meterhouse.sources.warehouse import Snapshot, Warehouse

LOAD_REPORT = "load_report"
REFUSED_LINES = "refused_lines"
UNREAD_FILE = "*:unread_file"


def load_files_atomically(warehouse: Warehouse, delivery_dir: str) -> DataFrame:
    """Load each file atomically and return the stored per-file load report.

    A single invalid line or duplicate key rejects the whole file; those lines are written to
    ``refused_lines``. A table with no files becomes empty. An empty file loads zero rows, and a
    file skipped because of its name is reported as rejected.
    """
    check_settings(warehouse, delivery_dir)

    def stage_table(spec: TableSpec) -> tuple[Snapshot, DataFrame, DataFrame]:
        lines = records.validate_lines(
            read_lines(warehouse.spark, delivery_dir, spec), spec
        )
        files = _list_delivery_files(warehouse, delivery_dir, spec)
        report = inline_or_materialize(
            _build_file_report(lines.unionByName(files, allowMissingColumns=True), spec)
        )
        valid_files = report.filter("loaded").select("file_name")
        accepted = records.accepted_rows(lines, spec)
        accepted = join_lookup(
            accepted, valid_files, "file_name", "left_semi", spread_by="line_no"
        )
        snapshot = warehouse.stage(
            spec.name, spec.enforce(accepted.drop("file_name", "line_no"))
        )
        _verify_row_count(
            spec, warehouse.read_snapshot(snapshot), report.select("n_loaded")
        )
        return snapshot, report, _build_rejections(lines, files)

    with scratch_scope():
        snapshots, reports, rejected_lines = zip(
            *run_concurrently(warehouse.spark, stage_table, RAW_TABLES)
        )
        audit_parts = {LOAD_REPORT: reports, REFUSED_LINES: rejected_lines}
        audit_tables = {
            name: union_all(parts).hint("rebalance")
            for name, parts in audit_parts.items()
        }
        warehouse.publish(*snapshots, *warehouse.stage_all(audit_tables))
    return warehouse.read(LOAD_REPORT)


def load_valid_lines(
    warehouse: Warehouse,
    delivery_dir: str,
    table_specs: Sequence[TableSpec] = RAW_TABLES,
) -> None:
    """Load the first valid line for each key and write the rest to ``<table>_quarantine``.

    Rows keep their source ``file_name`` and ``line_no``. A file skipped because of its name gets
    one quarantine row with no line data.
    """
    check_settings(warehouse, delivery_dir)

    def stage_table(spec: TableSpec) -> list[Snapshot]:
        lines = records.validate_lines(
            read_lines(warehouse.spark, delivery_dir, spec), spec
        )
        snapshots = warehouse.stage_all(
            {
                spec.name: records.accepted_rows(lines, spec),
                f"{spec.name}_quarantine": _build_rejections(
                    lines, _list_delivery_files(warehouse, delivery_dir, spec)
                ),
            }
        )
        written_dfs = (
            warehouse.read_snapshot(snapshot).select("line_no")
            for snapshot in snapshots
        )
        expected_counts = lines.select((col("line_no") != 1).cast("int"))
        _verify_row_count(spec, union_all(written_dfs).dropna(), expected_counts)
        return snapshots

    with scratch_scope():
        snapshot_pairs = run_concurrently(warehouse.spark, stage_table, table_specs)
    warehouse.publish(*(snapshot for pair in snapshot_pairs for snapshot in pair))


def read_published_raw_tables(warehouse: Warehouse) -> RawTables:
    """Read the raw tables published by a load."""
    return RawTables(lambda spec: warehouse.read(spec.name).select(spec.columns))


def check_settings(warehouse: Warehouse, delivery_dir: str) -> None:
    """Validate the input, output and scratch directories before processing any data."""
    spark = warehouse.spark
    get_checkpoint_dir(spark)
    require_delivery(spark, delivery_dir)
    source_uri, target_uri = (
        f"{Location(spark, path).uri()}/" for path in (delivery_dir, warehouse.root)
    )
    if target_uri.startswith(source_uri):
        raise SettingsError(
            f"the warehouse {warehouse.root} must lie outside the delivery"
        )


def _list_delivery_files(
    warehouse: Warehouse, delivery_dir: str, spec: TableSpec
) -> DataFrame:
    """Return one row per file, so that files with no lines are also reported."""
    file_names = list_table_files(warehouse.spark, delivery_dir, spec)
    files = [(name, not is_readable(name)) for name in file_names]
    return literal_table(warehouse.spark, files, "file_name string, unread boolean")


def _build_rejections(lines: DataFrame, files: DataFrame) -> DataFrame:
    skipped_files = files.filter("unread").select(
        "file_name", lit(UNREAD_FILE).alias("reason")
    )
    return records.rejected_lines(lines).unionByName(
        skipped_files, allowMissingColumns=True
    )


def _build_file_report(lines: DataFrame, spec: TableSpec) -> DataFrame:
    line_status = col("verdict")
    is_error = line_status.isin(records.INVALID, records.REPEATED_KEY) | col("unread")
    return (
        lines.groupBy(lit(spec.name).alias("target_table"), "file_name")
        .agg(
            count_if(line_status != records.HEADER).alias("n_lines"),
            count_if(line_status == records.INVALID).alias("n_invalid"),
            count_if(line_status == records.REPEATED_KEY).alias("n_repeated_keys"),
            (count_if(is_error) == 0).alias("loaded"),
        )
        .withColumn("n_loaded", when(col("loaded"), col("n_lines")).otherwise(0))
    )


def _verify_row_count(
    spec: TableSpec, written_df: DataFrame, expected_counts: DataFrame
) -> None:
    """Raise if the number of rows read back differs from the sum of ``expected_counts``."""
    signed_counts = written_df.select(lit(1).alias("n")).union(
        expected_counts.toDF("n").select(-col("n"))
    )
    if count_diff := signed_counts.agg(F.sum("n")).first()[0]:
        raise IntegrityError(
            f"{spec.name}: the written row count is off by {count_diff:+}"
        )
