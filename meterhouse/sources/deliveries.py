"""Read a delivery of CSV files line by line.

A delivery is a directory with ``<table>.csv``, or a ``<table>/`` directory of CSV files, for each
raw table. It may also be archived as one Parquet table of numbered lines (``landing_lines``).

A file is read if its name ends in ``.csv`` or ``.txt`` (case-insensitive), with an optional ``.gz``
or ``.bz2``. Backups and in-progress uploads are skipped, as is any path that Spark treats as hidden
because a component starts with ``_`` or ``.``. ``is_readable`` applies these rules for reporting.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
    when,
)

from meterhouse.errors import SettingsError
from meterhouse.operators.ordered import add_row_numbers_from_runs
from meterhouse.operators.sets import union_labelled
from meterhouse.sources.files import Location
from meterhouse.sources.schemas import LANDING_LINES, RAW_TABLES
from meterhouse.sources.scratch import materialize
from meterhouse.sources.spec import TableSpec
from meterhouse.sources.tables import literal_table

# Table name aliases that are also accepted in delivered file names.
_SHORT_NAMES = {
    "api_users": "users",
    "api_models": "models",
    "api_endpoints": "endpoints",
    "calendar_days": "dates",
}
_TEXT_OPTIONS = {
    "lineSep": "\n",
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.{[cC][sS][vV],[tT][xX][tT]}{,.gz,.bz2}",
}
_DATA_FILE_PATTERN = re.compile(
    r"(?:[^_./][^/]*/)*[^_./][^/]*\.(?i:csv|txt)(?:\.gz|\.bz2)?"
)
# Success markers and checksum files that writers create alongside data files.
_METADATA_FILE_PATTERN = re.compile(r"(?:.*/)?(?:_SUCCESS|\.[^/]*\.crc)")


def list_landed_files(spark: SparkSession, directory: str) -> list[str]:
    """List all non-metadata files under a directory, including those that will not be read."""
    names = Location(spark, directory).files()
    return sorted(name for name in names if not _METADATA_FILE_PATTERN.fullmatch(name))


def list_table_files(
    spark: SparkSession, delivery_path: str, spec: TableSpec
) -> list[str]:
    """List a delivery's files for one table. Return an empty list for an archived delivery."""
    if delivery_path.endswith(".parquet"):
        return []
    stems = (spec.name, _SHORT_NAMES.get(spec.name))
    names = list_landed_files(spark, delivery_path)
    return [
        name
        for name in names
        if re.split("[./]", name.lstrip("_.").lower())[0] in stems
    ]


def is_readable(file_name: str) -> bool:
    """Return whether batch and streaming loads read the file at this relative path."""
    return bool(_DATA_FILE_PATTERN.fullmatch(file_name))


def read_lines(spark: SparkSession, delivery_path: str, spec: TableSpec) -> DataFrame:
    """Read one table's lines as ``file_name``, ``line_text`` and their position in the file."""
    if delivery_path.endswith(".parquet"):
        archive = spark.read.schema(LANDING_LINES.schema).parquet(delivery_path)
        return archive.filter(col("target_table") == spec.name).drop("target_table")

    readable_files = filter(is_readable, list_table_files(spark, delivery_path, spec))
    names = sorted({name.partition("/")[0] for name in readable_files})
    if not names:
        return literal_table(spark, [], LANDING_LINES.schema).drop("target_table")
    text_df = spark.read.options(**_TEXT_OPTIONS).text(
        [f"{delivery_path}/{name}" for name in names]
    )
    return with_positions(_with_file_metadata(text_df, delivery_path))


def read_delivery(spark: SparkSession, delivery_path: str) -> DataFrame:
    """Read the numbered lines of all five raw tables, using the ``landing_lines`` schema."""
    require_delivery(spark, delivery_path)
    tables = {
        spec.name: materialize(read_lines(spark, delivery_path, spec))
        for spec in RAW_TABLES
    }
    numbered = {name: with_line_numbers(lines) for name, lines in tables.items()}
    return union_labelled(numbered, "target_table").select(LANDING_LINES.columns)


def require_delivery(spark: SparkSession, delivery_path: str) -> None:
    """Raise if the path does not exist, so a typo is not treated as an empty delivery."""
    if not Location(spark, delivery_path).exists():
        raise SettingsError(f"there is no delivery at {delivery_path}")


def read_line_stream(
    spark: SparkSession, directory: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of CSV files as they land in a directory."""
    reader = spark.readStream.options(**_TEXT_OPTIONS)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return _with_file_metadata(reader.text(directory), directory)


def with_positions(lines: DataFrame) -> DataFrame:
    """Record the order of lines within each file split. Must be called before any shuffle."""
    return lines.withColumn("_id", monotonically_increasing_id())


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Add ``line_no`` to a DataFrame of lines, or to one derived from it row by row.

    The input must be materialized, because positions can differ between two reads of a file.
    """
    return (
        df
        if "line_no" in df.columns
        else add_row_numbers_from_runs(df, ["file_name"], "line_no")
    )


def _with_file_metadata(text_df: DataFrame, root: str) -> DataFrame:
    """Add each line's file path, relative to ``root``, and the start offset of its file split."""
    depth = Location(text_df.sparkSession, root).depth()
    prefix_pattern = rf"^[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{depth}}}/"
    encoded_path = regexp_replace("_metadata.file_path", prefix_pattern, "")
    line = col("value")
    without_cr = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    return text_df.select(
        url_decode(replace(encoded_path, lit("+"), lit("%2B"))).alias("file_name"),
        col("_metadata.file_block_start").alias("_run"),
        without_cr.alias("line_text"),
    )
