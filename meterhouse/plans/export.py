"""Export the raw tables as CSV files that round-trip losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from meterhouse.errors import IntegrityError, SettingsError
from meterhouse.session import run_concurrently
from meterhouse.sources.releases import ReleaseLog, new_build_id
from meterhouse.sources.schemas import RAW_TABLES
from meterhouse.sources.spec import TableSpec
from meterhouse.sources.tables import RawTables

# RFC 4180 quoting, with Spark's default whitespace trimming and timestamp truncation disabled.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Multiline CSV files are not splittable on read, so cap the file size.
_ROWS_PER_FILE = 1_000_000


def export_snapshot(spark: SparkSession, raw: RawTables, output_dir: str) -> str:
    """Write ``<output_dir>/<export id>/<table>/*.csv`` and return the export directory.

    The export replaces the previous one only after all five tables have been read back and their
    row counts and checksums match the source.
    """
    releases = ReleaseLog(spark, output_dir)
    export_id = new_build_id()
    export_dir = f"{output_dir}/{export_id}"

    def export_table(spec: TableSpec) -> int:
        df = spec.enforce(raw.open(spec))
        writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE)
        writer.csv(f"{export_dir}/{spec.name}")
        expected = _count_and_checksum(df)
        actual = _count_and_checksum(_read_exported_table(spark, export_dir, spec))
        if expected != actual:
            raise IntegrityError(
                f"{spec.name}: exported {expected} but read back {actual}"
            )
        return expected["n_rows"]

    counts = run_concurrently(spark, export_table, RAW_TABLES)
    row_counts_by_table = {spec.name: count for spec, count in zip(RAW_TABLES, counts)}
    releases.publish({"folder": export_id, "rows": row_counts_by_table})
    return export_dir


def read_export(spark: SparkSession, output_dir: str) -> RawTables:
    """Read the tables of the current export with their declared schemas."""
    current_release = ReleaseLog(spark, output_dir).current
    if not current_release:
        raise SettingsError(f"there is no finished export under {output_dir}")
    return RawTables(
        lambda spec: _read_exported_table(
            spark, f"{output_dir}/{current_release['folder']}", spec
        )
    )


def _read_exported_table(
    spark: SparkSession, export_dir: str, spec: TableSpec
) -> DataFrame:
    """Read an exported table, restoring the empty strings that Spark parses as null.

    This is safe because raw tables contain no nulls.
    """
    reader = spark.read.schema(spec.schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", charToEscapeQuoteEscaping='"'
    )
    return reader.csv(f"{export_dir}/{spec.name}").fillna("")


def _count_and_checksum(df: DataFrame) -> dict:
    checksum = bit_xor(xxhash64(*df.columns))
    return (
        df.agg(F.count("*").alias("n_rows"), checksum.alias("checksum"))
        .first()
        .asDict()
    )
