"""Parse CSV lines into typed rows and report the reason for each rejected line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    get,
    lit,
    split,
    struct,
    when,
)
from pyspark.sql.types import VarcharType

from meterhouse.functions.aggregates import with_optimizer_barrier
from meterhouse.functions.csv import split_record, typed_value, unquote
from meterhouse.operators.joins import join_lookup
from meterhouse.operators.sets import union_all
from meterhouse.sources.deliveries import with_line_numbers
from meterhouse.sources.schemas import RAW_TABLES
from meterhouse.sources.scratch import materialize
from meterhouse.sources.spec import TableSpec

HEADER = "header"
ACCEPTED = "accepted"
INVALID = "invalid"
REPEATED_KEY = "repeated_key"


def parse_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse ``line_text`` into the table's columns by position and add a ``faults`` column.

    ``faults`` lists each violation as ``column:rule``, comma-separated, and is empty for a
    valid line. A malformed line or one with the wrong field count has only ``*:malformed``.
    ``line_text`` is kept only for invalid lines, which the typed values cannot fully represent.
    """
    split_df = lines.select(
        "*", with_optimizer_barrier(split_record(col("line_text")).alias("_fields"))
    )
    is_well_formed = array_size("_fields").eqNullSafe(len(spec.columns))
    raw_columns = {
        f"_{name}": when(is_well_formed, unquote(get("_fields", position)))
        for position, name in enumerate(spec.columns)
    }
    typed_columns = [
        typed_value(col(f"_{name}"), dtype).alias(name)
        for name, dtype in spec.types.items()
    ]
    typed_df = split_df.withColumns(raw_columns).select(
        "*", with_optimizer_barrier(*typed_columns)
    )

    violations = []
    for name, dtype in spec.types.items():
        type_error = "too_long" if isinstance(dtype, VarcharType) else "bad_type"
        not_null_check = when(col(f"_{name}") == "", f"{name}:not_null")
        violations.append(
            not_null_check.when(col(name).isNull(), f"{name}:{type_error}")
        )
    violation_summary = when(is_well_formed, concat_ws(",", *violations)).otherwise(
        "*:malformed"
    )
    parsed_df = typed_df.select(
        *lines.columns, *spec.columns, violation_summary.alias("faults")
    )
    return parsed_df.withColumn(
        "line_text", when(col("faults") != "", col("line_text"))
    )


def classify_lines(parsed: DataFrame) -> DataFrame:
    """Add a ``verdict`` of header, accepted or invalid to each parsed, numbered line."""
    verdict = when(col("line_no") == 1, HEADER).when(col("faults") == "", ACCEPTED)
    return parsed.withColumn("verdict", verdict.otherwise(INVALID))


def validate_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse a table's lines once and assign each a ``verdict``, rejecting duplicate keys."""
    parsed_df = with_line_numbers(materialize(parse_lines(lines, spec)))
    return _reject_duplicate_keys(classify_lines(parsed_df), spec)


def accepted_rows(classified: DataFrame, spec: TableSpec) -> DataFrame:
    """Return accepted lines as typed rows with their source file and line number."""
    accepted_df = classified.filter(col("verdict") == ACCEPTED)
    return accepted_df.select(*spec.columns, "file_name", "line_no")


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Return rejected data lines with their source file, line number and rejection reason."""
    verdict = col("verdict")
    reason = when(verdict == INVALID, col("faults")).otherwise(verdict)
    rejected_df = classified.filter(verdict.isin(INVALID, REPEATED_KEY))
    return rejected_df.select(
        "file_name", "line_no", reason.alias("reason"), "line_text"
    )


def constraint_violations(lines: DataFrame) -> DataFrame:
    """Count violations in a delivery's numbered data lines by table, column and rule."""
    data_df = lines.filter(col("line_no") != 1)

    def extract_keys_and_violations(spec: TableSpec) -> DataFrame:
        parsed_df = parse_lines(data_df.filter(col("target_table") == spec.name), spec)
        key = col(spec.key).cast("string").alias("key")
        return parsed_df.select(
            "target_table", lit(spec.key).alias("key_column"), key, "faults"
        )

    checked_df = materialize(union_all(map(extract_keys_and_violations, RAW_TABLES)))
    violation_parts = split("fault", ":")
    field_violations_df = (
        checked_df.filter(col("faults") != "")
        .withColumn("fault", explode(split("faults", ",")))
        .groupBy(
            "target_table",
            violation_parts[0].alias("column_name"),
            violation_parts[1].alias("rule_name"),
        )
        .agg(count("*").alias("n_lines"))
    )
    key_violations_df = (
        checked_df.groupBy("target_table", "key_column", lit(REPEATED_KEY))
        .agg((count("key") - count_distinct("key")).alias("n_lines"))
        .filter("n_lines > 0")
    )
    return field_violations_df.union(key_violations_df)


def _reject_duplicate_keys(classified: DataFrame, spec: TableSpec) -> DataFrame:
    """Reject all but the first accepted line per key, ordered by file name and line number.

    Only keys and positions are shuffled to find duplicates, which are normally rare.
    """
    is_accepted = col("verdict") == ACCEPTED
    position = struct("file_name", "line_no")
    duplicate_keys_df = materialize(
        classified.filter(is_accepted)
        .groupBy(spec.key)
        .agg(count("*").alias("n_lines"), F.min(position).alias("_first"))
        .filter("n_lines > 1")
        .drop("n_lines")
    )
    is_duplicate = is_accepted & (position > col("_first"))
    return (
        join_lookup(classified, duplicate_keys_df, spec.key, "left", spread_by=position)
        .withColumn(
            "verdict", when(is_duplicate, REPEATED_KEY).otherwise(col("verdict"))
        )
        .drop("_first")
    )
