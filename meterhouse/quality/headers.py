"""Detect schema drift in landed files, which a positional load would silently misread."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_union,
    coalesce,
    col,
    explode,
    nullifzero,
    split,
    translate,
    when,
)

from meterhouse.functions.cases import map_column_values
from meterhouse.sources.schemas import RAW_TABLES


def header_drift(lines: DataFrame) -> DataFrame:
    """Return one row for each missing, extra or moved column in each file's header."""
    expected_headers = {spec.name: ",".join(spec.columns) for spec in RAW_TABLES}
    header = when(col("line_no") == 1, translate("line_text", '"', ""))
    file_headers = (
        lines.filter(col("target_table").isin(*expected_headers))
        .select("target_table", "file_name", header.alias("header"))
        .distinct()
        .groupBy("target_table", "file_name")
        .agg(coalesce(split(F.max("header"), ","), array()).alias("found"))
        .withColumn(
            "expected", split(map_column_values("target_table", expected_headers), ",")
        )
    )
    expected = _column_position("expected")
    found = _column_position("found")
    drift_type = (
        when(found.isNull(), "missing")
        .when(expected.isNull(), "extra")
        .otherwise("moved")
    )
    return (
        file_headers.withColumn(
            "column_name", explode(array_union("expected", "found"))
        )
        .filter(~expected.eqNullSafe(found))
        .select(
            "target_table",
            "file_name",
            "column_name",
            drift_type.alias("problem"),
            expected.alias("expected_position"),
            found.alias("found_position"),
        )
    )


def _column_position(array_column: str) -> Column:
    return nullifzero(array_position(array_column, col("column_name"))).cast("int")
