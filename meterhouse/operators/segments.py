"""Aggregating a measure both overall and by several attributes in a single pass."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

SEGMENT_COLUMNS = ["segment_type", "segment"]


def explode_segments(rows: DataFrame, **attributes: str) -> DataFrame:
    """Explode each row into an ``all`` segment plus one per ``segment_type=column`` argument.

    Pre-aggregate where possible to limit the number of rows exploded.
    """
    segments = {"all": lit("all")} | {
        segment_type: col(name) for segment_type, name in attributes.items()
    }
    segment_structs = (
        struct(lit(segment_type).alias("segment_type"), value.alias("segment"))
        for segment_type, value in segments.items()
    )
    return rows.select("*", inline(array(*segment_structs)))
