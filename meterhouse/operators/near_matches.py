"""Fuzzy matching of strings at edit distance 1, without pairwise comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    length,
    lit,
    overlay,
    sequence,
    when,
)


def find_single_edit_edges(strings: DataFrame) -> DataFrame:
    """Return edges connecting exactly the strings related by chains of single-character edits.

    ``strings`` has one column of distinct values. Each is expanded into itself and all of its
    single-character deletion variants. Strings that match after a deletion at the same position
    differ by a substitution; a string that equals another's variant differs from it by a deletion.
    Each member of such a group is linked to one representative, so the edge count is linear in
    the total text length. Group size is bounded by alphabet size times string length.
    """
    text, delete_pos = col("text"), col("cut")
    variant = when(delete_pos == 0, text).otherwise(
        overlay(text, lit(""), delete_pos, lit(1))
    )
    variants = (
        strings.toDF("text")
        .withColumn("cut", explode(sequence(lit(0), length(text))))
        .withColumn("remainder", variant)
    )
    variant_window = Window.partitionBy("remainder").orderBy("cut")
    deletion_match = when(F.min(delete_pos).over(variant_window) == 0, col("remainder"))
    substitution_match = F.min(text).over(variant_window.rangeBetween(0, 0))
    edges = variants.select(
        text, coalesce(deletion_match, substitution_match).alias("linked_to")
    )
    return edges.filter(text != col("linked_to"))
