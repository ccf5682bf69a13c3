"""Exact quantiles, computed without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    exists,
    floor,
    struct,
    when,
    zeroifnull,
)


def exact_quantiles(
    histogram: DataFrame,
    group_cols: Sequence[str],
    levels: Mapping[str, float],
    block_width: int = 100,
) -> DataFrame:
    """Compute ``n_values``, ``mean`` and each interpolated quantile in ``levels`` per group.

    ``histogram`` has ``group_cols``, a non-null integer or decimal ``value`` and its count ``n``;
    a value may appear more than once. Quantile q is at position q * (n - 1) of the sorted values.
    Counts per block of width ``block_width`` identify the few blocks that contain those
    positions, and only those blocks are sorted.
    """
    # Non-nullable join keys get no inferred null filter, so both branches below reuse one shuffle.
    counts = histogram.select(
        struct(*group_cols).alias("group"),
        zeroifnull(floor(col("value").cast("double") / block_width)).alias("block"),
        "value",
        "n",
    )
    positions = {
        name: (col("n_values") - 1) * Decimal(str(q)) for name, q in levels.items()
    }
    target_ranks = array(
        *(round_fn(p) for p in positions.values() for round_fn in (floor, ceil))
    )

    group_window = Window.partitionBy("group")
    n_values = F.sum("n").over(group_window)
    target_blocks = (
        counts.groupBy("group", "block")
        .agg(F.sum("n").alias("n"), F.sum(col("value") * col("n")).alias("total"))
        .withColumns(
            {
                "n_values": n_values,
                "mean": F.sum("total").over(group_window).cast("double") / n_values,
                "first_rank": F.sum("n").over(group_window.orderBy("block")) - col("n"),
            }
        )
        .filter(exists(target_ranks, _contains_rank))
        .select("group", "block", "n_values", "mean", "first_rank")
    )

    block_window = Window.partitionBy("group", "block").orderBy("value")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = counts.join(target_blocks, ["group", "block"]).withColumn(
        "first_rank", col("first_rank") + F.sum("n").over(running_window) - col("n")
    )
    quantiles = ranked.groupBy("group", "n_values", "mean").agg(
        *(_interpolate(position).alias(name) for name, position in positions.items())
    )
    return quantiles.select("group.*", "n_values", "mean", *levels)


def _contains_rank(rank: Column) -> Column:
    return (col("first_rank") <= rank) & (rank < col("first_rank") + col("n"))


def _interpolate(position: Column) -> Column:
    lower = F.max(when(_contains_rank(floor(position)), col("value")))
    upper = F.max(when(_contains_rank(ceil(position)), col("value")))
    fraction = position % 1
    return (lower * (1 - fraction) + upper * fraction).cast("double")
