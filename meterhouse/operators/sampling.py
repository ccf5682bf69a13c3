"""Weighted sampling, with and without replacement, from tables of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    ln,
    pmod,
    sequence,
    xxhash64,
)

from meterhouse.operators.ordered import window_in_blocks
from meterhouse.operators.sizing import broadcast_if_small
from meterhouse.sources.scratch import materialize

# Minimum grid cells in the unit interval, so that even a single choice spreads over many tasks.
_MIN_CELLS = 1 << 14


def draw_with_replacement(
    rows: DataFrame, choices: DataFrame, choice_key: str, ticket: Column
) -> DataFrame:
    """Join each row to one choice, sampled with probability proportional to its ``weight``.

    ``ticket`` is a uniform random value in (0, 1) per row. Weights must be integers or decimals,
    so that their cumulative sum does not depend on addition order. Each choice is assigned a range
    of the unit interval and exploded into the grid cells it overlaps, turning the range lookup
    into an equi-join on evenly distributed keys. If no choice has a positive weight, the new
    columns are null.
    """
    choices = choices.filter(col("weight") > 0)
    n_choices, total_weight = choices.agg(
        count("*"), F.sum("weight").cast("double")
    ).first()
    n_cells = max(n_choices, _MIN_CELLS)
    cumulative = window_in_blocks(
        choices,
        [],
        block=pmod(xxhash64(choice_key), lit(_MIN_CELLS)),
        order=[choice_key],
        running={"_end": col("weight")},
    )
    intervals = cumulative.withColumns(
        {
            "_start": (col("_end") - col("weight")).cast("double") / total_weight,
            "_end": col("_end").cast("double") / total_weight,
        }
    )
    cell_ids = sequence(floor(col("_start") * n_cells), floor(col("_end") * n_cells))
    grid = materialize(intervals.drop("weight").withColumn("_cell", explode(cell_ids)))

    random_value = col("_ticket")
    in_interval = (col("_start") <= random_value) & (random_value < col("_end"))
    matched = rows.withColumn("_ticket", ticket).join(
        broadcast_if_small(grid),
        (floor(random_value * n_cells) == col("_cell")) & in_interval,
        "left",
    )
    return matched.drop("_ticket", "_cell", "_start", "_end")


def weighted_sample_without_replacement(
    rows: DataFrame, n: int, key: str, ticket: Column, max_sorted_rows: int = 100_000
) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, each draw proportional to ``weight``.

    Each row gets an exponentially distributed score with its weight as the rate, and the ``n``
    lowest are selected (Efraimidis and Spirakis, 2006). To avoid a full sort, progressively finer
    histograms of the log scores narrow down the cutoff until at most ``max_sorted_rows``
    candidates remain to be sorted. Only rows with a positive weight are eligible; if there are
    fewer than ``n``, all of them are returned.
    """
    scored = rows.filter(col("weight") > 0).withColumn(
        "_wait", ln(-ln(ticket)) - ln("weight")
    )
    candidates = scored
    n_remaining = n
    resolution = 64.0
    while True:
        bucket = floor(col("_wait") * resolution)
        # Safe to collect: logs of doubles span under 1,500, and later passes split one bucket
        # into 4,096.
        for cutoff, bucket_size in sorted(candidates.groupBy(bucket).count().collect()):
            if bucket_size > n_remaining:
                break
            n_remaining -= bucket_size
        else:
            return scored.drop("_wait")
        candidates = scored.filter(bucket == cutoff)
        if bucket_size <= max_sorted_rows or resolution > 2.0**40:
            top_candidates = candidates.orderBy("_wait", key).limit(n_remaining)
            return (
                scored.filter(bucket < cutoff).unionByName(top_candidates).drop("_wait")
            )
        resolution *= 4096
