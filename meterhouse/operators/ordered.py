"""Running totals, lag/lead and row numbers over window partitions too large for one task.

A window sends all rows for a key to one task. These operators split each key's rows into
consecutive blocks, process the blocks in parallel, and carry state between them using one summary
row per block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from meterhouse.functions.aggregates import alias_columns
from meterhouse.functions.clock import MINUTE, period_number
from meterhouse.operators.sizing import broadcast_if_small
from meterhouse.operators.skew import find_hot_key_hashes
from meterhouse.sources.scratch import materialize, inline_or_materialize

# Time bucket width in seconds. Each bucket of a timeline is sorted independently.
TIME_BUCKET_WIDTH = 10 * MINUTE

_BLOCKS_PER_TIME_BUCKET = 2**20
_MIN_SKEWED_ROWS = 10_000
_FIRST_BLOCK = -(2**63)


def find_skewed_time_buckets(df: DataFrame, key: str, time_col: str) -> list[int]:
    """Return hashes of the (key, time bucket) pairs too large for one task; normally empty."""
    return find_hot_key_hashes(df, _time_bucket_hash(key, time_col), _MIN_SKEWED_ROWS)


def split_timelines(
    df: DataFrame, key: str, time_col: str, tie_break: str
) -> DataFrame:
    """Add a ``block`` column that splits each key's rows into consecutive, task-sized blocks.

    A block is normally one ``TIME_BUCKET_WIDTH`` bucket. A skewed bucket, such as one with many
    duplicates of a request, is flagged as ``crowded`` and split further by range partitioning.
    """
    skewed_hashes = find_skewed_time_buckets(df, key, time_col)
    df = df.withColumn(
        "block", period_number(time_col, TIME_BUCKET_WIDTH) * _BLOCKS_PER_TIME_BUCKET
    )
    df = df.withColumn("crowded", _time_bucket_hash(key, time_col).isin(skewed_hashes))
    if not skewed_hashes:
        return df
    partitioned = df.filter("crowded").repartitionByRange(key, time_col, tie_break)
    split_buckets = materialize(
        partitioned.withColumn("block", col("block") + spark_partition_id())
    )
    return df.filter("NOT crowded").unionByName(split_buckets)


def window_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str],
    *,
    running: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute ``sum``, ``lag`` and ``lead`` over (partition by keys order by order) in blocks.

    ``running``, ``previous`` and ``following`` map output column names to input expressions.
    ``block`` must be an integer that is non-decreasing along ``order``, with nulls first in both.
    ``order`` must be unique within a key, and neither keys nor running values may be null.
    """
    running = running or {}
    previous = previous or {}
    following = following or {}
    df = df.withColumn("_block", coalesce(block, lit(_FIRST_BLOCK)))
    block_keys = ["_block", *keys]
    sort_key = struct(*order)
    cross_block_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_blocks = cross_block_window.rowsBetween(Window.unboundedPreceding, -1)
    block_window = Window.partitionBy(*block_keys).orderBy(*order)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    carry_exprs, output_exprs = {}, {}
    for name, value in running.items():
        carry_exprs[name] = coalesce(F.sum(F.sum(value)).over(preceding_blocks), lit(0))
        output_exprs[name] = col(name) + F.sum(value).over(running_window)
    for name, value in previous.items():
        carry_exprs[name] = lag(max_by(value, sort_key)).over(cross_block_window)
        output_exprs[name] = call_function("lag", value, lit(1), col(name)).over(
            block_window
        )
    for name, value in following.items():
        carry_exprs[name] = lead(min_by(value, sort_key)).over(cross_block_window)
        output_exprs[name] = call_function("lead", value, lit(1), col(name)).over(
            block_window
        )

    carry_ins = df.groupBy(*block_keys).agg(*alias_columns(carry_exprs))
    return df.join(carry_ins, block_keys).withColumns(output_exprs).drop("_block")


def add_row_numbers(
    df: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add 1-based row numbers, globally or per key, using one range shuffle.

    ``order`` must be a unique ordering. Range boundaries are sampled and may differ between
    evaluations, so the sorted rows are materialized before their positions are used.
    """
    sorted_df = materialize(
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {"_run": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    return add_row_numbers_from_runs(sorted_df, keys, output_col)


def add_row_numbers_from_runs(
    df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers per key from sorted runs (``_run``) of consecutive ids (``_id``)."""
    preceding_runs = (
        Window.partitionBy(*keys)
        .orderBy("_run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_preceding = coalesce(F.sum(count("*")).over(preceding_runs), lit(0))
    offsets = df.groupBy(*keys, "_run").agg(
        (n_preceding + 1 - F.min("_id")).alias("_shift")
    )
    # Wrapping the keys in a struct makes the join null-safe.
    join_key = struct(*keys, "_run")
    offsets = inline_or_materialize(offsets.select(join_key.alias("_run"), "_shift"))
    joined = df.withColumn("_run", join_key).join(broadcast_if_small(offsets), "_run")
    return joined.withColumn(output_col, col("_id") + col("_shift")).drop(
        "_run", "_id", "_shift"
    )


def _time_bucket_hash(key: str, time_col: str) -> Column:
    return xxhash64(key, period_number(time_col, TIME_BUCKET_WIDTH))
