"""Size-based broadcast and partitioning decisions. None of these triggers a Spark job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

# Config key that overrides the broadcast size limit; otherwise Spark's own threshold applies.
BROADCAST_LIMIT_SETTING = "spark.meterhouse.maxBroadcastBytes"
# Tables up to this size are worth broadcasting even when automatic broadcast joins are disabled.
_ALWAYS_SMALL_BYTES = 256 * 1024


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast limit."""
    spark = rows.sparkSession
    default_limit = max(spark._jconf.autoBroadcastJoinThreshold(), _ALWAYS_SMALL_BYTES)
    return estimated_bytes(rows) <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(default_limit))
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough; larger ones use a shuffle join."""
    return broadcast(rows) if fits_broadcast(rows) else rows


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return rows.sparkSession._jconf.numShufflePartitions()


def partitions_for(rows: DataFrame) -> int:
    """Return a size-based partition count for state and caches, which are never coalesced."""
    return min(shuffle_partitions(rows), estimated_bytes(rows) // 2**20 + 2)
