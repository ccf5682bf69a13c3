"""Streaming source for the gateway feed: Parquet files, possibly out of order or duplicated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from meterhouse.domain import MAX_DELIVERY_DELAY_SECONDS
from meterhouse.functions.clock import interval_seconds
from meterhouse.sources.schemas import REQUEST_EVENTS

BATCH_BYTES = 8 << 30


def read_feed(
    spark: SparkSession, path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream event files from a directory with the declared schema, in bounded micro-batches."""
    reader = spark.readStream.schema(REQUEST_EVENTS.schema).option(
        "recursiveFileLookup", True
    )
    if max_files_per_batch:
        return reader.option("maxFilesPerTrigger", max_files_per_batch).parquet(path)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(path)


def is_on_time() -> Column:
    """Return whether an event arrived within a day of its request, and not before it."""
    delay = col("received_at") - col("request_timestamp")
    return delay.between(
        interval_seconds(0), interval_seconds(MAX_DELIVERY_DELAY_SECONDS)
    ).eqNullSafe(True)
