"""Detection of hot keys that cause data skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit

from meterhouse.operators.sizing import shuffle_partitions

# Upper bound on both the number of salts per hot key and the number of hot keys.
_MAX_SPREAD = 2000


def get_salt_count(df: DataFrame) -> int:
    """Return the number of salt values to spread a hot key across."""
    return min(shuffle_partitions(df), _MAX_SPREAD)


def find_hot_key_hashes(
    df: DataFrame, key_hash: Column, min_rows: int = 1
) -> list[int]:
    """Return the key hashes with at least ``min_rows`` rows and half an average task's rows.

    Uses a frequent-items sketch in a single pass, without shuffling the input rows.
    """
    n_tasks = get_salt_count(df)
    top_k = call_function("approx_top_k", key_hash, lit(n_tasks), lit(20 * n_tasks))
    n_rows, hash_counts = df.agg(F.count("*"), top_k).first()
    return [
        value
        for value, count in hash_counts
        if count >= max(min_rows, n_rows / (2 * n_tasks))
    ]
