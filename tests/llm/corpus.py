"""Helpers for building small test corpora. All text is synthetic."""

from collections import Counter
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from meterhouse.sources.tables import literal_table

# The operators' intermediate and output column names, used to test for name collisions.
CLASHING_COLUMNS = """
id key row value kind place start hash token tokens fingerprint component_id kept found n_words
failure_bits replacements doc variant spans shard score content payload block turns system _salt
"""


def random_text(rng: Random, n_words: int) -> str:
    """Generate random lowercase words that are unlikely to repeat."""
    words = (
        rng.choices("bcdfglmnprstaeiouéß", k=rng.randint(3, 9)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) tuples or auto-numbered texts."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return with_clashing_columns(
        literal_table(spark, rows, "doc_id long, text string").coalesce(3)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CLASHING_COLUMNS.split()})


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def row_multiset(rows) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
