"""Cross-table reconciliation checks."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from meterhouse.functions.requests import token_cost
from meterhouse.marts.mart import Mart
from meterhouse.operators.joins import join_lookup

# Stored costs are rounded to six decimal places, so they may differ from the exact cost by this.
COST_TOLERANCE = Decimal("0.000001")


def find_cost_mismatches(mart: Mart, tolerance: Decimal = COST_TOLERANCE) -> DataFrame:
    """Return fact rows whose cost is not within ``tolerance`` of tokens times model prices."""
    mismatched = (
        join_lookup(mart.requests, mart.models, "model_key", spread_by="request_id")
        .withColumn("expected_cost_usd", token_cost().cast("decimal(24,10)"))
        .filter(F.abs(col("cost_usd") - col("expected_cost_usd")) > tolerance)
    )
    return mart.of_known_users(mismatched).select(
        "request_id", "cost_usd", "expected_cost_usd"
    )


def mart_disagreement(star: Mart, snowflake: Mart) -> DataFrame:
    """Return one row if the marts differ in fact row count or in total cost rounded to cents."""

    def compute_totals(mart: Mart, prefix: str) -> DataFrame:
        return mart.totals(
            **{f"{prefix}_rows": count("*"), f"{prefix}_cost": F.sum("cost_usd")}
        )

    totals = compute_totals(star, "star").unionByName(
        compute_totals(snowflake, "snowflake"), True
    )
    counts = (
        zeroifnull(F.sum(name)).alias(name) for name in ("star_rows", "snowflake_rows")
    )
    costs = (
        F.round(F.max(name), 2).cast("decimal(20,2)").alias(name)
        for name in ("star_cost", "snowflake_cost")
    )
    return totals.agg(*counts, *costs).filter(
        "star_rows <> snowflake_rows OR star_cost IS DISTINCT FROM snowflake_cost"
    )
