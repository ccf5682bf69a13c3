"""Reweighting of company usage so that total traffic matches the planned model mix."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from meterhouse.functions.aggregates import sum_columns
from meterhouse.operators.sizing import broadcast_if_small, partitions_for
from meterhouse.sources.scratch import materialize, inline_or_materialize


def reweight_to_plan(
    requests: DataFrame, users: DataFrame, weights: DataFrame, iterations: int = 20
) -> DataFrame:
    """Fit the company-by-model request table to planned model totals and actual company totals.

    Uses iterative proportional fitting. Each cell is its request count times a per-model factor,
    rescaled to the company total, so the factors are the only state carried between iterations.
    """
    cells = materialize(
        requests.groupBy("user_id", "model_id")
        .agg(count("*").alias("n_requests"), *sum_columns("cost_usd"))
        .join(broadcast_if_small(weights), "model_id")
        .join(users, "user_id")
        .groupBy(
            "company_name", "model_id", col("weight").cast("double").alias("weight")
        )
        .agg(*sum_columns("n_requests", "cost_usd"))
    )
    # Per-company rescaling cancels any constant factor, so the weights can be used as model targets.
    next_factor = (F.max("factor") * F.max("weight") / F.sum("planned_requests")).alias(
        "factor"
    )
    factors = inline_or_materialize(
        weights.select("model_id", lit(1.0).alias("factor"))
    )
    partitioned_cells = cells.repartition(partitions_for(cells), "company_name")
    partitioned_cells = partitioned_cells.sortWithinPartitions("company_name").persist()
    try:
        for _ in range(iterations):
            factors = inline_or_materialize(
                _rescale_cells(partitioned_cells, factors)
                .groupBy("model_id")
                .agg(next_factor)
            )
    finally:
        partitioned_cells.unpersist()

    mean_cost = col("cost_usd").cast("double") / col("n_requests")
    return _rescale_cells(cells, factors).select(
        "company_name",
        "model_id",
        "n_requests",
        "planned_requests",
        (col("planned_requests") * mean_cost).alias("planned_cost_usd"),
    )


def _rescale_cells(cells: DataFrame, factors: DataFrame) -> DataFrame:
    """Scale each cell by its model's factor, then normalize to the company's actual total."""
    company_window = Window.partitionBy("company_name")
    scaled = col("n_requests") * col("factor")
    planned_requests = (
        scaled
        * F.sum("n_requests").over(company_window)
        / F.sum(scaled).over(company_window)
    )
    with_factors = cells.join(broadcast_if_small(factors), "model_id")
    return with_factors.withColumn("planned_requests", planned_requests)
