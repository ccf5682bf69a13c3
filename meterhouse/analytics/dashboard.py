"""Daily metrics for the executive dashboard."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from meterhouse.functions.aggregates import sum_columns
from meterhouse.functions.keys import month_of_date_key
from meterhouse.functions.requests import is_failure
from meterhouse.marts.mart import Mart
from meterhouse.operators.quantiles import exact_quantiles


def daily_metrics(star: Mart) -> DataFrame:
    """Compute daily traffic, cost, reliability and safety metrics, including zero-traffic days."""
    measures = {
        "n_requests": count("*"),
        "total_tokens": F.sum("tokens_total"),
        "cost": F.sum("cost_usd"),
        "n_failed": count_if(is_failure()),
        "n_flagged": count_if("safety_flag"),
    }
    totals = (
        star.per_user("date_key", **measures)
        .groupBy("date_key")
        .agg(count("*").alias("n_users"), *sum_columns(*measures))
    )
    latencies = star.facts.groupBy("date_key", col("latency_ms").alias("value")).agg(
        count("*").alias("n")
    )
    mtd_window = Window.partitionBy(month_of_date_key()).orderBy("date_key")
    return (
        star.dates.join(totals, "date_key", "left")
        .join(
            exact_quantiles(latencies, ["date_key"], {"latency_p95": 0.95}),
            "date_key",
            "left",
        )
        .fillna(0, ["n_users", *measures])
        .select(
            "date_key",
            "n_requests",
            "n_users",
            "total_tokens",
            col("cost").cast("decimal(22,6)").alias("total_cost_usd"),
            try_divide("n_failed", "n_requests").alias("error_rate"),
            try_divide("n_flagged", "n_requests").alias("flag_rate"),
            "latency_p95",
            F.sum("cost")
            .over(mtd_window)
            .cast("decimal(22,6)")
            .alias("month_to_date_cost_usd"),
        )
    )
