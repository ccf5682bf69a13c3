"""Distribution checks that detect a broken feed even when all row-level checks pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from meterhouse.analytics.profile import build_measure_histogram
from meterhouse.domain import HTTP_STATUSES
from meterhouse.functions.aggregates import alias_columns
from meterhouse.functions.requests import total_tokens
from meterhouse.operators.quantiles import exact_quantiles

# The SQL condition that each telemetry, account and catalog measure must satisfy.
EXPECTATIONS = {
    "latency_median": "BETWEEN 500 AND 800",
    "latency_tail": "> 2",
    "latency_min": ">= 50",
    "latency_max": "<= 30000",
    "input_tail": "> 8",
    "token_identity": "= 0",
    "status_200": "BETWEEN 0.925 AND 0.955",
    "status_429": "BETWEEN 0.02 AND 0.04",
    "status_500": "BETWEEN 0.01 AND 0.03",
    "status_401": "BETWEEN 0 AND 0.02",
    "flag_rate": "BETWEEN 0.004 AND 0.012",
    "free_share": "> 0.35",
    "weight_sum": "= 1",
    "price_order": "= 0",
}


def run_distribution_checks(
    requests: DataFrame, users: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return ``check_name``, ``observed`` and ``passed`` for each expectation.

    A measure that is null because it has no input values fails its check.
    """
    measures = _request_measures(requests)
    for df in (
        _tail_measures(requests),
        _user_measures(users),
        _catalog_measures(catalog),
    ):
        measures = measures.unionByName(df, allowMissingColumns=True)
    results = (
        struct(
            lit(name).alias("check_name"),
            F.max(name).cast("double").alias("observed"),
            expr(f"(max({name}) {condition}) IS TRUE").alias("passed"),
        )
        for name, condition in EXPECTATIONS.items()
    )
    return measures.agg(array(*results).alias("outcomes")).select(inline("outcomes"))


def _request_measures(requests: DataFrame) -> DataFrame:
    measures = {
        "latency_min": F.min("latency_ms"),
        "latency_max": F.max("latency_ms"),
        "token_identity": count_if(col("tokens_total") != total_tokens()),
        "flag_rate": _share(col("safety_flag")),
        **{
            f"status_{code}": _share(col("http_status") == code)
            for code in HTTP_STATUSES
        },
    }
    return requests.agg(*alias_columns(measures))


def _tail_measures(requests: DataFrame) -> DataFrame:
    probabilities = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    quantiles = exact_quantiles(
        build_measure_histogram(requests), ["measure"], probabilities
    )
    is_latency = col("measure") == "latency_ms"
    return quantiles.select(
        when(is_latency, col("p50")).alias("latency_median"),
        when(is_latency, try_divide("p95", "p50")).alias("latency_tail"),
        when(~is_latency, try_divide("p99", "p50")).alias("input_tail"),
    )


def _user_measures(users: DataFrame) -> DataFrame:
    return users.agg(_share(col("billing_tier") == "Free").alias("free_share"))


def _catalog_measures(catalog: DataFrame) -> DataFrame:
    has_valid_prices = expr(
        "cost_per_output_token > cost_per_input_token AND cost_per_input_token > 0"
    )
    return catalog.agg(
        F.sum("traffic_weight").alias("weight_sum"),
        count_if(~has_valid_prices.eqNullSafe(True)).alias("price_order"),
    )


def _share(condition: Column) -> Column:
    return try_divide(count_if(condition), count("*"))
