"""Spend analytics: cost concentration, anomalies, margins, duplicate billing and price drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    lit,
    sqrt,
    try_divide,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from meterhouse.domain import BILLING_TIERS
from meterhouse.functions.aggregates import sum_columns, total_usd
from meterhouse.functions.arithmetic import integer_divide, to_wide_decimal
from meterhouse.functions.cases import map_column_values
from meterhouse.functions.clock import day_of
from meterhouse.functions.keys import month_key, month_of_date_key
from meterhouse.functions.requests import token_cost
from meterhouse.ingest.catalog import PRICES, latest_prices
from meterhouse.marts.mart import Mart
from meterhouse.operators.joins import join_lookup
from meterhouse.operators.ordered import add_row_numbers, window_in_blocks
from meterhouse.sources.scratch import materialize

_RANKS_PER_BLOCK = 1_000_000
_MICROS_PER_USD = 1_000_000


def compute_concentration(requests: DataFrame) -> DataFrame:
    """Rank users by cost and compute the cumulative share of users and cost at each rank."""
    cost = col("total_cost_usd")
    user_spend = requests.groupBy("user_id").agg(
        total_usd("cost_usd").alias("total_cost_usd")
    )
    ranked = add_row_numbers(user_spend, [cost.desc(), "user_id"], "cost_rank")
    n_users, total_cost = ranked.agg(count("*"), F.sum(cost).cast("double")).first()
    block = integer_divide(col("cost_rank"), _RANKS_PER_BLOCK)
    return window_in_blocks(
        ranked, [], block, ["cost_rank"], running={"so_far": cost}
    ).select(
        "user_id",
        cost,
        "cost_rank",
        (col("cost_rank") / n_users).alias("user_share"),
        try_divide(col("so_far").cast("double"), lit(total_cost)).alias(
            "cumulative_cost_share"
        ),
    )


def detect_anomalies(
    requests: DataFrame,
    users: DataFrame,
    history_days: int = 28,
    min_active_days: int = 7,
    z_threshold: int = 3,
) -> DataFrame:
    """Find days on which a company's spend has a trailing z-score above ``z_threshold``.

    Days without traffic count as zero. Both sides of the comparison are squared and computed in
    integer micro-dollars, so rounding never flags a day that is exactly at the threshold.
    """
    daily_spend = (
        requests.groupBy("user_id", day_of("request_timestamp").alias("usage_date"))
        .agg(*sum_columns("cost_usd"))
        .join(users, "user_id")
        .groupBy("company_name", "usage_date")
        .agg(total_usd("cost_usd").alias("day_cost_usd"))
    )
    history_window = (
        Window.partitionBy("company_name")
        .orderBy(unix_date("usage_date"))
        .rangeBetween(-history_days, -1)
    )
    cost_micros = to_wide_decimal(col("day_cost_usd") * _MICROS_PER_USD)
    with_history = daily_spend.withColumns(
        {
            "active_days": count("*").over(history_window),
            "total": F.sum(cost_micros).over(history_window),
            "squares": F.sum(cost_micros * cost_micros).over(history_window),
        }
    )
    scaled_excess = cost_micros * history_days - col("total")
    scaled_variance = col("squares") * history_days - col("total") * col("total")
    is_anomaly = (scaled_excess > 0) & (
        scaled_excess * scaled_excess > scaled_variance * z_threshold**2
    )
    scale = history_days * _MICROS_PER_USD
    return with_history.filter(
        (col("active_days") >= min_active_days) & is_anomaly
    ).select(
        "company_name",
        "usage_date",
        "day_cost_usd",
        (col("total").cast("double") / scale).alias("history_mean"),
        (sqrt(scaled_variance) / scale).alias("history_stddev"),
    )


def monthly_margin(star: Mart) -> DataFrame:
    """Compute monthly subscription revenue, request cost and gross margin per company.

    Users pay the full tier price from their signup month. Users with an unknown tier are excluded.
    """
    price = map_column_values(
        "billing_tier", {t.tier_name: t.monthly_price_usd for t in BILLING_TIERS}
    )
    calendar_months = star.dates.agg(collect_set(month_of_date_key())).scalar()
    subscriptions = (
        star.users.filter(price.isNotNull())
        .groupBy("company_name", month_key("signup_date").alias("since"))
        .agg(count("*").alias("n_subscribers"), F.sum(price).alias("revenue_usd"))
        .withColumn("months", calendar_months)
        .withColumn("month_key", explode("months"))
        .filter("month_key >= since")
    )
    traffic = star.per_user(
        month_of_date_key().alias("month_key"),
        n_requests=count("*"),
        cost_usd=F.sum("cost_usd"),
    ).filter(price.isNotNull())

    metric_types = {
        "n_subscribers": "bigint",
        "revenue_usd": "decimal(20,2)",
        "n_requests": "bigint",
        "cost_usd": "decimal(22,6)",
    }
    revenue = col("revenue_usd")
    margin = try_divide(100 * (revenue - col("cost_usd")).cast("double"), revenue)
    return (
        subscriptions.unionByName(traffic, allowMissingColumns=True)
        .groupBy("company_name", "month_key")
        .agg(
            *(
                zeroifnull(F.sum(name)).cast(dtype).alias(name)
                for name, dtype in metric_types.items()
            )
        )
        .withColumn("gross_margin_pct", zeroifnull(margin))
    )


def duplicate_billing(requests: DataFrame) -> DataFrame:
    """Find requests logged and billed under multiple IDs, and compute the amount to refund.

    Duplicates match on every column except ``request_id``. Only a hash of each row is shuffled to
    find candidates, which are then compared in full.
    """
    dedup_columns = [column for column in requests.columns if column != "request_id"]
    hashed = requests.withColumn("digest", xxhash64(*dedup_columns))
    duplicate_hashes = materialize(
        hashed.groupBy("digest").count().filter("count > 1").select("digest")
    )
    overbilled = (col("cost_usd") * (col("n_copies") - 1)).cast("decimal(22,6)")
    return (
        join_lookup(
            hashed, duplicate_hashes, "digest", "left_semi", spread_by="request_id"
        )
        .groupBy(dedup_columns)
        .agg(
            F.min("request_id").alias("first_request_id"), count("*").alias("n_copies")
        )
        .filter("n_copies > 1")
        .select(
            "first_request_id",
            "user_id",
            "model_id",
            "request_timestamp",
            "n_copies",
            overbilled.alias("overbilled_usd"),
        )
    )


def price_drift(
    requests: DataFrame, models: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compare catalog and warehouse prices, and compute each model's traffic cost under both."""
    warehouse_prices = models.select("model_id", *PRICES).toDF(
        "model_id", "stored_in", "stored_out"
    )
    catalog_prices = latest_prices(catalog).toDF("model_id", "listed_in", "listed_out")
    traffic = requests.groupBy("model_id").agg(
        count("*").alias("n_requests"),
        *sum_columns("cost_usd", "tokens_input", "tokens_output"),
    )
    drift = (
        when(isnull("stored_in"), "catalog_only")
        .when(isnull("listed_in"), "warehouse_only")
        .when(expr("stored_in = listed_in AND stored_out = listed_out"), "same")
        .otherwise("changed")
    )
    return (
        warehouse_prices.join(catalog_prices, "model_id", "full")
        .join(traffic, "model_id", "left")
        .fillna(0, traffic.columns[1:])
        .select(
            "model_id",
            drift.alias("drift"),
            "n_requests",
            col("cost_usd").cast("decimal(22,6)").alias("billed_usd"),
            token_cost("stored_in", "stored_out")
            .cast("decimal(32,10)")
            .alias("warehouse_usd"),
            token_cost("listed_in", "listed_out")
            .cast("decimal(32,10)")
            .alias("catalog_usd"),
        )
    )
