"""Monthly recurring revenue (MRR) bridge."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lag, lit, struct, when, zeroifnull

from meterhouse.domain import BILLING_TIERS
from meterhouse.functions.aggregates import alias_columns
from meterhouse.functions.cases import map_column_values
from meterhouse.functions.keys import month_key, month_of_date_key
from meterhouse.marts.history import filter_valid_tier_changes

_MONTHLY_FEES_BY_TIER = {
    tier.tier_name: tier.monthly_price_usd for tier in BILLING_TIERS
}


def revenue_bridge(users: DataFrame, changes: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute opening, new, upgrade, downgrade, churned and closing MRR per calendar month.

    Only an account's fees at the start and end of each month are compared. Accounts produce rows
    only for months with a signup or tier change, and balances are running sums of those movements.
    """
    prev_fee, fee = col("fee_before"), col("fee")
    movements = {
        "new_usd": when(prev_fee == 0, fee),
        "upgrade_usd": when((prev_fee > 0) & (fee > prev_fee), fee - prev_fee),
        "downgrade_usd": when((fee > 0) & (fee < prev_fee), prev_fee - fee),
        "lost_usd": when(fee == 0, prev_fee),
    }
    paying_delta = (fee > 0).cast("int") - (prev_fee > 0).cast("int")
    net_changes = {"net_usd": fee - prev_fee, "net_paying": paying_delta}
    totals = {
        name: zeroifnull(F.sum(value))
        for name, value in (movements | net_changes).items()
    }
    calendar = dates.select(
        month_of_date_key().alias("month_key"), lit(True).alias("reported")
    )
    window = Window.orderBy("month_key")
    closing_mrr = F.sum("net_usd").over(window)
    return (
        _month_end_fees(users, changes)
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy("month_key")
        .agg(*alias_columns(totals), bool_or("reported").alias("reported"))
        .withColumns(
            {"closing_usd": closing_mrr, "n_paying": F.sum("net_paying").over(window)}
        )
        .withColumn("opening_usd", col("closing_usd") - col("net_usd"))
        .filter("reported")
        .select(
            "month_key",
            *map(_cast_usd, ["opening_usd", *movements, "closing_usd"]),
            "n_paying"
        )
    )


def _month_end_fees(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each account's opening and closing fee for every month with a signup or tier change.

    Signups have a null ``changed_at`` and sort first, so even an earlier change takes precedence.
    """
    signups = users.select(
        "user_id", "billing_tier", month_key("signup_date").alias("month_key")
    )
    tier_changes = filter_valid_tier_changes(changes).withColumn(
        "month_key", month_key("changed_at")
    )
    state = struct(
        "changed_at",
        "change_id",
        map_column_values("billing_tier", _MONTHLY_FEES_BY_TIER, 0).alias("fee"),
    )
    user_window = Window.partitionBy("user_id").orderBy("month_key")
    return (
        tier_changes.unionByName(signups, allowMissingColumns=True)
        .groupBy("user_id", "month_key")
        .agg(F.max(state).alias("state"))
        .withColumn("fee", F.max("state").over(user_window)["fee"])
        .withColumn("fee_before", zeroifnull(lag("fee").over(user_window)))
    )


def _cast_usd(name: str) -> Column:
    return col(name).cast("decimal(20,2)")
