"""Predict churn among active users. The forecast itself assumes only growth."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count_if,
    floor,
    length,
    lit,
    ln,
    log1p,
    when,
)

from meterhouse.domain import BILLING_TIERS
from meterhouse.functions.cases import map_column_values
from meterhouse.functions.clock import days_since, midnight
from meterhouse.learning.linear import fit_logistic_regression
from meterhouse.sources.scratch import materialize

PERIOD_DAYS = 28
_PERIODS = ("earlier", "recent", "coming")


def predict_churn(requests: DataFrame, users: DataFrame, as_of: date) -> DataFrame:
    """Predict the churn probability of users active in the 28 days before ``as_of``.

    Churn means no requests in the next 28 days. The model trains one period earlier, where labels
    are known. Requests from ``as_of`` onward are used only for the ``churned`` evaluation label.
    """
    start = as_of - timedelta(days=2 * PERIOD_DAYS)
    end = as_of + timedelta(days=PERIOD_DAYS)
    request_ts = col("request_timestamp")
    day_offset = days_since(start, "request_timestamp")
    day_bitmask = call_function("shiftleft", lit(1), day_offset % PERIOD_DAYS)
    period_aggs = []
    for index, period in enumerate(_PERIODS):
        in_period = floor(day_offset / PERIOD_DAYS) == index
        period_aggs.append(count_if(in_period).alias(f"{period}_requests"))
        period_aggs.append(bit_or(when(in_period, day_bitmask)).alias(f"{period}_days"))
    accounts_df = materialize(
        requests.filter((request_ts >= midnight(start)) & (request_ts < midnight(end)))
        .groupBy("user_id")
        .agg(*period_aggs)
        .join(users.select("user_id", "billing_tier"), "user_id")
    )

    churn_label = (col("recent_requests") == 0).cast("int")
    training_df = _filter_active_accounts(accounts_df, "earlier")
    probability = fit_logistic_regression(
        training_df, _build_features(), hits=churn_label, trials=lit(1)
    )
    return _filter_active_accounts(accounts_df, "recent").select(
        "user_id",
        "recent_requests",
        (col("coming_requests") == 0).alias("churned"),
        probability.alias("churn_probability"),
    )


def _filter_active_accounts(accounts: DataFrame, period: str) -> DataFrame:
    activity_columns = {
        "n_requests": col(f"{period}_requests"),
        "day_bits": col(f"{period}_days"),
    }
    return accounts.withColumns(activity_columns).filter("n_requests > 0")


def _build_features() -> dict[str, Column]:
    tier_prices = {
        tier.tier_name: float(tier.monthly_price_usd) for tier in BILLING_TIERS
    }
    idle_days = PERIOD_DAYS - length(F.bin("day_bits"))
    log_active_days = ln(bit_count("day_bits"))
    return {
        "log_requests": ln("n_requests"),
        "log_active_days": log_active_days,
        "idle_weeks": idle_days / 7,
        # Interaction term: inactivity is a stronger churn signal for previously frequent users.
        "unusual_idleness": idle_days / 7 * log_active_days,
        "log_price": log1p(map_column_values("billing_tier", tier_prices, 0.0)),
    }
