"""Rank accounts by traffic anomalies that suggest abuse or a leaked API key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    floor,
    greatest,
    lit,
    ln,
    sqrt,
    stddev_pop,
    when,
)

from meterhouse.domain import RATE_LIMITS
from meterhouse.functions.aggregates import alias_columns, sum_columns, total_usd
from meterhouse.functions.arithmetic import clamp
from meterhouse.functions.cases import map_column_values
from meterhouse.functions.clock import DAY, MINUTE, period_number
from meterhouse.functions.requests import is_unauthorised
from meterhouse.marts.history import UNKNOWN
from meterhouse.operators.joins import join_lookup
from meterhouse.operators.ordered import add_row_numbers
from meterhouse.sources.scratch import materialize, inline_or_materialize

# Z-score thresholds at which a signal adds to the score, is reported as a reason, and is capped,
# respectively. The cap lets several elevated signals outrank a single extreme one.
_NOTABLE, _ALARMING, _EXTREME = 1.0, 3.0, 6.0
# Floor on a tier's standard deviation (natural-log scale), so low variance causes no false outliers.
_MIN_LOG_SPREAD = 0.25


def rank_accounts(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Rank accounts with traffic by descending abuse score, including the underlying signals.

    Bursts and peak daily spend are compared with the account's own tier. Authentication failures
    and safety flags are compared with the expected count for its volume at the overall rate,
    which limits false positives for low-volume accounts. Unregistered IDs form their own tier.
    """
    accounts_df = materialize(
        _account_activity(requests)
        .join(users.select("user_id", "billing_tier"), "user_id", "left")
        .fillna(UNKNOWN, "billing_tier")
    )
    log_metrics = {
        "burst": ln("peak_minute_requests"),
        "spend": ln(greatest(col("peak_day_cost_usd").cast("double"), lit(1e-6))),
    }
    tier_aggs = {f"{name}_mean": avg(metric) for name, metric in log_metrics.items()}
    tier_aggs |= {
        f"{name}_spread": stddev_pop(metric) for name, metric in log_metrics.items()
    }
    tier_stats_df = inline_or_materialize(
        accounts_df.groupBy("billing_tier").agg(*alias_columns(tier_aggs))
    )
    totals = (
        accounts_df.agg(*sum_columns("n_requests", "n_auth_failures", "n_flagged"))
        .fillna(1)
        .first()
    )

    signals = {
        name: (metric - col(f"{name}_mean"))
        / greatest(f"{name}_spread", lit(_MIN_LOG_SPREAD))
        for name, metric in log_metrics.items()
    }
    for name, count_col in {"auth": "n_auth_failures", "safety": "n_flagged"}.items():
        signals[name] = _freeman_tukey_deviate(
            col(count_col), col("n_requests") * (totals[count_col] / totals[0])
        )
    score = sum(clamp(z, _NOTABLE, _EXTREME) - _NOTABLE for z in signals.values())
    reasons = concat_ws(
        ",", *(when(z >= _ALARMING, name) for name, z in signals.items())
    )

    scored_df = join_lookup(
        accounts_df, tier_stats_df, "billing_tier", spread_by="user_id"
    ).select(
        *accounts_df.columns,
        (
            col("peak_minute_requests") > map_column_values("billing_tier", RATE_LIMITS)
        ).alias("over_limit"),
        *(F.round(z, 4).alias(f"{name}_signal") for name, z in signals.items()),
        reasons.alias("reasons"),
        F.round(score, 4).alias("abuse_score"),
    )
    return add_row_numbers(scored_df, [desc("abuse_score"), "user_id"], "abuse_rank")


def _account_activity(requests: DataFrame) -> DataFrame:
    """Compute totals and peaks per account, pre-aggregating by minute, then day, to avoid skew."""
    count_aggs = {
        "n_requests": count("*"),
        "n_auth_failures": count_if(is_unauthorised()),
        "n_flagged": count_if("safety_flag"),
    }
    return (
        requests.groupBy(
            "user_id", period_number("request_timestamp", MINUTE).alias("minute")
        )
        .agg(*alias_columns(count_aggs), *sum_columns("cost_usd"))
        .groupBy("user_id", floor(col("minute") * MINUTE / DAY))
        .agg(
            *sum_columns(*count_aggs),
            F.max("n_requests").alias("peak"),
            total_usd("cost_usd").alias("cost"),
        )
        .groupBy("user_id")
        .agg(
            *sum_columns(*count_aggs),
            F.max("peak").alias("peak_minute_requests"),
            F.max("cost").alias("peak_day_cost_usd"),
            total_usd("cost").alias("total_cost_usd"),
        )
    )


def _freeman_tukey_deviate(observed: Column, expected: Column) -> Column:
    """Return the Freeman-Tukey deviate of an observed count from its Poisson mean."""
    return sqrt(observed) + sqrt(observed + 1) - sqrt(4 * expected + 1)
