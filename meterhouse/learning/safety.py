"""Predict safety flag probabilities so that limited review capacity targets high-risk requests."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    ln,
    log2,
    pmod,
    xxhash64,
)

from meterhouse.functions.aggregates import sum_columns
from meterhouse.functions.clock import midnight
from meterhouse.learning.linear import fit_logistic_regression, smoothed_mean
from meterhouse.operators.joins import join_lookup
from meterhouse.operators.sizing import broadcast_if_small
from meterhouse.sources.scratch import materialize, inline_or_materialize

_FOLDS = 5
# Prior strength: the expected flag count at which observed data and the prior have equal weight.
_PRIOR_FLAGS_OF_GROUP = 10.0
_PRIOR_FLAGS_OF_USER = 1.0
_GROUPS = ("billing_tier", "model_id")


def predict_safety_flags(
    requests: DataFrame, users: DataFrame, cutoff_date: date
) -> DataFrame:
    """Train on requests before ``cutoff_date`` and predict ``flag_probability`` for the rest.

    The strongest feature is the user's flag history. During training it is computed out-of-fold
    to prevent target leakage.
    """
    is_training = col("request_timestamp") < midnight(cutoff_date)
    binned_df = requests.withColumn(
        "size", floor(log2(greatest("tokens_input", lit(1))))
    )
    tiers = users.select("user_id", "billing_tier")
    counts_df = materialize(
        binned_df.filter(is_training)
        .withColumn("fold", pmod(xxhash64("request_id"), lit(_FOLDS)))
        .groupBy("user_id", "fold", "model_id", "size")
        .agg(count("*").alias("n"), count_if("safety_flag").alias("flags"))
        .join(tiers, "user_id", "left")
    )
    n_requests, n_flags = counts_df.agg(*sum_columns("n", "flags")).fillna(0).first()
    base_rate = (n_flags + 1) / (n_requests + 2)
    group_lift = _lift(F.sum("flags"), F.sum("n") * base_rate, _PRIOR_FLAGS_OF_GROUP)
    lifts = {
        g: inline_or_materialize(
            counts_df.groupBy(g).agg(group_lift.alias(f"{g}_lift"))
        )
        for g in _GROUPS
    }

    def add_lift_features(df: DataFrame) -> DataFrame:
        for group, lift_df in lifts.items():
            df = df.join(broadcast_if_small(lift_df), group, "left").fillna(
                1.0, f"{group}_lift"
            )
        expected = col("user_n") * base_rate * col("billing_tier_lift")
        user_lift = _lift(col("user_flags"), expected, _PRIOR_FLAGS_OF_USER)
        return df.withColumn("log_user_lift", F.round(ln(user_lift), 1))

    def sum_out_of_fold(column: str) -> Column:
        by_user = Window.partitionBy("user_id")
        by_fold = Window.partitionBy("user_id", "fold")
        return F.sum(column).over(by_user) - F.sum(column).over(by_fold)

    training_df = (
        counts_df.withColumns(
            {"user_n": sum_out_of_fold("n"), "user_flags": sum_out_of_fold("flags")}
        )
        .transform(add_lift_features)
        .groupBy("log_user_lift", "size", *(f"{group}_lift" for group in _GROUPS))
        .agg(*sum_columns("n", "flags"))
    )
    features = {"user": col("log_user_lift"), "size": col("size")}
    features |= {group: ln(f"{group}_lift") for group in _GROUPS}
    probability = fit_logistic_regression(training_df, features, col("flags"), col("n"))

    user_history = counts_df.groupBy("user_id").agg(
        F.sum("n").alias("user_n"), F.sum("flags").alias("user_flags")
    )
    user_features = materialize(user_history.join(tiers, "user_id", "full"))
    return (
        join_lookup(
            binned_df.filter(~is_training),
            user_features,
            "user_id",
            "left",
            spread_by="request_id",
        )
        .transform(add_lift_features)
        .select("request_id", "safety_flag", probability.alias("flag_probability"))
    )


def _lift(observed: Column, expected: Column, prior_strength: float) -> Column:
    """Return the ratio of observed to expected flags, shrunk toward 1 for small samples."""
    return smoothed_mean(observed, expected, 1.0, prior_strength)
