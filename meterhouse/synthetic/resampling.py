"""Weighted resampling of real traffic, deterministic for a given seed on any cluster."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, hour, minute, sin, weekday, when

from meterhouse.functions.cases import map_column_values
from meterhouse.functions.randomness import DEFAULT_SEED, RandomColumnGenerator
from meterhouse.operators.ordered import add_row_numbers
from meterhouse.operators.sampling import (
    draw_with_replacement,
    weighted_sample_without_replacement,
)

# Request volume per user in each billing tier, relative to the Free tier.
TIER_ACTIVITY = {"Free": 1, "Starter": 3, "Pro": 8, "Enterprise": 20}

# Seasonality parameters: the phase shift of the daily sine wave, the overnight off-peak hours
# (inclusive), and the traffic multipliers for nights and weekends.
DAILY_CYCLE_PHASE_HOURS = 6.5
NIGHT_HOURS = (2, 4)
NIGHT_FACTOR = 0.15
WEEKEND_FACTOR = 0.6


def assign_models(
    rows: DataFrame, weights: DataFrame, draws: RandomColumnGenerator
) -> DataFrame:
    """Add ``assigned_model_id``, sampled from a table of ``model_id`` and ``weight``."""
    choices = weights.select(col("model_id").alias("assigned_model_id"), "weight")
    return draw_with_replacement(
        rows, choices, "assigned_model_id", draws.uniform("model")
    )


def assign_users(
    rows: DataFrame, users: DataFrame, draws: RandomColumnGenerator
) -> DataFrame:
    """Add ``assigned_user_id`` and ``assigned_tier``, weighted towards higher billing tiers."""
    choices = users.select(
        col("user_id").alias("assigned_user_id"),
        col("billing_tier").alias("assigned_tier"),
        map_column_values("billing_tier", TIER_ACTIVITY).alias("weight"),
    )
    return draw_with_replacement(
        rows, choices, "assigned_user_id", draws.uniform("user")
    )


def seasonal_weight(timestamp_col: str) -> Column:
    """Return a traffic weight: a daily sinusoid peaking at 12:30, damped on nights and weekends."""
    hour_of_day = hour(timestamp_col) + minute(timestamp_col) / 60
    daily_factor = 0.5 + 0.5 * sin(
        math.tau * (hour_of_day - DAILY_CYCLE_PHASE_HOURS) / 24
    )
    night_factor = when(
        hour(timestamp_col).between(*NIGHT_HOURS), NIGHT_FACTOR
    ).otherwise(1.0)
    weekend_factor = when(weekday(timestamp_col) >= 5, WEEKEND_FACTOR).otherwise(1.0)
    return daily_factor * night_factor * weekend_factor


def seasonal_sample(
    rows: DataFrame, n: int, key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``n`` rows by seasonal weight, adding ``weight`` and a time-ordered ``sample_no``."""
    weighted = rows.withColumn("weight", seasonal_weight("request_timestamp"))
    sampled = weighted_sample_without_replacement(
        weighted, n, key, RandomColumnGenerator(key, seed).uniform("season")
    )
    return add_row_numbers(sampled, ["request_timestamp", key], "sample_no")
