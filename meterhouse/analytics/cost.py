"""Billed cost reports by model, industry and company.

All statuses are included because failed requests are also billed. Requests are not repriced.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    grouping,
    grouping_id,
    row_number,
    try_divide,
    when,
)

from meterhouse.domain import TIER_NAMES
from meterhouse.functions.aggregates import (
    alias_columns,
    first_row_indicator,
    sum_columns,
    total_usd,
)
from meterhouse.functions.keys import month_of_date_key
from meterhouse.marts.dimensions import company_dimension
from meterhouse.marts.mart import Mart
from meterhouse.operators.sizing import fits_broadcast

_CUBE_DIMENSIONS = ["industry", "billing_tier", "region", "model_family"]


def by_model(star: Mart) -> DataFrame:
    """Return the request count and cost for each model with traffic."""
    return _select_cost_totals(
        star.with_models(star.totals("model_key", **_measures())), "model_id"
    )


def cost_by_user_industry(star: Mart) -> DataFrame:
    """Aggregate request count and cost by each user's self-reported industry."""
    return _select_cost_totals(star.totals("industry", **_measures()), "industry")


def cost_by_company_industry(snowflake: Mart) -> DataFrame:
    """Aggregate request count and cost by the industry of each user's company."""
    users = snowflake.users.select("user_key", "company_key")
    companies = snowflake.companies.select("company_key", "industry")
    if fits_broadcast(users) and fits_broadcast(companies):
        facts = snowflake.requests.join(broadcast(users), "user_key")
        facts = facts.join(broadcast(companies), "company_key")
        return _select_cost_totals(
            facts.groupBy("industry").agg(*alias_columns(_measures())), "industry"
        )
    per_company = snowflake.totals("company_key", **_measures()).join(
        companies, "company_key"
    )
    return per_company.groupBy("industry").agg(*_rollup_aggregates())


def industry_reattribution(star: Mart) -> DataFrame:
    """Aggregate cost by user industry and company industry to reconcile the two marts.

    ``in_snowflake`` is false for users whose billing tier is missing from the snowflake mart.
    """
    companies = company_dimension(star.users).withColumnRenamed(
        "industry", "company_industry"
    )
    return (
        star.per_user(**_measures())
        .groupBy(
            "company_name",
            col("industry").alias("user_industry"),
            col("billing_tier").isin(*TIER_NAMES).alias("in_snowflake"),
        )
        .agg(F.count("*").alias("n_users"), *_rollup_aggregates())
        .join(companies, "company_name")
        .groupBy("user_industry", "company_industry", "in_snowflake")
        .agg(*sum_columns("n_users"), *_rollup_aggregates())
    )


def cost_cube(star: Mart) -> DataFrame:
    """Cube requests, users and cost by industry, tier, region and model family (16 grouping sets).

    Each user has one industry, tier and region, so distinct user counts are additive across those
    dimensions. Users are counted once per family and once overall, so the cube only processes
    pre-aggregated rows.
    """
    with_family = replace(star, requests=star.with_models(star.requests))
    pre_aggregated = (
        with_family.per_user("model_family", **_measures())
        .withColumn(
            "first_family", first_row_indicator("user_key", order=["model_family"])
        )
        .groupBy(_CUBE_DIMENSIONS)
        .agg(
            F.count("*").alias("family_users"),
            *sum_columns("first_family"),
            *_rollup_aggregates()
        )
    )
    is_family_rollup = grouping("model_family") == 1
    n_users = when(is_family_rollup, F.sum("first_family")).otherwise(
        F.sum("family_users")
    )
    cube = pre_aggregated.cube(_CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        n_users.alias("n_users"),
        *_rollup_aggregates()
    )
    columns = [
        "rolled_up",
        *_CUBE_DIMENSIONS,
        "n_requests",
        "n_users",
        "total_cost_usd",
    ]
    return cube.fillna("ALL").select(columns)


def top_companies(star: Mart, per_industry: int = 10) -> DataFrame:
    """Return the top companies by cost in each user industry, with their share of its total."""
    spend = (
        star.per_user(cost_usd=F.sum("cost_usd"))
        .groupBy("industry", "company_name")
        .agg(
            F.count("*").alias("n_users"), total_usd("cost_usd").alias("total_cost_usd")
        )
    )
    totals = spend.groupBy("industry").agg(
        F.sum("total_cost_usd").cast("double").alias("whole")
    )
    # Spark applies the row_number limit before the shuffle, so no task collects an entire industry.
    rank_window = Window.partitionBy("industry").orderBy(
        desc("total_cost_usd"), "company_name"
    )
    share = try_divide("total_cost_usd", "whole").alias("industry_share")
    return (
        spend.withColumn("cost_rank", row_number().over(rank_window))
        .filter(col("cost_rank") <= per_industry)
        .join(totals, "industry")
        .select(
            "industry", "cost_rank", "company_name", "n_users", "total_cost_usd", share
        )
    )


def decompose_monthly_cost_change(star: Mart) -> DataFrame:
    """Decompose each industry's month-over-month cost change into three additive effects.

    Volume is the change in request count at the previous month's mean cost. Mix is the shift
    between models at each model's previous mean cost. Size is the change in those means due to
    request length. A model that is new to an industry is attributed to mix.
    """
    monthly = replace(
        star, requests=star.requests.withColumn("month_key", month_of_date_key())
    )
    model_totals = monthly.totals("industry", "month_key", "model_key", **_measures())
    count = col("n_requests")
    cost = col("total_cost_usd").cast("double")

    def lag_one_month(value: Column, *keys: str) -> Column:
        month_number = expr("month_key div 100 * 12 + month_key % 100")
        month_window = Window.partitionBy("industry", *keys).orderBy(month_number)
        return F.max(value).over(month_window.rangeBetween(-1, -1))

    prev_mean_cost = coalesce(lag_one_month(cost / count, "model_key"), cost / count)
    prev_cost = col("previous_cost_usd")
    cost_at_prev_mix = col("at_old_mix")
    return (
        model_totals.withColumn("at_old_sizes", count * prev_mean_cost)
        .groupBy("industry", "month_key")
        .agg(*_rollup_aggregates(), *sum_columns("at_old_sizes"))
        .withColumn("previous_cost_usd", lag_one_month(col("total_cost_usd")))
        .withColumn("at_old_mix", count * lag_one_month(cost / count))
        .filter(prev_cost.isNotNull())
        .select(
            "industry",
            "month_key",
            prev_cost,
            "total_cost_usd",
            (cost_at_prev_mix - prev_cost).alias("volume_effect_usd"),
            (col("at_old_sizes") - cost_at_prev_mix).alias("mix_effect_usd"),
            (cost - col("at_old_sizes")).alias("size_effect_usd"),
        )
    )


def _measures() -> dict[str, Column]:
    return {"n_requests": F.count("*"), "total_cost_usd": F.sum("cost_usd")}


def _rollup_aggregates() -> list[Column]:
    return [
        *sum_columns("n_requests"),
        total_usd("total_cost_usd").alias("total_cost_usd"),
    ]


def _select_cost_totals(totals: DataFrame, group_col: str) -> DataFrame:
    return totals.select(
        group_col, "n_requests", col("total_cost_usd").cast("decimal(22,6)")
    )
