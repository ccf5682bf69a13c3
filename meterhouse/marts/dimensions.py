"""Dimension tables for the star and snowflake marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, struct

from meterhouse.domain import BILLING_TIERS, TIER_NAMES
from meterhouse.functions.cases import first_match
from meterhouse.functions.keys import surrogate_key
from meterhouse.marts import specs
from meterhouse.sources.tables import literal_table

# Exclusive upper bound on company name length for each size band; longer names are Large.
SIZE_BANDS = {"Small": 15, "Medium": 25}


def build_user_dimension(users: DataFrame) -> DataFrame:
    """Build the star mart's user dimension, with company, industry and tier denormalised."""
    return users.select(surrogate_key("user_id").alias("user_key"), "*")


def build_model_dimension(models: DataFrame) -> DataFrame:
    """Build the model dimension with prices, keeping retired models for historical facts."""
    return models.select(surrogate_key("model_id").alias("model_key"), "*")


def build_endpoint_dimension(endpoints: DataFrame) -> DataFrame:
    """Build the endpoint dimension, including deprecated endpoints."""
    return endpoints.select(surrogate_key("endpoint_path").alias("endpoint_key"), "*")


def build_tier_dimension(spark: SparkSession) -> DataFrame:
    """Build the billing tier dimension, with each plan's price, rate limit and priority."""
    tiers = literal_table(spark, BILLING_TIERS, specs.DIM_BILLING_TIERS.schema[1:])
    return tiers.select(surrogate_key("tier_name").alias("billing_tier_key"), "*")


def company_dimension(users: DataFrame) -> DataFrame:
    """Build one row per company name, using the most common industry among its users.

    Users of one company often report different industries, and a row per industry would fan out
    fact joins. Ties go to the first industry in byte order. No source provides company size or
    headquarters, so the size band is a placeholder based on name length and the country is fixed.
    """
    name_length = length("company_name")
    size_band = first_match(
        ((name_length < limit, name) for name, limit in SIZE_BANDS.items()), "Large"
    )
    return (
        users.groupBy("company_name", "industry")
        .agg(count("*").alias("votes"))
        .groupBy("company_name")
        .agg(F.min(struct(-col("votes"), "industry"))["industry"].alias("industry"))
        .select(
            surrogate_key("company_name").alias("company_key"),
            "company_name",
            "industry",
            size_band.alias("company_size_band"),
            lit("US").alias("hq_country"),
        )
    )


def build_normalised_user_dimension(users: DataFrame) -> DataFrame:
    """Build the snowflake mart's user dimension, with company and tier foreign keys.

    Users with an unknown tier are filtered out. Keys are hashes of the names, so no join is needed
    and large companies cause no skew.
    """
    return users.filter(col("billing_tier").isin(*TIER_NAMES)).select(
        surrogate_key("user_id").alias("user_key"),
        "user_id",
        surrogate_key("company_name").alias("company_key"),
        surrogate_key("billing_tier").alias("billing_tier_key"),
        "signup_date",
        "region",
    )
