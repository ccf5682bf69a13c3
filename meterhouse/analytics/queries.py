"""Entry points that run analytics reports on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.analytics import (
    company_names,
    cost,
    dashboard,
    drift,
    engagement,
    profile,
    reliability,
    retries,
    revenue,
    sketches,
    spend,
    usage,
)
from meterhouse.ingest.catalog import read_catalog_from_dir
from meterhouse.marts.mart import snowflake_view, star_view
from meterhouse.sources.schemas import USER_CHANGES
from meterhouse.sources.tables import RawTables, read_table
from meterhouse.sources.warehouse import Warehouse


def cost_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total billed cost per model."""
    return cost.by_model(star_view(RawTables.read(spark, data_dir))).drop("n_requests")


def cost_by_industry_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total billed cost by each user's self-reported industry."""
    return cost.cost_by_user_industry(star_view(RawTables.read(spark, data_dir))).drop(
        "n_requests"
    )


def cost_by_industry_snowflake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total billed cost by the industry of each user's company."""
    snowflake = snowflake_view(RawTables.read(spark, data_dir))
    return cost.cost_by_company_industry(snowflake).drop("n_requests")


def industry_reattribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cost by user industry and company industry to reconcile the two marts."""
    return cost.industry_reattribution(star_view(RawTables.read(spark, data_dir)))


def cost_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube cost, requests and users by industry, tier, region and model family."""
    return cost.cost_cube(star_view(RawTables.read(spark, data_dir)))


def top_companies_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies by cost in each industry."""
    return cost.top_companies(star_view(RawTables.read(spark, data_dir)))


def monthly_cost_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each industry's monthly cost change into volume, model mix and request size."""
    return cost.decompose_monthly_cost_change(
        star_view(RawTables.read(spark, data_dir))
    )


def duplicate_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls billed under multiple request IDs (missed by key checks) and the refund due."""
    return spend.duplicate_billing(RawTables.read(spark, data_dir).requests)


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by cost to measure spend concentration."""
    return spend.compute_concentration(RawTables.read(spark, data_dir).requests)


def spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in a company's daily spend relative to the previous four weeks."""
    raw = RawTables.read(spark, data_dir)
    return spend.detect_anomalies(raw.requests, raw.users)


def company_monthly_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's monthly subscription revenue with its serving cost."""
    return spend.monthly_margin(star_view(RawTables.read(spark, data_dir)))


def catalog_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return models whose catalog and warehouse prices differ, with the cost impact."""
    raw = RawTables.read(spark, data_dir)
    return spend.price_drift(
        raw.requests, raw.models, read_catalog_from_dir(spark, data_dir)
    )


def recurring_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly recurring revenue changes into new, upgrade, downgrade and churn."""
    raw = RawTables.read(spark, data_dir)
    return revenue.revenue_bridge(
        raw.users, read_table(spark, data_dir, USER_CHANGES), raw.dates
    )


def traffic_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week drift in each model's latency and token distributions."""
    return drift.weekly_drift(RawTables.read(spark, data_dir).requests)


def usage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests, users, active days and mean tokens overall, per industry and per company."""
    return usage.usage_stats(star_view(RawTables.read(spark, data_dir)))


def requests_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by model, overall and per company."""
    return usage.requests_by_model(star_view(RawTables.read(spark, data_dir)))


def deprecated_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies that still use retired models or deprecated endpoints."""
    return usage.deprecated_usage(star_view(RawTables.read(spark, data_dir)))


def traffic_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's load and latency by weekday and hour."""
    raw = RawTables.read(spark, data_dir)
    return usage.seasonality(raw.requests, raw.users)


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles and median and mean prompt size, overall and per model."""
    return profile.numeric_profile(RawTables.read(spark, data_dir).requests)


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each HTTP status, overall and per endpoint."""
    return profile.status_distribution(RawTables.read(spark, data_dir).requests)


def safety_flag_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the safety flag rate overall, per tier and per company."""
    raw = RawTables.read(spark, data_dir)
    return profile.safety_flag_rate(raw.requests, raw.users)


def executive_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dashboard's daily traffic, cost, reliability and safety metrics."""
    metrics = dashboard.daily_metrics(star_view(RawTables.read(spark, data_dir)))
    return Warehouse.temporary(spark).replace("executive_daily_metrics", metrics)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active user counts for every calendar day."""
    raw = RawTables.read(spark, data_dir)
    return engagement.rolling_active_users(raw.requests, raw.dates)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention per signup cohort to validate growth assumptions."""
    raw = RawTables.read(spark, data_dir)
    return engagement.cohort_retention(raw.requests, raw.users)


def retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link failed calls to their retries and sum the cost of the failed attempts."""
    return retries.retry_chains(RawTables.read(spark, data_dir).requests)


def rate_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who exceeded their tier's rate limit, with throttled request counts."""
    raw = RawTables.read(spark, data_dir)
    return reliability.rate_limit_breaches(raw.requests, raw.users)


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent requests per model and hour for capacity planning."""
    return reliability.peak_concurrency(RawTables.read(spark, data_dir).requests)


def error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's outages, with affected user counts and error cost."""
    return reliability.error_incidents(RawTables.read(spark, data_dir).requests)


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily latency percentiles per model in a single pass."""
    return sketches.latency_quantiles(RawTables.read(spark, data_dir).requests)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a user sketch per model and day, then estimate daily and 30-day active users."""
    daily = sketches.daily_user_sketches(RawTables.read(spark, data_dir).requests)
    return sketches.active_users(
        Warehouse.temporary(spark).replace("daily_user_sketches", daily)
    )


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which users send at least 1% of a model's requests."""
    return sketches.heavy_users(RawTables.read(spark, data_dir).requests)


def company_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each company name variant to its canonical (most common) spelling."""
    return company_names.cluster_company_names(RawTables.read(spark, data_dir).users)
