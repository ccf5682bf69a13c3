"""Table specs for the staging views and the star and snowflake marts."""

from dataclasses import replace

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
)

from meterhouse.domain import REGIONS, TIER_NAMES
from meterhouse.sources.schemas import (
    API_ENDPOINTS,
    API_MODELS,
    API_REQUESTS,
    API_USERS,
    CALENDAR_DAYS,
)
from meterhouse.sources.spec import TableSpec

# Staging view specs, keyed by raw table name.
STAGING = {
    API_REQUESTS.name: replace(API_REQUESTS, name="stg_api_requests"),
    API_USERS.name: replace(API_USERS, name="stg_users"),
    API_MODELS.name: replace(API_MODELS, name="stg_models"),
    API_ENDPOINTS.name: replace(API_ENDPOINTS, name="stg_endpoints"),
    CALENDAR_DAYS.name: replace(CALENDAR_DAYS, name="stg_dates"),
}

FACT_MEASURES = [
    "latency_ms",
    "tokens_input",
    "tokens_output",
    "tokens_total",
    "cost_usd",
    "http_status",
    "safety_flag",
    "request_timestamp",
]


def _dimension_spec(name: str, key: str, source: TableSpec) -> TableSpec:
    """Build a dimension spec by prepending a surrogate key to the source table's columns."""
    types = {key: StringType(), **source.types}
    return TableSpec(name, types, also_unique=[source.key], accepted=source.accepted)


DIM_USERS = _dimension_spec("dim_users", "user_key", API_USERS)
DIM_MODELS = _dimension_spec("dim_models", "model_key", API_MODELS)
DIM_ENDPOINTS = _dimension_spec("dim_endpoints", "endpoint_key", API_ENDPOINTS)
DIM_DATE = replace(CALENDAR_DAYS, name="dim_date")

# Star dimension specs, keyed by raw lookup table name.
DIMENSION_BY_SOURCE = {
    API_USERS.name: DIM_USERS,
    API_MODELS.name: DIM_MODELS,
    API_ENDPOINTS.name: DIM_ENDPOINTS,
    CALENDAR_DAYS.name: DIM_DATE,
}

STAR_FACT = TableSpec(
    "fct_api_requests",
    {
        "request_id": StringType(),
        "user_key": StringType(),
        "model_key": StringType(),
        "date_key": LongType(),
        "endpoint_key": StringType(),
        **{name: API_REQUESTS.types[name] for name in FACT_MEASURES},
    },
    accepted=API_REQUESTS.accepted,
    foreign_keys={
        "user_key": DIM_USERS.name,
        "model_key": DIM_MODELS.name,
        "date_key": DIM_DATE.name,
        "endpoint_key": DIM_ENDPOINTS.name,
    },
    partition_by="date_key",
)

DIM_BILLING_TIERS = TableSpec(
    "dim_billing_tiers",
    {
        "billing_tier_key": StringType(),
        "tier_name": StringType(),
        "monthly_price_usd": DecimalType(10, 2),
        "rate_limit_rpm": IntegerType(),
        "has_priority_access": BooleanType(),
    },
    also_unique=["tier_name"],
    accepted={"tier_name": TIER_NAMES},
)

DIM_COMPANIES = TableSpec(
    "dim_companies",
    {
        "company_key": StringType(),
        "company_name": StringType(),
        "industry": StringType(),
        "company_size_band": StringType(),
        "hq_country": StringType(),
    },
    also_unique=["company_name"],
    accepted={"company_size_band": ("Small", "Medium", "Large")},
)

DIM_USERS_SNOWFLAKE = TableSpec(
    "dim_users_sf",
    {
        "user_key": StringType(),
        "user_id": StringType(),
        "company_key": StringType(),
        "billing_tier_key": StringType(),
        "signup_date": DateType(),
        "region": StringType(),
    },
    also_unique=["user_id"],
    accepted={"region": REGIONS},
    foreign_keys={
        "company_key": DIM_COMPANIES.name,
        "billing_tier_key": DIM_BILLING_TIERS.name,
    },
)

SNOWFLAKE_FACT = replace(
    STAR_FACT,
    name="fct_api_requests_sf",
    foreign_keys={**STAR_FACT.foreign_keys, "user_key": DIM_USERS_SNOWFLAKE.name},
)

# Requests missing only their user. Held out of both marts until the user arrives or is restored.
HELD_FACTS = replace(
    STAR_FACT,
    name="held_requests",
    foreign_keys={
        k: table for k, table in STAR_FACT.foreign_keys.items() if k != "user_key"
    },
)
FACTS = (STAR_FACT, SNOWFLAKE_FACT, HELD_FACTS)

SHARED_DIMENSIONS = (DIM_MODELS, DIM_ENDPOINTS, DIM_DATE)
STAR_TABLES = (*SHARED_DIMENSIONS, DIM_USERS, STAR_FACT)
SNOWFLAKE_TABLES = (
    *SHARED_DIMENSIONS,
    DIM_BILLING_TIERS,
    DIM_COMPANIES,
    DIM_USERS_SNOWFLAKE,
    SNOWFLAKE_FACT,
)
MART_TABLES = (
    *STAR_TABLES,
    *(spec for spec in SNOWFLAKE_TABLES if spec not in SHARED_DIMENSIONS),
)
