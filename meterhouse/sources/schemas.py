"""Input table schemas: five typed raw tables and five unvalidated inputs."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    VarcharType,
)

from meterhouse.domain import HTTP_STATUSES, REGIONS, TIER_NAMES
from meterhouse.sources.spec import TableSpec

API_REQUESTS = TableSpec(
    "api_requests",
    {
        "request_id": VarcharType(20),
        "user_id": VarcharType(20),
        "model_id": VarcharType(50),
        "endpoint_path": VarcharType(100),
        "request_timestamp": TimestampNTZType(),
        "latency_ms": DecimalType(10, 1),
        "tokens_input": IntegerType(),
        "tokens_output": IntegerType(),
        "tokens_total": IntegerType(),
        "cost_usd": DecimalType(12, 6),
        "http_status": ShortType(),
        "safety_flag": BooleanType(),
    },
    accepted={"http_status": HTTP_STATUSES},
)

API_USERS = TableSpec(
    "api_users",
    {
        "user_id": VarcharType(20),
        "billing_tier": VarcharType(20),
        "company_name": VarcharType(200),
        "industry": VarcharType(100),
        "signup_date": DateType(),
        "region": VarcharType(50),
    },
    accepted={"billing_tier": TIER_NAMES, "region": REGIONS},
)

API_MODELS = TableSpec(
    "api_models",
    {
        "model_id": VarcharType(50),
        "model_family": VarcharType(50),
        "cost_per_input_token": DecimalType(12, 10),
        "cost_per_output_token": DecimalType(12, 10),
        "context_window_k": IntegerType(),
        "is_active": BooleanType(),
    },
)

API_ENDPOINTS = TableSpec(
    "api_endpoints",
    {
        "endpoint_path": VarcharType(100),
        "api_version": VarcharType(10),
        "is_deprecated": BooleanType(),
    },
)

CALENDAR_DAYS = TableSpec(
    "calendar_days",
    {
        "date_key": LongType(),
        "full_date": DateType(),
        "day_of_week": VarcharType(10),
        "is_weekend": BooleanType(),
        "week_of_year": ShortType(),
        "month_name": VarcharType(10),
        "quarter": VarcharType(5),
        "year": ShortType(),
    },
)

RAW_TABLES = (API_REQUESTS, API_USERS, API_MODELS, API_ENDPOINTS, CALENDAR_DAYS)

MODEL_CATALOG = TableSpec(
    "model_catalog",
    {
        "line_no": LongType(),
        "model_id": StringType(),
        "model_family": StringType(),
        "cost_per_input_token": DecimalType(12, 10),
        "cost_per_output_token": DecimalType(12, 10),
        "context_window_k": IntegerType(),
        "is_active": StringType(),
        "traffic_weight": DecimalType(5, 4),
        "display_label": StringType(),
    },
)

LANDING_LINES = TableSpec(
    "landing_lines",
    {
        "file_name": StringType(),
        "line_no": LongType(),
        "target_table": StringType(),
        "line_text": StringType(),
    },
)

REQUEST_EVENTS = TableSpec(
    "request_events",
    {
        "event_id": LongType(),
        "received_at": TimestampNTZType(),
        "request_id": StringType(),
        "user_id": StringType(),
        "model_id": StringType(),
        "endpoint_path": StringType(),
        "request_timestamp": TimestampNTZType(),
        "latency_ms": DecimalType(10, 1),
        "tokens_input": IntegerType(),
        "tokens_output": IntegerType(),
        "http_status": ShortType(),
        "safety_flag": BooleanType(),
    },
)

USER_CHANGES = TableSpec(
    "user_changes",
    {
        "change_id": LongType(),
        "user_id": StringType(),
        "changed_at": TimestampNTZType(),
        "is_deleted": BooleanType(),
        "billing_tier": StringType(),
        "company_name": StringType(),
        "industry": StringType(),
        "signup_date": DateType(),
        "region": StringType(),
    },
)

FORECAST_SCENARIOS = TableSpec(
    "forecast_scenarios",
    {
        "scenario_id": LongType(),
        "title": StringType(),
        "mau": IntegerType(),
        "requests_per_user_day": IntegerType(),
        "avg_input_tokens": IntegerType(),
        "avg_output_tokens": IntegerType(),
        "model_mix": ArrayType(
            StructType().add("model_id", StringType()).add("pct", IntegerType())
        ),
        "revenue_per_user_month": DecimalType(10, 2),
        "infra_overhead": DecimalType(12, 2),
    },
)
