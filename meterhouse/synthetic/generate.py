"""Synthetic accounts and requests at any scale, for load tests and for sharing without real data.

Every value is a function of the seed and a row number, so executors generate rows independently.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    date_sub,
    expr,
    format_string,
    get,
    lit,
    rint,
)

from meterhouse.functions.aggregates import with_optimizer_barrier, alias_columns
from meterhouse.functions.arithmetic import clamp
from meterhouse.functions.clock import DAY, midnight
from meterhouse.functions.randomness import DEFAULT_SEED, RandomColumnGenerator
from meterhouse.ingest.catalog import build_price_list, traffic_weights
from meterhouse.ingest.events import with_prices
from meterhouse.marts.calendar import build_calendar
from meterhouse.operators.sampling import draw_with_replacement
from meterhouse.sources import schemas
from meterhouse.sources.scratch import inline_or_materialize
from meterhouse.sources.tables import RawTables, literal_table
from meterhouse.synthetic.resampling import assign_models, assign_users, seasonal_sample

DEFAULT_END = date(2026, 3, 1)

# Categorical distributions for user attributes, followed by those for request attributes.
TIER_SHARES = {"Free": 0.50, "Starter": 0.30, "Pro": 0.15, "Enterprise": 0.05}
REGION_SHARES = {
    "us-east": 0.30,
    "us-west": 0.20,
    "eu-west": 0.15,
    "eu-central": 0.15,
    "ap-southeast": 0.10,
    "ap-northeast": 0.10,
}
INDUSTRIES = (
    "Technology",
    "Finance",
    "Healthcare",
    "Education",
    "E-commerce",
    "Media",
    "Legal",
    "Government",
    "Manufacturing",
    "Consulting",
)
STATUS_SHARES = {200: 0.94, 429: 0.03, 500: 0.02, 401: 0.01}
FLAGGED_SHARE = 0.008
# Path, API version, deprecation flag, and percentage of requests.
ENDPOINTS = (
    ("/v1/messages", "v1", False, 50),
    ("/v1/complete", "v1", True, 5),
    ("/v1/embeddings", "v1", False, 10),
    ("/v2/messages", "v2", False, 30),
    ("/v2/messages/batch", "v2", False, 5),
)

# Distributions and bounds for request metrics: log-normal latency in milliseconds, Pareto prompt
# tokens, and reply tokens proportional to the prompt plus log-normal noise.
LATENCY_DISTRIBUTION = {"mu": 6.5, "sigma": 0.8}
LATENCY_RANGE = (50, 30_000)
PROMPT_DISTRIBUTION = {"alpha": 1.5, "scale": 50}
PROMPT_RANGE = (10, 100_000)
REPLY_PER_PROMPT_TOKEN = 0.6
REPLY_NOISE_DISTRIBUTION = {"mu": 4.0, "sigma": 0.8}
REPLY_RANGE = (1, 50_000)

# Fictional company name parts. Lengths vary so that every size band is covered.
_COMPANY_PREFIXES = (
    "Alder",
    "Brightwater",
    "Cobalt",
    "Dunmore",
    "Elm",
    "Fernhollow",
    "Granite",
    "Ivy",
)
_COMPANY_SUFFIXES = ("Co", "Labs", "Systems", "and Partners", "Research Collective")
_SIGNUP_DAYS = 3 * 365 + 1
_CANDIDATE_TIMES_PER_REQUEST = 3


def generate_load_test(
    raw: RawTables, catalog: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate as many requests as ``raw`` has, using its users and endpoints and catalog models."""
    endpoint_weights = raw.requests.groupBy("endpoint_path").agg(
        count("*").alias("weight")
    )
    endpoints = inline_or_materialize(
        endpoint_weights.join(raw.endpoints, "endpoint_path")
    )
    return synthetic_requests(
        raw.users, catalog, endpoints, raw.requests.count(), seed=seed
    )


def generate_tables(
    catalog: DataFrame,
    n_requests: int = 500_000,
    n_users: int = 5_000,
    days: int = 90,
    end_date: date = DEFAULT_END,
    seed: int = DEFAULT_SEED,
) -> RawTables:
    """Generate five consistent raw tables, with requests to catalog models up to ``end_date``."""
    spark = catalog.sparkSession
    users = synthetic_users(spark, n_users, end_date, seed)
    weighted_schema = schemas.API_ENDPOINTS.schema.add("weight", "integer")
    endpoints = literal_table(spark, ENDPOINTS, weighted_schema)
    date_bounds = literal_table(
        spark, [(end_date - timedelta(days=days),), (end_date,)], "day date"
    )
    tables = {
        schemas.API_REQUESTS.name: synthetic_requests(
            users, catalog, endpoints, n_requests, days, end_date, seed
        ),
        schemas.API_USERS.name: users,
        schemas.API_MODELS.name: build_price_list(catalog),
        schemas.API_ENDPOINTS.name: endpoints.drop("weight"),
        schemas.CALENDAR_DAYS.name: build_calendar(date_bounds),
    }
    return RawTables(lambda spec: tables[spec.name])


def synthetic_users(
    spark: SparkSession,
    n_users: int,
    end_date: date = DEFAULT_END,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate users with signup dates in the three years before ``end_date``.

    Company and industry are sampled independently, so users at the same company can have
    different industries, as in real data.
    """
    user_rng = RandomColumnGenerator("id", seed)
    company_rng = RandomColumnGenerator("company_no", seed)
    company_name = concat_ws(
        " ",
        _random_choice(company_rng, "stem", _COMPANY_PREFIXES),
        _random_choice(company_rng, "trade", _COMPANY_SUFFIXES),
        "company_no",
    )
    days_before_end = (user_rng.integer("signup", _SIGNUP_DAYS) + 1).cast("int")
    return (
        spark.range(1, n_users + 1)
        .withColumn("company_no", user_rng.integer("company", n_users) + 1)
        .select(
            format_string("user_%06d", "id").alias("user_id"),
            user_rng.category("tier", TIER_SHARES).alias("billing_tier"),
            company_name.alias("company_name"),
            _random_choice(user_rng, "industry", INDUSTRIES).alias("industry"),
            date_sub(midnight(end_date), days_before_end).alias("signup_date"),
            user_rng.category("region", REGION_SHARES).alias("region"),
        )
    )


def synthetic_requests(
    users: DataFrame,
    catalog: DataFrame,
    endpoints: DataFrame,
    n_requests: int,
    days: int = 90,
    end_date: date = DEFAULT_END,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate priced requests for the given users, with IDs assigned in timestamp order.

    Timestamps have daily and weekly seasonality, latency is log-normal and prompt sizes are Pareto.
    ``endpoints`` must have an integer or decimal ``weight`` column. The result is empty unless
    there is at least one user, priced model and endpoint to sample.
    """
    draws = RandomColumnGenerator("id", seed)
    micros_before_end = draws.integer("time", days * DAY * 10**6) + 1
    candidates = users.sparkSession.range(
        _CANDIDATE_TIMES_PER_REQUEST * n_requests
    ).withColumn(
        "request_timestamp",
        midnight(end_date) - expr("INTERVAL 1 MICROSECOND") * micros_before_end,
    )
    models = inline_or_materialize(build_price_list(catalog))
    endpoint_weights = endpoints.select("endpoint_path", "weight")
    requests = (
        seasonal_sample(candidates, n_requests, "id", seed)
        .drop("weight")
        .transform(assign_users, users, draws)
        .transform(
            assign_models,
            traffic_weights(catalog).join(models, "model_id", "semi"),
            draws,
        )
        .transform(
            draw_with_replacement,
            endpoint_weights,
            "endpoint_path",
            draws.uniform("endpoint"),
        )
        .withColumnsRenamed(
            {"assigned_user_id": "user_id", "assigned_model_id": "model_id"}
        )
        .dropna()
    )

    random_columns = {
        "latency_ms": draws.log_normal("latency", **LATENCY_DISTRIBUTION),
        "prompt": draws.pareto("input", **PROMPT_DISTRIBUTION),
        "reply_noise": draws.log_normal("output", **REPLY_NOISE_DISTRIBUTION),
        "http_status": draws.category("status", STATUS_SHARES),
        "safety_flag": draws.uniform("flag") < FLAGGED_SHARE,
    }
    reply_tokens = REPLY_PER_PROMPT_TOKEN * col("tokens_input") + col("reply_noise")
    requests_with_metrics = (
        requests.select("*", with_optimizer_barrier(*alias_columns(random_columns)))
        .withColumn("request_id", format_string("req_%07d", "sample_no"))
        .withColumn("latency_ms", clamp(col("latency_ms"), *LATENCY_RANGE))
        .withColumn("tokens_input", clamp(rint("prompt"), *PROMPT_RANGE).cast("int"))
        .withColumn(
            "tokens_output", clamp(rint(reply_tokens), *REPLY_RANGE).cast("int")
        )
    )
    return with_prices(requests_with_metrics, models, spread_by="id").select(
        *(col(field.name).cast(field.dataType) for field in schemas.API_REQUESTS.schema)
    )


def _random_choice(
    draws: RandomColumnGenerator, tag: str, values: Sequence[str]
) -> Column:
    return get(lit(list(values)), draws.integer(tag, len(values)).cast("int"))
