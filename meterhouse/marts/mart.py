"""The reporting interface to a mart, backed by stored tables or by a view over the raw tables.

The user dimension grows with the data and one user may account for a third of the facts, so
reports aggregate the facts before joining to users, unless users is small enough to broadcast.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from meterhouse.functions.aggregates import alias_columns, sum_columns
from meterhouse.functions.keys import date_key
from meterhouse.marts import specs
from meterhouse.marts.dimensions import (
    company_dimension,
    build_normalised_user_dimension,
)
from meterhouse.operators.joins import join_lookup, semi_join_parent
from meterhouse.operators.sizing import broadcast_if_small, fits_broadcast
from meterhouse.sources.tables import RawTables, literal_table
from meterhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Mart:
    """A fact table and its dimensions. Only a snowflake mart has ``companies``.

    In a view, natural keys replace the surrogate keys, and ``requests`` still includes requests
    from unknown users (``users_matched`` is false). The methods below filter those out where it
    is cheapest to do so.
    """

    requests: DataFrame
    users: DataFrame
    models: DataFrame
    endpoints: DataFrame
    dates: DataFrame
    companies: DataFrame | None = None
    users_matched: bool = True

    @property
    def facts(self) -> DataFrame:
        """One row per request that matches every dimension."""
        return self.of_known_users(self.requests)

    def of_known_users(self, requests: DataFrame) -> DataFrame:
        """Filter a subset of this mart's requests to those with a matching user."""
        if self.users_matched:
            return requests
        return semi_join_parent(
            requests, self.users, "user_key", spread_by="request_id"
        )

    def per_user(self, *keys: Column | str, **measures: Column) -> DataFrame:
        """Aggregate the facts by user and ``keys``, then join the user dimension."""
        user_totals = self.requests.groupBy("user_key", *keys).agg(
            *alias_columns(measures)
        )
        return user_totals.join(self.users, "user_key")

    def totals(self, *keys: str, **measures: Column) -> DataFrame:
        """Aggregate additive measures (sums or counts) by fact or user columns."""
        fact_keys = [key for key in keys if key in self.requests.columns]
        if self.users_matched and len(fact_keys) == len(keys):
            return self.requests.groupBy(*keys).agg(*alias_columns(measures))
        users = self.users.select(
            "user_key", *(key for key in keys if key not in fact_keys)
        )
        if fits_broadcast(users):
            joined = self.requests.join(broadcast(users), "user_key")
            return joined.groupBy(*keys).agg(*alias_columns(measures))
        return (
            self.per_user(*fact_keys, **measures)
            .groupBy(*keys)
            .agg(*sum_columns(*measures))
        )

    def with_models(self, df: DataFrame) -> DataFrame:
        """Join the model dimension to ``df`` on ``model_key``."""
        return df.join(broadcast_if_small(self.models), "model_key")


def star_view(raw: RawTables) -> Mart:
    """Return the star mart as a view over the raw tables."""
    return _build_mart_view(raw, raw.users)


def snowflake_view(raw: RawTables) -> Mart:
    """Return the snowflake mart as a view over the raw tables."""
    return _build_mart_view(
        raw, build_normalised_user_dimension(raw.users), company_dimension(raw.users)
    )


def star_from_tables(table: Callable[[str], DataFrame]) -> Mart:
    """Assemble the star mart from built tables, using ``table`` to load each by name."""
    return Mart(
        *(
            table(spec.name)
            for spec in (specs.STAR_FACT, specs.DIM_USERS, *specs.SHARED_DIMENSIONS)
        )
    )


def snowflake_from_tables(table: Callable[[str], DataFrame]) -> Mart:
    """Assemble the snowflake mart from built tables, using ``table`` to load each by name."""
    table_specs = (
        specs.SNOWFLAKE_FACT,
        specs.DIM_USERS_SNOWFLAKE,
        *specs.SHARED_DIMENSIONS,
        specs.DIM_COMPANIES,
    )
    return Mart(*(table(spec.name) for spec in table_specs))


def read_star_mart(warehouse: Warehouse) -> Mart:
    """Read the published star mart, treating unpublished tables as empty."""
    return star_from_tables(partial(_read_published_or_empty, warehouse))


def read_snowflake_mart(warehouse: Warehouse) -> Mart:
    """Read the published snowflake mart, treating unpublished tables as empty."""
    return snowflake_from_tables(partial(_read_published_or_empty, warehouse))


def requests_with_industries(star: Mart, snowflake: Mart) -> DataFrame:
    """Return star facts with the user's industry and, if present, the snowflake company's."""

    def join_parent(df: DataFrame, parent: DataFrame, key: str) -> DataFrame:
        return join_lookup(df, parent, key, spread_by=df.columns[0])

    star_columns = [
        "request_id",
        "user_id",
        "model_id",
        "date_key",
        "cost_usd",
        "industry",
    ]
    companies = snowflake.companies.withColumnRenamed("industry", "company_industry")
    users_with_company = join_parent(snowflake.users, companies, "company_key")
    facts_with_company = join_parent(snowflake.facts, users_with_company, "user_key")
    return (
        star.with_models(join_parent(star.facts, star.users, "user_key"))
        .join(
            facts_with_company.select("request_id", "company_industry"),
            "request_id",
            "left",
        )
        .select(*star_columns, "company_industry")
    )


def _build_mart_view(
    raw: RawTables, users: DataFrame, companies: DataFrame | None = None
) -> Mart:
    requests = raw.requests.withColumn("date_key", date_key("request_timestamp"))
    small_dimensions = {
        "model_id": raw.models,
        "endpoint_path": raw.endpoints,
        "date_key": raw.dates,
    }
    for key, dimension in small_dimensions.items():
        requests = semi_join_parent(requests, dimension, key, spread_by="request_id")
    key_renames = {
        "user_id": "user_key",
        "model_id": "model_key",
        "endpoint_path": "endpoint_key",
    }
    return Mart(
        requests.withColumnsRenamed(key_renames),
        users.withColumn("user_key", col("user_id")),
        raw.models.withColumn("model_key", col("model_id")),
        raw.endpoints.withColumn("endpoint_key", col("endpoint_path")),
        raw.dates,
        companies,
        users_matched=False,
    )


def _read_published_or_empty(warehouse: Warehouse, table: str) -> DataFrame:
    if table in warehouse.tables:
        return warehouse.read(table)
    table_spec = next(spec for spec in specs.MART_TABLES if spec.name == table)
    return literal_table(warehouse.spark, [], table_spec.schema)
