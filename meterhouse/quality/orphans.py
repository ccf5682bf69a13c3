"""Detect rows that dimension joins would silently drop (orphans) or duplicate (fan-out)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    split,
    when,
    zeroifnull,
)

from meterhouse.functions.aggregates import alias_columns, sum_columns
from meterhouse.functions.cases import map_column_values
from meterhouse.functions.keys import date_key
from meterhouse.operators.joins import flag_orphans
from meterhouse.operators.sets import union_labelled
from meterhouse.sources.schemas import (
    API_ENDPOINTS,
    API_MODELS,
    API_USERS,
    CALENDAR_DAYS,
)
from meterhouse.sources.spec import TableSpec
from meterhouse.sources.tables import RawTables

PARENT_TABLES = (API_USERS, API_MODELS, API_ENDPOINTS, CALENDAR_DAYS)


def with_missing_parents(
    requests: DataFrame,
    raw: RawTables,
    spread_by: str,
    parents: Sequence[TableSpec] = PARENT_TABLES,
) -> DataFrame:
    """Add ``date_key`` and ``missing_parents``, the raw tables with no match for the request."""
    flagged = with_date_key = requests.withColumn(
        "date_key", date_key("request_timestamp")
    )
    for parent in parents:
        parent_df = raw.open(parent)
        flagged = flag_orphans(
            flagged, parent_df, parent.key, parent.name, spread_by=spread_by
        )
    names = concat_ws(",", *(when(col(parent.name), parent.name) for parent in parents))
    missing_parents = when(names != "", split(names, ","))
    return flagged.select(
        *with_date_key.columns, missing_parents.alias("missing_parents")
    )


def find_foreign_key_violations(raw: RawTables) -> DataFrame:
    """Return one row per request and unmatched dimension, with the request's cost.

    The marts' own foreign keys always hold, because their inner joins discard these requests.
    """
    foreign_keys = {
        parent.name: col(parent.key).cast("string") for parent in PARENT_TABLES
    }
    return (
        with_missing_parents(raw.requests, raw, spread_by="request_id")
        .withColumn("parent_table", explode("missing_parents"))
        .withColumn("missing_value", map_column_values("parent_table", foreign_keys))
        .select("request_id", "parent_table", "missing_value", "cost_usd")
    )


def join_fanout(traffic: DataFrame, dimension: DataFrame, join_key: str) -> DataFrame:
    """Summarize an inner join's effect on request count and cost in one row, without running it.

    ``traffic`` has ``n_requests`` and ``cost_usd`` per join key, and ``dimension`` is the table
    that would be joined to it.
    """
    match_counts = dimension.groupBy(join_key).agg(count("*").alias("n_matches"))
    n_matches = coalesce("n_matches", lit(0))
    n_requests = col("n_requests")
    cost = col("cost_usd").cast("decimal(22,6)")
    row_counts = {
        "rows_in": n_requests,
        "rows_out": n_requests * n_matches,
        "rows_dropped": when(n_matches == 0, n_requests),
        "rows_added": when(n_matches > 1, n_requests * (n_matches - 1)),
    }
    costs = {"cost_in_usd": cost, "cost_out_usd": cost * n_matches}
    totals = {
        name: zeroifnull(F.sum(value)) for name, value in (row_counts | costs).items()
    }
    totals |= {name: totals[name].cast("decimal(28,6)") for name in costs}
    return traffic.join(match_counts, join_key, "left").agg(*alias_columns(totals))


def dimension_fanouts(raw: RawTables, catalog: DataFrame) -> DataFrame:
    """Run ``join_fanout`` for two many-to-one joins and two joins that duplicate requests.

    The catalog has duplicate models, and a company can be listed under several industries.
    """
    measures = [count("*").alias("n_requests"), *sum_columns("cost_usd")]
    by_user = raw.requests.groupBy("user_id").agg(*measures)
    by_model = raw.requests.groupBy("model_id").agg(*measures)
    by_company = (
        by_user.join(raw.users, "user_id", "left")
        .groupBy("company_name")
        .agg(*sum_columns("n_requests", "cost_usd"))
    )
    company_industries = raw.users.select("company_name", "industry").distinct()
    fanouts = {
        "user": join_fanout(by_user, raw.users, "user_id"),
        "model": join_fanout(by_model, raw.models, "model_id"),
        "catalog": join_fanout(by_model, catalog, "model_id"),
        "company_industry": join_fanout(by_company, company_industries, "company_name"),
    }
    return union_labelled(fanouts, "join_name")
