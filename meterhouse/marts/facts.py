"""Builds the request fact table, which has the same schema in both marts."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from meterhouse.functions.keys import date_key, surrogate_key
from meterhouse.marts.specs import HELD_FACTS, STAR_FACT
from meterhouse.operators.joins import flag_orphans, join_lookup, semi_join_parent
from meterhouse.sources.spec import TableSpec


def request_facts(
    requests: DataFrame,
    dimensions: Mapping[str, DataFrame],
    callers: DataFrame | None = None,
) -> DataFrame:
    """Build fact rows by replacing each request's natural keys with the four dimension keys.

    ``dimensions`` maps foreign key names to dimensions. Requests with no match in one of them are
    dropped; ``quality.orphans`` reports those. The user surrogate key is computed directly, so the
    large user dimension is only needed for an existence check. Pass ``callers``, the requests'
    distinct user ids, to avoid recomputing them for each fact table.
    """
    users = dimensions["user_key"]
    matched = semi_join_parent(
        requests, users, "user_id", spread_by="request_id", keys=callers
    )
    return _with_dimension_keys(matched, dimensions)


def facts_without_account(
    requests: DataFrame,
    dimensions: Mapping[str, DataFrame],
    callers: DataFrame | None = None,
) -> DataFrame:
    """Return the fact rows that ``request_facts`` drops only because their user is unknown."""
    users = dimensions["user_key"]
    flagged = flag_orphans(
        requests, users, "user_id", "stray", spread_by="request_id", keys=callers
    )
    return _with_dimension_keys(flagged.filter("stray"), dimensions)


def facts_for(
    spec: TableSpec,
    requests: DataFrame,
    table: Callable[[str], DataFrame],
    callers: DataFrame | None = None,
) -> DataFrame:
    """Build the star, snowflake or held fact table, using ``table`` to load dimensions by name."""
    foreign_keys = {**STAR_FACT.foreign_keys, **spec.foreign_keys}
    build_facts = (
        facts_without_account if spec.name == HELD_FACTS.name else request_facts
    )
    return build_facts(
        requests, {key: table(name) for key, name in foreign_keys.items()}, callers
    )


def _with_dimension_keys(
    requests: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    facts = requests.withColumns(
        {
            "user_key": surrogate_key("user_id"),
            "date_key": date_key("request_timestamp"),
        }
    )
    lookups = {
        "model_id": dimensions["model_key"].select("model_id", "model_key"),
        "date_key": dimensions["date_key"].select("date_key"),
        "endpoint_path": dimensions["endpoint_key"].select(
            "endpoint_path", "endpoint_key"
        ),
    }
    for natural_key, dimension in lookups.items():
        facts = join_lookup(facts, dimension, natural_key, spread_by="request_id")
    return facts.select(STAR_FACT.columns)
