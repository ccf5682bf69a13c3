"""Publish the price list and priced events, and restate facts after price changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when, zeroifnull

from meterhouse.errors import IntegrityError
from meterhouse.functions.requests import billed_cost
from meterhouse.ingest.catalog import PRICES, build_price_list, get_excluded_lines
from meterhouse.ingest.events import price_events
from meterhouse.marts import specs
from meterhouse.marts.dimensions import build_model_dimension
from meterhouse.marts.facts import facts_for
from meterhouse.marts.mart import snowflake_from_tables, star_from_tables
from meterhouse.operators.joins import join_lookup, semi_join_batch
from meterhouse.plans.merge import MERGED_FACT
from meterhouse.quality.reconcile import find_cost_mismatches
from meterhouse.session import run_concurrently
from meterhouse.sources.schemas import API_MODELS
from meterhouse.sources.scratch import materialize, scratch_scope, inline_or_materialize
from meterhouse.sources.spec import TableSpec
from meterhouse.sources.tables import RawTables
from meterhouse.sources.warehouse import Snapshot, Warehouse

PRICE_ADJUSTMENTS = "price_adjustments"


def publish_price_list(warehouse: Warehouse, catalog: DataFrame) -> DataFrame:
    """Overwrite ``api_models`` from the catalog, listing exclusions in ``unlisted_catalog_lines``."""
    warehouse.replace_all(
        {
            API_MODELS.name: API_MODELS.enforce(build_price_list(catalog)),
            "unlisted_catalog_lines": get_excluded_lines(catalog),
        }
    )
    return warehouse.read(API_MODELS.name)


def publish_priced_events(
    warehouse: Warehouse, events: DataFrame, models: DataFrame
) -> DataFrame:
    """Overwrite ``priced_events`` together with its quarantine table, ``unpriced_events``."""
    priced, unpriced = price_events(events, models)
    warehouse.replace_all({"priced_events": priced, "unpriced_events": unpriced})
    return warehouse.read("priced_events")


def restate_prices(
    warehouse: Warehouse, raw: RawTables, catalog: DataFrame
) -> DataFrame:
    """Apply an updated catalog to both published marts and return ``price_adjustments``.

    Existing facts are repriced, facts for delisted models are deleted, and raw requests for newly
    listed models are backfilled. Every request whose cost changes adds an adjustment, so the old
    total plus the adjustments equals the new total. Reapplying the same catalog adds none.
    """
    model_dimension = specs.DIM_MODELS.enforce(
        build_model_dimension(build_price_list(catalog))
    )
    models_snapshot = warehouse.stage(specs.DIM_MODELS.name, model_dimension)
    snapshots = warehouse.tables | {models_snapshot.table: models_snapshot}

    def read_table(name: str) -> DataFrame:
        return (
            warehouse.read_snapshot(snapshots[name])
            if name in snapshots
            else warehouse.read(name)
        )

    old_models = warehouse.read(specs.DIM_MODELS.name)
    new_models = read_table(specs.DIM_MODELS.name)

    def restate_fact(spec: TableSpec) -> list[Snapshot]:
        existing = warehouse.read(spec.name, MERGED_FACT.schema)
        dim_overrides = {specs.DIM_MODELS.name: newly_listed}
        backfill = materialize(
            facts_for(
                spec,
                raw.requests,
                lambda name: dim_overrides.get(name) or read_table(name),
            )
        )
        already_loaded = semi_join_batch(existing, backfill, "request_id")
        repriced = (
            existing.withColumn("old_cost_usd", col("cost_usd"))
            .unionByName(backfill.join(already_loaded, "request_id", "left_anti"), True)
            .transform(join_lookup, prices, "model_key", spread_by="request_id")
            .withColumn("cost_usd", billed_cost())
        )
        restated = repriced.dropna(subset="cost_usd").select(MERGED_FACT.columns)
        staged = [
            warehouse.stage(spec.name, MERGED_FACT.enforce(restated), spec.partition_by)
        ]
        if spec == specs.STAR_FACT:
            adjustments = _build_price_adjustments(
                repriced, read_table(specs.DIM_USERS.name)
            )
            staged.append(warehouse.stage_append(PRICE_ADJUSTMENTS, adjustments))
        return staged

    with scratch_scope():
        prices = inline_or_materialize(_get_price_changes(old_models, new_models))
        newly_listed = prices.filter("is_new")
        fact_specs = [spec for spec in specs.FACTS if spec.name in warehouse.tables]
        for staged in run_concurrently(warehouse.spark, restate_fact, fact_specs):
            snapshots |= {snapshot.table: snapshot for snapshot in staged}
    if (
        mismatch := find_cost_mismatches(star_from_tables(read_table))
        .union(find_cost_mismatches(snowflake_from_tables(read_table)))
        .first()
    ):
        raise IntegrityError(
            f"the restated cost of {mismatch.request_id} does not match its prices"
        )
    warehouse.publish(
        *(
            snapshot
            for name, snapshot in snapshots.items()
            if snapshot != warehouse.tables.get(name)
        )
    )
    return warehouse.read(PRICE_ADJUSTMENTS)


def _get_price_changes(old_models: DataFrame, new_models: DataFrame) -> DataFrame:
    """Return every model in either list with its new prices, which are null if it was delisted."""
    join_keys = ["model_key", "model_id"]
    old_prices = old_models.select(*join_keys, struct(*PRICES).alias("old_prices"))
    return new_models.join(old_prices, join_keys, "full").select(
        *join_keys,
        *PRICES,
        isnull("old_prices").alias("is_new"),
        (col("old_prices") != struct(*PRICES)).alias("is_repriced"),
    )


def _build_price_adjustments(repriced: DataFrame, users: DataFrame) -> DataFrame:
    old_cost = col("old_cost_usd")
    new_cost = col("cost_usd")
    reason = (
        when(new_cost.isNull(), "dropped")
        .when(old_cost.isNull(), "added")
        .when(col("is_repriced"), "repriced")
        .otherwise("corrected")
    )
    changed_facts = repriced.filter(~old_cost.eqNullSafe(new_cost))
    user_lookup = users.select("user_key", "user_id")
    return join_lookup(
        changed_facts, user_lookup, "user_key", spread_by="request_id"
    ).select(
        "request_id",
        "user_id",
        "model_id",
        "date_key",
        reason.alias("reason"),
        old_cost,
        new_cost.alias("new_cost_usd"),
        (zeroifnull(new_cost) - zeroifnull(old_cost))
        .cast("decimal(19,6)")
        .alias("adjustment_usd"),
    )
