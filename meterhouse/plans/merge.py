"""Incrementally update the published marts from change feeds instead of rebuilding them.

Each merged row tracks the message that produced it, so merges are idempotent and independent of
message order and batching. Batch jobs rewrite the affected date partitions. Streaming jobs write
small deltas, which ``Warehouse.compact`` compacts later.
"""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnull,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import DecimalType, LongType, StringType, TimestampNTZType

from meterhouse.domain import TIER_NAMES
from meterhouse.errors import IntegrityError
from meterhouse.functions.aggregates import alias_columns
from meterhouse.functions.cases import missing_column_reason
from meterhouse.functions.keys import surrogate_key
from meterhouse.ingest.events import validate_events, with_prices
from meterhouse.marts import specs
from meterhouse.marts.dimensions import (
    company_dimension,
    build_normalised_user_dimension,
)
from meterhouse.marts.specs import (
    DIM_USERS,
    DIMENSION_BY_SOURCE,
    HELD_FACTS,
    SNOWFLAKE_FACT,
    STAR_FACT,
)
from meterhouse.operators.joins import (
    flag_orphans,
    join_lookup,
    semi_join_batch,
    anti_join_batch,
)
from meterhouse.operators.sets import latest_per_key
from meterhouse.operators.sizing import fits_broadcast
from meterhouse.quality.orphans import PARENT_TABLES
from meterhouse.quality.suite import run_declared_checks
from meterhouse.session import run_concurrently
from meterhouse.sources.schemas import API_USERS, REQUEST_EVENTS
from meterhouse.sources.scratch import ZSTD_WRITE_OPTIONS, materialize, scratch_scope
from meterhouse.sources.tables import RawTables, literal_table
from meterhouse.sources.warehouse import (
    Snapshot,
    Warehouse,
    has_enough_rows_per_file,
    limit_split_size,
)

REJECTED_EVENTS = "rejected_events"
REJECTED_USER_CHANGES = "rejected_user_changes"
APPLIED_USER_CHANGES = "applied_user_changes"

# The star fact with types wide enough for any price, plus each merged row's source event.
# Partitions from a full build need no rewrite: the Parquet reader widens their types and reads
# the new columns as null.
MERGED_FACT = replace(
    STAR_FACT,
    types={
        **STAR_FACT.types,
        "tokens_total": LongType(),
        "cost_usd": DecimalType(18, 6),
        "received_at": TimestampNTZType(),
        "event_id": LongType(),
        "merge_action": StringType(),
    },
)
_EVENT_VERSION = ["received_at", "event_id"]
_FACT_KEY = ["request_id", "date_key"]
_STAR_ONLY_ROUTING = {STAR_FACT.name: "true", HELD_FACTS.name: "false"}


def merge_request_events(warehouse: Warehouse, events: DataFrame) -> None:
    """Upsert gateway events into the star fact, quarantining those with unmatched dimension keys.

    Only the date partitions that gain or lose a row are rewritten.
    """
    dimensions = _read_dimensions(warehouse)
    with scratch_scope(), limit_split_size(warehouse.spark):
        accepted, rejected = validate_events(events, dimensions)
        upserts = _flag_duplicates(
            _build_fact_upserts(
                _read_all_requests(warehouse), accepted, dimensions.models
            )
        )
        warehouse.publish(
            *_stage_partition_rewrites(
                warehouse,
                materialize(upserts, options=ZSTD_WRITE_OPTIONS),
                _STAR_ONLY_ROUTING,
            ),
            _stage_quarantine(warehouse, REJECTED_EVENTS, rejected, "event_id"),
        )


def stage_request_merge(
    warehouse: Warehouse, events: DataFrame, raw: RawTables
) -> list[Snapshot]:
    """Stage the fact delta and quarantine rows for a batch of events, without publishing them.

    The latest accepted event is used for each request. Only fact files whose request id range
    overlaps the batch's are read, and none are rewritten.
    """
    accepted, rejected = validate_events(events, raw)
    upserts = materialize(
        _build_fact_upserts(_read_all_requests(warehouse), accepted, raw.models)
    )
    return [
        *_stage_facts(warehouse, upserts, _STAR_ONLY_ROUTING),
        _stage_quarantine(warehouse, REJECTED_EVENTS, rejected, "event_id"),
    ]


def read_merged_facts(warehouse: Warehouse) -> DataFrame:
    """Read the star fact with each row's ``merge_action`` since the last full build.

    The action is ``kept``, ``updated`` or ``inserted``.
    """
    return warehouse.read(MERGED_FACT.name, MERGED_FACT.schema).fillna(
        {"merge_action": "kept"}
    )


def merge_user_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    """Run ``refresh_marts`` with account changes only."""
    refresh_marts(
        warehouse, changes, literal_table(warehouse.spark, [], REQUEST_EVENTS.schema)
    )


def refresh_marts(warehouse: Warehouse, changes: DataFrame, events: DataFrame) -> None:
    """Apply account changes and gateway events to every published mart table, as a rebuild would.

    Requests whose account is unknown or closed are kept in ``held_requests`` and move to the fact
    tables when the account is created or reopened. Nothing is published unless the changed tables
    pass their referential integrity checks.
    """
    with scratch_scope(), limit_split_size(warehouse.spark):
        staged = {
            snapshot.table: snapshot
            for snapshot in _stage_account_dimensions(warehouse, changes)
        }
        if STAR_FACT.name in warehouse.tables:
            users = warehouse.read_snapshot(staged[DIM_USERS.name])
            staged |= {
                snapshot.table: snapshot
                for snapshot in _stage_affected_requests(warehouse, events, users)
            }
    snapshots = warehouse.tables | staged
    if child_specs := [
        spec
        for spec in specs.MART_TABLES
        if spec.foreign_keys and spec.name in snapshots
    ]:
        table_names = [
            spec.name for spec in specs.MART_TABLES if spec.name in snapshots
        ]
        mart_dfs = {
            name: warehouse.read_snapshot(snapshots[name]) for name in table_names
        }
        checks = run_declared_checks(child_specs, mart_dfs, kinds=["relationship"])
        if failed_check := checks.filter("not passed").first():
            raise IntegrityError(
                f"{failed_check.table_name} fails {failed_check.check_name}"
            )
    warehouse.publish(*staged.values())


def _stage_account_dimensions(
    warehouse: Warehouse, changes: DataFrame
) -> list[Snapshot]:
    """Stage the updated user and company dimensions, adding ``last_changed_at`` to ``dim_users``.

    Each user's latest change is also stored, including tombstones, so that a late-arriving older
    message cannot restore a closed account.
    """
    attribute_columns = API_USERS.columns[1:]
    reason = coalesce(
        missing_column_reason(["user_id", "changed_at", "is_deleted"]),
        when(~col("is_deleted"), missing_column_reason(attribute_columns)),
    )
    rejected = (
        changes.filter(reason.isNotNull()).distinct().withColumn("reason", reason)
    )

    previous_changes = warehouse.read(APPLIED_USER_CHANGES, changes.schema)
    valid_changes = previous_changes.unionByName(changes.filter(reason.isNull()))
    changes_snapshot = warehouse.stage(
        APPLIED_USER_CHANGES,
        latest_per_key(valid_changes, "user_id", ["changed_at", "change_id"]),
    )
    latest_changes = warehouse.read_snapshot(changes_snapshot)
    changed_users = latest_changes.filter(~col("is_deleted")).select(
        surrogate_key("user_id").alias("user_key"),
        *API_USERS.columns,
        col("changed_at").alias("last_changed_at"),
    )
    unchanged_users = warehouse.read(DIM_USERS.name, changed_users.schema).join(
        latest_changes, "user_id", "left_anti"
    )
    users_snapshot = warehouse.stage(
        DIM_USERS.name, changed_users.unionByName(unchanged_users)
    )
    users = warehouse.read_snapshot(users_snapshot)
    derived_dims = {
        specs.DIM_COMPANIES.name: company_dimension(users),
        specs.DIM_USERS_SNOWFLAKE.name: build_normalised_user_dimension(users),
    }
    dims_to_refresh = {
        name: df for name, df in derived_dims.items() if name in warehouse.tables
    }
    quarantine_snapshot = _stage_quarantine(
        warehouse, REJECTED_USER_CHANGES, rejected, "change_id"
    )
    return [
        changes_snapshot,
        users_snapshot,
        *warehouse.stage_all(dims_to_refresh),
        quarantine_snapshot,
    ]


def _stage_affected_requests(
    warehouse: Warehouse, events: DataFrame, users: DataFrame
) -> list[Snapshot]:
    """Reroute and stage requests that have a new event or whose user entered or left a mart."""
    dimensions = _read_dimensions(warehouse)
    existing = _read_all_requests(warehouse)
    accepted, rejected = validate_events(
        events, dimensions, [p for p in PARENT_TABLES if p is not API_USERS]
    )
    upserts = materialize(
        _flag_duplicates(_build_fact_upserts(existing, accepted, dimensions.models)),
        options=ZSTD_WRITE_OPTIONS,
    )

    has_tier = col("billing_tier").isin(*TIER_NAMES)
    old_and_new_users = dimensions.users.unionByName(users, allowMissingColumns=True)
    membership_changes = (
        old_and_new_users.groupBy("user_key", has_tier).count().filter("count = 1")
    )
    changed_user_keys = materialize(membership_changes.select("user_key"))
    rerouted = (
        join_lookup(
            existing, changed_user_keys, "user_key", "left_semi", spread_by="request_id"
        )
        .join(upserts, "request_id", "left_anti")
        .withColumn("stored_date_key", col("date_key"))
    )
    affected = upserts.unionByName(
        materialize(_flag_duplicates(rerouted).hint("rebalance", "date_key"))
    )
    affected_user_keys = None
    if not fits_broadcast(users.select("user_key")):
        affected_user_keys = materialize(affected.select("user_key").distinct())
    for flag_column, eligible_users in {
        "no_account": users,
        "no_tier": users.filter(has_tier),
    }.items():
        affected = flag_orphans(
            affected,
            eligible_users,
            "user_key",
            flag_column,
            spread_by="request_id",
            keys=affected_user_keys,
        )
    routing = {STAR_FACT.name: "NOT no_account", SNOWFLAKE_FACT.name: "NOT no_tier"}
    routing = {
        name: predicate
        for name, predicate in routing.items()
        if name in warehouse.tables
    }
    return [
        *_stage_partition_rewrites(
            warehouse, affected, routing | {HELD_FACTS.name: "no_account"}
        ),
        _stage_quarantine(warehouse, REJECTED_EVENTS, rejected, "event_id"),
    ]


def _stage_facts(
    warehouse: Warehouse, affected: DataFrame, routing: Mapping[str, str]
) -> list[Snapshot]:
    """Stage a delta for each fact table in ``routing``.

    Affected requests are deleted from their existing date partitions and inserted into every table
    whose routing predicate they match.
    """
    delete_keys = affected.select(
        "request_id", col("stored_date_key").alias("date_key")
    ).dropna()

    def stage_table(table: str) -> Snapshot:
        df = MERGED_FACT.enforce(
            affected.filter(routing[table]).select(MERGED_FACT.columns)
        )
        return warehouse.stage_delta(table, df, _FACT_KEY, delete_keys)

    return run_concurrently(warehouse.spark, stage_table, routing)


def _flag_duplicates(facts: DataFrame) -> DataFrame:
    """Add ``is_copy``, which is true for all but one row of each duplicated request."""
    window = Window.partitionBy(*_FACT_KEY, "user_key").orderBy(
        *map(desc, facts.columns)
    )
    return facts.withColumn("is_copy", row_number().over(window) > 1)


def _stage_partition_rewrites(
    warehouse: Warehouse, affected: DataFrame, routing: Mapping[str, str]
) -> list[Snapshot]:
    """Like ``_stage_facts``, but rewrite the changed date partitions to avoid a join on read.

    Unchanged facts are copied without a shuffle, unless that would produce small files.
    """
    is_new = isnull("stored_date_key")
    exploded_date_key = explode(array_distinct(array("stored_date_key", "date_key")))
    partition_changes = affected.withColumn("date_key", exploded_date_key).dropna(
        subset="date_key"
    )
    replaced_keys = materialize(partition_changes.filter(~is_new).select(_FACT_KEY))
    should_insert = {
        table: expr(predicate) & ~col("is_copy") for table, predicate in routing.items()
    }
    partitions = _find_changed_partitions(
        warehouse, partition_changes, {t: ~is_new | should_insert[t] for t in routing}
    )
    existing_dfs = {
        t: warehouse.read_partitions(t, MERGED_FACT.schema, partitions[t])
        for t in routing
    }
    insert_dfs = {t: affected.filter(should_insert[t]) for t in routing}
    write_strategies = _plan_write_strategies(existing_dfs, insert_dfs)

    def stage_table(table: str) -> Snapshot:
        existing = existing_dfs[table]
        inserts = insert_dfs[table]
        delete_keys = replaced_keys
        if table == SNOWFLAKE_FACT.name:
            # If built separately, the snowflake may already hold a request that is new to the star.
            new_request_ids = materialize(
                inserts.filter(is_new).select("request_id"), options=ZSTD_WRITE_OPTIONS
            )
            conflicting_keys = semi_join_batch(
                existing.select(_FACT_KEY), new_request_ids, "request_id"
            )
            delete_keys = delete_keys.union(materialize(conflicting_keys))
        inserts = MERGED_FACT.enforce(inserts.select(MERGED_FACT.columns))
        in_place, shuffle_inserts = write_strategies[table]
        if shuffle_inserts:
            inserts = inserts.hint("rebalance", "date_key")
        merged = anti_join_batch(existing, delete_keys, _FACT_KEY).union(inserts)
        return warehouse.stage_partitions(
            table, merged, "date_key", partitions[table], in_place=in_place
        )

    return run_concurrently(warehouse.spark, stage_table, routing)


def _find_changed_partitions(
    warehouse: Warehouse, df: DataFrame, predicates: Mapping[str, Column]
) -> dict[str, set[int]]:
    """Return each table's date partitions that have deltas or a row matching its predicate.

    All tables are evaluated in a single pass.
    """
    any_change = {table: bool_or(predicate) for table, predicate in predicates.items()}
    partition_flags = df.groupBy("date_key").agg(*alias_columns(any_change)).collect()
    return {
        table: warehouse.partitions_with_deltas(table)
        | {row.date_key for row in partition_flags if row[table]}
        for table in predicates
    }


def _plan_write_strategies(
    existing_dfs: Mapping[str, DataFrame], insert_dfs: Mapping[str, DataFrame]
) -> dict[str, tuple[bool, bool]]:
    """Decide whether to rewrite each table in place and, if so, whether to shuffle its inserts.

    Both marts hold nearly the same facts, so the snowflake reuses the star's strategy as long as
    they have the same number of input files.
    """

    def choose_strategy(table: str) -> tuple[bool, bool]:
        in_place = not fits_broadcast(existing_dfs[table]) and has_enough_rows_per_file(
            existing_dfs[table], "date_key"
        )
        return in_place, in_place and not has_enough_rows_per_file(
            insert_dfs[table], "date_key"
        )

    star_strategy = choose_strategy(STAR_FACT.name)
    n_star_files = len(existing_dfs[STAR_FACT.name].inputFiles())
    fact_tables = existing_dfs.keys() - {HELD_FACTS.name}
    same_layout_tables = {
        table
        for table in fact_tables
        if len(existing_dfs[table].inputFiles()) == n_star_files
    }
    return {
        table: star_strategy if table in same_layout_tables else choose_strategy(table)
        for table in existing_dfs
    }


def _read_dimensions(warehouse: Warehouse) -> RawTables:
    return RawTables(lambda spec: warehouse.read(DIMENSION_BY_SOURCE[spec.name].name))


def _read_all_requests(warehouse: Warehouse) -> DataFrame:
    facts, held_requests = (
        warehouse.read(spec.name, MERGED_FACT.schema)
        for spec in (STAR_FACT, HELD_FACTS)
    )
    return facts.union(held_requests)


def _build_fact_upserts(
    existing: DataFrame, accepted: DataFrame, models: DataFrame
) -> DataFrame:
    """Build the fact rows to upsert, each with the date key of the row it replaces, if any."""
    matched = semi_join_batch(
        existing, accepted.select("request_id").distinct(), "request_id"
    ).select(
        "request_id",
        col("date_key").alias("stored_date_key"),
        col("merge_action").alias("stored_action"),
        struct(*_EVENT_VERSION).alias("stored_version"),
    )
    is_new = col("stored_date_key").isNull()
    action = when(is_new, "inserted").otherwise(
        coalesce("stored_action", lit("updated"))
    )
    return (
        latest_per_key(accepted, "request_id", _EVENT_VERSION)
        .transform(with_prices, models, spread_by="request_id")
        .join(matched, "request_id", "left")
        .filter(is_new | (struct(*_EVENT_VERSION) > col("stored_version")))
        .withColumns(
            {
                "user_key": surrogate_key("user_id"),
                "model_key": surrogate_key("model_id"),
                "endpoint_key": surrogate_key("endpoint_path"),
                "merge_action": action,
            }
        )
        .select(*MERGED_FACT.columns, "stored_date_key")
    )


def _stage_quarantine(
    warehouse: Warehouse, table: str, rejected: DataFrame, key: str
) -> Snapshot:
    """Stage an append of the rejected messages that are not already in the quarantine table."""
    already_quarantined = semi_join_batch(
        warehouse.read(table, rejected.schema), rejected, key
    )
    return warehouse.stage_append(
        table, rejected.join(already_quarantined, key, "left_anti")
    )
