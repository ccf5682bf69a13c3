"""Run all checks derived from the table specs as a single query.

Separate checks would scan a fact table about twenty times. Here, checks of the same kind share a
scan, and all tables share the same two aggregations. Row-level violations are computed once, by
``find_row_violations``, and reused for both the report and the list of failing rows.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import TimestampNTZType

from meterhouse.functions.cases import any_of
from meterhouse.marts import specs
from meterhouse.marts.mart import snowflake_from_tables, star_from_tables
from meterhouse.operators.joins import join_lookup
from meterhouse.operators.sets import union_all
from meterhouse.quality.reconcile import find_cost_mismatches, mart_disagreement
from meterhouse.sources.scratch import materialize
from meterhouse.sources.spec import TableSpec
from meterhouse.sources.tables import literal_table

CHECK_KINDS = ("not_null", "accepted", "unique", "relationship")

_TABLE_SPECS = (*specs.STAGING.values(), *specs.MART_TABLES)


class Check(NamedTuple):
    """A data quality rule applied to a single column."""

    spec: TableSpec
    kind: str
    column: str

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.column}"

    @property
    def in_statistics(self) -> bool:
        """Whether Spark can verify this check from the null counts in Parquet footers."""
        return (
            self.kind == "not_null"
            and self.column != self.spec.partition_by
            and self.spec.types[self.column] != TimestampNTZType()
        )


def find_row_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the natural key and bad value for each null, unaccepted value and cost mismatch."""
    checks = (check for spec in _TABLE_SPECS for check in _checks_for_table(spec))
    cost_violation = _violation_struct(
        specs.STAR_FACT, "cost_reconciles", col("cost_usd")
    )
    mismatches = find_cost_mismatches(star_from_tables(tables.__getitem__)).select(
        inline(array(cost_violation))
    )
    return union_all([*_find_row_violations(checks, tables), mismatches])


def build_quality_report(
    tables: Mapping[str, DataFrame], offences: DataFrame | None = None
) -> DataFrame:
    """Report the declared checks on staging and both marts, plus the two reconciliations.

    Pass a precomputed ``find_row_violations`` result as ``offences`` to avoid repeating its scans.
    """
    offences = offences or find_row_violations(tables)
    star = star_from_tables(tables.__getitem__)
    snowflake = snowflake_from_tables(tables.__getitem__)
    reconciliations = {
        "cost_reconciles": offences.filter(col("check_name") == "cost_reconciles"),
        "marts_agree": mart_disagreement(star, snowflake),
    }
    results = (
        failures.agg(
            lit(specs.STAR_FACT.name).alias("table_name"),
            lit(name).alias("check_name"),
            count("*").alias("n_failures"),
            (count("*") == 0).alias("passed"),
        )
        for name, failures in reconciliations.items()
    )
    return union_all(
        [run_declared_checks(_TABLE_SPECS, tables, offences=offences), *results]
    )


def find_failing_rows(
    tables: Mapping[str, DataFrame],
    failed_checks: Collection[tuple[str, str]],
    offences: DataFrame | None = None,
) -> DataFrame:
    """Return the natural key and bad value of each row failing the given (table, check) pairs.

    If ``offences`` holds a precomputed ``find_row_violations`` result, tables are rescanned only
    for failed checks that compare rows.
    """
    has_failed = concat_ws(".", "table_name", "check_name").isin(
        sorted(map(".".join, failed_checks))
    )
    violation_dfs = [(offences or find_row_violations(tables)).filter(has_failed)]
    for spec in _TABLE_SPECS:
        for check in _checks_for_table(spec):
            if (
                check.kind in ("unique", "relationship")
                and (spec.name, check.name) in failed_checks
            ):
                violation = _violation_struct(spec, check.name, col(check.column))
                violation_dfs.append(
                    _rows_with_key_violations(check, tables).select(
                        inline(array(violation))
                    )
                )

    fact = specs.STAR_FACT
    if (fact.name, "marts_agree") in failed_checks:
        unmatched = tables[fact.name].join(
            tables[specs.SNOWFLAKE_FACT.name], "request_id", "left_anti"
        )
        violation_dfs.append(
            unmatched.select(
                inline(array(_violation_struct(fact, "marts_agree", None)))
            )
        )
    return union_all(violation_dfs)


def run_declared_checks(
    table_specs: Sequence[TableSpec],
    tables: Mapping[str, DataFrame],
    kinds: Sequence[str] = CHECK_KINDS,
    offences: DataFrame | None = None,
) -> DataFrame:
    """Return ``table_name``, ``check_name``, ``n_failures`` (row count) and ``passed`` per check.

    ``tables`` must contain every table in ``table_specs`` and any table their foreign keys
    reference. Null and unaccepted values are counted from ``offences``, if provided.
    """
    all_checks = (check for spec in table_specs for check in _checks_for_table(spec))
    checks = dict(enumerate(check for check in all_checks if check.kind in kinds))
    check_lookup = literal_table(
        tables[table_specs[0].name].sparkSession,
        [(check_no, check.spec.name, check.name) for check_no, check in checks.items()],
        "check_no int, table_name string, check_name string",
    )
    row_violations = (
        df.join(broadcast(check_lookup), ["table_name", "check_name"])
        for df in (
            [offences] if offences else _find_row_violations(checks.values(), tables)
        )
    )
    row_counts = (
        df.select("check_no", lit(1).alias("n_rows")) for df in row_violations
    )
    violations = union_all([*row_counts, *_find_key_violations(checks, tables)])
    failure_counts = violations.groupBy("check_no").agg(
        F.sum("n_rows").alias("n_failures")
    )
    return check_lookup.join(failure_counts, "check_no", "left").select(
        "table_name",
        "check_name",
        zeroifnull("n_failures").alias("n_failures"),
        isnull("n_failures").alias("passed"),
    )


def _checks_for_table(spec: TableSpec) -> list[Check]:
    columns = (
        spec.columns,
        spec.accepted,
        [spec.key, *spec.also_unique],
        spec.foreign_keys,
    )
    return [
        Check(spec, kind, name)
        for kind, names in zip(CHECK_KINDS, columns)
        for name in names
    ]


def _violates_check(check: Check) -> Column:
    value = col(check.column)
    if check.kind == "not_null":
        return value.isNull()
    return ~value.isin(*check.spec.accepted[check.column])


def _violation_struct(spec: TableSpec, check_name: str, value: Column | None) -> Column:
    return struct(
        lit(spec.name).alias("table_name"),
        lit(check_name).alias("check_name"),
        col([*spec.also_unique, spec.key][0]).cast("string").alias("row_key"),
        lit(value).cast("string").alias("bad_value"),
    )


def _rows_with_key_violations(
    check: Check, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return rows with a duplicate key or an orphaned foreign key."""
    spec, kind, column = check
    df = tables[spec.name]
    key_counts = df.groupBy(column).count()
    if kind == "unique":
        invalid_keys = key_counts.filter("count > 1")
    else:
        invalid_keys = key_counts.join(
            tables[spec.foreign_keys[column]], column, "left_anti"
        )
    return join_lookup(
        df, materialize(invalid_keys), column, "left_semi", spread_by=spec.key
    )


def _find_row_violations(
    checks: Iterable[Check], tables: Mapping[str, DataFrame]
) -> Iterator[DataFrame]:
    """Yield DataFrames with one violation per row and failed row-level check.

    Checks that file statistics can verify run in a separate scan, which skips all clean data.
    """
    rules_by_scan: dict[tuple[str, bool], list[tuple[Column, Column]]] = defaultdict(
        list
    )
    for check in checks:
        if check.kind in ("not_null", "accepted"):
            violation = _violation_struct(check.spec, check.name, col(check.column))
            rules_by_scan[check.spec.name, check.in_statistics].append(
                (_violates_check(check), violation)
            )
    for (table, _), rules in rules_by_scan.items():
        violations = array(*(when(*rule) for rule in rules))
        invalid_rows = tables[table].filter(any_of(condition for condition, _ in rules))
        yield invalid_rows.select(inline(violations)).dropna(subset="check_name")


def _find_key_violations(
    checks: Mapping[int, Check], tables: Mapping[str, DataFrame]
) -> Iterator[DataFrame]:
    """Yield a DataFrame with one row per duplicate key and per orphaned foreign key.

    Child and parent keys are matched by aggregation rather than a join, so partial aggregation
    reduces skewed keys before the shuffle.
    """
    stack_entries: dict[str, list[str]] = defaultdict(list)
    for check_no, (spec, kind, column) in checks.items():
        entry_prefix = f"{check_no}, cast(`{column}` AS string)"
        if kind in ("unique", "relationship"):
            stack_entries[spec.name].append(f"{entry_prefix}, false")
        if kind == "relationship":
            stack_entries[spec.foreign_keys[column]].append(f"{entry_prefix}, true")
    if not stack_entries:
        return
    stacked = union_all(
        tables[table]
        .selectExpr(f"stack({len(entries)}, {', '.join(entries)})")
        .toDF("check_no", "value", "in_parent")
        for table, entries in stack_entries.items()
    )
    unique_checks = [
        check_no for check_no, check in checks.items() if check.kind == "unique"
    ]
    is_duplicate = when(col("check_no").isin(unique_checks), col("n_rows") > 1)
    yield (
        stacked.dropna(subset="value")
        .groupBy("check_no", "value")
        .agg(
            count_if(~col("in_parent")).alias("n_rows"),
            bool_or("in_parent").alias("found"),
        )
        .filter(is_duplicate.otherwise(~col("found")))
        .select("check_no", "n_rows")
    )
