"""Tests comparing the distributed operators with brute-force reference implementations."""

import itertools
import random
from collections.abc import Iterable

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    floor,
    lag,
    lead,
    lit,
    nullif,
    spark_partition_id,
    zeroifnull,
)

from meterhouse.operators import joins, sampling
from meterhouse.operators.apportion import apportion_percentages
from meterhouse.operators.components import connected_components
from meterhouse.operators.joins import (
    flag_orphans,
    join_lookup,
    semi_join_parent,
    semi_join_batch,
)
from meterhouse.operators.near_matches import find_single_edit_edges
from meterhouse.operators.ordered import (
    add_row_numbers,
    window_in_blocks,
    split_timelines,
)
from meterhouse.operators.quantiles import exact_quantiles
from meterhouse.session import overriding
from meterhouse.sources.tables import literal_table
from tests.compare import assert_same_table, sorted_rows


def reference_component_roots(edges: Iterable[tuple]) -> dict:
    components: dict = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half the rows have key 0 and a few have a null key."""
    key = expr("CASE WHEN id % 2 = 0 THEN 0 WHEN id % 101 > 0 THEN id % 1000 END")
    return spark.range(20_000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, skewed, no_broadcasts, how):
    lookup = spark.range(700).selectExpr("cast(id AS int) AS key", "id * 2 AS found")
    salted = join_lookup(skewed, lookup, "key", how, spread_by="id")
    assert_same_table(salted, skewed.join(lookup, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, no_broadcasts):
    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = join_lookup(
            skewed, spark.range(1000).toDF("key"), "key", spread_by="id"
        )
        partition_sizes = joined.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 20_000 / 3


def test_foreign_key_checks_work_without_broadcasting_parent(
    spark, skewed, no_broadcasts
):
    parent = spark.range(1, 700).toDF("key")
    has_parent = expr("(key BETWEEN 1 AND 699) IS TRUE")
    df = skewed.select("key", "id")
    assert_same_table(
        semi_join_parent(df, parent, "key", spread_by="id"), df.where(has_parent)
    )
    flagged = flag_orphans(df, parent, "key", "stray", spread_by="id")
    assert_same_table(flagged, df.withColumn("stray", ~has_parent))


def test_window_in_blocks_equals_single_window(spark, skewed):
    df = skewed.dropna().withColumn("value", nullif(col("id") % 7, lit(3)))
    value = col("value")
    window = Window.partitionBy("key").orderBy("id")
    result = window_in_blocks(
        df,
        ["key"],
        floor(col("id") / 1500),
        ["id"],
        running={"total": zeroifnull(value)},
        previous={"before": value},
        following={"after": value},
    )
    expected = df.withColumns(
        {
            "total": F.sum(zeroifnull(value)).over(window),
            "before": lag(value).over(window),
            "after": lead(value).over(window),
        }
    )
    assert_same_table(result.select(expected.columns), expected)


def test_skewed_timestamp_is_split_into_ordered_blocks(spark):
    df = spark.range(40_000).selectExpr(
        "id", "id div 39000 AS key", "timestamp_ntz'2026' AS at"
    )
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        hot_key_df = split_timelines(df, "key", "at", "id").where("key = 0")
    blocks = hot_key_df.orderBy("id").toPandas().block
    assert len(blocks) == 39_000 and blocks.is_monotonic_increasing
    assert blocks.value_counts().max() < 39_000 / 4


def test_rows_are_numbered_across_partitions(spark, skewed):
    order = [desc("key"), "id"]
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = add_row_numbers(skewed, order, "n")
    assert_same_table(
        numbered, skewed.withColumn("n", count("*").over(Window.orderBy(*order)))
    )


def test_row_numbers_start_at_one_for_each_key(spark, skewed):
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = add_row_numbers(skewed, ["id"], "n", keys=["key"])
    expected = skewed.withColumn(
        "n", count("*").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_table(numbered.select(expected.columns), expected)


@pytest.mark.parametrize("block_width", [1, 7, 10_000])
def test_quantiles_equal_numpy(spark, block_width):
    rng = random.Random(3)
    groups = {
        None: [5],
        "pair": [-9, 30],
        "tied": [rng.randrange(-20, 20) for _ in range(301)],
    }
    levels = {"low": 0.0, "p25": 0.25, "p50": 0.5, "p99": 0.99, "high": 1.0}
    values = [(name, value, 1) for name, members in groups.items() for value in members]
    histogram = literal_table(spark, values, "name string, value int, n long")
    result = exact_quantiles(histogram, ["name"], levels, block_width).collect()
    assert {row[0]: row[1:] for row in result} == {
        name: pytest.approx(
            (len(x), np.mean(x), *np.quantile(x, list(levels.values())))
        )
        for name, x in groups.items()
    }


def test_percentages_sum_to_100_and_break_ties_by_name(spark):
    parts = [
        (1, "c", 1),
        (1, "a", 1),
        (1, "b", 1),
        (1, "0", 0),
        (2, "a", 1),
        (2, "b", 999),
    ]
    df = literal_table(spark, [*parts, (3, "a", 0)], "mix int, part string, n long")
    result = apportion_percentages(df, ["mix"], "n", "part").select(
        "mix", "part", "pct"
    )
    assert [pct for *_, pct in sorted_rows(result)] == [0, 34, 33, 33, 0, 100]


def test_connected_components_of_long_path_star_and_self_loop(spark):
    nodes = random.Random(1).sample(range(1000), 400)
    edges = [
        *itertools.pairwise(nodes[:200]),
        *((nodes[200], n) for n in nodes[201:]),
        (-1, -1),
    ]
    result = connected_components(literal_table(spark, edges, "a int, b int"))
    assert dict(result.collect()) == reference_component_roots(edges)


def test_single_edit_edges_yield_same_components_as_pairwise_comparison(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("ab🚀", k=rng.randrange(4, 8))) for _ in range(150)}

    def is_one_edit_apart(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(a[:i] + a[i + 1 :] == b for i in range(len(a)))

    pairs = [
        pair for pair in itertools.permutations(words, 2) if is_one_edit_apart(*pair)
    ]
    edges = find_single_edit_edges(
        literal_table(spark, [(word,) for word in words], "word string")
    )
    assert reference_component_roots(edges.collect()) == reference_component_roots(
        pairs
    )


@pytest.mark.parametrize("n", [0, 1, 1234, 9000])
@pytest.mark.parametrize("max_sorted_rows", [1, 100_000])
def test_weighted_sample_selects_smallest_exponential_keys(spark, n, max_sorted_rows):
    rng = np.random.default_rng(2)
    rows = list(
        zip(range(5000), rng.integers(0, 9, 5000).tolist(), rng.random(5000).tolist())
    )
    df = literal_table(spark, rows, "id long, weight long, u double")
    ranked = sorted(
        (-np.log(u) / weight, row_id) for row_id, weight, u in rows if weight
    )
    sample = sampling.weighted_sample_without_replacement(
        df, n, "id", col("u"), max_sorted_rows
    )
    assert sorted(row.id for row in sample.collect()) == sorted(
        row_id for _, row_id in ranked[:n]
    )


def test_evenly_spaced_variates_sample_in_exact_proportion_to_weights(spark):
    weights = {"a": 1, "b": 900, "c": 99, "never": 0, "unset": None}
    choices = literal_table(spark, weights.items(), "choice string, weight int")
    variate = (col("id") + 0.5) / 1000
    sample = sampling.draw_with_replacement(
        spark.range(1000), choices, "choice", variate
    )
    assert dict(sample.groupBy("choice").count().collect()) == {
        "a": 1,
        "b": 900,
        "c": 99,
    }

    zero_weight_choices = choices.where("weight = 0")
    sample = sampling.draw_with_replacement(
        spark.range(2), zero_weight_choices, "choice", variate
    )
    assert sorted_rows(sample) == [(0, None), (1, None)]


@pytest.mark.parametrize("key", ["id", "format_string('req_%06d', id)"])
def test_semi_join_pushes_down_key_range_predicates(
    spark, tmp_path, no_broadcasts, key
):
    spark.range(50_000).selectExpr(f"{key} AS key").write.parquet(f"{tmp_path}/stored")
    batch = (
        spark.range(49_000, 51_000).union(spark.range(7, 8)).selectExpr(f"{key} AS key")
    )
    matched = semi_join_batch(spark.read.parquet(f"{tmp_path}/stored"), batch, "key")
    assert matched.count() == 1001
    assert (
        "Or(And(GreaterThanOrEqual(key"
        in matched._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("n_words", [1, 64])
def test_anti_join_is_exact_at_any_filter_saturation(
    spark, no_broadcasts, monkeypatch, n_words
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", n_words)
    rows = [(n, n % 700, n % 2) for n in range(2000)] + [(-1, None, 0), (-2, 3, None)]
    keys = [(n, n % 3) for n in range(500, 900)] * 2
    stored = literal_table(spark, rows, "value int, id long, day long")
    batch = literal_table(spark, [*keys, (None, 0), (3, None)], "id int, day long")
    unmatched = joins.anti_join_batch(stored, batch, ["id", "day"])
    assert sorted_rows(unmatched) == sorted(row for row in rows if row[1:] not in keys)
