import re
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
import xxhash

from meterhouse.llm import pigeonhole, queries, simhash
from meterhouse.sources.tables import literal_table
from tests.llm.corpus import row_multiset, documents, random_text, read_stored_rows


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(component) for node, component in components.items()}


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_groups_match_brute_force(spark, medium_dir):
    rows = read_stored_rows(medium_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    expected = [
        (i, f"{fingerprints[i]:016x}", root)
        for i, root in reference_components(fingerprints, edges).items()
    ]
    assert row_multiset(queries.simhash_groups(spark, medium_dir)) == row_multiset(
        expected
    )


@pytest.mark.parametrize(
    "text", ["", " \n", "One", "É two\x0bTHREE", "a b c d e", "a b " * 3000]
)
def test_fingerprints_match_reference_for_edge_cases(text):
    assert simhash.compute_simhash(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("max_distance", [0, 4, 9])
def test_skewed_buckets_preserve_connected_components(spark, max_distance):
    rng = Random(max_distance)
    fingerprints = [rng.getrandbits(64) - 2**63 for _ in range(30)]
    for _ in range(900):
        bits_to_flip = rng.sample(range(63), rng.choice([1, 4, 5, 9, 10]))
        base_fingerprint = rng.choice([fingerprints[0], rng.choice(fingerprints)])
        fingerprints.append(base_fingerprint ^ sum(1 << bit for bit in bits_to_flip))
    fingerprints = sorted(set(fingerprints))
    fingerprints_df = literal_table(
        spark, zip(fingerprints), "fingerprint long"
    ).coalesce(2)
    reference_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    edges = simhash.find_hamming_edges(
        fingerprints_df, max_distance, tile_size=16
    ).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, reference_edges
    )


def test_probes_and_buckets_are_never_broadcast(spark, monkeypatch):
    original_materialize = simhash.materialize
    plans = []

    def materialize_and_record_plan(df):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df)

    monkeypatch.setattr(simhash, "materialize", materialize_and_record_plan)
    fingerprints_df = original_materialize(
        spark.range(400).selectExpr("xxhash64(id div 2) ^ (id % 2) AS fingerprint")
    )
    assert simhash.find_hamming_edges(fingerprints_df, 4).count() >= 200
    assert set(re.findall(r"(\w+Join)\S* \[bucket#\w+, \S*tile", plans[-1])) == {
        "SortMergeJoin"
    }


def test_threshold_allocation_minimises_total_cost():
    costs = [
        np.cumsum(np.random.default_rng(seed).random((6, 20)) ** 4, 0)
        for seed in range(3)
    ]
    units = pigeonhole.allocate_thresholds(costs)
    for query in range(20):
        allocations = [
            allocation
            for allocation in product(range(6), repeat=3)
            if sum(allocation) == 5
        ]
        best = min(
            allocations,
            key=lambda allocation: sum(
                cost[u, query] for cost, u in zip(costs, allocation)
            ),
        )
        assert tuple(units[:, query]) == best


def test_correlated_bits_share_a_partition():
    bits = np.tile(np.random.default_rng(0).integers(0, 2, (500, 4)), 16)
    partitions = pigeonhole.partition_bits(bits.T @ bits, 500, 4)
    assert sorted(map(sorted, partitions)) == [
        list(range(first, 64, 4)) for first in range(4)
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    first, second, third = (random_text(Random(seed), 2000) for seed in range(3))
    rows = [(5, first), (2, f"{first} more"), (None, first), (7, second), (7, second)]
    docs = documents(
        spark, [*rows, (None, third), (7, "another text"), (9, None), (8, "")]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    expected = [
        (2, f"{first} more"),
        (7, second),
        (None, third),
        (7, "another text"),
        (8, ""),
    ]
    assert sorted(deduplicated_df.columns) == sorted(docs.columns)
    assert row_multiset(deduplicated_df.select("doc_id", "text")) == row_multiset(
        expected
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []
