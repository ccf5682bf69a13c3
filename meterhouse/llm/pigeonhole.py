"""Plan a Hamming-distance search using the generalised pigeonhole principle.

Implements Qin et al., "GPH: Similarity Search in Hamming Space" (2018). Split the bits
into ``m`` partitions and give each a threshold of -1 or more. If the thresholds sum to
``distance - m + 1``, two values within ``distance`` are within the threshold in some partition.
Thresholds are allocated per fingerprint, favouring partitions that yield few candidates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.arrays import BatchIterator

N_BITS = 64
# Bits per histogram. This limits a plan to a few megabytes regardless of corpus size.
_SLICE_BITS = 16


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions and the distribution of the corpus's fingerprints within each.

    ``shares[p][s][d, v]`` is the fraction of fingerprints whose slice ``s`` of partition ``p``
    differs from the value ``v`` in exactly ``d`` bits.
    """

    max_distance: int
    n_fingerprints: int
    partitions: list[list[int]]
    shares: list[list[np.ndarray]]

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return minimum-cost thresholds with full recall, shaped (partitions, fingerprints)."""
        costs = [
            self._costs(fingerprints, partition_idx)
            for partition_idx in range(len(self.partitions))
        ]
        return allocate_thresholds(costs) - 1

    def probes(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of query fingerprints and bucket keys to probe for neighbours."""
        for partition_idx, thresholds in enumerate(self.thresholds(fingerprints)):
            bits = self.partitions[partition_idx]
            bucket_keys = compute_bucket_keys(fingerprints, bits, partition_idx)
            for distance in range(thresholds.max(initial=-1) + 1):
                within_threshold = thresholds >= distance
                queries = fingerprints[within_threshold]
                query_keys = bucket_keys[within_threshold]
                for flipped_bits in combinations(range(len(bits)), distance):
                    yield queries, query_keys ^ sum(
                        1 << position for position in flipped_bits
                    )

    def _costs(self, fingerprints: np.ndarray, partition_idx: int) -> np.ndarray:
        """Estimate one partition's cost (candidates plus probes) for thresholds from -1 upwards."""
        bits = self.partitions[partition_idx]
        distances = range(self.max_distance + 1)
        costs = np.zeros((len(distances), len(fingerprints)))
        costs[0] = self.n_fingerprints
        for bit_slice, shares in zip(_slice_bits(bits), self.shares[partition_idx]):
            query_shares = shares[:, project(fingerprints, bit_slice)]
            costs = np.array(
                [(costs[: d + 1] * query_shares[d::-1]).sum(axis=0) for d in distances]
            )
        costs += np.array([[math.comb(len(bits), d)] for d in distances])
        return np.vstack([np.zeros(len(fingerprints)), np.cumsum(costs, axis=0)])


def plan_search(distinct_df: DataFrame, max_distance: int) -> SearchPlan:
    """Build a search plan from two passes over the distinct ``fingerprint`` values.

    Only fixed-size summaries are collected to the driver: bit co-occurrences, then histograms.
    """
    co_occurrences = _sum_count_vectors(
        distinct_df, N_BITS * N_BITS, _count_bit_co_occurrences
    ).reshape(N_BITS, N_BITS)
    n_fingerprints = distinct_df.count()
    # Partitions of about log2(n) bits give about one fingerprint per bucket.
    target_partitions = round(N_BITS / math.log2(max(n_fingerprints, 2)))
    partitions = partition_bits(
        co_occurrences, n_fingerprints, max(2, min(target_partitions, max_distance + 1))
    )
    slices = [bit_slice for bits in partitions for bit_slice in _slice_bits(bits)]

    def compute_histograms(fingerprints: np.ndarray) -> np.ndarray:
        values = (project(fingerprints, bit_slice) for bit_slice in slices)
        return np.concatenate(
            [np.bincount(v, minlength=1 << _SLICE_BITS) for v in values]
        )

    counts = _sum_count_vectors(
        distinct_df, len(slices) << _SLICE_BITS, compute_histograms
    ).reshape(len(slices), -1)
    slice_shares = iter(counts / max(n_fingerprints, 1))
    shares = [
        [_shares_by_distance(next(slice_shares), max_distance) for _ in _slice_bits(b)]
        for b in partitions
    ]
    return SearchPlan(max_distance, n_fingerprints, partitions, shares)


def partition_bits(
    co_occurrences: np.ndarray, n_fingerprints: int, n_partitions: int
) -> list[list[int]]:
    """Greedily group the most correlated bits into partitions of nearly equal width.

    This confines skew to a few partitions, which fingerprints in hot buckets can then skip.
    """
    joint_probs = co_occurrences / max(n_fingerprints, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_correlation = np.abs(covariance / np.outer(stddev, stddev))
    np.fill_diagonal(abs_correlation, 0)

    unassigned, partitions = list(range(N_BITS)), []
    for remaining in range(n_partitions, 0, -1):
        bits: list[int] = []
        for _ in range(len(unassigned) // remaining):
            scores = abs_correlation[np.ix_(unassigned, bits or unassigned)]
            bits.append(
                unassigned.pop(
                    (scores.sum(axis=1) if bits else scores.max(axis=1)).argmax()
                )
            )
        partitions.append(bits)
    return partitions


def allocate_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Allocate the full threshold budget across partitions at minimum cost by dynamic programming.

    ``costs[p][u, q]`` is the cost of allocating ``u`` units to partition ``p`` for query ``q``.
    """
    n_options, n_queries = costs[0].shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        split_costs = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(n_options)
        ]
        choices.append(np.array([totals.argmin(axis=0) for totals in split_costs]))
        min_costs = np.array([totals.min(axis=0) for totals in split_costs])

    remaining = np.full(n_queries, n_options - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, np.arange(n_queries)])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)])


def project(fingerprints: np.ndarray, bits: list[int]) -> np.ndarray:
    """Extract the given bits of each fingerprint and pack them into an integer."""
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )


def compute_bucket_keys(
    fingerprints: np.ndarray, bits: list[int], partition_idx: int
) -> np.ndarray:
    """Return each fingerprint's bucket key for one bit partition."""
    return project(fingerprints, bits) | partition_idx << N_BITS // 2


def _slice_bits(bits: list[int]) -> list[list[int]]:
    return [
        bits[start : start + _SLICE_BITS] for start in range(0, len(bits), _SLICE_BITS)
    ]


def _count_bit_co_occurrences(fingerprints: np.ndarray) -> np.ndarray:
    bits = (fingerprints[:, None] >> np.arange(N_BITS) & 1).astype(np.float64)
    return (bits.T @ bits).astype(np.int64).ravel()


def _shares_by_distance(shares: np.ndarray, max_distance: int) -> np.ndarray:
    table = np.zeros((max_distance + 1, len(shares)), np.float32)
    table[0] = shares
    for bit in range(_SLICE_BITS):
        table[1:] += table[:-1, np.arange(len(shares)) ^ 1 << bit]
    return table


def _sum_count_vectors(distinct_df: DataFrame, size: int, count_fn) -> np.ndarray:
    """Apply ``count_fn`` to each fingerprint batch and sum the vectors of ``size`` counts."""

    def sum_partition(batches: BatchIterator) -> BatchIterator:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += count_fn(batch["fingerprint"].to_numpy())
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts[cells]})

    partial_sums_df = distinct_df.select("fingerprint").mapInArrow(
        sum_partition, "cell long, n long"
    )
    totals = partial_sums_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts
