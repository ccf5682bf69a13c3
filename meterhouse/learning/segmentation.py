"""Derive usage profiles by clustering users, as an alternative to hand-written scenario presets."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    ln,
    stddev_pop,
    struct,
    xxhash64,
)

from meterhouse.functions.cases import map_column_values
from meterhouse.sources.scratch import materialize

_MEAN_FEATURES = ("tokens_input", "tokens_output", "latency_ms")
_FEATURES = ("volume", *_MEAN_FEATURES)

# Initialise from the best of several k-means++ runs on this many users, sampled by hash.
_INIT_SAMPLE_SIZE = 5000
_N_INIT = 8
# Then iterate over all users until no centre moves by more than this many standard deviations.
_TOLERANCE = 0.01
_MAX_ITERATIONS = 50


def segment_users(requests: DataFrame, n_segments: int = 5) -> DataFrame:
    """Cluster users by volume, token counts and latency; segment 1 is the largest."""
    log_means = (
        ln(greatest(F.sum(name).cast("double") / count("*"), lit(1.0))).alias(name)
        for name in _MEAN_FEATURES
    )
    profiles = materialize(
        requests.groupBy("user_id").agg(
            count("*").alias("n_requests"), ln(count("*")).alias("volume"), *log_means
        )
    )
    points = _standardise_features(profiles)
    clustered = points.withColumn(
        "cluster", _nearest_centre(_fit_centres(points, n_segments))
    )

    sizes = clustered.groupBy("cluster").agg(
        count("*").alias("n"), F.min("user_id").alias("id")
    )
    clusters_by_size = sorted(sizes.collect(), key=lambda row: (-row.n, row.id))
    segment_by_cluster = {
        row.cluster: rank for rank, row in enumerate(clusters_by_size, start=1)
    }
    segment = map_column_values("cluster", segment_by_cluster).cast("int")
    return clustered.select("user_id", "n_requests", segment.alias("segment"))


def _standardise_features(profiles: DataFrame) -> DataFrame:
    moments = (struct(avg(name), stddev_pop(name)).alias(name) for name in _FEATURES)
    scaled = {}
    for name, (mean, stddev) in profiles.agg(*moments).first().asDict().items():
        scale = round(stddev or 0.0, 9)
        scaled[name] = (col(name) - round(mean, 9)) / scale if scale else lit(0.0)
    return profiles.withColumns(scaled)


def _fit_centres(points: DataFrame, n_clusters: int) -> list[list[float]]:
    """Fit k-means on all users with Lloyd's algorithm, using one aggregation per iteration.

    Decimal sums are exact, so the centres do not depend on partitioning.
    """
    sample = (
        points.orderBy(xxhash64("user_id"), "user_id")
        .select(*_FEATURES)
        .take(_INIT_SAMPLE_SIZE)
    )
    if not sample:
        return [[0.0] * len(_FEATURES)]
    init_runs = (
        _fit_local_kmeans(np.array(sample), n_clusters, seed) for seed in range(_N_INIT)
    )
    _, centres = min(init_runs, key=lambda run: run[0])
    means = array(*(avg(col(name).cast("decimal(18,12)")) for name in _FEATURES))
    for _ in range(_MAX_ITERATIONS):
        previous_centres = centres.copy()
        for cluster, mean in (
            points.groupBy(_nearest_centre(centres.tolist())).agg(means).collect()
        ):
            centres[cluster - 1] = mean
        if np.abs(centres - previous_centres).max() <= _TOLERANCE:
            break
    return centres.tolist()


def _fit_local_kmeans(
    sample: np.ndarray, n_clusters: int, seed: int
) -> tuple[float, np.ndarray]:
    """Run seeded k-means++ once on a sample and return the inertia and centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((sample[:, None] - centres) ** 2).sum(axis=2)

    rng = np.random.default_rng(seed)
    centres = rng.choice(sample, 1)
    while (
        len(centres) < n_clusters
        and (min_sq_dist := squared_distances(centres).min(axis=1)).any()
    ):
        centres = np.vstack(
            [centres, rng.choice(sample, p=min_sq_dist / min_sq_dist.sum())]
        )
    for _ in range(_MAX_ITERATIONS // 2):
        labels = squared_distances(centres).argmin(axis=1)
        for cluster in np.unique(labels):
            centres[cluster] = sample[labels == cluster].mean(axis=0)
    return squared_distances(centres).min(axis=1).sum(), centres


def _nearest_centre(centres: Sequence[Sequence[float]]) -> Column:
    def squared_distance(centre: Sequence[float]) -> Column:
        diffs = [col(name) - value for name, value in zip(_FEATURES, centre)]
        return sum(diff * diff for diff in diffs)

    distances = array(*map(squared_distance, centres))
    return array_position(distances, array_min(distances))
