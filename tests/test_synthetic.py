"""Weighted samples match their weights, and generated telemetry has the expected distributions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import count_distinct

from meterhouse.functions.randomness import RandomColumnGenerator
from meterhouse.ingest.catalog import read_catalog_from_dir
from meterhouse.quality.distributions import run_distribution_checks
from meterhouse.session import overriding
from meterhouse.sources.scratch import materialize
from meterhouse.sources.tables import RawTables
from meterhouse.synthetic import generate, queries, resampling
from tests.compare import read_pandas_table, sorted_rows


def assert_near(
    counts: pd.Series, expected: pd.Series, max_std_devs: float = 5
) -> None:
    assert set(counts.index) <= set(expected.index)
    residuals = counts.reindex(expected.index, fill_value=0) - expected
    assert (residuals.abs() <= max_std_devs * (np.sqrt(expected) + 1)).all()


def test_models_are_sampled_by_traffic_weight_independently_of_request(
    spark, medium_dir
):
    catalog = read_pandas_table(medium_dir, "model_catalog").query("traffic_weight > 0")
    weights = catalog.groupby("model_id").traffic_weight.sum()
    requests = read_pandas_table(medium_dir, "api_requests")
    assigned = (
        queries.assign_weighted_category(spark, medium_dir).toPandas().merge(requests)
    )
    assert len(assigned) == len(requests)
    for group_key in (
        np.zeros(len(assigned)),
        assigned.model_id,
        assigned.request_timestamp.dt.date,
    ):
        for _, models in assigned.groupby(group_key).assigned_model_id:
            assert_near(models.value_counts(), len(models) * weights / weights.sum())


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_users_are_sampled_by_tier_weight(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    tiers = read_pandas_table(data_dir, "api_users").set_index("user_id").billing_tier
    weights = tiers.map({"Free": 1, "Starter": 3, "Pro": 8, "Enterprise": 20}).dropna()
    assigned = queries.assign_weighted_key(spark, data_dir).toPandas()
    expected = len(assigned) * weights / weights.sum()

    assert sorted(assigned.request_id) == sorted(
        read_pandas_table(data_dir, "api_requests").request_id
    )
    assert (assigned.assigned_user_id.map(tiers) == assigned.assigned_tier).all()
    assert_near(assigned.assigned_user_id.value_counts(), expected)
    assert_near(assigned.assigned_tier.value_counts(), expected.groupby(tiers).sum())


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_seasonal_inclusion_rates_match_sampling_without_replacement(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    ts = (
        read_pandas_table(data_dir, "api_requests")
        .set_index("request_id")
        .request_timestamp.dt
    )
    hour_of_day = ts.hour + ts.minute / 60
    is_weekend = ts.weekday >= 5
    weights = (
        np.sin(np.pi * (hour_of_day - 0.5) / 24) ** 2
        * 0.15 ** ts.hour.between(2, 4)
        * 0.6**is_weekend
    )
    sample = queries.sample_weighted_seasonal(spark, data_dir).toPandas()
    sample = sample.sort_values(["request_timestamp", "request_id"]).set_index(
        "request_id"
    )

    assert list(sample.sample_no) == list(range(1, len(weights) // 3 + 1))
    assert (
        np.allclose(sample.weight, weights[sample.index]) and (sample.weight > 0).all()
    )
    candidate_probs = (
        1 - np.exp(-threshold * weights) for threshold in np.geomspace(0.1, 100, 2000)
    )
    inclusion_probs = next(
        probs for probs in candidate_probs if probs.sum() >= len(sample)
    )
    hour_bucket = ts.hour + 24 * is_weekend
    assert_near(
        hour_bucket[sample.index].value_counts(),
        inclusion_probs.groupby(hour_bucket).sum(),
    )


def test_sampling_depends_on_seed_and_not_on_partitioning(spark, small_dir):
    raw = RawTables.read(spark, small_dir)

    def sample_rows(seed: int, n_partitions: int) -> list[tuple]:
        with overriding(spark, {"spark.sql.shuffle.partitions": str(n_partitions)}):
            requests_df, users_df = (
                df.repartition(n_partitions) for df in (raw.requests, raw.users)
            )
            sample_df = resampling.seasonal_sample(requests_df, 500, "request_id", seed)
            return sorted_rows(
                resampling.assign_users(
                    sample_df, users_df, RandomColumnGenerator("request_id", seed)
                )
            )

    assert (
        sample_rows(seed=1, n_partitions=1)
        == sample_rows(seed=1, n_partitions=7)
        != sample_rows(seed=2, n_partitions=7)
    )


def test_generated_telemetry_passes_distribution_checks(spark, small_dir):
    catalog_df = read_catalog_from_dir(spark, small_dir).dropna(
        subset="cost_per_input_token"
    )
    raw = generate.generate_tables(catalog_df, n_requests=20_000, n_users=300, days=28)
    requests_df = materialize(raw.requests)
    assert (
        run_distribution_checks(requests_df, raw.users, catalog_df)
        .where("not passed")
        .collect()
        == []
    )

    timestamps = requests_df.orderBy("request_id").toPandas().request_timestamp
    assert len(timestamps) == 20_000 and timestamps.is_monotonic_increasing
    assert (timestamps.dt.hour == 12).sum() > 20 * (timestamps.dt.hour == 3).sum()
    assert (timestamps.dt.weekday == 2).sum() > 1.2 * (timestamps.dt.weekday == 6).sum()
    industry_counts_df = raw.users.groupBy("company_name").agg(
        count_distinct("industry").alias("n")
    )
    assert not industry_counts_df.where("n > 1").isEmpty()


def test_load_test_matches_source_request_count(spark, small_dir):
    raw = RawTables.read(spark, small_dir)
    generated = generate.generate_load_test(
        raw, read_catalog_from_dir(spark, small_dir)
    ).toPandas()
    assert (
        generated.request_id.nunique()
        == len(generated)
        == len(read_pandas_table(small_dir, "api_requests"))
    )
    assert generated.user_id.isin(
        read_pandas_table(small_dir, "api_users").user_id
    ).all()
    assert generated.endpoint_path.isin(
        read_pandas_table(small_dir, "api_endpoints").endpoint_path
    ).all()
