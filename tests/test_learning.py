"""Test iterative fits against reference implementations and predictive models on holdout data."""

from datetime import datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from meterhouse.forecasting.queries import planned_mix_reweighting
from meterhouse.functions.clock import midnight
from meterhouse.learning import (
    abuse,
    churn,
    demand,
    latency,
    queries,
    safety,
    segmentation,
)
from meterhouse.learning.queries import CHURN_AS_OF, HISTORY_START, HOLD_OUT_FROM
from meterhouse.session import overriding
from meterhouse.sources.tables import RawTables, literal_table
from tests.compare import assert_same_table, read_pandas_table

HOLD_OUT = pd.Timestamp(HOLD_OUT_FROM)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_latency_mixture_matches_reference_em(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    requests = read_pandas_table(data_dir, "api_requests").query(
        "http_status == 200 and latency_ms > 0"
    )
    expected = {}
    for model, latencies in requests.groupby("model_id").latency_ms:
        x = np.log(latencies.to_numpy())[:, None]
        if len(x) < 100:
            continue
        weight = np.array([0.9, 0.1])
        mean = x.mean() + x.std() * np.array([0, 2])
        std = x.std()
        for _ in range(20):
            posterior = weight / std * np.exp(-(((x - mean) / std) ** 2) / 2)
            posterior /= posterior.sum(axis=1, keepdims=True)
            weight = posterior.mean(axis=0)
            mean = (posterior * x).sum(axis=0) / posterior.sum(axis=0)
            std = np.sqrt(
                (posterior * (x - mean) ** 2).sum(axis=0) / posterior.sum(axis=0)
            ).clip(0.05)
        for k in (0, 1):
            expected[model, k + 1] = pytest.approx(
                (len(x), weight[k], mean[k], std[k]), 1e-9
            )
    actual = queries.latency_mixture(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in actual} == expected


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_reweighting_matches_reference_iterative_proportional_fitting(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    catalog = read_pandas_table(data_dir, "model_catalog").query("traffic_weight > 0")
    weights = catalog.groupby("model_id").traffic_weight.sum()
    requests = read_pandas_table(data_dir, "api_requests").merge(
        read_pandas_table(data_dir, "api_users")
    )
    cell_costs = (
        requests[requests.model_id.isin(weights.index)]
        .groupby(["company_name", "model_id"])
        .cost_usd
    )
    planned = counts = cell_costs.size().unstack()
    targets = (
        counts.sum().sum() * weights[counts.columns] / weights[counts.columns].sum()
    )
    for _ in range(20):
        planned = planned * targets / planned.sum()
        planned = planned.mul(counts.sum(axis=1) / planned.sum(axis=1), axis=0)

    actual = planned_mix_reweighting(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in actual} == {
        cell: pytest.approx(
            (counts.loc[cell], planned.loc[cell], planned.loc[cell] * cost), 1e-9
        )
        for cell, cost in cell_costs.mean().items()
    }


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir"])
def test_latency_prediction_beats_per_model_mean_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    requests = (
        read_pandas_table(data_dir, "api_requests")
        .query("latency_ms > 0")
        .set_index("request_id")
    )
    log_latency = np.log(requests.latency_ms)
    is_holdout = requests.request_timestamp >= HOLD_OUT
    baseline = requests.model_id[is_holdout].map(
        log_latency[~is_holdout].groupby(requests.model_id).mean()
    )
    predictions = (
        queries.latency_prediction(spark, data_dir).toPandas().set_index("request_id")
    )

    assert sorted(predictions.index) == sorted(requests.index[is_holdout])
    error = np.linalg.norm(
        np.log(predictions.predicted_latency_ms) - log_latency[is_holdout]
    )
    assert error <= 0.96 * np.linalg.norm(
        baseline.fillna(log_latency[~is_holdout].mean()) - log_latency[is_holdout]
    )


def test_safety_predictions_meet_auc_and_calibration_thresholds(spark, large_dir):
    predictions = queries.safety_flag_prediction(spark, large_dir).toPandas()
    requests = read_pandas_table(large_dir, "api_requests")
    assert sorted(predictions.request_id) == sorted(
        requests.request_id[requests.request_timestamp >= HOLD_OUT]
    )
    assert (
        area_under_curve(predictions.safety_flag, predictions.flag_probability) >= 0.7
    )
    assert (
        0.5 <= predictions.flag_probability.mean() / predictions.safety_flag.mean() <= 2
    )


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir"])
def test_churn_predictions_meet_auc_threshold(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    requests = read_pandas_table(data_dir, "api_requests").merge(
        read_pandas_table(data_dir, "api_users")
    )
    recent_users = requests.user_id[
        requests.request_timestamp.between("2026-01-04", "2026-02-01", "left")
    ]
    retained_users = requests.user_id[
        requests.request_timestamp.between("2026-02-01", "2026-03-01", "left")
    ]
    predictions = (
        queries.user_churn_prediction(spark, data_dir).toPandas().set_index("user_id")
    )

    assert (
        predictions.recent_requests.to_dict() == recent_users.value_counts().to_dict()
    )
    assert (predictions.churned == ~predictions.index.isin(retained_users)).all()
    assert area_under_curve(predictions.churned, predictions.churn_probability) >= 0.7


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir", "large_dir"])
def test_segments_have_low_within_cluster_variance_and_are_numbered_by_size(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    by_user = read_pandas_table(data_dir, "api_requests").groupby("user_id")
    means = by_user[["tokens_input", "tokens_output", "latency_ms"]].mean()
    features = np.log(means.assign(n=by_user.size()).clip(lower=1))
    features = (features - features.mean()) / features.std(ddof=0)
    segments = (
        queries.user_usage_segments(spark, data_dir).toPandas().set_index("user_id")
    )

    assert segments.n_requests.to_dict() == by_user.size().to_dict()
    sizes = segments.groupby("segment").size()
    assert list(sizes.index) == [1, 2, 3, 4, 5] and sizes.is_monotonic_decreasing
    residuals = features - features.groupby(segments.segment).transform("mean")
    assert (residuals**2).sum().sum() <= 0.42 * (features**2).sum().sum()


def test_segments_do_not_depend_on_partitioning(spark, medium_dir):
    requests_df = RawTables.read(spark, medium_dir).requests
    expected = segmentation.segment_users(requests_df).toArrow()
    with overriding(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_table(
            segmentation.segment_users(requests_df.repartition(5)), expected
        )


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir"])
def test_demand_forecast_beats_seasonal_naive_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    requests = read_pandas_table(data_dir, "api_requests").merge(
        read_pandas_table(data_dir, "api_users")
    )
    counts = requests.groupby(
        ["region", requests.request_timestamp.dt.floor("h")]
    ).size()
    forecast = queries.hourly_demand_forecast(spark, data_dir).toPandas()
    week = pd.Timedelta(days=7)
    baseline_hours = HOLD_OUT - week + (forecast.hour_start - HOLD_OUT) % week

    def get_actual_counts(hours: pd.Series) -> np.ndarray:
        return counts.reindex(zip(forecast.region, hours), fill_value=0).to_numpy()

    hours_per_region = forecast.groupby("region").hour_start.nunique()
    assert hours_per_region.to_dict() == dict.fromkeys(requests.region, 336)
    assert (forecast.actual_requests == get_actual_counts(forecast.hour_start)).all()
    error = (forecast.predicted_requests - forecast.actual_requests).abs().sum()
    assert (
        error
        <= 0.9
        * (get_actual_counts(baseline_hours) - forecast.actual_requests).abs().sum()
    )


# Per model: (predict function, cutoff date, (column, SQL expression to perturb future rows)).
PREDICTORS = {
    "latency": (
        lambda requests_df, users_df: latency.predict_latency(
            requests_df, HOLD_OUT_FROM
        ).drop("latency_ms"),
        HOLD_OUT_FROM,
        ("latency_ms", "latency_ms * 3"),
    ),
    "safety": (
        lambda *tables: safety.predict_safety_flags(*tables, HOLD_OUT_FROM).drop(
            "safety_flag"
        ),
        HOLD_OUT_FROM,
        ("safety_flag", "NOT safety_flag"),
    ),
    "churn": (
        lambda *tables: churn.predict_churn(*tables, CHURN_AS_OF).drop("churned"),
        CHURN_AS_OF,
        ("user_id", "'u5'"),
    ),
    "demand": (
        lambda *tables: demand.forecast_hourly_demand(
            *tables, HISTORY_START, HOLD_OUT_FROM
        ).drop("actual_requests"),
        HOLD_OUT_FROM,
        ("user_id", "'u5'"),
    ),
}


@pytest.mark.parametrize("model", PREDICTORS)
def test_predictions_are_finite_and_have_no_future_data_leakage(
    spark, awkward_dir, model
):
    predict, cutoff, (column, perturbation_sql) = PREDICTORS[model]
    raw = RawTables.read(spark, awkward_dir)
    is_future = col("request_timestamp") >= midnight(cutoff)
    perturbed_col = when(is_future, expr(perturbation_sql)).otherwise(col(column))
    perturbed_df = raw.requests.withColumn(column, perturbed_col).repartition(3)

    expected = predict(raw.requests, raw.users).toArrow()
    scores = expected.columns[-1].to_numpy()
    assert len(scores) and np.isfinite(scores).all() and (scores >= 0).all()
    assert_same_table(predict(perturbed_df, raw.users), expected)


def test_compromised_account_ranks_above_high_volume_account(spark, medium_dir):
    raw = RawTables.read(spark, medium_dir)
    victim_id = (
        raw.users.where("billing_tier = 'Free'").agg(F.max("user_id")).first()[0]
    )
    # Simulate a leaked API key: a one-minute burst of costly requests, many rejected or flagged.
    shared_fields = (
        datetime(2026, 1, 9, 3),
        Decimal(900),
        9000,
        900,
        9900,
        Decimal("0.17"),
    )
    attack_rows = [
        (
            f"x{n}",
            victim_id,
            "m-premium",
            "/v1/dialog",
            *shared_fields,
            200 if n % 3 else 401,
            n % 4 == 0,
        )
        for n in range(120)
    ]
    requests_df = raw.requests.union(
        literal_table(spark, attack_rows, raw.requests.schema)
    )
    ranking = (
        abuse.rank_accounts(requests_df, raw.users).toPandas().sort_values("abuse_rank")
    )

    assert list(ranking.abuse_rank) == list(range(1, len(ranking) + 1))
    assert ranking.abuse_score.is_monotonic_decreasing
    top_ranked = ranking.iloc[0]
    highest_volume = ranking.loc[ranking.n_requests.idxmax()]
    assert (top_ranked.user_id, top_ranked.reasons) == (
        victim_id,
        "burst,spend,auth,safety",
    )
    assert (
        top_ranked.over_limit
        and highest_volume.abuse_score < top_ranked.abuse_score / 2
    )
