"""Tests that the approximate reports stay within their documented error bounds."""

import pytest

from meterhouse.analytics import queries
from tests.compare import read_pandas_table


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def calls(data_dir):
    requests = read_pandas_table(data_dir, "api_requests")
    return requests.assign(day=requests.request_timestamp.dt.date)


def test_latency_quantiles_are_observed_values_within_rank_error(
    spark, data_dir, calls
):
    groups = dict(iter(calls.groupby(["model_id", "day"]).latency_ms))
    result = queries.approx_latency_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.n_requests for row in result} == {
        k: len(v) for k, v in groups.items()
    }
    for model, day, n, *estimates in result:
        values = groups[model, day].to_numpy()
        tolerance = 0.002 * n + 1
        for level, estimate in zip((0.5, 0.95, 0.99), map(float, estimates)):
            min_rank = (values < estimate).sum() + 1
            max_rank = (values <= estimate).sum()
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= level * n <= max_rank + tolerance
            )


def test_active_users_are_within_five_percent(spark, data_dir, calls):
    users = calls.groupby(["model_id", "day"]).user_id.agg(set)
    result = queries.approx_active_users(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(users.index)
    for model, day, _, *estimates in result:
        for days, estimate in zip((1, 30), estimates):
            user_sets = (
                ids
                for date, ids in users[model].items()
                if 0 <= (day - date).days < days
            )
            assert estimate == pytest.approx(
                len(set().union(*user_sets)), rel=0.05, abs=2
            )


def test_heavy_hitters_include_all_frequent_users_and_exclude_rare_users(
    spark, data_dir, calls
):
    counts = calls.groupby(["model_id", "user_id"]).size()
    totals = calls.groupby("model_id").size()
    shares = counts / totals
    result = queries.approx_heavy_users(spark, data_dir).collect()
    reported = {row[:2] for row in result}
    assert (
        set(shares[shares >= 0.01].index)
        <= reported
        <= set(shares[shares >= 0.005].index)
    )
    for model, user, total, estimate in result:
        assert (
            total == totals[model]
            and abs(estimate - counts[model, user]) <= 0.005 * total
        )
