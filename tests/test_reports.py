"""Tests comparing the finance and drift reports with hand-calculated values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from meterhouse.analytics import queries
from tests.compare import sorted_rows
from tests.datasets import calendar_rows, clean_tables, write_tables

JANUARY = datetime(2026, 1, 5)
FEBRUARY = datetime(2026, 2, 2)


@pytest.fixture
def report(spark, tmp_path):
    """Return a query runner taking (time, model, input tokens, cost) calls and table overrides."""

    def run_query(query, calls=(), **overrides) -> list[tuple]:
        requests = [
            (
                f"r{n}",
                "u0",
                model,
                "/v1/chat",
                ts,
                Decimal(1),
                tokens,
                1,
                2,
                cost,
                200,
                False,
            )
            for n, (ts, model, tokens, cost) in enumerate(calls)
        ]
        tables = {
            "api_requests": requests,
            "calendar_days": calendar_rows(date(2026, 1, 1), 59),
        }
        return sorted_rows(
            query(spark, write_tables(tmp_path, clean_tables() | tables | overrides))
        )

    return run_query


def test_cost_change_splits_into_volume_mix_and_size(report):
    calls = [(JANUARY, "m-fast", 1, 1), (JANUARY, "m-premium", 1, 5)]
    calls += [(FEBRUARY, "m-fast", 1, 1), *[(FEBRUARY, "m-premium", 1, 6)] * 3]
    # Volume: two extra calls at January's $3 mean. Mix: one call shifts from the $1 model to the
    # $5 model. Size: the three premium calls each cost $1 more.
    assert report(queries.monthly_cost_change, calls) == [
        ("Media", 202602, 6, 19, 6.0, 4.0, 3.0)
    ]


def test_only_exact_duplicates_are_refunded(report):
    calls = [(JANUARY, "m-fast", 7, 2)] * 3
    calls += [(JANUARY, "m-fast", 8, 2), (FEBRUARY, "m-fast", 7, 2)]
    assert report(queries.duplicate_billing, calls) == [
        ("r0", "u0", "m-fast", JANUARY, 3, 4)
    ]


def test_drift_compares_only_adjacent_weeks(report):
    sunday = datetime(2026, 1, 11, 23, 59)
    monday = datetime(2026, 1, 12)
    calls = [(sunday, "m", tokens, 0) for tokens in (-5, 10, 10, 9000)]
    calls += [(monday, "m", 10, 0), (monday, "m", 9500, 0)]
    calls += [(FEBRUARY, "m", 1, 0), (monday, "M", 1, 0)]
    distances = {"latency_ms": 0.0, "tokens_input": 0.5, "tokens_output": 0.0}
    expected = [
        ("m", monday.date(), measure, 2, 4, dist) for measure, dist in distances.items()
    ]
    assert report(queries.traffic_drift, calls) == expected


def test_revenue_bridge_uses_only_monthly_opening_and_closing_state(report):
    def make_change(
        change_id: int, user_id: str, ts: datetime, tier: str | None
    ) -> tuple:
        return (change_id, user_id, ts, tier is None, tier, None, None, None, None)

    changes = [
        make_change(1, "u0", JANUARY, "Enterprise"),
        make_change(2, "u0", FEBRUARY, "Starter"),
    ]
    changes += [
        make_change(3, "u1", datetime(2026, 2, 1), None),
        make_change(4, "new", JANUARY, "Starter"),
    ]
    changes += [
        make_change(5, "u2", JANUARY, None),
        make_change(6, "u2", JANUARY, "Pro"),
    ]
    assert report(queries.recurring_revenue_bridge, user_changes=changes * 2) == [
        (202601, 300, 25, 400, 0, 0, 725, 4),
        (202602, 725, 0, 0, 475, 100, 150, 3),
    ]
