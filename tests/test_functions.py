"""Test column expressions against exact results computed in Python."""

import hashlib
import itertools
from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import col, transform

from meterhouse.functions import clock, formatting
from meterhouse.functions.arithmetic import clamp, divide_half_even
from meterhouse.functions.csv import split_record, unquote
from meterhouse.functions.keys import date_key, surrogate_key
from meterhouse.sources.tables import literal_table


def evaluate(spark, column: Column, rows: list[tuple], schema: str) -> list:
    return [
        row[0] for row in literal_table(spark, rows, schema).select(column).collect()
    ]


def test_divide_half_even_is_exact_at_and_near_ties(spark):
    pairs = [
        (dividend, divisor) for dividend in range(-13, 14) for divisor in (1, 2, 3, 4)
    ]
    pairs += [
        (k * 10**17 + offset, 2 * 10**17) for k in range(-5, 6) for offset in (-1, 0, 1)
    ]
    actual = evaluate(
        spark, divide_half_even(col("a"), col("b")), pairs, "a long, b long"
    )
    assert actual == [round(Fraction(*pair)) for pair in pairs]


def test_clamp_preserves_null(spark):
    values = [(None,), (0,), (5,), (11,)]
    assert evaluate(spark, clamp(col("x"), 1, 10), values, "x int") == [None, 1, 5, 10]


def test_counts_are_abbreviated(spark):
    cases = {
        0: "0",
        -999: "-999",
        1_000: "1.0K",
        1_250: "1.2K",
        1_350: "1.4K",
        999_999: "1000.0K",
        2_340_000: "2.3M",
        1_250_000_001: "1.3B",
        7_654_000_000_000: "7654.0B",
        -1_500: "-1.5K",
    }
    actual = evaluate(
        spark, formatting.format_abbreviated(col("n")), [(n,) for n in cases], "n long"
    )
    assert actual == list(cases.values())


def test_money_and_percent_formats_preserve_sign_when_rounded_to_zero(spark):
    amounts = [(1_234_505,), (1_234_515,), (-5_000,), (-1,)]
    actual = evaluate(spark, formatting.format_money(col("n"), 3), amounts, "n long")
    assert actual == ["$1,234.50", "$1,234.52", "$-5.00", "$-0.00"]
    ratios = [(1, 8), (1, 16), (-12_345, 1_000), (-1, 10**9), (5, 0)]
    actual = evaluate(
        spark, formatting.format_percent(col("a"), col("b")), ratios, "a long, b long"
    )
    assert actual == ["12.5%", "6.2%", "-1234.5%", "-0.0%", "0.0%"]


def test_time_arithmetic_ignores_session_timezone_and_handles_pre_epoch_timestamps(
    spark,
):
    timestamps = [
        (datetime(2026, 3, 8, 2, 30),),
        (datetime(1969, 12, 31, 23, 59, 59, 500_000),),
    ]
    schema = "at timestamp_ntz"
    hours = evaluate(spark, clock.period_start("at", clock.HOUR), timestamps, schema)
    assert hours == [datetime(2026, 3, 8, 2), datetime(1969, 12, 31, 23)]
    assert evaluate(spark, date_key("at"), timestamps, schema) == [20260308, 19691231]


def reference_parse_csv_line(line: str) -> list[str] | None:
    """Parse one RFC 4180 record character by character, returning None if it is malformed."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state, text = ("closed", "") if char == '"' else (state, char)
        elif char == ",":
            state, text = "start", ""
            fields.append("")
        elif char == '"' and state != "bare":
            state, text = "quoted", char if state == "closed" else ""
        elif char in '"\r' or state == "closed":
            return None
        else:
            state, text = "bare", char
        fields[-1] += text
    return None if state == "quoted" else fields


def test_split_record_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for n in range(7)
        for chars in itertools.product('a,"\\\r', repeat=n)
    ]
    fields = transform(split_record(col("line")), unquote)
    actual = evaluate(spark, fields, [(line,) for line in lines], "line string")
    assert actual == [reference_parse_csv_line(line) for line in lines]


def test_surrogate_keys(spark):
    actual = evaluate(spark, surrogate_key("a"), [(" Üser ",)], "a string")
    assert actual == [hashlib.md5(" Üser ".encode()).hexdigest()]
    collision_cases = [
        ("ab", "c"),
        ("a", "bc"),
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "null"),
    ]
    keys = evaluate(
        spark, surrogate_key("a", "b"), collision_cases, "a string, b string"
    )
    assert len(set(keys)) == len(collision_cases)
