"""Validate column expressions against Python's arithmetic, date and string operations."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from quayflow.functions import geo, numbers, text, times
from quayflow.functions.rules import violated_rules, is_violated
from quayflow.sources.tables import inline_table
from tests.compare import collect_rows


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression for each row, preserving input order."""

    def evaluate_expression(expression, schema, rows):
        df = inline_table(
            spark, [(i, *row) for i, row in enumerate(rows)], f"i int, {schema}"
        )
        return [value for _, value in collect_rows(df.select("i", expression))]

    return evaluate_expression


def make_ratio_cases():
    rng = random.Random(1)
    tie_cases = [(n, d) for d in (8, 40, 200) for n in range(-45, 46)]
    return tie_cases + [
        (rng.randint(-(10**9), 10**9), rng.randint(1, 10**6)) for _ in range(200)
    ]


def test_floor_and_truncated_division(evaluate):
    a = F.col("a")
    b = F.col("b")
    pairs = make_ratio_cases()
    assert evaluate(numbers.floor_div(a, b), "a long, b long", pairs) == [
        n // d for n, d in pairs
    ]
    truncated = evaluate(
        numbers.truncated_div(a, b), "a long, b long", [*pairs, (1, 0)]
    )
    assert truncated == [*(math.trunc(Fraction(n, d)) for n, d in pairs), None]


def test_ratio_rounds_half_to_even(evaluate):
    pairs = [*make_ratio_cases(), (315_537_897_599_999_999, 3_600_000_000)]
    rounded = evaluate(
        numbers.ratio_half_even(F.col("a"), F.col("b"), 2), "a long, b long", pairs
    )
    assert rounded == [float(round(Fraction(n, d), 2)) for n, d in pairs]


def test_ratio_rounds_half_away_from_zero(evaluate):
    pairs = make_ratio_cases() + [(n, -d) for n, d in make_ratio_cases()]
    rounded = evaluate(
        numbers.ratio_half_away(F.col("a"), F.col("b"), 2), "a long, b long", pairs
    )
    exact = [Fraction(n, d) for n, d in pairs]
    assert rounded == [
        math.copysign(math.floor(abs(x) * 100 + Fraction(1, 2)) / 100, x) for x in exact
    ]


def test_timestamps_are_parsed_strictly(evaluate):
    timestamp = datetime(2025, 12, 30, 8, 15)
    valid = {
        "2025-12-30T08:15:00": timestamp,
        "2025-12-30T08:15:00Z": timestamp,
        "2025-12-30T04:45:00-03:30": timestamp,
        "2025-12-30T10:15:00.5+02:00": timestamp.replace(microsecond=500_000),
        "2025-12-30T08:15:00.123456999999": timestamp.replace(microsecond=123_456),
        "2024-02-29T00:00:00Z": datetime(2024, 2, 29),
    }
    invalid = [
        *(
            None,
            "",
            "now",
            "2025-12-30",
            "2025-12-30 08:15:00",
            "2025-12-30T08:15",
            "2025-12-30T8:15:00",
        ),
        *(
            " 2025-12-30T08:15:00Z",
            "2025-12-30T08:15:00Z\n",
            "2025-12-30T08:15:00.",
            "2025-12-30T08:15:00z",
        ),
        *(
            "2026-02-30T10:00:00Z",
            "2025-12-30T24:00:00Z",
            "2025-12-30T23:59:60Z",
            "0000-01-01T00:00:00Z",
        ),
        *(
            "2025-12-30T08:15:00+0200",
            "2025-12-30T08:15:00+02:60",
            "２０２５-12-30T08:15:00Z",
        ),
    ]
    parsed_iso = evaluate(
        times.parse_iso_timestamp(F.col("t")), "t string", zip([*valid, *invalid])
    )
    assert parsed_iso == [*valid.values(), *[None] * len(invalid)]
    parsed_utc = evaluate(times.parse_utc_timestamp(F.col("t")), "t string", zip(valid))
    assert parsed_utc == [None, timestamp, None, None, None, datetime(2024, 2, 29)]


def test_calendar_fields_use_utc_across_dst_transition(evaluate):
    timestamps = [
        (datetime(2026, 1, 1),),
        (datetime(2026, 3, 8, 2, 30),),
        (datetime(1969, 12, 31, 23, 59, 59),),
    ]
    expected_dates = [date(2026, 1, 1), date(2026, 3, 8), date(1969, 12, 31)]
    assert evaluate(times.utc_date("t"), "t timestamp", timestamps) == expected_dates
    assert evaluate(times.utc_year("t"), "t timestamp", timestamps) == [
        2026,
        2026,
        1969,
    ]
    assert evaluate(times.format_utc("t"), "t timestamp", timestamps) == [
        str(ts) for (ts,) in timestamps
    ]
    shifted = evaluate(times.add_duration("t", times.DAY), "t timestamp", timestamps)
    assert shifted == [ts + timedelta(days=1) for (ts,) in timestamps]


def test_out_of_range_epoch_millis_return_null(evaluate):
    parsed = evaluate(
        times.from_epoch_millis(F.col("ms")), "ms long", zip([-1, 2**63 - 1, -(2**63)])
    )
    assert parsed == [datetime(1969, 12, 31, 23, 59, 59, 999_000), None, None]


def test_strip_and_title_case_match_python(evaluate):
    names = [
        "4x4 t-SHIRT",
        "\tdesk lamp\n",
        "ÉTAGÈRE",
        "child's bed",
        "rice\xa0",
        "  ",
        "ßig ǆug",
        "ΟΔΟΣ a_b",
    ]
    normalized = evaluate(
        text.title_case(text.strip(F.col("name"))), "name string", zip(names)
    )
    assert normalized == [name.strip().title() for name in names]


def test_word_separators_match_python_whitespace():
    assert set(text.WORD_SEPARATORS) == {
        chr(code) for code in range(0x110000) if chr(code).isspace()
    }


def test_great_circle_distances(evaluate):
    coordinates = {
        "NY": (40.7128, -74.0060),
        "CA": (34.0522, -118.2437),
        "N": (90, 0),
        "S": (-90, 0),
    }
    endpoints = (geo.lookup_coordinates(F.col(name), coordinates) for name in "ab")
    location_pairs = [
        ("NY", "CA"),
        ("NY", "NY"),
        ("N", "S"),
        ("NY", "ny"),
        (None, "CA"),
    ]
    distances = evaluate(
        F.round(geo.great_circle_km(*endpoints), 2),
        "a string, b string",
        location_pairs,
    )
    assert distances == [3935.75, 0.0, 20015.09, None, None]


def test_violated_rules_preserve_declaration_order(evaluate):
    n = F.col("n")
    violations = violated_rules(
        {"not positive": is_violated(n > 0), "even": n % 2 == 0}
    )
    assert evaluate(violations, "n int", zip([1, -2, None])) == [
        (),
        ("not positive", "even"),
        ("not positive",),
    ]
