"""Tests for the berth utilization, fraud threshold backtest and schema drift reports, with hand-calculated results."""

from __future__ import annotations

import pytest

from quayflow.sources.feeds import PAYMENTS, SHIP_EVENTS, TOPIC_MESSAGES
from tests.compare import assert_rows_equal, collect_rows
from tests.feeding import at

pytestmark = pytest.mark.side_by_side


@pytest.mark.parametrize(
    ("name", "feed"),
    [
        ("berth_daily_utilization", SHIP_EVENTS),
        ("fraud_threshold_backtest", PAYMENTS),
        ("topic_schema_drift", TOPIC_MESSAGES),
    ],
)
def test_empty_feed_produces_empty_report(port, name, feed):
    port.send(feed)
    assert collect_rows(port.run(name)) == []


def test_berth_utilization_handles_day_boundaries_handovers_and_corrections(port):
    visits = [
        ("long", "A", 18, 72),
        ("short", "A", 24, 30),
        ("shorter", "A", 27, 28),
        ("first", "B", 1, 9),
        ("first", "B", 1, 2),
        ("second", "B", 2, 4),
        ("second", "B", 2, 2),
        ("moved", "B", 1, 5),
        ("moved", None, 1, 5),
        (None, "B", 1, 5),
    ]
    rows = [
        (ship, berth, at(hours=arrival), at(hours=departure))
        for ship, berth, arrival, departure in visits
    ]
    port.send(
        SHIP_EVENTS,
        "ship_id berth_id arrival_time departure_time",
        *rows,
        event_type="DEPARTURE",
    )
    days = [at(days=offset).date() for offset in range(3)]
    assert collect_rows(port.run("berth_daily_utilization")) == [
        ("A", days[0], 1, 1, 6 * 3600, 0, 0.25),
        ("A", days[1], 3, 3, 24 * 3600, 6 * 3600, 1),
        ("A", days[2], 1, 1, 24 * 3600, 0, 1),
        ("B", days[0], 2, 1, 3 * 3600, 0, 0.125),
    ]


def test_unlabelled_payments_affect_signals_but_are_excluded_from_metrics(port):
    port.send(
        PAYMENTS,
        "card_id timestamp_ms amount location_code chargeback",
        ("A", 10_000, 300.0, "CA", True),
        ("A", 0, 200.0, "NY", False),
        ("A", 5_000, 900.0, "NY", None),
        ("A", 130_000, None, "TX", True),
        ("A", 250_001, 200.0, "FL", False),
        (None, 0, 5.0, "NY", True),
        ("A", None, 5.0, "NY", True),
    )
    expected = [
        ("AMOUNT", 200.0, 3, 1, 1 / 3, 0.5),
        ("AMOUNT", 300.0, 1, 1, 1.0, 0.5),
        ("VELOCITY", 1.0, 4, 2, 0.5, 1.0),
        ("VELOCITY", 3.0, 1, 1, 1.0, 0.5),
        ("SCORE", 0.0, 4, 2, 0.5, 1.0),
        ("SCORE", 50.0, 2, 2, 1.0, 1.0),
        ("SCORE", 120.0, 1, 1, 1.0, 0.5),
    ]
    assert_rows_equal(collect_rows(port.run("fraud_threshold_backtest")), expected)


def test_backtest_handles_extreme_timestamps_and_returns_null_recall_without_chargebacks(
    port,
):
    max_long = (1 << 63) - 1
    payments = [(-max_long - 1, "NY"), (max_long - 1, "CA"), (max_long, "TX")]
    port.send(
        PAYMENTS, "timestamp_ms location_code", *payments, card_id="A", chargeback=False
    )
    curves = collect_rows(
        port.run("fraud_threshold_backtest"),
        "signal",
        "threshold",
        "alerts",
        "alert_recall",
    )
    expected = [
        ("SCORE", 0.0, 3),
        ("SCORE", 50.0, 1),
        ("VELOCITY", 1.0, 3),
        ("VELOCITY", 2.0, 1),
    ]
    assert_rows_equal(curves, [(*row, None) for row in expected])


def test_schema_drift_reports_missing_fields_and_dominant_type(port):
    json_objects = [
        '{"a":null,"b":null}',
        '{"a":null}',
        '{"a":"5"}',
        '{"A":1,"\\u0061":5}',
        " {} ",
    ]
    skipped_payloads = [
        None,
        "",
        "null",
        '[{"a":1}]',
        '{"a":1}{"a":1}',
        '{"a":1,}',
        '{"a":NaN}',
        "{'a':1}",
        '{"a":',
    ]
    rows = [
        (payload, at(offset))
        for offset, payload in enumerate(json_objects + skipped_payloads)
    ]
    port.send(TOPIC_MESSAGES, "payload received_at", *rows, topic="t")
    port.publish("T", '{"a":1.5}')
    port.publish("empty", "{}")
    assert collect_rows(port.run("topic_schema_drift")) == [
        ("T", "a", "decimal", 1, 0, True, at(0), at(0)),
        ("t", "A", "integer", 1, 4, True, at(3), at(3)),
        ("t", "a", "integer", 1, 1, True, at(3), at(3)),
        ("t", "a", "null", 2, 1, False, at(0), at(1)),
        ("t", "a", "string", 1, 1, False, at(2), at(2)),
        ("t", "b", "null", 1, 4, False, at(0), at(0)),
    ]


def test_json_types_are_inferred_from_literal_syntax_regardless_of_parser(port):
    literals_by_type = {
        "integer": ["5", "-0", "9" * 18, str(1 << 63), "-" + "9" * 50, "1" * 5000],
        "decimal": ["5.0", "5e0", "-0.0", "1E400", f"{1 << 70}.0", "0." + "1" * 2000],
        "string": ['"5"', '""'],
        "boolean": ["true", "false"],
        "null": ["null"],
        "array": ["[]", '[1,"a",{}]', "[" * 3000 + "]" * 3000],
        "object": ["{}", '{"inner":1,"inner":2}'],
    }
    cases = [
        (json_type, value)
        for json_type, values in literals_by_type.items()
        for value in values
    ]
    names = ["", "a.b", "é", "n" * 60_000, *map(str, range(len(cases) - 4))]
    members = [
        (name, json_type, f'"{name}": {value}')
        for name, (json_type, value) in zip(names, cases, strict=True)
    ]
    port.publish("once", *(f"{{{member}}}" for _, _, member in members))
    port.publish(
        "twice", *(f'{{"{name}":[0],{member}}}' for name, _, member in members)
    )
    expected = [
        (topic, name, json_type)
        for topic in ("once", "twice")
        for name, json_type, _ in members
    ]
    assert collect_rows(
        port.run("topic_schema_drift"), "topic", "member_name", "json_type"
    ) == sorted(expected)
