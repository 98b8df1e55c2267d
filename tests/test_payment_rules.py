"""Boundary tests for fraud rules, using synthetic payments and hand-calculated results."""

from __future__ import annotations

import pytest

from quayflow.sources.feeds import CARD_RISK, PAYMENTS
from tests.compare import collect_rows
from tests.feeding import at, millis

pytestmark = pytest.mark.side_by_side


def send_payments(port, holder_id, *payments):
    rows = [
        (millis(seconds), amount, location) for seconds, amount, location in payments
    ]
    ids = dict.fromkeys(("card_id", "customer_id", "account_id"), holder_id)
    port.send(PAYMENTS, "timestamp_ms amount location_code", *rows, **ids)


def test_card_fraud_scores(port):
    send_payments(port, "limits", (0, 200.0, "NY"), (5, 201.0, "NY"), (10, None, "CA"))
    send_payments(port, "tied", *[(0, 10.0, "NY")] * 3)
    send_payments(
        port,
        "travels",
        (0, 1.0, "NY"),
        (120, 1.0, "IL"),
        (240.001, 1.0, "TX"),
        (260, 1.0, None),
        (280, 1.0, "FL"),
    )
    scores = collect_rows(
        port.run("card_fraud_scores"), "seq", "score", "status", "severity"
    )
    assert [row[1] for row in scores] == [0, 40, 80, 0, 0, 30, 0, 50, 0, 0, 0]
    assert [row[2:] for row in scores[:3]] == [
        ("LEGIT", "NONE"),
        ("FRAUD", "NONE"),
        ("FRAUD", "HIGH"),
    ]
    assert [
        port.read(f"topics/{status}_payments").count() for status in ("fraud", "legit")
    ] == [3, 8]


def test_accepts_microsecond_timestamps_and_quarantines_out_of_range_timestamps(port):
    port.send(CARD_RISK)
    timestamps = [
        millis(),
        millis() * 1000,
        millis() * 1000 + 1,
        -millis() * 5000,
        millis() * 1_000_000,
    ]
    payments = zip(timestamps, "ABCDE", strict=True)
    port.send(
        PAYMENTS,
        "timestamp_ms city",
        *payments,
        amount=9000.0,
        card_id="A",
        customer_id="A",
    )
    scores_df = port.run("card_fraud_scores").selectExpr(
        "seq", "unix_millis(event_time)", "score"
    )
    assert collect_rows(scores_df) == [
        (seq, timestamp, 40) for seq, timestamp in enumerate(timestamps[:4], 1)
    ]
    assert collect_rows(
        port.read("card_fraud_scores_undatable_rows"), "timestamp_ms"
    ) == [(timestamps[4],)]
    assert (
        port.run("card_rule_alerts").count()
        == port.run("customer_fraud_alerts").count()
        == 4
    )
    assert collect_rows(
        port.run("account_fraud_alerts").selectExpr("unix_millis(window_start)", "cnt")
    ) == [(timestamps[1], 2)]
    assert collect_rows(port.run("fraud_genuine_windows"), "fraud_count") == [
        (1,),
        (1,),
        (2,),
    ]
    assert collect_rows(port.run("high_risk_ratio"), "total_txns") == [(1,), (1,), (2,)]
    assert collect_rows(port.run("card_daily_review_queue"), "total_score") == [
        (40,),
        (40,),
        (80,),
    ]
    assert collect_rows(port.run("chargeback_model_scores"), "seq") == [
        (1,),
        (2,),
        (3,),
        (5,),
    ]


def test_card_alerts_populate_only_rule_specific_columns(port):
    send_payments(
        port,
        "A",
        (-0.001, 1.0, "NY"),
        (0, 1.0, "NY"),
        (10, 1.0, "NY"),
        (10, 201.0, "IL"),
    )
    assert collect_rows(port.run("card_rule_alerts").drop("card_id", "event_time")) == [
        (4, "HIGH_AMOUNT", "HIGH", 201.0, None, None, None, None, None),
        (4, "IMPOSSIBLE_TRAVEL", "HIGH", None, None, None, "NY", "IL", 1144.29),
        (4, "VELOCITY", "MEDIUM", None, 3, 10, None, None, None),
    ]


def test_review_queue_breaks_ties_by_card_id_and_requires_fraudulent_payment(port):
    port.send(CARD_RISK, "card_id risk", ("B", "low"))
    for card_id in "CBA":
        send_payments(port, card_id, (0, 201.0, None))
    send_payments(port, "only rapid", *[(0, 1.0, None)] * 9)
    queue_df = port.run("card_daily_review_queue", top=2)
    assert collect_rows(queue_df) == [
        (at().date(), 1, "A", 40, 1, "unknown"),
        (at().date(), 2, "B", 40, 1, "low"),
    ]


def test_rapid_use_counts_distinct_seconds(port):
    send_payments(
        port, "one second", *[(seconds, 10.0, "NY") for seconds in (0.1, 0.2, 0.3)]
    )
    send_payments(
        port,
        "three seconds",
        (0, 1000.0, "tx"),
        (5, 10.0, None),
        (10.999, 1000.01, "FL"),
    )
    assert collect_rows(
        port.run("customer_fraud_alerts"), "seq", "alert_rule", "active_seconds"
    ) == [
        (6, "HIGH_AMOUNT", 3),
        (6, "RAPID_USE", 3),
        (6, "SUSPICIOUS_LOCATION", 3),
    ]


def test_both_account_rules_can_trigger_in_same_window(port):
    payments = [(6000.0, "A"), (6000.0, "a"), (6000.0, None), (5000.0, "A")]
    port.send(PAYMENTS, "amount city", *payments, timestamp_ms=millis(1))
    assert collect_rows(port.run("account_fraud_alerts")) == [
        ("HIGH_VALUE_BURST", None, at(), 3),
        ("MULTI_CITY", None, at(), 2),
    ]


def test_deduplicates_payments_by_content_across_restarts(port):
    payments = [
        ("T", 1.0, 5),
        ("T", 1.0, 5),
        ("T", 2.0, 5),
        ("T", None, None),
        (None, 1.0, 5),
        (None, 1.0, 5),
    ]
    for expected_seqs in ([1, 3, 4, 5, 6], [1, 3, 4, 5, 6, 11, 12]):
        port.send(PAYMENTS, "transaction_id amount timestamp_ms", *payments)
        assert collect_rows(port.run("payment_resend_removal"), "seq") == list(
            zip(expected_seqs)
        )
    assert set(PAYMENTS.columns) < set(port.read("unique_payments").columns)
