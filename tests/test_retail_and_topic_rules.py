"""Boundary tests for retail, raw topic and text jobs. All rows are synthetic, some intentionally invalid."""

from __future__ import annotations

import json
import re
from collections import Counter

import pytest

from quayflow.sources.feeds import ITEM_CATEGORIES, MALL_RECEIPTS, USER_ACTIVITY
from tests.compare import database, sort_rows, collect_rows
from tests.feeding import at

pytestmark = pytest.mark.side_by_side


def make_stock_message(event_type, quantity, hours=0):
    message = {
        "event_type": event_type,
        "quantity": quantity,
        "event_time": at(hours=hours).isoformat(),
    }
    return json.dumps(message | {"warehouse_id": "W", "product_id": "P"})


def test_daily_upserts_are_incremental_and_idempotent(port):
    receipts = [
        (1, 0, 7, None),
        (2, 0, 8, 1.0),
        (3, 1, 7, 2.5),
        (3, 1, 7, 2.5),
        (4, 2, 7, -1.0),
    ]
    rows = [(seq, at(days=day), shop, amount) for seq, day, shop, amount in receipts]
    port.send(
        MALL_RECEIPTS,
        "seq received_at shop_number transaction_amount",
        *rows,
        topic="any",
    )
    days = [at(days=day).date() for day in range(3)]
    for day, expected_count in ((0, 2), (1, 3), (1, 3), (2, 4), (0, 4)):
        changelog_df = port.run("mall_late_day_restatement", through=days[day])
        assert changelog_df.count() == expected_count
    assert collect_rows(changelog_df.drop("txn_day")) == [
        (days[0], 7, "INSERT", 1, 1, None),
        (days[0], 8, "INSERT", 1, 1, 1.0),
        (days[1], 7, "UPDATE", 1, 2, 2.5),
        (days[2], 7, "UPDATE", 1, 3, 1.5),
    ]


def test_inventory_metrics_depend_on_source_topic(port):
    port.publish(
        "inventoryupdates",
        make_stock_message("shipment_received", 10, 2),
        make_stock_message("stock_count", 99),
    )
    port.publish(
        "inventoryupdates",
        make_stock_message("shipment_sent", -(2**31), 24),
        make_stock_message("shipment_sent", "1"),
    )
    port.publish("salestransactions", make_stock_message("anything", 4, 1))
    port.publish("returns", make_stock_message(None, 1, 3))
    port.publish("returns_archive", make_stock_message("return", 50))
    assert port.run("inventory_feed_ingest").count() == 6
    movements = collect_rows(
        port.run("inventory_movements"), "seq", "sold", "returned", "shipment_delta"
    )
    assert [row[1:] for row in movements] == [
        (0, 0, 10),
        (0, 0, 0),
        (0, 0, 2**31),
        (0, 0, None),
        (4, 0, 0),
        (0, 1, 0),
    ]
    assert collect_rows(port.run("inventory_summary")) == [
        ("P", 4, 1, 13 + 2**31, at(hours=24))
    ]
    assert collect_rows(port.run("warehouse_stock_levels")) == [
        ("W", "P", at().date(), 7, 7, -4),
        ("W", "P", at(days=1).date(), 2**31, 7 + 2**31, 7 + 2**31),
    ]


def test_equipment_returns_do_not_affect_net_stock(port):
    port.publish(
        "equipment",
        make_stock_message("received", 3),
        make_stock_message("sold", 5),
        make_stock_message("returned", 1),
        make_stock_message("sold", 1.5, 9),
    )
    assert collect_rows(port.run("equipment_summary")) == [("P", 5, 1, -2, at(hours=9))]


def test_recommendations_use_last_three_actions_and_write_to_both_sinks(port):
    port.send(ITEM_CATEGORIES, "item_id category", (1, "games"), (2, "music"))
    for item_ids in ([1, 2], [None], [2]):
        port.send(USER_ACTIVITY, "item_id", *zip(item_ids), user_id=5)
        recommendations_df = port.run("category_recommendations")
    assert [
        row[1] for row in collect_rows(recommendations_df, "seq", "recent_categories")
    ] == [
        ("games",),
        ("games", "music"),
        ("games", "music", "unknown"),
        ("music", "unknown", "music"),
    ]
    messages = (
        json.loads(value).values()
        for (value,) in collect_rows(port.read("topics/recommendations"), "value")
    )
    assert sort_rows(messages) == collect_rows(
        port.read("recommendations").drop("batch")
    )


def test_ship_topic_replay_json_audit_and_health_report(port, capsys):
    payloads = ['{"a":1,"a":2}', "null", "{bad", None, "", "1\n"]
    port.publish("shipEvent", *payloads)
    assert collect_rows(port.run("ship_feed_replay"), "seq", "payload") == list(
        enumerate(payloads, 1)
    )
    audit = collect_rows(
        port.run("ship_feed_json_audit", {"console": 9}),
        "seq",
        "status",
        "status_number",
    )
    assert [f"{status} {status_number}" for _, status, status_number in audit] == [
        *("valid 1", "valid 2", "invalid 1", "invalid 2", "invalid 3", "valid 3")
    ]
    assert '[json_totals] {"valid":3,"invalid":3}' in capsys.readouterr().out
    assert collect_rows(port.run("topic_health_report")) == [
        ("shipEvent", at(), 6, 1, 2, 1, 2, 1, 6)
    ]


def test_invalid_container_message_is_quarantined_or_raises_in_strict_mode(port):
    port.publish("containerEvent", '{"containerId": "A", "weightKg": 5}')
    assert collect_rows(
        port.run("container_feed_strict_ingest", strict=True),
        "container_id",
        "weight_kg",
    ) == [("A", 5.0)]
    invalid_payload = '{"containerId": "B", "weightKg": "5"}'
    port.publish("containerEvent", invalid_payload)
    with pytest.raises(Exception, match="message 2 does not fit"):
        port.run("container_feed_strict_ingest", strict=True)
    assert collect_rows(
        port.run("container_feed_strict_ingest"), "accepted", "container_id"
    ) == [(False, None), (True, "A")]
    assert collect_rows(port.read("quarantined_containers"), "payload") == [
        (invalid_payload,)
    ]


def test_text_counts_match_python_reference(port, data_root):
    texts = [
        text
        for (text,) in database(data_root / "sf0.001")
        .sql("SELECT text FROM documents")
        .fetchall()
        if text
    ]
    texts.append(
        "Go. Go. Stop!--now\r\n\r\x1f tab\tinside?\u3000\x85Next.\u200b same\rlast.\u2028line"
    )
    port.source.mkdir()
    (port.source / "all.txt").write_bytes("\n".join(texts).encode())
    lines = [line.strip() for text in texts for line in re.split(r"\r\n|\r|\n", text)]
    sentence_counts = Counter(
        sentence
        for line in lines
        for sentence in re.split(r"(?<=[.!?])\s+", line)
        if sentence
    )
    assert dict(collect_rows(port.run("sentence_counts"))) == sentence_counts
    assert dict(collect_rows(port.run("word_counts"))) == Counter(
        word for line in lines for word in line.split()
    )
