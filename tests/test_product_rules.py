"""Boundary tests for product validation and aggregation. All rows are synthetic, some intentionally invalid."""

from __future__ import annotations

import json

import pytest

from quayflow.sources.feeds import CONTAINER_EVENTS, PRODUCT_EVENTS
from tests.compare import collect_rows
from tests.feeding import at

pytestmark = pytest.mark.side_by_side

VALID_MESSAGE = {
    "category": "Food",
    "name": "Rice",
    "quantity": 5,
    "weightKg": 1,
    "status": "UNLOADED",
}
VALID_SCAN = {
    "product_id": "P",
    "container_id": "CONT_1",
    "ship_id": "SHIP_1",
    "product_name": "Rice",
    "category": "Food",
    "quantity": 5,
    "weight_kg": 0.5,
    "status": "DELIVERED",
    "time_text": "2026-03-07T00:00:00Z",
}


def send_scans(port, overrides):
    port.send(
        PRODUCT_EVENTS,
        " ".join(VALID_SCAN),
        *(tuple((VALID_SCAN | override).values()) for override in overrides),
    )


def test_catalog_validation_errors(port):
    cases = [
        ({}, ()),
        ({"quantity": 10**25}, ()),
        ({"quantity": 1e25}, ("Invalid quantity",)),
        ({"category": "Toys", "name": "Car"}, ("Invalid category",)),
        (
            {"name": "Car", "quantity": 5.0},
            ("Invalid product name", "Invalid quantity"),
        ),
        (
            {"quantity": True, "weightKg": "1", "status": None},
            ("Invalid quantity", "Invalid weight", "Invalid status"),
        ),
    ]
    payloads = [json.dumps(VALID_MESSAGE | override) for override, _ in cases]
    port.publish("productEvent", *payloads, "[]", None)
    results = collect_rows(port.run("product_catalog_validation"), "seq", "errors")
    assert [errors for _, errors in results] == [
        *(errors for _, errors in cases),
        *[("Invalid JSON",)] * 2,
    ]

    assert {
        value
        for (value,) in collect_rows(port.read("topics/validated_products"), "value")
    } == set(payloads[:2])
    rejects = [
        json.loads(value)
        for (value,) in collect_rows(port.read("topics/invalid_products"), "value")
    ]
    assert len(rejects) == 6
    assert {"errors": ["Invalid JSON"], "event": "[]"} in rejects
    detailed_errors = ["Invalid product name: Car", "Invalid quantity: 5.0"]
    assert {"errors": detailed_errors, "event": json.loads(payloads[4])} in rejects


def test_quality_gate_errors(port):
    cases = [
        ({"quantity": 10_000, "weight_kg": 100_000.0}, ()),
        ({"ship_id": None}, ("missing_field_shipId", "invalid_shipId")),
        (
            {"product_id": "null", "container_id": "cont_1"},
            ("missing_field_productId", "invalid_containerId"),
        ),
        ({"quantity": None}, ("missing_field_quantity", "invalid_quantity")),
        ({"quantity": 4}, ("food_delivery_qty_too_low",)),
        (
            {"quantity": 2**31 - 1, "weight_kg": 1e300},
            ("invalid_quantity", "invalid_weight"),
        ),
        ({"category": "Automobile", "weight_kg": 99.9}, ("auto_weight_too_low",)),
        ({"time_text": "2026-03-07T00:05:00Z"}, ()),
        ({"time_text": "2026-03-07T00:05:01Z"}, ("timestamp_in_future",)),
        ({"time_text": f"{at(1, days=-3651).isoformat()}Z"}, ()),
        ({"time_text": f"{at(days=-3651).isoformat()}Z"}, ("timestamp_too_old",)),
        ({"time_text": "2026-03-07T00:00:00.0Z"}, ("invalid_timestamp_format",)),
    ]
    send_scans(port, [override for override, _ in cases])
    results = collect_rows(port.run("product_quality_gate"))
    assert results == [
        (seq, not errors, errors) for seq, (_, errors) in enumerate(cases, 1)
    ]
    assert {"error_reason", "raw_event", "failed_at"} < set(
        port.read("dead_letters", "json").columns
    )


def test_enrichment_rounds_weight_by_decimal_representation(port):
    send_scans(
        port,
        [
            {"product_name": " 4x4 t-SHIRT\xa0", "quantity": 5, "weight_kg": 0.535},
            {
                "product_name": " ",
                "quantity": 5,
                "weight_kg": 0.5125,
                "category": "Clothing",
            },
        ],
    )
    assert collect_rows(port.run("product_enrichment", system="night shift")) == [
        (1, "P", "4X4 T-Shirt", 2.68, 0.107, "food", at().date()),
        (2, "P", "", 2.56, 0.102, "clothing", at().date()),
    ]
    [record] = port.read(
        "enriched_products/*/partition_category=food/partition_date=2026-03-07", "json"
    ).collect()
    assert (
        record["ingestion_system"] == "night shift"
        and record["processed_at"]
        and record["ship_id"] == "SHIP_1"
    )


def test_scans_join_container_events_within_five_minutes(port):
    port.send(
        PRODUCT_EVENTS,
        "container_id event_time",
        ("", at(600)),
        (None, at(600)),
        ("", None),
        ("B", at(600)),
    )
    events = [
        ("", at(300)),
        ("", at(900)),
        ("", at(900.001)),
        (None, at(600)),
        ("B", at(299.999)),
    ]
    port.send(CONTAINER_EVENTS, "container_id event_time", *events)
    assert collect_rows(
        port.run("products_with_containers"), "product_seq", "container_ts"
    ) == [
        (1, "2026-03-07 00:05:00.000"),
        (1, "2026-03-07 00:15:00.000"),
    ]
    reasons = collect_rows(port.run("products_without_container"), "seq", "reason")
    assert reasons == [(2, "NO_CONTAINER_ID"), (3, "NO_TIME"), (4, "NO_NEARBY_EVENT")]

    port.send(CONTAINER_EVENTS, "container_id event_time", ("B", at(300)))
    assert port.run("products_with_containers").count() == 3
    assert collect_rows(port.run("products_without_container"), "seq") == [(2,), (3,)]


def test_category_totals_use_latest_scan_per_product(port):
    def send_and_get_totals(*scans):
        port.send(PRODUCT_EVENTS, "product_id category weight_kg event_time", *scans)
        return collect_rows(
            port.run("deduplicated_category_totals"),
            "window_start",
            "total_products",
            "total_weight",
        )

    assert send_and_get_totals(
        ("A", "Food", 1e20, at(10)), (None, "Food", 0.1, at(20))
    ) == [(at(0), 2, 1e20)]
    assert send_and_get_totals(
        ("A", "Food", 2.0, at(70)), (None, "Food", 9.0, at(0))
    ) == [(at(0), 1, 0.1), (at(60), 1, 2.0)]
    assert send_and_get_totals((None, None, 3.0, at(20))) == [(at(60), 1, 2.0)]
    assert collect_rows(port.run("latest_product_state"), "product_id", "seq") == [
        (None, 5),
        ("A", 3),
    ]


@pytest.mark.parametrize(("seconds", "late"), [(64.999, 0), (65, 1)])
def test_scan_is_late_once_event_time_is_five_seconds_past_window_end(
    port, seconds, late
):
    port.send(
        PRODUCT_EVENTS,
        "category event_time",
        ("Food", at(1)),
        (None, at(seconds)),
        ("Food", at(2)),
        quantity=1,
    )
    assert collect_rows(port.run("product_on_time_totals")) == [
        ("Food", at(0), at(60), 2 - late, 2 - late, None, late)
    ]
    assert collect_rows(port.read("late_products"), "seq") == [(3,)] * late
