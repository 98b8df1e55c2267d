"""Check aggregations, windows and reports against hand-calculated results on small synthetic inputs."""

from __future__ import annotations

import json

import pytest

from quayflow.sources.feeds import (
    CARD_RISK,
    CONTAINER_EVENTS,
    INSPECTION_EVENTS,
    PAYMENTS,
    PRODUCT_EVENTS,
    SHIP_EVENTS,
    TRUCK_EVENTS,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.feeding import at, millis

pytestmark = pytest.mark.side_by_side

NEW_YEAR = at().replace(month=1, day=1)


def test_total_and_distinct_flight_counts_use_event_time(port):
    flights = [
        ("X", "X1", "00:00:00Z"),
        ("X", 7, "01:00:04.9+01:00"),
        ("X", "X1", "00:00:05"),
        (5, "Y", "00:00:01Z"),
    ]
    payloads = [
        json.dumps({"airline": a, "flight": f, "timestamp": f"2026-03-07T{t}"})
        for a, f, t in flights
    ]
    port.publish("flight", *payloads, payloads[0], '{"airline": "X"}', payloads[0] * 2)
    assert collect_rows(port.run("airline_flight_counts")) == [
        (None, at(0), at(5), 1, 1),
        ("X", at(0), at(5), 3, 2),
        ("X", at(5), at(10), 1, 1),
    ]


def test_capacity_status_uses_container_count_and_utilization_rounds_half_up(port):
    loads = [(800, 1), (0, 251), (200, 250), (300, 100), (None, 99), (300, None)]
    port.send(
        SHIP_EVENTS, "capacity_teu total_containers", *loads, event_type="ARRIVAL"
    )
    port.send(
        SHIP_EVENTS, "event_type is_delete", ("arrival", False), ("ARRIVAL", True)
    )
    assert collect_rows(
        port.run("arrival_capacity_status"),
        "seq",
        "capacity_utilization_percent",
        "capacity_status",
    ) == [
        (1, 0.13, "Underloaded"),
        (2, None, "Overloaded"),
        (3, 125.0, "Normal"),
        (4, 33.33, "Normal"),
        (5, None, "Underloaded"),
        (6, None, "Normal"),
    ]


def test_berth_turnarounds_truncate_toward_zero_before_and_after_averaging(port):
    events = [
        ("B", "ARRIVAL", at(0), at(0), at(-119)),
        ("B", "DEPARTURE", at(119), at(0), at(-179)),
        ("B", "DEPARTURE", at(60), None, at(0)),
        ("B", "DELAY", at(60), at(0), at(9000)),
        (None, "ARRIVAL", at(120), NEW_YEAR, None),
        ("B", "DEPARTURE", None, at(0), at(540)),
    ]
    port.send(
        SHIP_EVENTS,
        "berth_id event_type event_time arrival_time departure_time",
        *events,
    )
    assert collect_rows(port.run("berth_window_stats")) == [
        (None, at(120), at(240), 1, 0, None),
        ("B", at(0), at(120), 1, 2, -1),
    ]
    assert collect_rows(port.run("berth_yearly_stats")) == [
        (None, "ARRIVAL", 2026, 1, 0, None),
        ("B", "ARRIVAL", 2026, 1, 0, -1),
        ("B", "DEPARTURE", None, 0, 1, None),
        ("B", "DEPARTURE", 2026, 0, 2, 3),
    ]


def test_event_falls_in_six_sliding_windows_and_spike_requires_over_500_events(port):
    port.send(CONTAINER_EVENTS, "event_time", *[(at(0),)] * 500, (at(10),), (None,))
    assert collect_rows(
        port.run("container_event_spikes"), "window_start", "total_events", "is_spike"
    ) == [
        (at(-50), 500, False),
        *((at(start), 501, True) for start in (-40, -30, -20, -10, 0)),
        (at(10), 1, False),
    ]


def test_container_journeys_combine_aggregates_from_each_feed(port):
    events = [("LOAD", "x", at(2)), ("LOAD", "y", at(1)), ("DELIVERED", "z", at(3))]
    events += [("SCAN", None, at(3)), (None, "w", None)]
    port.send(
        CONTAINER_EVENTS,
        "event_type status event_time",
        *events,
        container_id="A",
        location_code="Y",
    )
    port.send(
        PRODUCT_EVENTS,
        "container_id product_id",
        ("A", "P"),
        ("A", "P"),
        ("A", None),
        ("", "Q"),
    )
    port.send(
        INSPECTION_EVENTS,
        "inspection_result",
        ("HELD",),
        ("FLAGGED",),
        ("held",),
        container_id="A",
    )
    port.send(
        TRUCK_EVENTS, "container_id truck_id", ("B", "T"), ("B", "U"), (None, "T")
    )
    assert collect_rows(port.run("container_journeys")) == [
        ("A", 5, at(1), at(3), None, "Y", 1, 2, "held", 0),
        ("B", 0, None, None, None, None, 0, 0, None, 2),
    ]


def test_flagged_cargo_counts_each_product_once_in_its_latest_container(port):
    inspections = [
        ("A", "HELD"),
        ("A", "FLAGGED"),
        ("A", "RELEASED"),
        ("B", "PENDING"),
        (None, "HELD"),
    ]
    port.send(INSPECTION_EVENTS, "container_id inspection_result", *inspections)
    scans = [
        ("P", "B", 1, at(1)),
        ("P", "A", 2, at(1)),
        ("Q", "A", 4, at(1)),
        ("R", "B", 8, at(2)),
    ]
    scans += [
        ("R", "A", 8, at(1)),
        (None, "A", 16, at(1)),
        ("S", None, 32, at(1)),
        ("T", "A", 64, None),
    ]
    port.send(
        PRODUCT_EVENTS,
        "product_id container_id quantity event_time",
        *scans,
        category="Food",
    )
    assert collect_rows(port.run("flagged_cargo_exposure")) == [
        ("RELEASED", "Food", None, 1, 2, 6, None)
    ]


def test_payment_fraud_labels_risk_levels_and_window_aggregates(port):
    payments = [
        ("A", 1000.0, millis(0)),
        ("a", None, millis(29.999)),
        ("B", 1000.01, millis(30)),
        (None, 5000.0, None),
    ]
    port.send(PAYMENTS, "card_id amount timestamp_ms", *payments)
    port.send(CARD_RISK, "card_id risk", ("A", "high"), ("B", "low"))
    assert collect_rows(port.run("fraud_genuine_windows")) == [
        (at(0), at(30), 0, 2),
        (at(30), at(60), 1, 0),
    ]
    assert collect_rows(port.run("high_risk_ratio")) == [
        (at(0), at(30), 2, 1, 0.5),
        (at(30), at(60), 1, 0, 0.0),
    ]
    assert collect_rows(
        port.run("payments_with_risk"), "seq", "risk", "risk_level", "fraud_label"
    ) == [
        (1, "high", "high", "GENUINE"),
        (2, None, "unknown", "GENUINE"),
        (3, "low", "low", "FRAUD"),
        (4, None, "unknown", "FRAUD"),
    ]


def test_port_metrics_count_distinct_ships_and_truncate_durations_to_hours(port):
    events = [
        ("A", 5, "DELAY", at(hours=1.9)),
        ("A", None, "delay", at(hours=2.9)),
        (None, 7, None, None),
    ]
    columns = "ship_id total_containers event_type departure_time"
    port.send(SHIP_EVENTS, columns, *events, arrival_time=at(), event_time=at(119))
    port.send(
        SHIP_EVENTS, "ship_id is_delete", ("B", True), (None, False), event_time=at(120)
    )
    assert collect_rows(port.run("port_window_metrics")) == [
        (at(0), at(120), 1, 12, 1, 1),
        (at(120), at(240), 0, None, None, 0),
    ]


def test_product_totals_by_level_status_and_warehouse(port):
    max_int = 2**31 - 1
    scans = [
        ("Rice", "P", "DELIVERED", max_int, 1.0, None, at(1)),
        ("Rice", "P", "DELIVERED", max_int, 2.0, "", at(9)),
        ("Rice", "Q", "UNLOADED", None, None, "UNK", at(2)),
        (None, None, None, 1, 6.0, " ", at(10)),
        ("Rice", "P", None, 1, 1.0, "W", None),
    ]
    port.send(
        PRODUCT_EVENTS,
        "product_name product_id status quantity weight_kg destination event_time",
        *scans,
    )
    assert collect_rows(
        port.run("product_hierarchy_totals").drop(
            "window_start", "window_end", "category"
        )
    ) == [
        ("CATEGORY", None, None, None, 2 * max_int + 1, 9.0, None, 4),
        ("PRODUCT", None, None, None, 1, 6.0, 6.0, 1),
        ("PRODUCT", "Rice", "P", "DELIVERED", 2 * max_int, 3.0, 1.5, 2),
        ("PRODUCT", "Rice", "Q", "UNLOADED", None, None, None, 1),
        ("SUBCATEGORY", None, None, None, 1, 6.0, None, 1),
        ("SUBCATEGORY", "Rice", None, None, 2 * max_int, 3.0, None, 3),
    ]
    assert collect_rows(port.run("product_status_totals")) == [
        (None, at(0), at(10), 2 * max_int, 3.0, 2, 1, 1.5),
        (None, at(10), at(20), 1, 6.0, 0, 0, 6.0),
    ]
    assert collect_rows(port.run("warehouse_throughput")) == [
        (" ", at(0), at(300), 1, at(10)),
        ("UNK", at(0), at(300), 3, at(9)),
    ]


def test_ship_snapshot_applies_full_row_upserts_and_deletes_in_arrival_order(port):
    changes = [
        ("A", False, "Old", at(9)),
        ("A", False, None, at(1)),
        ("B", False, "Gone", at(1)),
    ]
    changes += [
        ("B", True, None, None),
        ("C", True, None, None),
        ("C", False, "Back", None),
    ]
    changes += [(None, False, "Nobody", at(1))]
    port.send(SHIP_EVENTS, "ship_id is_delete ship_name event_time", *changes)
    snapshot_df = port.run("ship_changelog_snapshot")
    assert collect_rows(snapshot_df, "ship_id", "last_seq", "ship_name") == [
        ("A", 2, None),
        ("C", 6, "Back"),
    ]


def test_container_totals_by_window_and_utc_year(port):
    previous_year_end = NEW_YEAR - (at(1) - at(0))
    events = [
        ("A", 1, previous_year_end),
        ("A", 2, at(29)),
        ("A", 4, at(30)),
        ("A", 8, None),
        (None, None, NEW_YEAR),
    ]
    port.send(SHIP_EVENTS, "ship_id total_containers event_time", *events)
    port.send(SHIP_EVENTS, "ship_id is_delete", ("A", True))
    yearly_totals = collect_rows(port.run("ship_yearly_containers"))
    assert yearly_totals == [
        (None, 2026, None),
        ("A", None, 8),
        ("A", 2025, 1),
        ("A", 2026, 6),
    ]
    windows_df = port.run("ship_container_windows").where("ship_id = 'A'")
    assert collect_rows(
        windows_df, "window_seconds", "window_end", "event_year", "total_container"
    ) == [
        (30, NEW_YEAR, 2025, 1),
        (30, at(30), 2026, 2),
        (30, at(60), 2026, 4),
        (60, NEW_YEAR, None, 1),
        (60, at(60), None, 6),
    ]


def test_row_is_late_only_if_lag_exceeds_allowed_delay(port):
    port.send(
        CONTAINER_EVENTS,
        "event_time",
        (at(10),),
        (at(8),),
        (None,),
        (at(4.5),),
        (at(11),),
    )
    port.send(PAYMENTS, "timestamp_ms", (2**62,), (-(2**62),))
    port.send(SHIP_EVENTS, "event_time", (None,))
    port.send(PRODUCT_EVENTS)
    assert collect_rows(port.run("stream_disorder_report", delays=(2, 10))) == [
        ("container_events", 2, 4, 1, 0.25, 5.5),
        ("container_events", 10, 4, 0, 0.0, 5.5),
        ("payments", 2, 2, 1, 0.5, 2**63 / 1000),
        ("payments", 10, 2, 1, 0.5, 2**63 / 1000),
    ]


def test_yard_occupancy_carries_forward_last_known_container_location(port):
    events = [
        ("A", "Y1", "IN_PORT", 0.5),
        ("B", "Y1", "IN_PORT", 1),
        ("C", "Y1", "IN_PORT", 0),
    ]
    events += [
        ("C", None, "IN_PORT", 1.5),
        ("C", None, "DELIVERED", 24.5),
        (None, "Y1", "IN_PORT", 5),
    ]
    columns = "container_id location_code status event_time"
    port.send(
        CONTAINER_EVENTS,
        columns,
        *((*event, at(hours=hours)) for *event, hours in events),
    )
    assert collect_rows(port.run("yard_hourly_occupancy")) == [
        (at(hours=1), "Y1", 2, 0),
        (at(hours=2), None, 1, 0),
        (at(hours=2), "Y1", 2, 0),
        (at(hours=25), "Y1", 2, 1),
    ]


def test_extreme_weight_does_not_affect_other_visit_totals(port):
    weights = [1.7e308, 1e-300, 1234.5678, -1e15, 0.0, None]
    visits = [
        ("A", at(hours=hour), at(hours=hour + 0.5)) for hour in range(len(weights))
    ]
    port.send(
        SHIP_EVENTS,
        "ship_id arrival_time departure_time",
        *visits,
        ("B", at(), at(1)),
        event_type="DEPARTURE",
    )
    load_events = [(weight, at(hours=hour)) for hour, weight in enumerate(weights)]
    port.send(
        CONTAINER_EVENTS,
        "weight_kg event_time",
        *load_events,
        ship_id="A",
        event_type="LOAD",
    )
    *cargo_visits, idle_visit = collect_rows(
        port.run("ship_visit_cargo"), "ship_id", "arrival_time", "loads", "handled_kg"
    )
    assert [row[3] for row in cargo_visits] == pytest.approx(
        [weight or 0 for weight in weights], rel=1e-14, abs=0
    )
    assert idle_visit[2:] == (0, 0.0)


def test_dwell_pairs_max_gap_is_inclusive(port):
    gap = at(10.000001) - at(0)
    deliveries = [
        ("SCAN", "DELIVERED", at(seconds))
        for seconds in (0, 0.000001, 10.000001, 10.000002)
    ]
    port.send(
        CONTAINER_EVENTS,
        "event_type status event_time",
        ("UNLOAD", None, at()),
        *deliveries,
        container_id="A",
    )
    assert_rows_equal(
        collect_rows(port.run("container_dwell_pairs", max_gap=gap), "dwell_seconds"),
        [(0.000001,), (10.000001,)],
    )


def test_written_product_records_preserve_all_columns(port):
    scan = {
        "product_id": "P",
        "container_id": "CONT_1",
        "ship_id": "SHIP_1",
        "product_name": "Rice",
    }
    scan |= {
        "weight_kg": 1.0,
        "status": "UNLOADED",
        "time_text": "2026-03-07T00:00:00Z",
        "event_time": at(),
    }
    port.send(
        PRODUCT_EVENTS,
        "quantity",
        (1,),
        (0,),
        category="Food",
        destination="W1",
        **scan,
    )
    port.run("product_quality_gate")
    port.run("product_enrichment")
    valid_df, enriched_df = (
        port.read(name, "json") for name in ("valid_products", "enriched_products")
    )
    for df in (
        valid_df,
        enriched_df,
        port.read("dead_letters", "json").select("raw_event.*"),
    ):
        assert df.select(PRODUCT_EVENTS.columns).dropna().count() == 1
