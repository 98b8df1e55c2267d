"""Boundary tests for port rules, using synthetic rows and hand-calculated results."""

from __future__ import annotations

import json

import pytest

from quayflow.sources.feeds import (
    CONTAINER_EVENTS,
    INSPECTION_EVENTS,
    PRODUCT_EVENTS,
    SHIP_EVENTS,
    STAFF_EVENTS,
    TRUCK_EVENTS,
)
from tests.compare import collect_rows
from tests.feeding import at

pytestmark = pytest.mark.side_by_side


def iso_timestamp(hours):
    return None if hours is None else f"{at(hours=hours).isoformat()}Z"


def test_eleven_events_trigger_congestion_alerts_in_ten_sliding_windows(port):
    port.send(
        CONTAINER_EVENTS,
        "location_code",
        *[("",)] * 11,
        *[("B",)] * 10,
        *[(None,)] * 11,
        event_time=at(),
    )
    alerts_df = port.run("yard_congestion_alerts")
    assert collect_rows(alerts_df) == [
        (at(minutes=m - 9), at(minutes=m + 1), "", 11) for m in range(10)
    ]


def test_other_ship_events_merge_port_sessions_but_not_per_ship_sessions(port):
    columns = "ship_id weight_kg event_time"
    port.send(CONTAINER_EVENTS, columns, ("A", 10.0, at(0)), ("A", -4.0, at(240)))
    assert port.run("container_session_weights").count() == 2
    port.send(CONTAINER_EVENTS, columns, ("B", None, at(120)), ("B", None, at(240)))
    assert collect_rows(port.run("container_session_weights")) == [
        (at(0), at(360), "A", None, 3.0, 10.0, -4.0),
        (at(0), at(360), "B", None, None, None, None),
    ]
    assert collect_rows(
        port.run("ship_session_weights"), "ship_id", "window_start", "window_end"
    ) == [
        ("A", at(0), at(120)),
        ("A", at(240), at(360)),
        ("B", at(120), at(360)),
    ]


def test_in_port_count_changes_only_on_container_entry_or_exit(port):
    events = [
        ("A", "IN_PORT"),
        ("B", "IN_PORT"),
        ("A", "IN_PORT"),
        (None, "IN_PORT"),
        ("A", None),
        ("C", "GONE"),
    ]
    port.send(CONTAINER_EVENTS, "container_id status", *events, event_time=at())
    counts = collect_rows(port.run("in_port_running_count"), "seq", "in_port_count")
    assert counts == [(1, 1), (2, 2), (3, 2), (5, 1), (6, 1)]


def test_overstay_requires_strictly_more_than_one_day(port, capsys):
    stays = [
        ("over", at(0)),
        ("exact", at(hours=1)),
        ("again", at(0)),
        ("again", at(hours=2)),
    ]
    port.send(CONTAINER_EVENTS, "container_id event_time", *stays, status="IN_PORT")
    assert collect_rows(
        port.run("port_overstays", {"console": 5}, now=at(hours=25))
    ) == [("over", at(0), 25.0)]
    assert "Container over has been in port for 25.0 hours" in capsys.readouterr().out


def test_alerts_on_missed_delivery_deadlines(port):
    events = [
        *[("on time", "LOAD", 0), ("on time", "DELIVERED", 24)],
        *[("too late", "LOAD", 0), ("too late", "DELIVERED", 24.001)],
        *[("resent", "LOAD", 0), ("resent", "LOAD", 0)],
        *[("reloaded", "LOAD", 0), ("reloaded", "LOAD", 23)],
        *[("pending", "LOAD", 23.001), (None, "SCAN", 47)],
    ]
    port.send(
        CONTAINER_EVENTS,
        "container_id event_type event_time",
        *((c, k, at(hours=h)) for c, k, h in events),
    )
    assert collect_rows(
        port.run("undelivered_container_alerts"), "load_seq", "container_id"
    ) == [
        (3, "too late"),
        (6, "resent"),
        (8, "reloaded"),
    ]


def test_dwell_pairs_and_delivery_kpis(port):
    deliveries = [
        ("SCAN", "DELIVERED", at(seconds)) for seconds in (-1, 0, 86_400, 86_401)
    ]
    unload = ("UNLOAD", "DELIVERED", at())
    port.send(
        CONTAINER_EVENTS,
        "event_type status event_time",
        unload,
        *deliveries,
        container_id="",
    )
    assert collect_rows(port.run("container_dwell_pairs"), "dwell_seconds") == [
        (86_400.0,),
        (86_401.0,),
    ]
    assert port.run("container_dwell_pairs", max_gap=at(days=1) - at()).count() == 1
    metrics = collect_rows(port.run("yard_delivery_kpis"), "metric", "metric_value")
    assert metrics == [("AVG_DWELL", 86_400.5), ("DELAY_PERCENT", 50.0)]


def test_containers_join_ship_state_as_of_event_time(port):
    versions = [
        (100, "DOCKED", at(10)),
        (150, "DOCKED", at(20)),
        (200, None, at(20)),
        (0, "BACK", at(40)),
    ]
    port.send(SHIP_EVENTS, "capacity_teu status event_time", *versions, ship_id="S")
    port.send(
        SHIP_EVENTS,
        "is_delete received_at capacity_teu",
        (True, at(30), 7),
        ship_id="S",
    )
    port.send(
        CONTAINER_EVENTS,
        "event_time",
        *zip(map(at, (5, 10, 25, 35, 40))),
        ship_id="S",
        weight_kg=1000.0,
    )
    assert collect_rows(
        port.run("containers_with_ship_state"),
        "event_time",
        "utilization_ratio",
        "ship_status",
    ) == [
        (at(5), None, None),
        (at(10), 0.01, "DOCKED"),
        (at(25), 0.005, None),
        (at(35), None, None),
        (at(40), None, "BACK"),
    ]
    assert collect_rows(
        port.run("ship_version_history"), "valid_from", "valid_to", "capacity_teu"
    ) == [
        (at(10), at(20), 100),
        (at(20), at(30), 200),
        (at(40), None, 0),
    ]


def test_capacity_status_uses_integer_average(port):
    loads = [
        ("A", 250, 800),
        ("A", 251, 0),
        ("B", None, 10),
        ("C", -1, 800),
        ("D", 2**31 - 1, 1),
    ]
    port.send(
        SHIP_EVENTS,
        "ship_id total_containers capacity_teu",
        *loads,
        event_type="ARRIVAL",
        event_time=at(),
    )
    capacity_df = port.run("ship_capacity_windows")
    assert collect_rows(
        capacity_df,
        "ship_id",
        "avg_containers",
        "avg_utilization_percent",
        "capacity_status",
    ) == [
        ("A", 250, 31.25, "Normal"),
        ("B", None, None, "Normal"),
        ("C", -1, -0.13, "Underloaded"),
        ("D", 2**31 - 1, (2**31 - 1) * 100.0, "Overloaded"),
    ]


def test_ship_delays_are_recomputed_as_average_dwell_changes(port):
    def send_and_get_delays(*dwell_minutes):
        departures = [(at(59, minutes=dwell),) for dwell in dwell_minutes]
        port.send(
            SHIP_EVENTS,
            "departure_time",
            *departures,
            arrival_time=at(),
            status="DEPARTED",
        )
        return collect_rows(
            port.run("delayed_ships"), "actual_dwell_minutes", "delay_minutes"
        )

    assert send_and_get_delays(10, 20, 61) == [(61, 31)]
    assert send_and_get_delays(29, 31) == [(31, 1), (61, 31)]
    assert send_and_get_delays(449) == [(449, 349)]
    assert send_and_get_delays(*[0] * 6) == [(61, 11), (449, 399)]


def test_turnaround_spans_first_load_to_next_unload(port):
    events = [
        ("UNLOAD", 0),
        ("LOAD", 0),
        ("LOAD", 9),
        ("UNLOAD", 18),
        ("UNLOAD", 19),
        ("LOAD", 20),
        ("UNLOAD", 74),
    ]
    port.send(
        CONTAINER_EVENTS,
        "event_type event_time",
        *((kind, at(s)) for kind, s in events),
        ship_id="S",
    )
    assert collect_rows(port.run("ship_turnaround_times")) == [
        (4, "S", at(0), at(18), 0.0),
        (7, "S", at(20), at(74), 0.02),
    ]


def test_outlier_weight_does_not_affect_other_ship_visits(port):
    visits = [(at(hours=start), at(hours=start + 1)) for start in (0, 2, 4, 6)]
    port.send(
        SHIP_EVENTS,
        "arrival_time departure_time",
        *visits,
        ship_id="S",
        event_type="DEPARTURE",
    )
    moves = [
        (1e300, at(hours=0)),
        (0.1, at(hours=2)),
        (None, at(hours=3)),
        (1e20, at(hours=6)),
    ]
    port.send(
        CONTAINER_EVENTS, "weight_kg event_time", *moves, ship_id="S", event_type="LOAD"
    )
    cargo = collect_rows(
        port.run("ship_visit_cargo"), "arrival_time", "loads", "handled_kg"
    )
    assert [row[1:] for row in cargo] == [(1, 1e300), (2, 0.1), (0, 0.0), (1, 1e20)]


def test_any_inspection_event_starts_clearance(port):
    releases = [(at(minutes=minute),) for minute in (0, 10, 20, 31, 40)]
    port.send(
        INSPECTION_EVENTS,
        "event_time",
        *releases,
        container_id="A",
        inspection_result="RELEASED",
    )
    assert collect_rows(
        port.run("clearance_sla"), "elapsed_minutes", "is_violation"
    ) == [(10.0, False), (11.0, True)]


def test_inspection_state_keeps_latest_arrival_and_publishes_every_update(port):
    port.send(
        INSPECTION_EVENTS,
        "inspection_result event_time",
        ("HELD", at(20)),
        (None, at(10)),
        container_id="",
    )
    assert collect_rows(port.run("latest_inspection_state")) == [
        ("", 2, None, None, at(10))
    ]
    changes = collect_rows(port.read("topics/inspection_state_changes"), "value")
    assert [json.loads(value)["last_inspection_result"] for (value,) in changes] == [
        "HELD",
        None,
    ]


def test_slow_inspection_alert_requires_numeric_duration_above_threshold(port, capsys):
    payloads = [
        {"containerId": 7, "processingMinutes": minutes}
        for minutes in (30, 30.5, "45", None, True)
    ]
    port.publish("tinspectionEvent", *map(json.dumps, payloads), "{}", "45", None)
    assert collect_rows(port.run("slow_inspection_alerts", {"console": 5})) == [
        (2, None, 30.5)
    ]
    assert "took 30.5 minutes, over the threshold of 30" in capsys.readouterr().out


def test_later_start_replaces_open_shift(port):
    events = [
        (1, "START", 0),
        (2, "START", 1),
        (3, "END", 3),
        (3, "END", 3),
        (4, "END", 4),
    ]
    port.send(
        STAFF_EVENTS,
        "seq event_type event_time",
        *((s, f"{k}_SHIFT", at(hours=h)) for s, k, h in events),
    )
    assert collect_rows(port.run("shift_durations")) == [(3, "UNK", at(hours=3), 7200)]


def test_running_trip_averages_use_arrival_order(port):
    trips = [
        (None, "n/a"),
        (iso_timestamp(1), iso_timestamp(1.5)),
        (iso_timestamp(0), iso_timestamp(0.75)),
        (iso_timestamp(2), iso_timestamp(0)),
    ]
    port.send(TRUCK_EVENTS, "departure_text arrival_text", *trips, truck_id="T")
    stats = collect_rows(port.run("truck_trip_stats"), "trip_count", "avg_trip_minutes")
    assert stats == [(0, 0.0), (1, 30.0), (2, 37.5), (3, -15.0)]
    assert all(
        '"event_time":null' in value
        for (value,) in collect_rows(port.read("topics/truckAggregates"), "value")
    )


def test_unparsable_timestamp_falls_back_to_received_time_not_next_field(port):
    events = [
        (at(1), "n/a", None),
        (None, iso_timestamp(1), None),
        (None, "", iso_timestamp(2)),
        (None, "n/a", iso_timestamp(2)),
    ]
    port.send(
        TRUCK_EVENTS,
        "event_time departure_text arrival_text",
        *events,
        (None, None, None),
    )
    sources = [
        row[1]
        for row in collect_rows(port.run("truck_event_times"), "seq", "time_source")
    ]
    assert sources == ["event", "departure", "arrival", "received", "received"]


def test_port_analytics_emits_dwell_times_and_missing_arrivals_in_one_run(port):
    trips = [
        *[("replaced", 0, None), ("replaced", 1, None), ("replaced", None, 2)],
        *[("just", 0, None), ("just", None, 6)],
        *[("lost", 0, None), ("lost", None, 7)],
        *[("one row", 0, 7), ("", 3, 2), ("pending", 1.5, None)],
    ]
    events = [
        (container, iso_timestamp(departure), iso_timestamp(arrival))
        for container, departure, arrival in trips
    ]
    port.send(TRUCK_EVENTS, "container_id departure_text arrival_text", *events)
    port.send(
        INSPECTION_EVENTS,
        "inspection_result event_time",
        ("HELD", None),
        ("held", at()),
    )
    port.send(
        PRODUCT_EVENTS, "destination", (None,), ("",), ("UNK",), (" ",), event_time=at()
    )
    port.send(STAFF_EVENTS)
    assert collect_rows(
        port.run("truck_dwell_times"), "container_id", "dwell_seconds"
    ) == [
        ("UNK", 0),
        ("just", 21_600),
        ("one row", 25_200),
        ("replaced", 3600),
    ]
    assert collect_rows(port.run("port_analytics")) == [
        ("analytics_agg", "dwell_time", 4),
        ("analytics_agg", "inspection_failure_rate", 1),
        ("analytics_agg", "throughput", 2),
        ("analytics_alerts", "inspection_flag", 1),
        ("analytics_alerts", "missing_arrival", 1),
    ]
    alerts = [
        json.loads(value)
        for (value,) in collect_rows(port.read("topics/analytics_alerts"), "value")
    ]
    assert [alert["container_id"] for alert in alerts] == [None, "lost"]
