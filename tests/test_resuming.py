"""Tests that a job restarted between input batches produces the same result as an uninterrupted run."""

from __future__ import annotations

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from quayflow.jobs import JOBS, get_reference_sql
from quayflow.sinks.folders import BatchFolder
from tests.compare import assert_matches_sql, database

pytestmark = pytest.mark.side_by_side

LOOKUP_TABLES = ("card_risk", "item_categories")

# The shared feeds span five days, and a row is at most a day late.
ARRIVAL_ORDER = "(received_at >= '2025-12-31 11:00:00Z')::INT + (received_at >= '2026-01-02 09:00:00Z')::INT"
ANY_ORDER = "hash(seq, row_number() OVER (ORDER BY seq)) % 3"

EVENT_ORDERED_JOBS = [
    "card_fraud_scores",
    "card_rule_alerts",
    "clearance_sla",
    "container_session_weights",
    "containers_with_ship_state",
    "customer_fraud_alerts",
    "in_port_running_count",
    "port_alert_feed",
    "products_with_containers",
    "shift_durations",
    "ship_session_weights",
    "ship_turnaround_times",
    "truck_dwell_times",
    "undelivered_container_alerts",
]


def send_in_batches(port, data_dir, job_name, batch_expr):
    """Send a job's input tables in three batches, yielding the batch ID after each."""
    db = database(data_dir)
    sql = get_reference_sql(JOBS[job_name])
    input_tables = [
        path.stem
        for path in data_dir.glob("*_*.parquet")
        if re.search(rf"\b{path.stem}\b", sql)
    ]
    input_tables += ["payments"] if "FROM payments" in sql else []
    for batch_id in range(3):
        for table in input_tables:
            split_expr = "0" if table in LOOKUP_TABLES else batch_expr
            query = f"SELECT * EXCLUDE (part) FROM (SELECT *, {split_expr} AS part FROM {table}) WHERE part = {batch_id}"
            port.add(table, db.sql(query).to_arrow_table())
        yield batch_id


def assert_complete(port, job_name, result_df):
    assert (
        assert_matches_sql(result_df, get_reference_sql(JOBS[job_name]), port.source)
        > 0
    )


@pytest.mark.parametrize(
    "name",
    [
        "category_recommendations",
        "mall_late_day_restatement",
        "payment_resend_removal",
        "product_on_time_totals",
        "ship_feed_json_audit",
        "truck_trip_stats",
    ],
)
def test_incremental_runs_in_arrival_order_match_reference(port, data_root, name):
    for _ in send_in_batches(port, data_root / "sf0.01", name, ARRIVAL_ORDER):
        result_df = port.run(name)
    assert_complete(port, name, result_df)


@pytest.mark.parametrize(
    "name", ["payment_resend_removal", "product_on_time_totals", "truck_trip_stats"]
)
def test_out_of_order_files_succeed_in_one_batch_and_fail_across_batches(
    port, data_root, name
):
    list(send_in_batches(port, data_root / "sf0.001", name, ANY_ORDER))
    with pytest.raises(Exception, match="needs its input in order of arrival"):
        port.run(name, {"batch_limit": 1, "output": None})
    assert_complete(port, name, port.run(name))


def test_live_run_quarantines_clock_skewed_scans_and_processes_the_rest(
    port, data_root
):
    name = "products_without_container"
    for batch_id in send_in_batches(port, data_root / "sf0.01", name, ARRIVAL_ORDER):
        result_df = (
            port.run(name)
            if batch_id == 2
            else port.run_live(name, delay=timedelta(hours=30))
        )
    late_df = port.read(f"{name}_late_rows").withColumn(
        "reason", F.lit("NO_NEARBY_EVENT")
    )
    assert late_df.where("year(event_time) > 2020").isEmpty()
    assert_complete(port, name, result_df.union(late_df.select(result_df.columns)))


@pytest.mark.parametrize(
    "name", ["container_session_weights", "undelivered_container_alerts"]
)
def test_live_run_resumes_from_backlog_run(port, data_root, name):
    db = database(data_root / "sf0.001")
    for days, run in (("29, 30", port.run), ("31, 1", port.run_live), ("2", port.run)):
        events = db.sql(
            f"SELECT * FROM container_events WHERE day(event_time) IN ({days})"
        )
        port.add("container_events", events.to_arrow_table())
        result_df = run(name)
    assert_complete(port, name, result_df)


@pytest.mark.parametrize(
    ("name", "part", "victim"),
    [
        ("category_recommendations", ARRIVAL_ORDER, "topics/recommendations"),
        ("card_fraud_scores", ANY_ORDER, "legit_payments"),
        ("mall_daily_sales", ANY_ORDER, "floor_aggregates"),
        ("mall_late_day_restatement", ARRIVAL_ORDER, "shop_restatements"),
        ("product_quality_gate", ANY_ORDER, "dead_letters"),
        ("truck_trip_stats", ARRIVAL_ORDER, "truckAggregates"),
    ],
)
def test_recovers_from_crash_between_sink_commits(
    port, data_root, monkeypatch, name, part, victim
):
    original_commit = BatchFolder.commit

    def failing_commit(folder, batch_id, write):
        def write_and_fail(path):
            write(path)
            raise OSError("simulated crash")

        original_commit(
            folder, batch_id, write_and_fail if folder.path.endswith(victim) else write
        )

    for batch_id in send_in_batches(port, data_root / "sf0.001", name, part):
        if batch_id == 1:
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="simulated crash"
            ):
                patch.setattr(BatchFolder, "commit", failing_commit)
                port.run(name)
        else:
            result_df = port.run(name)
    assert_complete(port, name, result_df)
