"""Check job results against their reference SQL on the shared tables and on a skewed, dirty copy."""

from __future__ import annotations

import pytest

from quayflow.functions.times import MINUTE
from quayflow.jobs import JOBS, get_reference_sql
from quayflow.plans.containers.weights import as_spans, aggregate_ship_session_weights
from quayflow.sources.tables import read_table
from tests.compare import assert_matches_sql, database

pytestmark = pytest.mark.side_by_side

JOBS_WITH_SQL = sorted(name for name, job in JOBS.items() if get_reference_sql(job))

# Jobs that order or pair rows within each key, and therefore have special handling for hot keys.
KEY_SENSITIVE_JOBS = (
    "berth_daily_utilization",
    "card_daily_review_queue",
    "card_fraud_scores",
    "card_rule_alerts",
    "category_recommendations",
    "clearance_sla",
    "container_dwell_pairs",
    "container_session_weights",
    "containers_with_ship_state",
    "customer_fraud_alerts",
    "fraud_threshold_backtest",
    "in_port_running_count",
    "port_alert_feed",
    "product_on_time_totals",
    "products_with_containers",
    "products_without_container",
    "shift_durations",
    "ship_feed_json_audit",
    "ship_turnaround_times",
    "ship_version_history",
    "ship_visit_cargo",
    "stream_disorder_report",
    "truck_dwell_times",
    "truck_trip_stats",
    "undelivered_container_alerts",
    "user_session_funnel",
    "yard_delivery_kpis",
    "yard_hourly_occupancy",
)

HOT_KEYS = {
    "container_events": ("container_id", "ship_id"),
    "ship_events": ("ship_id", "berth_id"),
    "product_events": ("container_id",),
    "inspection_events": ("container_id",),
    "truck_events": ("truck_id", "container_id"),
    "staff_events": ("staff_id",),
    "payments": ("card_id", "customer_id"),
    "user_activity": ("user_id",),
    "topic_messages": (),
}
NON_NULL_COLUMNS = ("seq", "received_at", "is_delete", "topic")


@pytest.fixture(scope="module")
def hostile(data_root, tmp_path_factory):
    """Copy the smallest tables with a third of the rows on one hot key, many timestamp ties and many nulls."""
    output_dir = tmp_path_factory.mktemp("hostile")
    db = database(data_root / "sf0.001")
    time_bucket_exprs = {
        "event_time": "time_bucket(INTERVAL 20 MINUTE, event_time)",
        "timestamp_ms": "timestamp_ms - timestamp_ms % 7200000 + timestamp_ms % 5 * 5000",
    }
    for table, keys in HOT_KEYS.items():
        columns = []
        for name in db.table(table).columns:
            expr = time_bucket_exprs.get(name, name)
            if name in keys:
                expr = f"if(hash(seq, '{name}') % 3 = 0, '7', {name})"
            if name not in NON_NULL_COLUMNS:
                expr = f"if(hash(seq || '{name}') % 20 = 0, NULL, {expr})"
            columns.append(f"{expr} AS {name}")
        db.table(table).project(", ".join(columns)).to_parquet(
            str(output_dir / f"{table}.parquet")
        )
    for table in ("card_risk", "item_categories"):
        db.table(table).to_parquet(str(output_dir / f"{table}.parquet"))
    return output_dir


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_reference_sql_on_shared_tables(spark, data_root, name):
    job, data_dir = JOBS[name], data_root / "sf0.01"
    assert (
        assert_matches_sql(job(spark, str(data_dir)), get_reference_sql(job), data_dir)
        > 0
    )


def ship_sessions(events_df):
    columns = "ship_id location_code window_start window_end event_count avg_weight max_weight min_weight"
    return aggregate_ship_session_weights(as_spans(events_df), 2 * MINUTE).select(
        columns.split()
    )


@pytest.mark.parametrize("name", KEY_SENSITIVE_JOBS)
def test_matches_reference_sql_with_skew_ties_and_nulls(spark, hostile, slicing, name):
    job = JOBS[name]
    assert (
        assert_matches_sql(job(spark, str(hostile)), get_reference_sql(job), hostile)
        > 0
    )
