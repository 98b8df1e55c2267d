"""Test that micro-batch reads and writes scale with batch size rather than history size."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quayflow import Options
from quayflow.functions.times import MINUTE
from quayflow.jobs import JOBS, get_reference_sql
from quayflow.operators.ranges import build_value_filter
from quayflow.plans.containers.presence import (
    get_latest_presence,
    select_presence_events,
)
from quayflow.sinks.folders import BatchFolder
from quayflow.sinks.outputs import StateStore
from quayflow.sources.feeds import CARD_RISK, CONTAINER_EVENTS, PAYMENTS, PRODUCT_EVENTS
from quayflow.sources.tables import inline_table
from quayflow.streaming.batches import Batch
from quayflow.streaming.ordered import add_event_ordered_query
from quayflow.streaming.run import Run
from tests.compare import assert_matches_sql, collect_rows
from tests.feeding import at, millis

pytestmark = pytest.mark.side_by_side

BATCHES, BATCH_ROWS = 11, 40


def send_containers(port):
    """Send container events in files spanning two hours each, with about 10% of rows an hour late."""
    rng = random.Random(1)
    for batch_id in range(BATCHES):
        hours = (
            2 * batch_id + rng.uniform(0, 2) - (rng.random() < 0.1)
            for _ in range(BATCH_ROWS)
        )
        rows = [
            (rng.choice("ABCDE"), rng.choice(["IN_PORT", None]), at(hours=hour))
            for hour in hours
        ]
        port.send(CONTAINER_EVENTS, "container_id status event_time", *rows)


def count_scanned_rows(df):
    """Execute the first Parquet scan in the physical plan and return its output row count."""
    scan = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    scan.executeColumnar().count()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("memory", [None, 10 * MINUTE])
def test_batch_processes_only_its_own_time_range(spark, port, memory):
    send_containers(port)
    run = Run(spark, "probe", str(port.source), Options(batch_limit=1))
    batch_sizes = []

    def process_segment(segment):
        segment.keep(get_latest_presence(segment.rows))
        batch_sizes.append(
            (segment.batch.number, segment.events.union(segment.opening).count())
        )
        return {}

    add_event_ordered_query(
        run,
        select_presence_events(run.stream(CONTAINER_EVENTS)),
        process_segment,
        delay=None,
        memory=memory,
    )
    run.execute()
    assert (
        len(dict(batch_sizes)) == BATCHES
        and max(size for _, size in batch_sizes) < 2.5 * BATCH_ROWS
    )


def test_backlog_then_live_runs_with_very_late_row_match_reference_sql(spark, port):
    job = "in_port_running_count"
    send_containers(port)
    port.run(job, {"batch_limit": 1})
    for hours in (7.5, 21):
        port.send(
            CONTAINER_EVENTS,
            "container_id status event_time",
            (f"late {hours}", "IN_PORT", at(hours=hours)),
        )
        result_df = port.run_live(job)
    assert (
        assert_matches_sql(result_df, get_reference_sql(JOBS[job]), port.source)
        == BATCHES * BATCH_ROWS + 2
    )


def test_compaction_limits_folders_read_per_batch_range(spark, port):
    folder = BatchFolder(spark, str(port.output))

    def read_batch_ids(paths):
        return sorted(
            batch_id
            for path in paths
            for batch_id in folder.files.read_json(f"{path}/numbers")
        )

    for batch_id in range(150):
        folder.commit(
            batch_id,
            lambda path: folder.files.write_json(f"{path}/numbers", [batch_id]),
        )
        folder.pack(
            batch_id,
            lambda paths, path: folder.files.write_json(
                f"{path}/numbers", read_batch_ids(paths)
            ),
        )
    for start, end, expected_count in (
        (0, 50, 8),
        (0, 150, 10),
        (5, 129, 19),
        (149, 150, 1),
    ):
        paths = list(folder.cover(start, end))
        assert len(paths) == expected_count and read_batch_ids(paths) == list(
            range(start, end)
        )


def test_state_lookup_skips_most_compacted_rows(spark, port):
    state = StateStore(BatchFolder(spark, str(port.output)), lookup="id")
    for batch_id in range(8):
        state.deliver(spark.range(batch_id, 800_000, 8, 1))
    keys_df = inline_table(spark, [(5,), (799_000,)], "id bigint")
    matched_df = Batch(keys_df, 8, 0).stored_for(state, keys_df, keys_df, ["id"])
    assert (
        collect_rows(matched_df) == [(5,), (799_000,)]
        and count_scanned_rows(matched_df) < 80_000
    )
    assert port.read("").count() == 800_000


def test_outlier_does_not_widen_filter_ranges(spark, port):
    times_df = inline_table(
        spark, zip([at(days=-4000), None, *map(at, range(0, 600, 7))]), "time timestamp"
    )
    near = [None, at(days=-4000), at(-60), at(655)]
    far = [at(days=-9), at(-61), at(656)]
    candidates_df = inline_table(spark, zip(near + far), "time timestamp")
    assert collect_rows(
        candidates_df.where(build_value_filter(times_df, "time", MINUTE))
    ) == list(zip(near))


def read_second_batch(port, output_name, *columns):
    return collect_rows(
        port.read(output_name).where(F.col("batch") == 1), *columns, "_deleted"
    )


def test_only_changed_overstays_and_sessions_are_written(spark, port):
    def process_events(*events):
        rows = [(name, name, status, at(hours=hours)) for name, status, hours in events]
        port.send(CONTAINER_EVENTS, "container_id ship_id status event_time", *rows)
        port.run("ship_session_weights")
        return collect_rows(port.run("port_overstays"), "container_id", "hours_in_port")

    process_events(
        ("stays", "IN_PORT", 0),
        ("leaves", "IN_PORT", 0),
        ("starts", "IN_PORT", 5),
        ("gone", None, 25),
    )
    assert process_events(("leaves", None, 30), ("gone", "IN_PORT", 1)) == [
        ("starts", 25.0),
        ("stays", 30.0),
    ]
    assert read_second_batch(port, "port_overstays", "container_id") == [
        ("leaves", True),
        ("starts", False),
    ]
    assert read_second_batch(port, "ship_session_weights", "ship_id") == [
        ("gone", False),
        ("leaves", False),
    ]


def test_product_update_writes_only_its_old_and_new_windows(spark, port):
    for scans in (
        [("P", at(0)), ("Q", at(60)), ("R", at(120))],
        [("P", at(61)), ("R", at(1))],
    ):
        port.send(PRODUCT_EVENTS, "product_id event_time", *scans, category="Food")
        port.run("deduplicated_category_totals")
    changes = read_second_batch(
        port, "deduplicated_category_totals", "window_start", "total_products"
    )
    assert changes == [(at(0), 0, True), (at(60), 2, False)]


def test_late_payments_are_scored_without_stored_history(spark, port):
    for payments in ([("NY", millis(60)), ("NY", millis(days=3))], [("CA", millis(0))]):
        port.send(PAYMENTS, "location_code timestamp_ms", *payments, card_id="A")
        scores_df = port.run("card_fraud_scores")
    assert collect_rows(scores_df, "seq", "status") == [
        (1, "FRAUD"),
        (2, "LEGIT"),
        (3, "LEGIT"),
    ]
    assert not list((port.output / "checkpoints").rglob("*.parquet"))


def test_window_counts_persist_across_backlog_and_live_runs(spark, port):
    port.send(CARD_RISK)
    for run_job, seconds in (
        (port.run, [1]),
        (port.run_live, [2, 31, 40]),
        (port.run, [41]),
        (port.run, [42]),
    ):
        port.send(PAYMENTS, "timestamp_ms", *zip(map(millis, seconds)))
        counts_df = run_job("high_risk_ratio")
    assert collect_rows(counts_df, "window_start", "total_txns") == [
        (at(0), 2),
        (at(30), 4),
    ]
