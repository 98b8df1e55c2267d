"""Test live runs: late data handling, window finalization, timeouts, and starting offsets."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from quayflow.jobs import JOBS, writes_outputs
from quayflow.sources import feeds
from quayflow.sources.feeds import (
    CONTAINER_EVENTS,
    PAYMENTS,
    PRODUCT_EVENTS,
    SHIP_EVENTS,
)
from tests.compare import database, collect_rows
from tests.feeding import at, millis

pytestmark = pytest.mark.side_by_side


def test_window_accepts_late_rows_until_watermark_passes(port):
    for seconds in ([1, 69], [2], [71], [3]):
        port.send(
            CONTAINER_EVENTS, "event_time", *zip(map(at, seconds)), event_type="LOAD"
        )
        result_df = port.run_live("container_throughput")
    assert collect_rows(result_df) == [(at(0), at(60), "LOAD", 2)]


def test_windowed_job_can_switch_from_backlog_to_live_but_not_back(port):
    port.send(CONTAINER_EVENTS, "event_time", (at(1),))
    assert collect_rows(port.run("container_throughput"), "total_events") == [(1,)]
    port.send(CONTAINER_EVENTS, "event_time", (at(2),), (at(99),))
    assert collect_rows(port.run_live("container_throughput"), "total_events") == [(2,)]
    with pytest.raises(ValueError, match="resume it live"):
        port.run("container_throughput")


def test_upserts_are_published_before_their_window_closes(port):
    port.send(
        PAYMENTS,
        "city timestamp_ms",
        ("A", millis(1)),
        ("B", millis(2)),
        account_id="X",
    )
    assert collect_rows(port.run_live("account_fraud_alerts")) == [
        ("MULTI_CITY", "X", at(0), 2)
    ]
    port.send(
        PAYMENTS, "city timestamp_ms", ("B", millis(3)), ("", millis(4)), account_id="X"
    )
    assert collect_rows(port.run_live("account_fraud_alerts")) == [
        ("MULTI_CITY", "X", at(0), 3)
    ]


def test_ordered_jobs_sort_rows_within_watermark_and_quarantine_late_rows(port):
    def score_payments(*seconds):
        port.send(PAYMENTS, "timestamp_ms", *zip(map(millis, seconds)), card_id="A")
        return collect_rows(port.run_live("card_fraud_scores"), "event_time", "score")

    assert score_payments(0, 8) == [(at(0), 0)]
    assert score_payments(3, 2.999, 14) == [(at(0), 0), (at(3), 0), (at(8), 30)]
    assert collect_rows(port.read("card_fraud_scores_late_rows"), "event_time") == [
        (at(2.999),)
    ]


def test_payment_timestamp_in_microseconds_does_not_advance_watermark(port):
    for timestamps in ([millis(0), millis(1) * 1000], [millis(20), millis(60)]):
        port.send(PAYMENTS, "timestamp_ms", *zip(timestamps), card_id="A")
        scores_df = port.run_live("card_fraud_scores")
    assert collect_rows(scores_df, "seq") == [(1,), (3,)]
    assert collect_rows(port.read("card_fraud_scores_undatable_rows"), "seq") == [(2,)]


def test_idle_card_is_evicted_from_state(port):
    port.send(
        PAYMENTS,
        "card_id timestamp_ms",
        ("idle", millis(0)),
        ("recent", millis(1)),
        ("new", millis(606)),
    )
    assert port.run_live("card_fraud_scores").count() == 2
    assert collect_rows(
        port.read("checkpoints/card_fraud_scores/main-kept"), "card_id"
    ) == [("recent",)]


def test_delivery_metrics_exclude_events_behind_watermark(port):
    for event in (
        ("LOAD", None, at(0)),
        ("SCAN", "DELIVERED", at(50)),
        ("LOAD", None, at(42)),
        ("LOAD", None, at(1)),
    ):
        port.send(
            CONTAINER_EVENTS, "event_type status event_time", event, container_id="A"
        )
        metrics_df = (port.run if event[2] == at(0) else port.run_live)(
            "yard_delivery_kpis"
        )
    assert collect_rows(metrics_df, "metric", "metric_value") == [("TURNAROUND", 29.0)]
    assert collect_rows(port.read("yard_delivery_kpis_late_rows"), "event_time") == [
        (at(1),)
    ]


def test_events_from_other_containers_trigger_delivery_timeout(port):
    port.send(
        CONTAINER_EVENTS, "container_id event_type event_time", ("A", "LOAD", at())
    )
    assert port.run_live("undelivered_container_alerts").isEmpty()
    for seconds, expected_count in ((30, 0), (31, 1), (99, 1)):
        port.send(
            CONTAINER_EVENTS, "event_type event_time", ("SCAN", at(seconds, days=1))
        )
        assert port.run_live("undelivered_container_alerts").count() == expected_count


def test_join_waits_for_slower_stream(port):
    port.send(SHIP_EVENTS, "capacity_teu event_time", (100, at(0)), ship_id="S")
    port.send(CONTAINER_EVENTS, "event_time", (at(100),), (at(900),), ship_id="S")
    assert port.run_live("containers_with_ship_state").isEmpty()
    port.send(
        SHIP_EVENTS,
        "capacity_teu event_time",
        (200, at(100)),
        (300, at(200)),
        ship_id="S",
    )
    assert collect_rows(
        port.run_live("containers_with_ship_state"), "event_time", "capacity_teu"
    ) == [(at(100), 200.0)]


def test_unmatched_scan_is_emitted_once_no_match_is_possible(port):
    def advance_and_get_unmatched(minutes, *events):
        port.send(
            PRODUCT_EVENTS, "event_time", (at(minutes=minutes),), container_id="clock"
        )
        port.send(
            CONTAINER_EVENTS,
            "container_id event_time",
            ("clock", at(minutes=minutes)),
            *events,
        )
        return collect_rows(
            port.run_live("products_without_container"), "container_id", "reason"
        )

    port.send(
        PRODUCT_EVENTS, "container_id event_time", ("A", at()), ("B", at()), ("C", None)
    )
    assert advance_and_get_unmatched(4) == [("C", "NO_TIME")]
    assert advance_and_get_unmatched(6, ("A", at(minutes=5))) == [
        ("B", "NO_NEARBY_EVENT"),
        ("C", "NO_TIME"),
    ]


def test_backlog_run_flushes_scans_pending_from_live_run(port):
    port.send(PRODUCT_EVENTS, "container_id event_time", ("A", at(0)), ("B", at(60)))
    port.send(CONTAINER_EVENTS, "container_id event_time", ("B", at(60)))
    assert port.run_live("products_without_container").isEmpty()
    port.send(CONTAINER_EVENTS)
    assert collect_rows(port.run("products_without_container"), "container_id") == [
        ("A",)
    ]


def test_starting_from_latest_permanently_skips_existing_rows(port):
    port.publish("shipEvent", "old")
    assert port.run("ship_feed_replay", {"start": "latest"}).isEmpty()
    port.publish("shipEvent", "new")
    assert collect_rows(
        port.run("ship_feed_replay", {"start": "latest"}), "payload"
    ) == [("new",)]
    assert collect_rows(port.run("ship_feed_replay"), "payload") == [("new",)]


def test_reprocessing_with_a_new_checkpoint_overwrites_the_same_keys(port, tmp_path):
    port.send(PRODUCT_EVENTS, "quantity", (1,), (2,), category="Food", event_time=at())
    initial_rows = collect_rows(port.run("product_category_upserts"))
    assert (
        collect_rows(
            port.run(
                "product_category_upserts", {"checkpoint": str(tmp_path / "second")}
            )
        )
        == initial_rows
    )
    port.send(PRODUCT_EVENTS, "quantity", (4,), category="Food", event_time=at())
    updated_df = port.run(
        "product_category_upserts",
        {"checkpoint": str(tmp_path / "third"), "batch_limit": 1},
    )
    assert collect_rows(updated_df) == [("Food", at(0), at(60), 3, 7, None)]


def test_wall_clock_option_uses_processing_time_as_arrival_time(port):
    port.send(PAYMENTS, "amount", (1000.0,), (1000.01,))
    counts_df = port.run_live("fraud_label_arrival_counts", wall_clock=True)
    is_recent = (
        "abs(unix_seconds(current_timestamp()) - unix_seconds(window_start)) < 600"
    )
    assert collect_rows(counts_df.where(is_recent), "fraud_label", "txn_count") == [
        ("FRAUD", 1),
        ("GENUINE", 1),
    ]


def test_live_job_runs_until_stopped(spark, port, capsys):
    port.publish("shipEvent", "first")
    with ThreadPoolExecutor() as pool:
        job = pool.submit(
            port.run,
            "ship_feed_replay",
            {"live": True, "trigger": timedelta(seconds=0.2), "console": 1},
        )
        try:
            wait_for(port.output / "ship_feed_replay" / "batch=0")
            port.publish("shipEvent", "second")
            wait_for(
                port.output
                / "checkpoints"
                / "ship_feed_replay"
                / "main"
                / "commits"
                / "1"
            )
            assert not job.done()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_rows(job.result(), "payload") == [("first",), ("second",)]
    assert capsys.readouterr().out.count("[ship_feed_replay]") == 2


def wait_for(path):
    deadline = time.monotonic() + 60
    while not path.exists():
        assert time.monotonic() < deadline
        time.sleep(0.05)


@pytest.mark.parametrize("name", sorted(set(JOBS) - {"sentence_counts", "word_counts"}))
def test_empty_input_produces_empty_output(port, name):
    for feed in vars(feeds).values():
        if isinstance(feed, feeds.Feed):
            (port.source / f"{feed.name}.parquet").mkdir(parents=True)
    result_df = port.run_live(name) if writes_outputs(JOBS[name]) else port.run(name)
    assert result_df.columns and result_df.isEmpty()
