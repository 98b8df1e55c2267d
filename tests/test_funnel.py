"""Test user session boundaries, funnel depth, and updates from late-arriving events."""

from __future__ import annotations

import random
from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from quayflow.functions.times import MINUTE
from quayflow.jobs import JOBS, get_reference_sql
from quayflow.operators.ranges import build_time_overlap_filter
from quayflow.sources.feeds import ITEM_CATEGORIES, USER_ACTIVITY
from quayflow.sources.tables import inline_table
from tests.compare import assert_matches_sql, collect_rows
from tests.feeding import at

pytestmark = pytest.mark.side_by_side

JOB = "user_session_funnel"
STEPS = VIEW, CART, PURCHASE = "view", "add_to_cart", "purchase"


def send_item_categories(port):
    port.send(ITEM_CATEGORIES, "item_id category", (1, "books"), (2, "toys"))


def send_actions(port, *actions):
    """Send actions for a single user, given as (minute, event type) pairs."""
    port.send(
        USER_ACTIVITY,
        "event_time event_type",
        *((at(minutes=m), kind) for m, kind in actions),
        user_id=7,
    )


def depth_of(kinds):
    depth = 0
    for kind in kinds:
        depth += STEPS[depth : depth + 1] == (kind,)
    return depth


def test_funnel_depth_for_all_sequences_of_up_to_six_simultaneous_events(port):
    send_item_categories(port)
    sequences = [
        sequence for length in range(1, 7) for sequence in product(STEPS, repeat=length)
    ]
    rows = [
        (user_id, kind)
        for user_id, sequence in enumerate(sequences)
        for kind in sequence
    ]
    port.send(USER_ACTIVITY, "user_id event_type", *rows, event_time=at(0))
    assert collect_rows(port.run(JOB), "user_id", "funnel_depth") == list(
        enumerate(map(depth_of, sequences))
    )


def test_session_ends_only_when_inactivity_exceeds_gap(port):
    send_item_categories(port)
    after_gap = at(minutes=60, microseconds=1)
    port.send(
        USER_ACTIVITY,
        "user_id event_time event_type item_id",
        (1, at(minutes=30), CART, 1),
        (1, at(0), VIEW, 2),
        (1, at(0), None, 1),
        (1, after_gap, "View", 99),
        (2, at(0), VIEW, None),
        (None, at(0), VIEW, 1),
        (3, None, VIEW, 1),
    )
    assert collect_rows(port.run(JOB)) == [
        (1, at(0), at(minutes=30), 3, "toys", 2),
        (1, after_gap, after_gap, 1, "unknown", 0),
        (2, at(0), at(0), 1, "unknown", 1),
    ]


def test_zero_gap_groups_only_simultaneous_events(port):
    send_item_categories(port)
    send_actions(port)
    assert collect_rows(port.run(JOB, gap=timedelta(0))) == []
    send_actions(port, (0, VIEW), (0, CART), (0.001, VIEW))
    assert collect_rows(port.run(JOB, gap=timedelta(0)), "actions", "funnel_depth") == [
        (1, 1),
        (2, 2),
    ]


def test_late_events_retract_merged_or_shifted_sessions(port):
    def read_changes(batch_id):
        changes_df = port.read(JOB).where(F.col("batch") == batch_id)
        return collect_rows(
            changes_df, "session_start", "actions", "funnel_depth", "_deleted"
        )

    send_item_categories(port)
    for actions in (
        [(10, VIEW), (70, PURCHASE), (101, VIEW), (9000, VIEW)],
        [(40, CART)],
        [(0, None)],
    ):
        send_actions(port, *actions)
        sessions_df = port.run_live(JOB)
    assert read_changes(1) == [
        (at(minutes=10), 3, 3, False),
        (at(minutes=70), 1, 0, True),
    ]
    assert read_changes(2) == [(at(0), 4, 3, False), (at(minutes=10), 3, 3, True)]
    assert collect_rows(sessions_df, "session_start") == [
        (at(0),),
        (at(minutes=101),),
        (at(minutes=9000),),
    ]
    assert collect_rows(port.run_live(JOB)) == collect_rows(sessions_df)


def test_late_view_and_purchase_match_existing_cart_event_between_them(port):
    send_item_categories(port)
    depths = []
    for actions in (
        [(m, CART) for m in range(0, 200, 25)],
        [(101, VIEW), (124, PURCHASE)],
        [(126, PURCHASE)],
    ):
        send_actions(port, *actions)
        depths += collect_rows(port.run_live(JOB), "funnel_depth")
    assert depths == [(0,), (2,), (3,)]


def test_out_of_order_events_across_batches_match_reference_sql(port):
    send_item_categories(port)
    rng = random.Random(3)
    for _ in range(10):
        timestamps = (at(minutes=5 * rng.randrange(200)) for _ in range(25))
        rows = [
            (rng.randrange(4), ts, rng.choice([*STEPS, CART]), rng.randrange(4))
            for ts in timestamps
        ]
        port.send(USER_ACTIVITY, "user_id event_time event_type item_id", *rows)
    assert (
        assert_matches_sql(
            port.run(JOB, {"batch_limit": 1}), get_reference_sql(JOBS[JOB]), port.source
        )
        > 20
    )


def test_time_overlap_filter_keeps_only_intervals_near_new_timestamps(spark, port):
    times_df = inline_table(
        spark, [(at(minutes=100),), (at(days=50),)], "time timestamp"
    )
    near = [(0, 70), (0, 900), (130, 140)]
    far = [(0, 69), (131, 140), (5000, 5001)]
    rows = [(at(minutes=start), at(minutes=end)) for start, end in near + far]
    df = inline_table(spark, rows, "since timestamp, until timestamp")
    assert (
        collect_rows(
            df.where(build_time_overlap_filter(times_df, "since", "until", 30 * MINUTE))
        )
        == rows[: len(near)]
    )
