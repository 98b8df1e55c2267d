"""Validate approximate aggregates against exact results, and models against holdout data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from quayflow.jobs import JOBS
from quayflow.sources.feeds import (
    CARD_RISK,
    CONTAINER_EVENTS,
    ITEM_CATEGORIES,
    PAYMENTS,
    USER_ACTIVITY,
)
from tests.compare import assert_rows_equal, database, collect_rows
from tests.feeding import at, millis

pytestmark = pytest.mark.side_by_side

CUTOFF = "TIMESTAMPTZ '2026-01-02 00:00:00Z'"


def test_yard_traffic_is_within_five_percent(port, data_root):
    port.add(
        "container_events",
        database(data_root / "sf0.1").table("container_events").to_arrow_table(),
    )
    events = [(f"C{i}", None) for i in range(60_000)]
    port.send(
        CONTAINER_EVENTS,
        "container_id ship_id",
        *events,
        location_code="crowded",
        event_time=at(),
    )
    port.send(
        CONTAINER_EVENTS,
        "container_id ship_id",
        ("", ""),
        location_code="",
        event_time=at(),
    )
    exact = database(port.source).sql(
        """SELECT location_code, event_time::DATE, count(*), count(DISTINCT container_id), count(DISTINCT ship_id)
        FROM container_events WHERE event_time IS NOT NULL GROUP BY ALL"""
    )
    expected = {row[:3]: row[3:] for row in exact.fetchall()}
    estimates = {
        row[:3]: row[3:] for row in collect_rows(port.run("approx_yard_traffic"))
    }
    assert estimates.keys() == expected.keys()
    assert all(
        estimates[key] == pytest.approx(expected[key], rel=0.05, abs=0)
        for key in expected
    )

    port.send(
        CONTAINER_EVENTS,
        "container_id ship_id",
        *events[::7],
        location_code="crowded",
        event_time=at(),
    )
    rerun_estimates = {
        row[:2]: row[3:] for row in collect_rows(port.run("approx_yard_traffic"))
    }
    assert rerun_estimates == {key[:2]: value for key, value in estimates.items()}


def test_dwell_percentiles_are_observed_values_within_rank_tolerance(spark, data_root):
    dwell_times = defaultdict(list)
    for yard, seconds in (
        database(data_root / "sf0.1")
        .sql(
            """SELECT any_value(u.location_code), min(epoch_us(d.event_time) - epoch_us(u.event_time)) / 1e6 AS dwell
        FROM container_events u
        JOIN container_events d ON d.container_id = u.container_id AND d.event_time > u.event_time
        WHERE u.event_type = 'UNLOAD' AND d.status = 'DELIVERED' GROUP BY u.seq ORDER BY dwell"""
        )
        .fetchall()
    ):
        dwell_times[yard].append(seconds)
    rows = collect_rows(
        JOBS["approx_dwell_percentiles"](spark, str(data_root / "sf0.1"))
    )
    assert {row[0]: row[1] for row in rows} == {
        yard: len(values) for yard, values in dwell_times.items()
    }
    for yard, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = range(
                bisect_left(dwell_times[yard], estimate) + 1,
                bisect_right(dwell_times[yard], estimate) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_dwell_time_ends_at_first_strictly_later_delivery(port):
    events = [
        ("UNLOAD", "DELIVERED", at(0)),
        ("SCAN", "DELIVERED", at(0)),
        ("SCAN", "DELIVERED", at(2.5)),
    ]
    port.send(
        CONTAINER_EVENTS,
        "event_type status event_time",
        *events,
        ("SCAN", "DELIVERED", at(9)),
        container_id="",
    )
    assert collect_rows(port.run("approx_dwell_percentiles")) == [
        (None, 1, 2.5, 2.5, 2.5)
    ]


def test_hot_spot_frequencies_exclude_null_and_empty_values(port):
    rare = [(f"card {i}", None) for i in range(4000)]
    port.send(
        PAYMENTS,
        "card_id merchant_id",
        *[("hot", "")] * 21,
        *rare,
        *[("warm", "")] * 15,
        (None, "only"),
    )
    assert collect_rows(port.run("approx_payment_hot_spots")) == [
        ("card", "hot", 21, 4036),
        ("merchant", "only", 1, 1),
    ]


def area_under_curve(scores, labels):
    positives = scores[labels]
    negatives = np.sort(scores[~labels])
    rank_sum = sum(
        np.searchsorted(negatives, positives, side).sum() for side in ("left", "right")
    )
    return rank_sum / 2 / len(positives) / len(negatives)


def test_chargeback_model_beats_amount_baseline_without_label_leakage(
    spark, port, data_root, tmp_path
):
    db = database(data_root / "sf0.01")
    for name in ("payments", "card_risk"):
        port.add(name, db.table(name).to_arrow_table())
    scores = dict(
        collect_rows(
            port.run("chargeback_model_scores"), "seq", "chargeback_probability"
        )
    )
    is_holdout = f"timestamp_ms >= epoch_ms({CUTOFF})"
    holdout = db.sql(
        f"SELECT seq, coalesce(amount, 0), chargeback FROM payments WHERE {is_holdout}"
    ).fetchall()
    assert scores.keys() == {row[0] for row in holdout} and all(
        0 <= p <= 1 for p in scores.values()
    )

    labelled = [
        (scores[seq], amount, label)
        for seq, amount, label in holdout
        if label is not None
    ]
    predictions, amounts, labels = map(np.array, zip(*labelled, strict=True))
    aucs = {
        "model": area_under_curve(predictions, labels),
        "amount": area_under_curve(amounts, labels),
    }
    assert aucs["model"] > max(0.8, aucs["amount"])
    assert 0.6 < predictions.mean() / labels.mean() < 1.4
    assert_rows_equal(
        collect_rows(port.read("chargeback_model_quality"), "predictor", "auc"),
        aucs.items(),
    )

    flip_labels_sql = f"SELECT * REPLACE (if({is_holdout}, NOT chargeback, chargeback) AS chargeback) FROM payments"
    db.sql(flip_labels_sql).to_parquet(str(tmp_path / "payments.parquet"))
    db.table("card_risk").to_parquet(str(tmp_path / "card_risk.parquet"))
    rescored_df = JOBS["chargeback_model_scores"](spark, str(tmp_path))
    assert dict(collect_rows(rescored_df, "seq", "chargeback_probability")) == scores


def test_chargeback_model_scores_edge_cases_without_training_data(port):
    port.send(CARD_RISK)
    port.send(
        PAYMENTS,
        "card_id amount timestamp_ms",
        (None, None, millis()),
        ("", -1e300, millis()),
        ("A", 1.0, None),
    )
    scores = collect_rows(port.run("chargeback_model_scores", cutoff=at()))
    assert [row[:2] for row in scores] == [(1, None), (2, "")] and all(
        0 < row[2] < 1 for row in scores
    )


def test_recommendations_have_top_scores_and_beat_popularity_baseline(port, data_root):
    db = database(data_root / "sf0.01")
    for name in ("user_activity", "item_categories"):
        port.add(name, db.table(name).to_arrow_table())
    category = defaultdict(lambda: "unknown", db.table("item_categories").fetchall())
    history = defaultdict(set)
    holdout = defaultdict(set)
    actions = db.sql(
        f"SELECT user_id, item_id, event_time < {CUTOFF} FROM user_activity"
    )
    for user, item, is_before_cutoff in actions.fetchall():
        if None not in (user, item, is_before_cutoff):
            (history if is_before_cutoff else holdout)[user].add(item)
    counts = Counter(item for items in history.values() for item in items)
    category_counts = Counter(category[item] for item in counts.elements())

    recommendations = defaultdict(list)
    for user, _, item, actual_category, score in collect_rows(
        port.run("learned_item_recommendations")
    ):
        assert (
            item in counts
            and item not in history[user]
            and actual_category == category[item]
        )
        recommendations[user].append((item, score))
    hits = []
    for user, seen in history.items():
        affinity, unseen = (
            Counter(category[item] for item in seen),
            counts.keys() - seen,
        )
        expected_scores = [
            counts[i]
            * (
                affinity[category[i]] / category_counts[category[i]]
                + 1 / counts.total()
            )
            / (len(seen) + 1)
            for i in unseen
        ]
        assert [score for _, score in recommendations[user]] == pytest.approx(
            sorted(expected_scores, reverse=True)[:5]
        )
        if holdout[user] & unseen:
            popular = sorted(unseen, key=lambda item: (-counts[item], item))[:5]
            hits.append(
                [
                    bool(holdout[user] & set(items))
                    for items in (dict(recommendations[user]), popular)
                ]
            )

    model, baseline = np.mean(hits, axis=0)
    assert len(hits) >= 50 and model >= 1.3 * baseline
    assert_rows_equal(
        collect_rows(port.read("recommendation_quality").drop("batch")),
        [(len(hits), model, baseline)],
    )


def test_recommends_all_candidates_when_fewer_than_limit(port):
    port.send(ITEM_CATEGORIES, "item_id category", (1, "games"))
    actions = [(1, 1), (1, 2), (1, 3), (2, 1), (2, 1), (None, 4), (3, None)]
    port.send(USER_ACTIVITY, "user_id item_id", *actions, event_time=at())
    recommendations_df = port.run("learned_item_recommendations", cutoff=at(1))
    assert collect_rows(recommendations_df.drop("score")) == [
        (2, 1, 2, "unknown"),
        (2, 2, 3, "unknown"),
    ]
