"""Check running aggregates and event patterns against plain Python loops, with and without key slicing."""

from __future__ import annotations

import random
from itertools import groupby, product

import pytest
from pyspark.sql import functions as F

from quayflow.functions.times import SECOND
from quayflow.operators import sequences
from quayflow.operators.timeline import (
    Timeline,
    following,
    running_max,
    latest,
    previous,
    total,
)
from quayflow.sources.tables import inline_table
from tests.compare import sort_rows, collect_rows
from tests.feeding import at

SCHEMA = "seq bigint, key string, event_time timestamp, value int"


@pytest.fixture(params=["whole keys", "sliced keys"])
def either_way(request):
    if request.param == "sliced keys":
        request.getfixturevalue("slicing")


def make_random_rows(num_rows=900):
    """Generate rows with two hot keys (one null), many small keys, timestamp ties and long runs of nulls."""
    rng = random.Random(3)
    rows = []
    for seq in rng.sample(range(10**6), num_rows):
        key = rng.choice(["hot", None, f"k{rng.randrange(40)}"])
        second = rng.randrange(200)
        is_null = 50 < second < 120 or rng.random() < 0.3
        rows.append((seq, key, at(second), None if is_null else rng.randint(-9, 9)))
    return rows


def group_histories(rows, by_key=True):
    def get_group_key(row):
        return str(row[1]) if by_key else ""

    sorted_rows = sorted(rows, key=lambda row: (get_group_key(row), row[2], row[0]))
    return [list(history) for _, history in groupby(sorted_rows, get_group_key)]


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates(spark, either_way, keys):
    rows, value = make_random_rows(), F.col("value")
    aggregates = {
        "so_far": total(value),
        "to_come": total(value, backward=True),
        "record": running_max(value, inclusive=False),
        "latest": latest(value),
        "previous": previous(value),
        "following": following(value),
    }
    expected = []
    for history in group_histories(rows, bool(keys)):
        for index, (seq, *_, current) in enumerate(history):
            frames = history[:index], history[index + 1 :]
            earlier, later = (
                [row[3] for row in frame if row[3] is not None] for frame in frames
            )
            current = [] if current is None else [current]
            sums = [
                sum(values) if values else None
                for values in (earlier + current, current + later)
            ]
            nearest = [
                next(iter(values), None)
                for values in (current + earlier[::-1], earlier[::-1], later)
            ]
            expected.append((seq, *sums, max(earlier, default=None), *nearest))
    timeline = Timeline.of(
        inline_table(spark, rows, SCHEMA), keys, sequences.EVENT_ORDER
    )
    assert collect_rows(
        timeline.scan(**aggregates).rows, "seq", *aggregates
    ) == sort_rows(expected)


def test_hot_key_is_split_across_partitions_when_all_timestamps_tie(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    df = spark.range(2_400_000).select(
        F.col("id").alias("seq"), key.alias("key"), F.lit(0).alias("time")
    )
    ranked_df = (
        Timeline.of(df, ["key"], ["time", "seq"]).scan(rank=total(F.lit(1))).rows
    )
    hot_key_df = ranked_df.withColumn("task", F.spark_partition_id()).where("key = -1")
    partition_stats_df = hot_key_df.groupBy("task").agg(
        F.count("*"), F.bool_and(F.col("rank") == F.col("seq") / 3 + 1)
    )
    assert all(
        row_count < 400_000 and ranks_match
        for _, row_count, ranks_match in collect_rows(partition_stats_df)
    )


def test_uniform_distribution_has_no_hot_keys(spark):
    df = spark.range(300_000).select(
        F.col("id").alias("seq"), (F.col("id") % 1000).alias("key")
    )
    assert not Timeline.of(df, ["key"], ["seq"]).has_hot_keys


@pytest.mark.parametrize("count", [1, 2, 4])
def test_last_n_values(spark, either_way, count):
    rows = make_random_rows(120)
    timeline = Timeline.of(
        inline_table(spark, rows, SCHEMA), ["key"], sequences.EVENT_ORDER
    )
    expected = [
        (row[0], [earlier[0] for earlier in history[: index + 1][-count:]])
        for history in group_histories(rows)
        for index, row in enumerate(history)
    ]
    recent_df = sequences.with_last_n_values(
        timeline, "recent", F.col("seq"), count
    ).rows
    assert collect_rows(recent_df, "seq", "recent") == sort_rows(expected)


@pytest.mark.parametrize("gather", [list, set])
def test_trailing_counts(spark, either_way, gather):
    rows, lookback = make_random_rows(), 10 * SECOND
    expected = [
        (
            seq,
            len(
                gather(
                    earlier[2]
                    for earlier in history[: index + 1]
                    if earlier[2] >= event_time - lookback
                )
            ),
        )
        for history in group_histories(rows)
        for index, (seq, _, event_time, _) in enumerate(history)
    ]
    timeline = sequences.with_trailing_count(
        inline_table(spark, rows, SCHEMA),
        ["key"],
        "n",
        F.col("event_time"),
        lookback,
        distinct_times=gather is set,
    )
    assert collect_rows(timeline.rows, "seq", "n") == sort_rows(expected)


def enumerate_short_histories():
    """Generate every sequence of up to six open (1) and close (0) events, one per key, plus all on one hot key."""
    patterns = [
        pattern for length in range(1, 7) for pattern in product([0, 1], repeat=length)
    ]
    events = [(str(pattern), value) for pattern in patterns for value in pattern]
    events += [("hot", value) for _, value in events]
    return [(seq, key, at(seq // 2), value) for seq, (key, value) in enumerate(events)]


@pytest.mark.parametrize("any_row_opens", [False, True])
def test_finds_closed_and_unclosed_cycles(spark, either_way, any_row_opens):
    rows = enumerate_short_histories()
    expected_closed = []
    expected_unclosed = []
    for history in group_histories(rows):
        opening_row = None
        for row in history:
            if opening_row is None:
                opening_row = row if row[3] or any_row_opens else None
            elif not row[3]:
                expected_closed.append((row[0], opening_row[2]))
                opening_row = None
        expected_unclosed += [opening_row[:1]] if opening_row else []

    df = inline_table(spark, rows, SCHEMA)
    if any_row_opens:
        cycles_df = sequences.find_implicit_open_cycles(
            df, ["key"], closes=F.col("value") == 0
        )
    else:
        cycles_df = sequences.find_explicit_open_cycles(
            df, ["key"], opens=F.col("value") == 1
        )
    assert collect_rows(
        cycles_df.dropna(subset="opened_at"), "seq", "opened_at"
    ) == sort_rows(expected_closed)
    assert collect_rows(
        sequences.find_unclosed_cycles(cycles_df, ["key"]), "seq"
    ) == sort_rows(expected_unclosed)
