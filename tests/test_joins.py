"""Validate join operators against nested-loop reference implementations."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quayflow.functions.times import SECOND
from quayflow.operators import joins
from quayflow.sources.tables import inline_table
from tests.compare import sort_rows, collect_rows
from tests.feeding import at

SCHEMA = "seq bigint, key string, event_time timestamp, value int"


def make_random_rows(seed, num_rows=150, timeless=0.05):
    rng = random.Random(seed)
    return [
        (
            seq,
            rng.choice(["hot", "hot", "hot", "", None, *"abcd"]),
            None if rng.random() < timeless else at(rng.randrange(-100, 100)),
            rng.choice([None, *range(5)]),
        )
        for seq in range(num_rows)
    ]


def is_joinable(left, right):
    return (
        left[1] is not None and left[1] == right[1] and None not in (left[2], right[2])
    )


def make_right_df(spark, rows):
    return inline_table(spark, rows, SCHEMA).toDF(
        "other_seq", "key", "other_time", "other_value"
    )


@pytest.mark.parametrize("seconds", [0, 1, 7])
def test_interval_join_and_anti_join(spark, seconds):
    left = make_random_rows(1)
    right = make_random_rows(2)
    tolerance = seconds * SECOND
    expected = [
        (a[0], b[0])
        for a in left
        for b in right
        if is_joinable(a, b) and abs(a[2] - b[2]) <= tolerance
    ]
    left_df = inline_table(spark, left, SCHEMA)
    time_cols = ("event_time", "other_time")
    id_cols = ("seq", "other_seq")
    assert (
        collect_rows(
            joins.interval_join(
                left_df,
                make_right_df(spark, right),
                "key",
                time_cols,
                id_cols,
                tolerance,
            ),
            *id_cols,
        )
        == expected
    )

    unmatched_df = joins.interval_anti_join(
        left_df, inline_table(spark, right, SCHEMA), "key", tolerance
    )
    assert collect_rows(unmatched_df) == [
        row for row in left if row[0] not in dict(expected)
    ]


def test_many_to_many_join_splits_skewed_key_across_partitions(spark):
    left = make_random_rows(3, 400)
    right = make_random_rows(4, 90)
    joined_df = joins.many_to_many_join(
        inline_table(spark, left, SCHEMA),
        make_right_df(spark, right),
        ["key"],
        ("seq", "other_seq"),
        block_rows=9,
    )
    expected = [
        (a[0], b[0]) for a in left for b in right if a[1] is not None and a[1] == b[1]
    ]
    assert collect_rows(joined_df, "seq", "other_seq") == expected
    partitions_df = (
        joined_df.select("key", F.spark_partition_id()).distinct().where("key = 'hot'")
    )
    assert partitions_df.count() > 2


def test_as_of_join(spark, slicing):
    rows = make_random_rows(5, timeless=0)
    versions = make_random_rows(6)
    expected = []
    for row in rows:
        candidates = [
            version
            for version in versions
            if is_joinable(row, version) and version[2] <= row[2]
        ]
        latest = max(
            candidates, key=lambda version: (version[2], version[0]), default=None
        )
        expected.append((row[0], latest is not None, latest and latest[3]))
    joined_df = joins.as_of_join(
        *(inline_table(spark, side, SCHEMA) for side in (rows, versions)), "key", "then"
    )
    assert (
        collect_rows(joined_df.select("seq", F.col("then").isNotNull(), "then.value"))
        == expected
    )


def test_sum_over_ranges(spark, slicing):
    rng = random.Random(7)
    points = make_random_rows(8, timeless=0)
    starts = [
        (rng.choice(["hot", "a", "idle"]), rng.randrange(-120, 120)) for _ in range(60)
    ]
    ranges = {(key, at(start), at(start + rng.randrange(60))) for key, start in starts}
    expected = [
        (
            key,
            start,
            end,
            sum(p[3] or 0 for p in points if p[1] == key and start <= p[2] <= end),
        )
        for key, start, end in ranges
    ]
    df = inline_table(spark, ranges, "key string, start timestamp, end timestamp")
    totals_df = joins.sum_over_ranges(
        df, inline_table(spark, points, SCHEMA), "key", ("start", "end"), ["value"]
    )
    assert collect_rows(totals_df) == sort_rows(expected)
