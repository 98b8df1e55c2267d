"""Global (unkeyed) session windows, where any row in the feed can extend the current session."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayflow.functions.rules import is_violated
from quayflow.functions.times import time_bucket_index, add_duration
from quayflow.operators.timeline import Timeline, following, running_max, latest


def aggregate_activity_periods(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate intervals (`event_time` to `last_time`) into one row per `period` of length `gap`.

    Intervals that start in the same period are less than `gap` apart, so they share a session. The
    output size scales with the time range covered rather than the row count.
    """
    return intervals.groupBy(time_bucket_index("event_time", gap).alias("period")).agg(
        F.min("event_time").alias("first_time"), F.max("last_time").alias("last_time")
    )


def with_sessions(
    intervals: DataFrame, periods: DataFrame, gap: timedelta
) -> DataFrame:
    """Add each interval's session bounds, `window_start` and `window_end`, using the activity periods.

    Intervals at most `gap` apart share a session, which ends `gap` after its last activity.
    """
    timeline = Timeline.of(periods, [], ["period"]).derive(
        ends=add_duration("last_time", gap)
    )
    first_time = F.col("first_time")
    timeline = timeline.scan(
        open_until=running_max(F.col("ends"), inclusive=False),
        next_time=following(first_time),
    )
    running_end = F.greatest("open_until", "ends")
    sessionized = timeline.scan(
        window_start=latest(
            F.when(is_violated(first_time <= F.col("open_until")), first_time)
        ),
        window_end=latest(
            F.when(is_violated(F.col("next_time") <= running_end), running_end),
            backward=True,
        ),
    )
    sessions = sessionized.rows.select("period", "window_start", "window_end")
    bucketed = intervals.withColumn("period", time_bucket_index("event_time", gap))
    return bucketed.join(sessions, "period").drop("period")
