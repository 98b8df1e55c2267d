"""Container weight statistics per session window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.functions.times import (
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    add_duration,
)
from quayflow.operators.sessions import aggregate_activity_periods, with_sessions
from quayflow.operators.windows import aggregate_by_window, alias_columns
from quayflow.sources.feeds import CONTAINER_EVENTS
from quayflow.streaming.batches import BatchOutputs
from quayflow.streaming.options import BACKLOG_OPTIONS, Options
from quayflow.streaming.ordered import EventTimeSlice, add_event_ordered_query
from quayflow.streaming.run import Run

_GROUP_KEYS = ("ship_id", "location_code")
_WINDOW_COLUMNS = ("window_start", "window_end")
_WEIGHT_COLUMNS = ("avg_weight", "max_weight", "min_weight")


def as_spans(events: DataFrame) -> DataFrame:
    """Convert each timestamped event to a partial aggregate that can be merged into a session."""
    weight = F.col("weight_kg")
    weights = dict.fromkeys(("max_weight", "min_weight", "total_weight"), weight)
    counts = {
        "event_count": F.lit(1).cast("bigint"),
        "weighed": weight.isNotNull().cast("bigint"),
    }
    summary_cols = alias_columns(last_time=F.col("event_time"), **weights, **counts)
    return events.where(F.col("event_time").isNotNull()).select(
        *_GROUP_KEYS, "event_time", *summary_cols
    )


def _weight_aggregations() -> dict[str, Column]:
    sums = {name: F.sum(name) for name in ("event_count", "total_weight", "weighed")}
    mean = F.try_divide(sums["total_weight"], sums["weighed"])
    return {
        "avg_weight": mean,
        "max_weight": F.max("max_weight"),
        "min_weight": F.min("min_weight"),
        **sums,
    }


def aggregate_ship_session_weights(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate weights over separate session windows for each ship and yard."""
    gap_seconds = (micros_between("event_time", "last_time") + to_micros(gap)).cast(
        "decimal(18,0)"
    ) / to_micros(SECOND)
    session_window = F.session_window(
        "event_time", F.make_interval(secs=gap_seconds)
    ).alias("window")
    return aggregate_by_window(
        spans, session_window, _GROUP_KEYS, **_weight_aggregations()
    )


def aggregate_port_session_weights(
    spans: DataFrame, periods: DataFrame, gap: timedelta
) -> DataFrame:
    """Aggregate weights per ship and yard within port-wide sessions built from `aggregate_activity_periods`."""
    return (
        with_sessions(spans, periods, gap)
        .groupBy(*_WINDOW_COLUMNS, *_GROUP_KEYS)
        .agg(*alias_columns(**_weight_aggregations()))
    )


def _finalize_sessions(
    time_slice: EventTimeSlice, sessions: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the sessions to emit for this time slice, and keep each open session in state as one span."""
    sessions = time_slice.shared(sessions)
    window_end = F.col("window_end")
    open_sessions = sessions.where(window_end > time_slice.horizon)
    time_slice.keep(
        open_sessions.withColumns(
            {
                "event_time": F.col("window_start"),
                "last_time": add_duration(window_end, -gap),
            }
        )
    )
    return sessions.where(time_slice.completes(window_end))


def ship_session_weights(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    gap: timedelta = 2 * MINUTE,
    delay: timedelta = 10 * SECOND,
) -> DataFrame:
    """Summarise container weights over separate session windows for each ship and yard."""
    run = Run(spark, "ship_session_weights", source, options)
    table = run.table(keys=[*_GROUP_KEYS, "window_start"])

    def process_slice(time_slice: EventTimeSlice) -> BatchOutputs:
        sessions = _finalize_sessions(
            time_slice, aggregate_ship_session_weights(time_slice.rows, gap), gap
        )
        return {
            table: sessions.select(
                *_GROUP_KEYS, *_WINDOW_COLUMNS, "event_count", *_WEIGHT_COLUMNS
            )
        }

    add_event_ordered_query(
        run, as_spans(run.stream(CONTAINER_EVENTS)), process_slice, delay, key="ship_id"
    )
    return run.result(table)


def container_session_weights(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    gap: timedelta = 2 * MINUTE,
    delay: timedelta = 10 * SECOND,
) -> DataFrame:
    """Summarise container weights per ship and yard in each port-wide session window."""
    run = Run(spark, "container_session_weights", source, options)
    table = run.table(keys=["window_start", *_GROUP_KEYS])

    def process_slice(time_slice: EventTimeSlice) -> BatchOutputs:
        periods = time_slice.batch.cache(
            aggregate_activity_periods(time_slice.rows, gap)
        )
        sessions = _finalize_sessions(
            time_slice,
            aggregate_port_session_weights(time_slice.rows, periods, gap),
            gap,
        )
        return {
            table: sessions.select(*_WINDOW_COLUMNS, *_GROUP_KEYS, *_WEIGHT_COLUMNS)
        }

    add_event_ordered_query(
        run, as_spans(run.stream(CONTAINER_EVENTS)), process_slice, delay
    )
    return run.result(table)
