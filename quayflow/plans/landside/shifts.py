"""Staff shift durations."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.functions.text import default_if_empty
from quayflow.functions.times import SECOND, whole_units_between
from quayflow.operators.keyed import last_per_key
from quayflow.operators.sequences import EVENT_ORDER
from quayflow.operators.timeline import Timeline, previous
from quayflow.sources.feeds import STAFF_EVENTS
from quayflow.streaming.options import BACKLOG_OPTIONS, Options
from quayflow.streaming.ordered import EventTimeSlice, add_event_ordered_query
from quayflow.streaming.run import Run


def select_shift_events(staff_events: DataFrame) -> DataFrame:
    """Select shift start and end events that have an event time, flagging starts with `is_start`."""
    event_type = F.col("event_type")
    return staff_events.where(
        event_type.isin("START_SHIFT", "END_SHIFT") & F.col("event_time").isNotNull()
    ).select(
        "seq",
        default_if_empty(F.col("staff_id")).alias("staff_id"),
        "event_time",
        (event_type == "START_SHIFT").alias("is_start"),
    )


def find_completed_shifts(shift_events: DataFrame) -> DataFrame:
    """Return each end event that directly follows a start, with the shift duration in whole seconds.

    Redelivered rows need no deduplication: a duplicate end follows the original end, not a start.
    """
    timeline = Timeline.of(shift_events, ["staff_id"], EVENT_ORDER)
    with_previous = timeline.scan(
        before=previous(F.struct("event_time", "is_start"))
    ).rows
    return with_previous.where(~F.col("is_start") & F.col("before.is_start")).select(
        F.col("seq").alias("end_seq"),
        "staff_id",
        F.col("event_time").alias("end_time"),
        whole_units_between("before.event_time", "event_time", SECOND).alias(
            "duration_seconds"
        ),
    )


def advance_shifts(stretch: EventTimeSlice) -> DataFrame:
    """Return the shifts completed in a slice of `select_shift_events` rows, keeping open shifts in state."""
    stretch.keep(
        last_per_key(stretch.rows, ["staff_id"], EVENT_ORDER).where("is_start")
    )
    return find_completed_shifts(stretch.rows)


def shift_durations(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    delay: timedelta = 30 * SECOND,
) -> DataFrame:
    """Compute the duration of each staff member's completed shifts. Breaks are not deducted."""
    run = Run(spark, "shift_durations", source, options)
    table = run.table(keys=["end_seq"])
    shift_events = select_shift_events(run.stream(STAFF_EVENTS))
    add_event_ordered_query(
        run,
        shift_events,
        lambda stretch: {table: advance_shifts(stretch)},
        delay,
        key="staff_id",
    )
    return run.result(table)
