"""Clearance SLA tracking and slow inspection alerts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.functions.times import MINUTE, add_duration, units_between
from quayflow.operators.sequences import find_implicit_open_cycles, find_unclosed_cycles
from quayflow.sources.feeds import INSPECTION_EVENTS
from quayflow.sources.payloads import Field, decode_lenient
from quayflow.streaming.batches import BatchOutputs
from quayflow.streaming.options import BACKLOG_OPTIONS, Options
from quayflow.streaming.ordered import EventTimeSlice, add_event_ordered_query
from quayflow.streaming.run import Run

TIMED_INSPECTION_FIELDS = (
    Field("container_id", "string", "containerId"),
    Field("processing_minutes", "double", "processingMinutes"),
)


def select_clearance_events(inspections: DataFrame) -> DataFrame:
    """Select inspection events with a non-null container ID and event time, and add an `is_release` flag."""
    is_release = F.col("inspection_result").eqNullSafe("RELEASED").alias("is_release")
    valid_events = inspections.where(
        F.col("container_id").isNotNull() & F.col("event_time").isNotNull()
    )
    return valid_events.select("seq", "container_id", "event_time", is_release)


def find_clearance_cycles(events: DataFrame) -> DataFrame:
    """Find the event that opens each container's clearance and the next release, which closes it."""
    return find_implicit_open_cycles(events, ["container_id"], F.col("is_release"))


def compute_clearance_durations(cycles: DataFrame, limit: timedelta) -> DataFrame:
    """Compute the duration of each completed clearance and flag those that exceed `limit`."""
    return cycles.where(F.col("opened_at").isNotNull()).select(
        F.col("seq").alias("release_seq"),
        "container_id",
        "opened_at",
        F.col("event_time").alias("released_at"),
        units_between("opened_at", "event_time", MINUTE).alias("elapsed_minutes"),
        (F.col("event_time") > add_duration("opened_at", limit)).alias("is_violation"),
    )


def find_slow_inspections(messages: DataFrame, minutes: float) -> DataFrame:
    """Decode raw messages and return the inspections whose processing time exceeds `minutes`."""
    slow_inspections = decode_lenient(messages, TIMED_INSPECTION_FIELDS).where(
        F.col("processing_minutes") > minutes
    )
    return slow_inspections.select("seq", "container_id", "processing_minutes")


def clearance_sla(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    limit: timedelta = 10 * MINUTE,
    delay: timedelta | None = None,
) -> DataFrame:
    """Measure each container's clearance time from its first inspection event to its release."""
    run = Run(spark, "clearance_sla", source, options)
    table = run.table(keys=["release_seq"])

    def process_slice(time_slice: EventTimeSlice) -> BatchOutputs:
        cycles = time_slice.shared(find_clearance_cycles(time_slice.rows))
        time_slice.keep(find_unclosed_cycles(cycles, ["container_id"]))
        return {table: compute_clearance_durations(cycles, limit)}

    add_event_ordered_query(
        run,
        select_clearance_events(run.stream(INSPECTION_EVENTS)),
        process_slice,
        delay,
        key="container_id",
    )
    return run.result(table)


def slow_inspection_alerts(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    topic: str = "tinspectionEvent",
    minutes: float = 30.0,
) -> DataFrame:
    """Alert on inspections whose reported processing time exceeds `minutes`.

    Reads a raw feed that may contain malformed messages.
    """
    run = Run(spark, "slow_inspection_alerts", source, options)
    alert_message = F.format_string(
        f"Inspecting container %s took %s minutes, over the threshold of {minutes:g}",
        "container_id",
        "processing_minutes",
    )
    return run.append(
        find_slow_inspections(run.messages(topic), minutes), alert_message
    )
