"""Interval joins between cargo scans and container events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.functions.times import MINUTE, SECOND, add_duration, format_utc
from quayflow.operators.joins import interval_anti_join, interval_join
from quayflow.operators.windows import alias_columns
from quayflow.sources.feeds import CONTAINER_EVENTS, PRODUCT_EVENTS
from quayflow.streaming.batches import BatchOutputs
from quayflow.streaming.options import BACKLOG_OPTIONS, Options
from quayflow.streaming.ordered import EventTimeSlice, add_event_ordered_query
from quayflow.streaming.run import Run

_MATCH_TOLERANCE = 5 * MINUTE
_DELAY = 10 * SECOND

_MATCH_COLUMNS = ("seq", "container_id", "event_time")
_CARGO_COLUMNS = ("ship_id", "product_name", "category", "quantity", "weight_kg")


def match_containers(
    scans: DataFrame, events: DataFrame, within: timedelta
) -> DataFrame:
    """Join each scan to all events for its container that are at most `within` before or after it."""
    scans = scans.select(
        "product_id", "container_id", *_CARGO_COLUMNS, *_prefixed_columns("product")
    )
    events = events.select(
        "container_id", "location_code", "seal_number", *_prefixed_columns("container")
    )
    time_columns = ("product_event_time", "container_event_time")
    id_columns = ("product_seq", "container_seq")
    return interval_join(
        scans, events, "container_id", time_columns, id_columns, within
    ).select(
        *id_columns,
        "product_id",
        "container_id",
        *_CARGO_COLUMNS,
        "product_status",
        format_utc(time_columns[0], millis=True).alias("product_ts"),
        *alias_columns(
            container_location=F.col("location_code"),
            container_seal=F.col("seal_number"),
        ),
        "container_status",
        format_utc(time_columns[1], millis=True).alias("container_ts"),
        *time_columns,
    )


def _prefixed_columns(prefix: str) -> list[Column]:
    return [
        F.col(name).alias(f"{prefix}_{name}")
        for name in ("seq", "status", "event_time")
    ]


def unmatched_scans(
    scans: DataFrame, events: DataFrame, within: timedelta
) -> DataFrame:
    """Return the scans that have no match in `match_containers`, each with a reason code."""
    return _with_unmatched_reason(
        interval_anti_join(scans, events, "container_id", within)
    )


def _with_unmatched_reason(unmatched: DataFrame) -> DataFrame:
    reason = (
        F.when(F.col("event_time").isNull(), "NO_TIME")
        .when(F.col("container_id").isNull(), "NO_CONTAINER_ID")
        .otherwise("NO_NEARBY_EVENT")
    )
    return unmatched.select(
        "seq", "product_id", "container_id", "event_time", reason.alias("reason")
    )


def products_with_containers(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    within: timedelta = _MATCH_TOLERANCE,
    delay: timedelta = _DELAY,
) -> DataFrame:
    """Join each product scan to its container's events within a time tolerance."""
    run = Run(spark, "products_with_containers", source, options)
    table = run.table(keys=["product_seq", "container_seq"])

    def process_slice(time_slice: EventTimeSlice) -> BatchOutputs:
        matches = match_containers(
            time_slice.side("scans"), time_slice.side("events"), within
        )
        return {
            table: matches.where(
                time_slice.completes(
                    F.greatest("product_event_time", "container_event_time")
                )
            )
        }

    streams = {
        "scans": run.stream(PRODUCT_EVENTS).select(
            *_MATCH_COLUMNS, "status", "product_id", *_CARGO_COLUMNS
        ),
        "events": run.stream(CONTAINER_EVENTS).select(
            *_MATCH_COLUMNS, "status", "location_code", "seal_number"
        ),
    }
    add_event_ordered_query(
        run, streams, process_slice, delay, key="container_id", memory=within
    )
    return run.result(table)


def products_without_container(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    within: timedelta = _MATCH_TOLERANCE,
    delay: timedelta = _DELAY,
) -> DataFrame:
    """Report product scans with no matching container event within a time tolerance."""
    run = Run(spark, "products_without_container", source, options)
    table = run.table(keys=["seq"])

    def process_slice(time_slice: EventTimeSlice) -> BatchOutputs:
        finalised_scans = time_slice.side("scans").where(
            time_slice.completes(add_duration("event_time", within))
        )
        null_time_scans = _with_unmatched_reason(
            time_slice.timeless.where(F.col("side") == "scans")
        )
        return {
            table: unmatched_scans(
                finalised_scans, time_slice.side("events"), within
            ).union(null_time_scans)
        }

    streams = {
        "scans": run.stream(PRODUCT_EVENTS).select(*_MATCH_COLUMNS, "product_id"),
        "events": run.stream(CONTAINER_EVENTS).select(*_MATCH_COLUMNS),
    }
    add_event_ordered_query(
        run, streams, process_slice, delay, key="container_id", memory=2 * within
    )
    return run.result(table)
