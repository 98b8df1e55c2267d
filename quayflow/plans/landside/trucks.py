"""Truck trip metrics, derived from reports with free-text departure and arrival times."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.functions.numbers import ratio_half_even
from quayflow.functions.text import default_if_empty
from quayflow.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    parse_iso_timestamp,
    add_duration,
    whole_units_between,
)
from quayflow.operators.keyed import sum_per_key
from quayflow.operators.sequences import (
    EVENT_ORDER,
    find_pending_deadlines,
    running_totals,
)
from quayflow.operators.timeline import Timeline, previous
from quayflow.sources.feeds import TRUCK_EVENTS
from quayflow.sources.tables import read_table
from quayflow.streaming.batches import Batch, BatchOutputs
from quayflow.streaming.options import BACKLOG_OPTIONS, Options
from quayflow.streaming.ordered import EventTimeSlice, add_event_ordered_query
from quayflow.streaming.run import Run

# A pending departure expires if no arrival follows within this timeout.
TRIP_TIMEOUT = 6 * HOUR


def with_trip_times(reports: DataFrame) -> DataFrame:
    """Add `departure_time` and `arrival_time`, null where the text is not an ISO-8601 instant."""
    return reports.withColumns(
        {
            f"{prefix}_time": parse_iso_timestamp(F.col(f"{prefix}_text"))
            for prefix in ("departure", "arrival")
        }
    )


def resolve_event_times(reports: DataFrame) -> DataFrame:
    """Resolve each report's timestamp from the first populated field: event, departure or arrival.

    Falls back to `received_at` if that field cannot be parsed or none is populated.
    """
    candidate = (
        F.when(
            F.col("event_time").isNotNull(), _time_with_source("event", "event_time")
        )
        .when(
            F.col("departure_text") != "",
            _time_with_source("departure", "departure_time"),
        )
        .otherwise(_time_with_source("arrival", "arrival_time"))
    )
    resolved = F.when(candidate["time"].isNotNull(), candidate).otherwise(
        _time_with_source("received", "received_at")
    )
    return with_trip_times(reports).select(
        "seq",
        "departure_time",
        "arrival_time",
        resolved["time"].alias("resolved_time"),
        resolved["source"].alias("time_source"),
    )


def _time_with_source(source: str, time_col: str) -> Column:
    return F.struct(F.col(time_col).alias("time"), F.lit(source).alias("source"))


def compute_trip_durations(reports: DataFrame) -> DataFrame:
    """Compute `trip_count` (0 or 1) and `trip_micros` for each report with a truck ID."""
    duration_micros = micros_between("departure_time", "arrival_time")
    return with_trip_times(reports.where(F.col("truck_id").isNotNull())).select(
        "seq",
        "truck_id",
        "status",
        "event_time",
        duration_micros.isNotNull().cast("bigint").alias("trip_count"),
        duration_micros.cast("decimal(30,0)").alias("trip_micros"),
    )


def compute_trip_averages(cumulative_totals: DataFrame) -> DataFrame:
    """Compute mean trip minutes from running totals of `compute_trip_durations` (0.0 before the first trip)."""
    trip_count = F.col("trip_count")
    avg_minutes = ratio_half_even(
        F.col("trip_micros"),
        trip_count.cast("decimal(19,0)") * to_micros(MINUTE),
        digits=1,
    )
    return cumulative_totals.select(
        "seq",
        "truck_id",
        trip_count,
        F.when(trip_count > 0, avg_minutes).otherwise(0.0).alias("avg_trip_minutes"),
        F.col("status").alias("last_event_status"),
        "event_time",
    )


def select_road_events(reports: DataFrame, timeout: timedelta) -> DataFrame:
    """Select reports with a departure or arrival time, keyed by container.

    A missing event time falls back to the departure time, then the arrival time. A departure-only
    report opens a trip that expires at `deadline`.
    """
    departure = F.col("departure_time")
    arrival = F.col("arrival_time")
    return (
        with_trip_times(reports)
        .where(departure.isNotNull() | arrival.isNotNull())
        .select(
            "seq",
            default_if_empty(F.col("container_id")).alias("container_id"),
            F.coalesce("event_time", departure, arrival).alias("event_time"),
            departure,
            arrival,
            F.when(arrival.isNull(), add_duration(departure, timeout)).alias(
                "deadline"
            ),
        )
    )


def compute_travel_times(road_events: DataFrame) -> DataFrame:
    """Compute the travel time in seconds for each arrival.

    Uses the departure in the same report, falling back to the container's unexpired pending departure.
    """
    timeline = Timeline.of(road_events, ["container_id"], EVENT_ORDER)
    with_previous = timeline.scan(
        before=previous(F.struct("departure_time", "deadline"))
    ).rows
    pending_departure = F.when(
        F.col("event_time") <= F.col("before.deadline"), F.col("before.departure_time")
    )
    travel_seconds = whole_units_between(
        F.coalesce("departure_time", pending_departure), "arrival_time", SECOND
    )
    return with_previous.where(travel_seconds.isNotNull()).select(
        F.col("seq").alias("arrival_seq"),
        "container_id",
        "arrival_time",
        F.greatest(travel_seconds, F.lit(0)).alias("dwell_seconds"),
    )


def advance_trips(stretch: EventTimeSlice) -> DataFrame:
    """Return travel times for a slice of `select_road_events` rows, keeping pending departures in state."""
    stretch.keep(
        find_pending_deadlines(stretch.rows, ["container_id"], stretch.horizon)
    )
    return compute_travel_times(stretch.rows)


def truck_dwell_times(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    timeout: timedelta = TRIP_TIMEOUT,
    delay: timedelta = 30 * SECOND,
) -> DataFrame:
    """Compute each container's travel time from truck departure to arrival."""
    run = Run(spark, "truck_dwell_times", source, options)
    table = run.table(keys=["arrival_seq"])
    road_events = select_road_events(run.stream(TRUCK_EVENTS), timeout)
    add_event_ordered_query(
        run,
        road_events,
        lambda stretch: {table: advance_trips(stretch)},
        delay,
        key="container_id",
    )
    return run.result(table)


def truck_trip_stats(
    spark: SparkSession, source: str, options: Options = BACKLOG_OPTIONS
) -> DataFrame:
    """Publish each truck's trip count and mean trip duration after every report, in arrival order."""
    run = Run(spark, "truck_trip_stats", source, options)
    topic = run.topic("truckAggregates")
    key_cols = ["truck_id"]
    sum_cols = ["trip_count", "trip_micros"]
    totals_state = run.state("totals", key_cols, lookup="truck_id")

    def process_batch(batch: Batch) -> BatchOutputs:
        increments = batch.rows.select(*key_cols, *sum_cols)
        previous_totals = batch.cache(
            batch.stored_for(totals_state, increments, increments, key_cols)
        )
        cumulative_totals = running_totals(
            batch.rows, key_cols, sum_cols, previous_totals
        )
        return {
            topic: compute_trip_averages(cumulative_totals),
            totals_state: sum_per_key(increments.union(previous_totals), key_cols),
        }

    run.process_in_arrival_order(
        compute_trip_durations(run.stream(TRUCK_EVENTS)), process_batch
    )
    return run.result(topic)


def truck_event_times(spark: SparkSession, source: str) -> DataFrame:
    """Resolve an event time for each truck report and record its source field."""
    return resolve_event_times(read_table(spark, source, TRUCK_EVENTS))
