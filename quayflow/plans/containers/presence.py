"""In-port container counts, overstays and yard occupancy."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayflow.functions.times import (
    DAY,
    HOUR,
    timestamp_literal,
    time_bucket_index,
    time_bucket_start,
    add_duration,
    units_between,
    utc_literal,
    format_utc,
)
from quayflow.operators.keyed import last_per_key, semi_join, anti_join
from quayflow.operators.sequences import EVENT_ORDER
from quayflow.operators.timeline import Timeline, following, previous, total
from quayflow.operators.windows import alias_columns
from quayflow.session import materialize
from quayflow.sinks.messages import DELETED_COLUMN, with_deletions
from quayflow.sources.feeds import CONTAINER_EVENTS
from quayflow.sources.tables import read_table
from quayflow.streaming.batches import Batch, BatchOutputs
from quayflow.streaming.options import BACKLOG_OPTIONS, Options
from quayflow.streaming.ordered import EventTimeSlice, add_event_ordered_query
from quayflow.streaming.progress import is_after
from quayflow.streaming.run import Run

_CONTAINER_KEY = ["container_id"]


def select_presence_events(events: DataFrame, *columns: str) -> DataFrame:
    """Select events with a non-null event time and derive an `in_port` flag from their status."""
    in_port = F.col("status").eqNullSafe("IN_PORT").alias("in_port")
    valid_events = events.where(F.col("event_time").isNotNull())
    return valid_events.select("seq", "container_id", "event_time", in_port, *columns)


def _filter_known_containers(events: DataFrame) -> DataFrame:
    return events.where(F.col("container_id").isNotNull())


def with_port_changes(presence_events: DataFrame) -> DataFrame:
    """Add `change`: 1 if the container enters the port, -1 if it leaves, otherwise 0."""
    timeline = Timeline.of(
        _filter_known_containers(presence_events), _CONTAINER_KEY, EVENT_ORDER
    )
    in_port_flag = F.col("in_port").cast("int")
    df = timeline.scan(before=previous(in_port_flag)).rows
    return df.withColumn("change", in_port_flag - F.coalesce("before", F.lit(0))).drop(
        "before"
    )


def with_port_count(changes: DataFrame) -> DataFrame:
    """Add `in_port_count`: the running count of containers in port after each change."""
    return (
        Timeline.of(changes, [], EVENT_ORDER)
        .scan(in_port_count=total(F.col("change")))
        .rows
    )


def get_latest_presence(presence_events: DataFrame) -> DataFrame:
    """Return the latest event per container, treating null container IDs as one group."""
    return last_per_key(presence_events, _CONTAINER_KEY, EVENT_ORDER)


def with_hours_in_port(stays: DataFrame, now: Column) -> DataFrame:
    """Set `hours_in_port` to the hours between `in_port_since` and `now`."""
    return stays.withColumn("hours_in_port", units_between("in_port_since", now, HOUR))


def find_overstays(
    latest_events: DataFrame, now: Column, limit: timedelta
) -> DataFrame:
    """Return in-port containers whose latest event is more than `limit` before `now`."""
    overdue = _filter_known_containers(latest_events).where(
        F.col("in_port") & (add_duration("event_time", limit) < now)
    )
    return with_hours_in_port(
        overdue.select("container_id", F.col("event_time").alias("in_port_since")), now
    )


def compute_hourly_occupancy(events: DataFrame, limit: timedelta) -> DataFrame:
    """Count the containers in each yard, and those overstaying `limit`, at the end of each hour with events.

    Stays are not exploded into one row per hour. Each stay increments and decrements its yard's
    counts once, and only the per-yard running totals are forward-filled across hours.
    """
    deltas = materialize(_compute_occupancy_deltas(events, limit), "occupancy")
    active = F.col("active")
    hours = deltas.groupBy("hour").agg(F.max("active").alias("active"))
    # A delta in an idle hour is reported in the next active hour, so both get the same report index.
    hours = Timeline.of(hours, [], ["hour"]).scan(reports=total(active)).rows
    hours = hours.select("hour", active, (F.col("reports") - active).alias("report"))
    reports = hours.where(active == 1).select(
        "report", time_bucket_start(F.col("hour") + 1, HOUR).alias("as_of")
    )

    # Each yard has at most one row per hour here, regardless of its container count.
    yard_window = Window.partitionBy("location_code").orderBy("hour")
    end_report = F.coalesce(
        F.lead("report").over(yard_window), reports.agg(F.count("*")).scalar()
    )
    occupancy = deltas.join(hours.drop("active"), "hour").select(
        "location_code",
        "report",
        end_report.alias("until"),
        *(
            F.sum(name).over(yard_window).alias(name)
            for name in ("in_port", "overstaying")
        ),
    )
    occupied_intervals = occupancy.where(
        (F.col("in_port") > 0) & (F.col("until") > F.col("report"))
    )
    return (
        occupied_intervals.withColumn(
            "report", F.explode(F.sequence("report", F.col("until") - 1))
        )
        .join(reports, "report")
        .select("as_of", "location_code", "in_port", "overstaying")
    )


def _compute_occupancy_deltas(events: DataFrame, limit: timedelta) -> DataFrame:
    """Compute the net change in `in_port` and `overstaying` per yard and hour.

    `active` is 1 if the yard has an event in that hour.
    """
    presence_events = _filter_known_containers(
        select_presence_events(events, "location_code")
    )
    start_hour = time_bucket_index("event_time", HOUR)
    overdue_hour = time_bucket_index(add_duration("event_time", limit), HOUR)
    stays = (
        Timeline.of(presence_events, _CONTAINER_KEY, EVENT_ORDER)
        .scan(ends=following(start_hour))
        .rows
    )
    end_hour, zero = F.col("ends"), F.lit(0)
    in_port_flag = F.col("in_port").cast("int")
    overstay_flag = F.when(
        end_hour.isNull() | (overdue_hour < end_hour), in_port_flag
    ).otherwise(0)

    def make_delta(
        hour: Column, in_port: Column, overstaying: Column, active: int = 0
    ) -> Column:
        return F.struct(
            *alias_columns(
                hour=hour,
                in_port=in_port,
                overstaying=overstaying,
                active=F.lit(active),
            )
        )

    stay_deltas = F.array(
        make_delta(start_hour, in_port_flag, zero, active=1),
        make_delta(overdue_hour, zero, overstay_flag),
        make_delta(end_hour, -in_port_flag, -overstay_flag),
    )
    measures = alias_columns(
        in_port=F.sum("in_port"),
        overstaying=F.sum("overstaying"),
        active=F.max("active"),
    )
    deltas = stays.select("location_code", F.inline(stay_deltas)).where(
        F.col("hour").isNotNull()
    )
    return deltas.groupBy("location_code", "hour").agg(*measures)


def in_port_running_count(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    delay: timedelta | None = None,
) -> DataFrame:
    """Report the number of containers in port after each container event."""
    run = Run(spark, "in_port_running_count", source, options)
    table = run.table(keys=["seq"])

    def process_slice(time_slice: EventTimeSlice) -> BatchOutputs:
        time_slice.keep(get_latest_presence(time_slice.rows).where("in_port"))
        counts = with_port_count(
            time_slice.batch.cache(with_port_changes(time_slice.rows))
        )
        return {
            table: counts.where("fresh").select(
                "seq", "container_id", "event_time", "in_port_count"
            )
        }

    add_event_ordered_query(
        run, select_presence_events(run.stream(CONTAINER_EVENTS)), process_slice, delay
    )
    return run.result(table)


def port_overstays(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    limit: timedelta = DAY,
    now: datetime | None = None,
) -> DataFrame:
    """List containers in port for longer than `limit`, as of `now` or the latest event time.

    A container is inserted and triggers an alert when its overstay starts, and is deleted when it ends.
    The stored `hours_in_port` is the value at insertion; the returned value is recomputed to be current.
    """
    run = Run(spark, "port_overstays", source, options)
    alert_message = F.format_string(
        "Container %s has been in port for %.1f hours, since %s UTC",
        "container_id",
        "hours_in_port",
        format_utc("in_port_since"),
    )
    message = F.when(
        F.col(DELETED_COLUMN),
        F.format_string("Container %s no longer overstays", "container_id"),
    ).otherwise(alert_message)
    table = run.table(keys=_CONTAINER_KEY, lookup="container_id", line=message)
    presence_state = run.state("sightings", lookup="event_time")
    clock_log = run.marks("clock")

    def advance_clock(batch: Batch, prev_clock: dict) -> dict:
        max_event_time = F.greatest(
            F.max("event_time"), timestamp_literal(prev_clock.get("newest"))
        )
        timestamps = {
            "newest": max_event_time,
            "now": utc_literal(now) if now else max_event_time,
        }
        timestamps["overdue_until"] = add_duration(
            timestamps["now"], -limit - timedelta.resolution
        )
        return (
            batch.rows.agg(
                *(F.unix_micros(ts).alias(name) for name, ts in timestamps.items())
            )
            .first()
            .asDict()
        )

    def process_batch(batch: Batch) -> BatchOutputs:
        updates = batch.cache(batch.rows)
        prev_clock = clock_log.before(batch) or {}
        new_clock = (
            clock_log.record(batch, lambda: advance_clock(batch, prev_clock)) or {}
        )
        # A container with no new events only changes overstay status if the cutoff moves past its latest event.
        was_due, is_due = (
            ~is_after(F.col("event_time"), clock.get("overdue_until"))
            for clock in (prev_clock, new_clock)
        )
        recent_events = batch.stored(presence_state, updates).where(~was_due | ~is_due)
        crossed_cutoff = semi_join(
            recent_events, recent_events.where(was_due | is_due), _CONTAINER_KEY
        )
        candidates = batch.cache(get_latest_presence(updates.union(crossed_cutoff)))
        overstays = find_overstays(
            candidates, timestamp_literal(new_clock.get("now")), limit
        )
        stay_keys = [*_CONTAINER_KEY, "in_port_since"]
        existing = batch.cache(
            batch.stored_for(table, overstays, candidates, _CONTAINER_KEY)
        )
        resolved = anti_join(existing, overstays, _CONTAINER_KEY)
        return {
            table: with_deletions(anti_join(overstays, existing, stay_keys), resolved),
            presence_state: updates,
        }

    run.process(
        get_latest_presence(select_presence_events(run.stream(CONTAINER_EVENTS))),
        process_batch,
        "update",
    )
    return with_hours_in_port(
        run.result(table), timestamp_literal((clock_log.last() or {}).get("now"))
    )


def yard_hourly_occupancy(
    spark: SparkSession, source: str, *, limit: timedelta = DAY
) -> DataFrame:
    """Report hourly counts of in-port and overstaying containers per yard."""
    return compute_hourly_occupancy(read_table(spark, source, CONTAINER_EVENTS), limit)
