"""The metrics and alerts topics consumed by the port's dashboards.

Each input feed runs in its own streaming query, so an idle feed does not block the others.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.functions.times import DAY, HOUR, MINUTE, SECOND, time_bucket_start
from quayflow.operators.sequences import find_missed_deadlines, find_pending_deadlines
from quayflow.operators.windows import alias_columns
from quayflow.plans.inspections.results import compute_daily_failure_rate, has_failed
from quayflow.plans.landside.shifts import advance_shifts, select_shift_events
from quayflow.plans.landside.trucks import (
    TRIP_TIMEOUT,
    advance_trips,
    select_road_events,
)
from quayflow.plans.products.totals import count_by_warehouse
from quayflow.sinks.outputs import Topic
from quayflow.sources.feeds import (
    INSPECTION_EVENTS,
    PRODUCT_EVENTS,
    STAFF_EVENTS,
    TRUCK_EVENTS,
)
from quayflow.streaming.batches import BatchOutputs
from quayflow.streaming.options import BACKLOG_OPTIONS, Options
from quayflow.streaming.ordered import EventTimeSlice, add_event_ordered_query
from quayflow.streaming.run import Run

METRICS_TOPIC = "analytics_agg"
ALERTS_TOPIC = "analytics_alerts"

_DELAY = 30 * SECOND
_THROUGHPUT_WINDOW = 5 * MINUTE

# Message key columns for each metric, so that later messages can upsert earlier ones.
_METRIC_KEYS = {
    "throughput": ("warehouse", "window_start"),
    "inspection_failure_rate": ("inspection_day",),
    "shift_duration": ("end_seq",),
    "dwell_time": ("arrival_seq",),
}


def inspection_alerts(inspections: DataFrame) -> DataFrame:
    """Return an alert for each inspection event that flags or holds a container."""
    return inspections.where(has_failed()).select(
        *alias_columns(alert=F.lit("inspection_flag"), source_seq=F.col("seq")),
        "container_id",
        "inspection_id",
        "inspection_result",
        *alias_columns(details=F.col("notes"), alert_time=F.col("event_time")),
    )


def missing_arrival_alerts(
    road_events: DataFrame, horizon: Column, timeout: timedelta
) -> DataFrame:
    """Return an alert for each departure from `select_road_events` with no next event by its deadline."""
    details = F.lit(f"No arrival seen within {timeout / HOUR:g}h of departure")
    return find_missed_deadlines(road_events, ["container_id"], horizon).select(
        *alias_columns(alert=F.lit("missing_arrival"), source_seq=F.col("seq")),
        "container_id",
        *alias_columns(details=details, alert_time=F.col("deadline")),
    )


def _add_metrics(
    run: Run, size: timedelta, timeout: timedelta, delay: timedelta
) -> dict[str, Topic]:
    """Register the four metric queries and return their sinks, keyed by metric name."""
    sinks = {
        metric: run.topic(METRICS_TOPIC, ["metric", *keys], part=metric)
        for metric, keys in _METRIC_KEYS.items()
    }

    def build_outputs(metric: str, df: DataFrame) -> BatchOutputs:
        return {sinks[metric]: df.select(F.lit(metric).alias("metric"), "*")}

    def add_windowed_query(metric: str, aggregates: DataFrame) -> None:
        run.process(
            aggregates,
            lambda batch: build_outputs(metric, batch.rows),
            run.window_mode,
            metric,
        )

    def add_duration_query(
        metric: str,
        key: str,
        df: DataFrame,
        advance: Callable[[EventTimeSlice], DataFrame],
    ) -> None:
        add_event_ordered_query(
            run,
            df,
            lambda time_slice: build_outputs(metric, advance(time_slice)),
            delay,
            key=key,
            name=metric,
        )

    add_duration_query(
        "dwell_time",
        "container_id",
        select_road_events(run.stream(TRUCK_EVENTS), timeout),
        advance_trips,
    )
    add_duration_query(
        "shift_duration",
        "staff_id",
        select_shift_events(run.stream(STAFF_EVENTS)),
        advance_shifts,
    )
    add_windowed_query(
        "throughput",
        count_by_warehouse(run.timed(run.stream(PRODUCT_EVENTS), delay), size),
    )
    add_windowed_query(
        "inspection_failure_rate",
        compute_daily_failure_rate(run.timed(run.stream(INSPECTION_EVENTS), delay)),
    )
    return sinks


def _add_alerts(run: Run, timeout: timedelta, delay: timedelta) -> tuple[Topic, Topic]:
    """Register the two alert queries and return their sinks."""
    keys = ["alert", "source_seq"]
    inspection_sink, missing_arrival_sink = (
        run.topic(ALERTS_TOPIC, keys, part=part)
        for part in ("inspection_flag", "missing_arrival")
    )

    def process_slice(time_slice: EventTimeSlice) -> BatchOutputs:
        time_slice.keep(
            find_pending_deadlines(
                time_slice.rows, ["container_id"], time_slice.horizon
            )
        )
        return {
            missing_arrival_sink: missing_arrival_alerts(
                time_slice.rows, time_slice.horizon, timeout
            )
        }

    road_events = select_road_events(run.stream(TRUCK_EVENTS), timeout)
    add_event_ordered_query(
        run,
        road_events,
        process_slice,
        delay,
        key="container_id",
        deadline="deadline",
        name="missing_arrival",
    )
    run.send(
        inspection_alerts(run.stream(INSPECTION_EVENTS)),
        inspection_sink,
        name="inspection_flag",
    )
    return inspection_sink, missing_arrival_sink


def port_kpi_feed(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    size: timedelta = _THROUGHPUT_WINDOW,
    timeout: timedelta = TRIP_TIMEOUT,
    delay: timedelta = _DELAY,
) -> DataFrame:
    """Publish warehouse throughput, inspection failure rate, shift duration and dwell time to one topic.

    Messages keep each metric's own schema. The returned DataFrame normalises them to entity, time
    and value columns.
    """
    run = Run(spark, "port_kpi_feed", source, options)
    sinks = _add_metrics(run, size, timeout, delay)
    run.execute()
    day_start = time_bucket_start(F.unix_date("inspection_day").cast("bigint"), DAY)
    projections = {
        "throughput": ("warehouse", "last_event_time", "event_count"),
        "inspection_failure_rate": (F.lit(None), day_start, "rate"),
        "shift_duration": ("staff_id", "end_time", "duration_seconds"),
        "dwell_time": ("container_id", "arrival_time", "dwell_seconds"),
    }
    metric_dfs = (
        sinks[metric].read().select("metric", *columns)
        for metric, columns in projections.items()
    )
    return reduce(DataFrame.union, metric_dfs).toDF(
        "metric", "entity", "metric_time", "metric_value"
    )


def port_alert_feed(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    timeout: timedelta = TRIP_TIMEOUT,
    delay: timedelta = _DELAY,
) -> DataFrame:
    """Publish alerts for failed inspections and missing truck arrivals to one topic."""
    run = Run(spark, "port_alert_feed", source, options)
    inspection_sink, missing_arrival_sink = _add_alerts(run, timeout, delay)
    run.execute()
    return inspection_sink.read().unionByName(
        missing_arrival_sink.read(), allowMissingColumns=True
    )


def port_analytics(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    size: timedelta = _THROUGHPUT_WINDOW,
    timeout: timedelta = TRIP_TIMEOUT,
    delay: timedelta = _DELAY,
) -> DataFrame:
    """Run the metric and alert feeds together, and count messages by topic and kind."""
    run = Run(spark, "port_analytics", source, options)
    outputs = {
        (METRICS_TOPIC, "metric"): _add_metrics(run, size, timeout, delay).values(),
        (ALERTS_TOPIC, "alert"): _add_alerts(run, timeout, delay),
    }
    run.execute()
    message_dfs = (
        sink.read().select(*alias_columns(topic=F.lit(topic), kind=F.col(kind_column)))
        for (topic, kind_column), sinks in outputs.items()
        for sink in sinks
    )
    return (
        reduce(DataFrame.union, message_dfs)
        .groupBy("topic", "kind")
        .agg(F.count("*").alias("messages"))
    )
