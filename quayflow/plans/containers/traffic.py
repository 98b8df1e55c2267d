"""Port and yard throughput, event spikes and congestion."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.functions.times import DAY, MINUTE, SECOND, utc_date, format_utc
from quayflow.operators.windows import aggregate_by_window, time_window
from quayflow.sources.feeds import CONTAINER_EVENTS
from quayflow.streaming.options import BACKLOG_OPTIONS, Options
from quayflow.streaming.run import Run

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
_SKETCH_BITS = 14


def count_event_types(
    events: DataFrame, size: timedelta, slide: timedelta | None = None
) -> DataFrame:
    """Count events per window and event type."""
    return aggregate_by_window(
        events, time_window(size, slide), ["event_type"], total_events=F.count("*")
    )


def flag_spikes(
    events: DataFrame, size: timedelta, slide: timedelta, limit: int
) -> DataFrame:
    """Count events per sliding window and type, setting `is_spike` when the count exceeds `limit`."""
    counts = count_event_types(events, size, slide)
    return counts.withColumn("is_spike", F.col("total_events") > limit)


def find_congested_yards(
    events: DataFrame, size: timedelta, slide: timedelta, limit: int
) -> DataFrame:
    """Return the sliding windows in which a yard's event count exceeds `limit`."""
    yard_events = events.where(F.col("location_code").isNotNull())
    counts = aggregate_by_window(
        yard_events,
        time_window(size, slide),
        ["location_code"],
        event_count=F.count("*"),
    )
    return counts.where(F.col("event_count") > limit)


def estimate_yard_traffic(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct containers and ships per yard and UTC day."""

    def estimate_distinct(col_name: str) -> Column:
        # Hash the values because the sketch ignores empty strings, which are valid IDs here.
        hashed = F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name))
        sketch = F.hll_sketch_agg(hashed, _SKETCH_BITS)
        # Union the sketch with itself so the estimate depends only on its registers, not on insertion order.
        return F.hll_sketch_estimate(F.hll_union(sketch, sketch))

    daily_counts = aggregate_by_window(
        events,
        time_window(DAY),
        ["location_code"],
        event_count=F.count("*"),
        approx_containers=estimate_distinct("container_id"),
        approx_ships=estimate_distinct("ship_id"),
    )
    event_day = utc_date("window_start").alias("event_day")
    return daily_counts.select(
        "location_code", event_day, "event_count", "approx_containers", "approx_ships"
    )


def container_throughput(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    size: timedelta = MINUTE,
    delay: timedelta = 10 * SECOND,
) -> DataFrame:
    """Count container events per type and minute."""
    run = Run(spark, "container_throughput", source, options)
    events = run.timed(run.stream(CONTAINER_EVENTS), delay)
    return run.windows(count_event_types(events, size), ["event_type"])


def container_event_spikes(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    size: timedelta = MINUTE,
    slide: timedelta = 10 * SECOND,
    limit: int = 500,
    delay: timedelta = 10 * SECOND,
) -> DataFrame:
    """Flag spikes per event type in sliding windows. Windows without a spike are also reported."""
    run = Run(spark, "container_event_spikes", source, options)
    events = run.timed(run.stream(CONTAINER_EVENTS), delay)
    return run.windows(flag_spikes(events, size, slide, limit), ["event_type"])


def yard_congestion_alerts(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    size: timedelta = 10 * MINUTE,
    slide: timedelta = MINUTE,
    limit: int = 10,
    delay: timedelta = 30 * SECOND,
) -> DataFrame:
    """Alert on yards with more than `limit` events in a sliding window, across all types and containers."""
    run = Run(spark, "yard_congestion_alerts", source, options)
    events = run.timed(run.stream(CONTAINER_EVENTS), delay)
    alert_message = F.format_string(
        "Yard %s is congested: %d events in the window ending %s UTC",
        "location_code",
        "event_count",
        format_utc("window_end"),
    )
    return run.windows(
        find_congested_yards(events, size, slide, limit),
        ["location_code"],
        alert_message,
    )


def approx_yard_traffic(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    delay: timedelta | None = None,
) -> DataFrame:
    """Estimate distinct containers and ships per yard and day using fixed-size state."""
    run = Run(spark, "approx_yard_traffic", source, options)
    events = run.timed(run.stream(CONTAINER_EVENTS), delay)
    return run.upsert(estimate_yard_traffic(events), ["location_code", "event_day"])
