"""Inspection results: daily failure rates and the latest state per container."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.functions.times import DAY, SECOND, utc_date
from quayflow.operators.keyed import last_per_key
from quayflow.operators.windows import aggregate_by_window, time_window
from quayflow.sources.feeds import INSPECTION_EVENTS
from quayflow.streaming.options import BACKLOG_OPTIONS, Options
from quayflow.streaming.run import Run

# Inspection results that count as failures.
FAILED_RESULTS = ("FLAGGED", "HELD")


def has_failed() -> Column:
    """Return a predicate matching inspections with a FLAGGED or HELD result."""
    return F.col("inspection_result").isin(*FAILED_RESULTS)


def compute_daily_failure_rate(inspections: DataFrame) -> DataFrame:
    """Compute the inspection event count, failure count and failure rate per UTC day."""
    daily_counts = aggregate_by_window(
        inspections,
        time_window(DAY),
        [],
        total=F.count("*"),
        flagged=F.count_if(has_failed()),
    )
    rate = (F.col("flagged") / F.col("total")).alias("rate")
    return daily_counts.select(
        utc_date("window_start").alias("inspection_day"), "total", "flagged", rate
    )


def derive_inspection_states(inspections: DataFrame) -> DataFrame:
    """Map each inspection event with a container ID to a container state record."""
    return inspections.where(F.col("container_id").isNotNull()).select(
        "container_id",
        F.col("seq").alias("last_seq"),
        F.col("inspection_result").alias("last_inspection_result"),
        F.col("inspector_id").alias("last_inspector_id"),
        F.col("event_time").alias("last_inspection_time"),
    )


def inspection_failure_rate(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    delay: timedelta = 30 * SECOND,
) -> DataFrame:
    """Report the daily fraction of inspection events that were flagged or held."""
    run = Run(spark, "inspection_failure_rate", source, options)
    table = run.table(keys=["inspection_day"])
    run.send(
        compute_daily_failure_rate(run.timed(run.stream(INSPECTION_EVENTS), delay)),
        table,
        run.window_mode,
    )
    return run.result(table)


def latest_inspection_state(
    spark: SparkSession, source: str, options: Options = BACKLOG_OPTIONS
) -> DataFrame:
    """Upsert the last received inspection result per container and publish every update to a topic.

    Updates apply in arrival order, so a late event overwrites one with a newer event time.
    """
    run = Run(spark, "latest_inspection_state", source, options)
    table = run.table(keys=["container_id"], compacts=True)
    changes_topic = run.topic("inspection_state_changes")
    states = derive_inspection_states(run.stream(INSPECTION_EVENTS))
    run.send(last_per_key(states, ["container_id"], ["last_seq"]), table, "update")
    run.send(states, changes_topic, name="changes")
    return run.result(table)
