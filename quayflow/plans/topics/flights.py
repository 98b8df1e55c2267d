"""Parsing and aggregation of the raw flight feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.functions.times import SECOND
from quayflow.operators.windows import (
    aggregate_by_window,
    move_columns_first,
    time_window,
)
from quayflow.sources.payloads import Field, decode_lenient
from quayflow.streaming.options import BACKLOG_OPTIONS, Options
from quayflow.streaming.run import Run

FLIGHT_TOPIC = "flight"

FLIGHT_REPORT_FIELDS = (
    Field("flight", "string"),
    Field("airline", "string"),
    Field("altitude", "int"),
    Field("speed", "int"),
    Field("status", "string"),
    Field("event_time", "timestamp", "timestamp"),
)


def parse_flight_reports(df: DataFrame) -> DataFrame:
    """Parse raw flight messages into typed reports. Unparsable values become null."""
    return decode_lenient(df, FLIGHT_REPORT_FIELDS).select(
        "seq", *(field.column for field in FLIGHT_REPORT_FIELDS)
    )


def count_flights(reports_df: DataFrame, size: timedelta) -> DataFrame:
    """Count all reports and those with a non-null `flight`, per airline and window."""
    counts_df = aggregate_by_window(
        reports_df,
        time_window(size),
        ["airline"],
        flight_count=F.count("*"),
        named_flight_count=F.count("flight"),
    )
    return move_columns_first(counts_df, "airline")


def flight_feed_ingest(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    topic: str = FLIGHT_TOPIC,
) -> DataFrame:
    """Decode the raw flight feed into typed rows, tolerating malformed messages and fields."""
    run = Run(spark, "flight_feed_ingest", source, options)
    return run.append(parse_flight_reports(run.messages(topic)))


def airline_flight_counts(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    topic: str = FLIGHT_TOPIC,
    size: timedelta = 5 * SECOND,
    delay: timedelta = 5 * SECOND,
) -> DataFrame:
    """Count flight reports per airline and window, directly from the raw feed."""
    run = Run(spark, "airline_flight_counts", source, options)
    reports_df = run.timed(parse_flight_reports(run.messages(topic)), delay)
    return run.windows(count_flights(reports_df, size), ["airline"])
