"""Container counts and capacity utilization per ship."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.functions.numbers import ratio_half_away, truncated_mean
from quayflow.functions.times import MINUTE, SECOND, utc_year
from quayflow.operators.windows import (
    aggregate_by_window,
    move_columns_first,
    time_window,
)
from quayflow.plans.ships.reports import filter_reports
from quayflow.sources.feeds import SHIP_EVENTS
from quayflow.streaming.batches import Batch, BatchOutputs
from quayflow.streaming.options import BACKLOG_OPTIONS, Options
from quayflow.streaming.run import Run

# Container count thresholds: a ship is underloaded below the first and overloaded above the second.
FEW_CONTAINERS, MANY_CONTAINERS = 100, 250


def _utilization_percent() -> Column:
    containers, capacity = (
        F.col(name).cast("bigint") for name in ("total_containers", "capacity_teu")
    )
    return ratio_half_away(containers * 100, capacity, digits=2)


def _capacity_status(containers: Column, low: int, high: int) -> Column:
    return (
        F.when(containers > high, "Overloaded")
        .when(containers < low, "Underloaded")
        .otherwise("Normal")
    )


def classify_arrivals(changelog: DataFrame, low: int, high: int) -> DataFrame:
    """Return each arrival with its utilization and a capacity status based only on the container count."""
    return filter_reports(changelog, "ARRIVAL").select(
        "seq",
        "ship_id",
        "ship_name",
        "capacity_teu",
        "total_containers",
        _utilization_percent().alias("capacity_utilization_percent"),
        _capacity_status(F.col("total_containers"), low, high).alias("capacity_status"),
    )


def classify_arrival_windows(
    changelog: DataFrame, size: timedelta, low: int, high: int
) -> DataFrame:
    """Average arrival loads per ship and window, and classify them by the truncated mean container count."""
    windowed_df = aggregate_by_window(
        filter_reports(changelog, "ARRIVAL"),
        time_window(size),
        ["ship_id", "ship_name"],
        total_arrivals=F.count("*"),
        avg_containers=truncated_mean(F.col("total_containers")),
        avg_utilization_percent=F.avg(_utilization_percent()),
    )
    classified_df = windowed_df.withColumn(
        "capacity_status", _capacity_status(F.col("avg_containers"), low, high)
    )
    return move_columns_first(classified_df, "ship_id", "ship_name")


def containers_by_year(changelog: DataFrame) -> DataFrame:
    """Sum reported containers per ship and UTC year, across all event types."""
    grouped = filter_reports(changelog).groupBy(
        "ship_id", utc_year("event_time").alias("event_year")
    )
    return grouped.agg(F.sum("total_containers").alias("total_containers"))


def containers_by_window(
    changelog: DataFrame, size: timedelta, *, by_year: bool
) -> DataFrame:
    """Sum reported containers per ship and window, also grouping by `event_year` if `by_year` is set."""
    year = F.when(F.lit(by_year), utc_year("event_time")).alias("event_year")
    totals_df = aggregate_by_window(
        filter_reports(changelog),
        time_window(size),
        ["ship_id", year],
        total_container=F.sum("total_containers"),
    )
    return totals_df.select(F.lit(size // SECOND).alias("window_seconds"), "*")


def arrival_capacity_status(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    low: int = FEW_CONTAINERS,
    high: int = MANY_CONTAINERS,
) -> DataFrame:
    """Classify the load of every arriving ship."""
    run = Run(spark, "arrival_capacity_status", source, options)
    return run.append(classify_arrivals(run.stream(SHIP_EVENTS), low, high))


def ship_capacity_windows(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    size: timedelta = 5 * MINUTE,
    low: int = FEW_CONTAINERS,
    high: int = MANY_CONTAINERS,
    delay: timedelta = 5 * SECOND,
) -> DataFrame:
    """Classify arriving ships as overloaded, underloaded or normal in each window."""
    run = Run(spark, "ship_capacity_windows", source, options)
    changelog = run.timed(run.stream(SHIP_EVENTS), delay)
    return run.windows(
        classify_arrival_windows(changelog, size, low, high), ["ship_id", "ship_name"]
    )


def ship_yearly_containers(
    spark: SparkSession, source: str, options: Options = BACKLOG_OPTIONS
) -> DataFrame:
    """Keep a running total of reported containers per ship and year."""
    run = Run(spark, "ship_yearly_containers", source, options)
    return run.upsert(
        containers_by_year(run.stream(SHIP_EVENTS)), ["ship_id", "event_year"]
    )


def ship_container_windows(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    size: timedelta = MINUTE,
    yearly_size: timedelta = 30 * SECOND,
    delay: timedelta = MINUTE,
) -> DataFrame:
    """Write each ship's container totals to two outputs: by window, and by year and shorter window."""
    run = Run(spark, "ship_container_windows", source, options)
    window_table = run.table("ship_window_totals", ["window_start", "ship_id"])
    yearly_table = run.table(
        "ship_yearly_window_totals", ["window_start", "ship_id", "event_year"]
    )

    def process_batch(batch: Batch) -> BatchOutputs:
        totals_df = batch.cache(batch.rows)
        has_year = F.col("event_year").isNotNull()
        return {
            window_table: totals_df.where(~has_year),
            yearly_table: totals_df.where(has_year),
        }

    changelog = run.timed(run.stream(SHIP_EVENTS), delay)
    combined_df = containers_by_window(changelog, size, by_year=False).unionByName(
        containers_by_window(changelog, yearly_size, by_year=True)
    )
    run.process(combined_df, process_batch, run.window_mode)
    run.execute()
    return window_table.read().unionByName(yearly_table.read())
