"""Port call metrics: dwell times and cargo handled."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.functions.numbers import ratio_half_even, truncated_div, truncated_mean
from quayflow.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    units_between,
    utc_year,
)
from quayflow.operators.joins import sum_over_ranges
from quayflow.operators.keyed import sum_per_key
from quayflow.operators.sequences import find_explicit_open_cycles, find_unclosed_cycles
from quayflow.operators.windows import (
    aggregate_by_window,
    distinct_in_window,
    move_columns_first,
    alias_columns,
    time_window,
)
from quayflow.plans.ships.reports import get_completed_calls, filter_reports, dwell_time
from quayflow.session import materialize
from quayflow.sinks.messages import DELETED_COLUMN
from quayflow.sources.feeds import CONTAINER_EVENTS, SHIP_EVENTS
from quayflow.sources.tables import read_table
from quayflow.streaming.batches import Batch, BatchOutputs
from quayflow.streaming.options import BACKLOG_OPTIONS, Options
from quayflow.streaming.ordered import EventTimeSlice, add_event_ordered_query
from quayflow.streaming.run import Run

_BITS_PER_LANE = 32


def compute_port_metrics(changelog: DataFrame, size: timedelta) -> DataFrame:
    """Aggregate distinct ships, reported containers, mean dwell time in whole hours and delays per window."""
    reports = filter_reports(changelog)
    window = time_window(size)
    facts = reports.select(
        window,
        "total_containers",
        *alias_columns(hours=dwell_time(HOUR), is_delay=F.col("event_type") == "DELAY"),
    )
    ships = distinct_in_window(reports, window, [], "ship_id")
    return aggregate_by_window(
        facts.unionByName(ships, allowMissingColumns=True),
        F.col("window"),
        [],
        total_ships=F.count("ship_id"),
        total_containers=F.sum("total_containers"),
        avg_delay_hours=truncated_mean(F.col("hours")),
        delay_count=F.count_if("is_delay"),
    )


def _berth_aggregations() -> dict[str, Column]:
    return {
        "total_arrivals": F.count_if(F.col("event_type") == "ARRIVAL"),
        "total_departures": F.count_if(F.col("event_type") == "DEPARTURE"),
        "avg_turnaround_minutes": truncated_mean(dwell_time(MINUTE)),
    }


def compute_berth_metrics(changelog: DataFrame, size: timedelta) -> DataFrame:
    """Aggregate arrivals, departures and mean dwell time in whole minutes per berth and window."""
    calls = filter_reports(changelog, "ARRIVAL", "DEPARTURE")
    return move_columns_first(
        aggregate_by_window(
            calls, time_window(size), ["berth_id"], **_berth_aggregations()
        ),
        "berth_id",
    )


def compute_yearly_berth_metrics(changelog: DataFrame) -> DataFrame:
    """Aggregate arrivals, departures and mean dwell time per berth, event type and UTC arrival year."""
    year = utc_year("arrival_time").alias("arrival_year")
    calls = filter_reports(changelog, "ARRIVAL", "DEPARTURE")
    return calls.groupBy("berth_id", "event_type", year).agg(
        *alias_columns(**_berth_aggregations())
    )


def get_completed_stays(changelog: DataFrame) -> DataFrame:
    """Return departed ships' reports that have arrival and departure times, with `actual_dwell_minutes`."""
    departed = filter_reports(changelog).where(F.col("status") == "DEPARTED")
    return departed.dropna(subset=["arrival_time", "departure_time"]).select(
        "seq",
        "ship_id",
        "ship_name",
        "berth_id",
        "flag",
        dwell_time(MINUTE).alias("actual_dwell_minutes"),
    )


def with_delay(stays: DataFrame, expected_minutes: Column) -> DataFrame:
    """Add the expected dwell time and each stay's delay relative to it, in minutes."""
    expected_minutes = expected_minutes.cast("bigint")
    return stays.withColumns(
        {
            "expected_dwell_minutes": expected_minutes,
            "delay_minutes": F.col("actual_dwell_minutes") - expected_minutes,
        }
    )


def get_crane_moves(events: DataFrame, *columns: str) -> DataFrame:
    """Return load and unload events that have a ship ID and event time, with an `is_load` flag."""
    moves = events.where(F.col("event_type").isin("LOAD", "UNLOAD"))
    is_load = (F.col("event_type") == "LOAD").alias("is_load")
    valid_moves = moves.where(
        F.col("ship_id").isNotNull() & F.col("event_time").isNotNull()
    )
    return valid_moves.select("seq", "ship_id", "event_time", is_load, *columns)


def find_turnaround_cycles(moves: DataFrame) -> DataFrame:
    """Find each ship's turnaround cycles, which open on the first load and close on the next unload."""
    return find_explicit_open_cycles(moves, ["ship_id"], F.col("is_load"))


def compute_turnaround_durations(cycles: DataFrame) -> DataFrame:
    """Return completed turnarounds with their duration in hours, rounded to two decimal places."""
    hours = ratio_half_even(
        micros_between("opened_at", "event_time"), to_micros(HOUR), digits=2
    )
    return cycles.where(F.col("opened_at").isNotNull()).select(
        F.col("seq").alias("unload_seq"),
        "ship_id",
        *alias_columns(
            load_time=F.col("opened_at"),
            unload_time=F.col("event_time"),
            turnaround_hours=hours,
        ),
    )


def aggregate_cargo_by_call(changelog: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate the loads, unloads and weight handled during each completed call, as last reported."""
    calls = materialize(get_completed_calls(changelog), "calls")
    bounds = ("arrival_time", "departure_time")

    # Range sums subtract running totals, which requires decimals to be exact. Weights are bucketed by
    # magnitude (`lane`) and scaled by a power of two to fit the decimal type. Typical weights share bucket 0.
    weight = F.col("weight_kg")
    magnitude = F.coalesce(
        F.floor((F.log2(F.abs(weight)) + 6) / _BITS_PER_LANE), F.lit(0)
    )
    sqrt_scale = F.pow(2, F.col("lane.magnitude") * _BITS_PER_LANE / 2)
    measures = {
        "loads": F.col("is_load").cast("int"),
        "unloads": (~F.col("is_load")).cast("int"),
        "scaled_kg": (weight / sqrt_scale / sqrt_scale).cast("decimal(28,20)"),
    }
    moves = get_crane_moves(events, "weight_kg").withColumn(
        "lane", F.struct("ship_id", magnitude.alias("magnitude"))
    )
    ship_magnitudes = materialize(
        moves.groupBy("ship_id").agg(
            F.collect_set("lane.magnitude").alias("magnitudes")
        ),
        "lanes",
    )
    call_buckets = calls.join(ship_magnitudes, "ship_id", "left").withColumn(
        "magnitude", F.explode_outer("magnitudes")
    )
    call_buckets = call_buckets.fillna(0, ["magnitude"]).select(
        *calls.columns, F.struct("ship_id", "magnitude").alias("lane")
    )
    totals = sum_over_ranges(
        call_buckets, moves.withColumns(measures), "lane", bounds, list(measures)
    )
    return totals.groupBy(*calls.columns).agg(
        *alias_columns(
            loads=F.sum("loads"),
            unloads=F.sum("unloads"),
            handled_kg=F.sum(
                F.col("scaled_kg").cast("double") * sqrt_scale * sqrt_scale
            ),
            moves_per_hour=(F.sum("loads") + F.sum("unloads"))
            / units_between(*bounds, HOUR),
        )
    )


def port_window_metrics(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    size: timedelta = 2 * MINUTE,
    delay: timedelta = 10 * SECOND,
) -> DataFrame:
    """Report port-wide ships, containers, mean dwell time and delays per window."""
    run = Run(spark, "port_window_metrics", source, options)
    return run.windows(
        compute_port_metrics(run.timed(run.stream(SHIP_EVENTS), delay), size)
    )


def berth_window_stats(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    size: timedelta = 2 * MINUTE,
    delay: timedelta = 5 * SECOND,
) -> DataFrame:
    """Report arrivals, departures and mean turnaround per berth and window."""
    run = Run(spark, "berth_window_stats", source, options)
    return run.windows(
        compute_berth_metrics(run.timed(run.stream(SHIP_EVENTS), delay), size),
        ["berth_id"],
    )


def berth_yearly_stats(
    spark: SparkSession, source: str, options: Options = BACKLOG_OPTIONS
) -> DataFrame:
    """Upsert yearly arrivals, departures and mean turnaround per berth."""
    run = Run(spark, "berth_yearly_stats", source, options)
    yearly_metrics = compute_yearly_berth_metrics(run.stream(SHIP_EVENTS))
    return run.upsert(yearly_metrics, ["berth_id", "event_type", "arrival_year"])


def delayed_ships(
    spark: SparkSession, source: str, options: Options = BACKLOG_OPTIONS
) -> DataFrame:
    """List departed ships whose dwell time exceeds the port average, with the delay in minutes.

    If the average is unchanged, a batch only inserts new rows. When it changes, rows for earlier
    stays are updated, inserted or deleted.
    """
    run = Run(spark, "delayed_ships", source, options)
    table = run.table(keys=["seq"], compacts=True)
    history_state = run.state("stays", lookup="actual_dwell_minutes")
    totals_state = run.state("sums", whole=True)
    dwell_minutes = F.col("actual_dwell_minutes")
    is_new = F.col("fresh")

    def mean_dwell_where(condition: Column) -> Column:
        return truncated_div(
            F.sum(F.when(condition, F.col("minutes"))),
            F.sum(F.when(condition, F.col("stays"))),
        )

    def process_batch(batch: Batch) -> BatchOutputs:
        batch_totals = batch.cache(batch.rows).agg(
            *alias_columns(minutes=F.sum(dwell_minutes), stays=F.count("*"))
        )
        totals = batch.with_stored(totals_state, batch_totals)
        previous_mean, current_mean = totals.agg(
            mean_dwell_where(~is_new), mean_dwell_where(F.lit(True))
        ).first()
        is_delayed = dwell_minutes > F.lit(current_mean)
        was_delayed = ~is_new & (dwell_minutes > F.lit(previous_mean))
        has_changed = (
            is_new & is_delayed
            if previous_mean == current_mean
            else is_delayed | was_delayed
        )
        changed = (
            batch.with_stored(history_state, batch.rows)
            .where(has_changed)
            .drop("fresh")
        )
        return {
            table: with_delay(changed, F.lit(current_mean)).withColumn(
                DELETED_COLUMN, ~is_delayed
            ),
            history_state: batch.rows,
            totals_state: sum_per_key(totals.drop("fresh"), keys=[]),
        }

    run.process(get_completed_stays(run.stream(SHIP_EVENTS)), process_batch)
    return run.result(table)


def ship_turnaround_times(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    delay: timedelta = 30 * SECOND,
) -> DataFrame:
    """Measure the hours from a ship's first container load to its next unload."""
    run = Run(spark, "ship_turnaround_times", source, options)
    table = run.table(keys=["unload_seq"])

    def process_slice(time_slice: EventTimeSlice) -> BatchOutputs:
        cycles = time_slice.shared(find_turnaround_cycles(time_slice.rows))
        time_slice.keep(find_unclosed_cycles(cycles, ["ship_id"]))
        return {table: compute_turnaround_durations(cycles)}

    add_event_ordered_query(
        run,
        get_crane_moves(run.stream(CONTAINER_EVENTS)),
        process_slice,
        delay,
        key="ship_id",
    )
    return run.result(table)


def ship_visit_cargo(spark: SparkSession, source: str) -> DataFrame:
    """Measure the containers handled and the handling rate during each port call."""
    changelog, events = (
        read_table(spark, source, feed) for feed in (SHIP_EVENTS, CONTAINER_EVENTS)
    )
    return aggregate_cargo_by_call(changelog, events)
