"""Container dwell times, turnaround times and overdue delivery alerts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    to_micros,
    add_duration,
    units_between,
    format_utc,
)
from quayflow.operators.joins import interval_join, many_to_many_join
from quayflow.operators.sequences import find_missed_deadlines, find_pending_deadlines
from quayflow.operators.timeline import Timeline, following, total
from quayflow.operators.windows import aggregate_by_window, alias_columns, time_window
from quayflow.sources.feeds import CONTAINER_EVENTS
from quayflow.sources.tables import read_table
from quayflow.streaming.batches import Batch, BatchOutputs
from quayflow.streaming.options import BACKLOG_OPTIONS, Options
from quayflow.streaming.ordered import EventTimeSlice, add_event_ordered_query
from quayflow.streaming.progress import ProgressLog, is_after
from quayflow.streaming.run import Run

_CONTAINER_KEY = ["container_id"]
_PAIR_GROUP_KEYS = ["window_start", "window_end", "yard", "move"]

# The percentile rank error is at most 1 / accuracy of a yard's dwell count.
_PERCENTILE_ACCURACY = 2_000


def select_moves_and_deliveries(events: DataFrame, *move_types: str) -> DataFrame:
    """Select move and delivery events that have a non-null container ID and event time.

    `move` is derived from the event type and `delivered` from the status, so an event can be both.
    """
    move = F.when(F.col("event_type").isin(*move_types), F.col("event_type"))
    is_delivered = F.col("status").eqNullSafe("DELIVERED")
    return (
        events.where(
            F.col("container_id").isNotNull() & F.col("event_time").isNotNull()
        )
        .where(F.col("event_type").isin(*move_types) | is_delivered)
        .select(
            "seq",
            "container_id",
            "event_time",
            *alias_columns(
                yard=F.col("location_code"), move=move, delivered=is_delivered
            ),
        )
    )


def join_moves_to_deliveries(
    events: DataFrame, move_type: str, max_gap: timedelta | None = None
) -> DataFrame:
    """Join each `move_type` event to every later delivery of its container and add the elapsed seconds."""
    moves_and_deliveries = select_moves_and_deliveries(events, move_type)
    moves = moves_and_deliveries.where(F.col("move").isNotNull()).drop(
        "move", "delivered"
    )
    deliveries = moves_and_deliveries.where("delivered").select(
        "container_id",
        *alias_columns(delivered_seq=F.col("seq"), delivered_at=F.col("event_time")),
    )
    id_cols = ("seq", "delivered_seq")
    if max_gap is None:
        pairs = many_to_many_join(moves, deliveries, _CONTAINER_KEY, id_cols)
    else:
        half_gap = max_gap // 2
        centred_moves = moves.withColumn(
            "middle", add_duration("event_time", max_gap - half_gap)
        )
        pairs = interval_join(
            centred_moves,
            deliveries,
            "container_id",
            ("middle", "delivered_at"),
            id_cols,
            half_gap,
        )
    pairs = pairs.where(F.col("delivered_at") > F.col("event_time"))
    elapsed_seconds = units_between("event_time", "delivered_at", SECOND).alias(
        "seconds"
    )
    return pairs.select(
        "seq", "delivered_seq", "container_id", "yard", "event_time", elapsed_seconds
    )


def aggregate_delivery_pairs(
    events: DataFrame, size: timedelta, limit: timedelta, is_new: Column
) -> DataFrame:
    """Aggregate pairs of a move and a later delivery by yard, window and move type.

    Returns the pair count (`pairs`), total elapsed microseconds (`gaps`) and number of pairs that
    exceed `limit` (`delayed`). Only pairs with at least one event matching `is_new` are counted.

    The pairs are never materialized. Reverse running sums give each move the count and summed
    timestamps of later deliveries. Each delivery also emits a marker `limit` before its event
    time, so a pair is delayed exactly when the move precedes that marker.
    """
    event_micros = F.unix_micros("event_time")
    is_new_event = F.col("new")
    roles = F.when(~F.col("delivered"), F.lit(["move"])).otherwise(
        F.lit(["delay", "delivery", "move"])
    )
    role = F.col("role")
    markers = (
        events.withColumn("new", is_new)
        .withColumn("role", F.explode(roles))
        .where((role != "move") | F.col("move").isNotNull())
        .withColumn(
            "at", event_micros - F.when(role == "delay", to_micros(limit)).otherwise(0)
        )
    )
    decimal_micros = event_micros.cast("decimal(19,0)")
    measures = {
        "pairs": (role == "delivery").cast("int"),
        "times": F.when(role == "delivery", decimal_micros),
        "delayed": (role == "delay").cast("int"),
    }
    # "move" sorts last on timestamp ties, so its sums only include strictly later markers.
    reverse_sums = Timeline.of(markers, _CONTAINER_KEY, ["at", "role", "seq"]).scan(
        **{
            f"all_{name}": total(value, backward=True)
            for name, value in measures.items()
        },
        **{
            f"new_{name}": total(F.when(is_new_event, value), backward=True)
            for name, value in measures.items()
        },
    )
    moves = reverse_sums.rows.withColumns(
        {
            name: F.when(is_new_event, F.col(f"all_{name}")).otherwise(
                F.col(f"new_{name}")
            )
            for name in measures
        }
    )
    return aggregate_by_window(
        moves.where((role == "move") & (F.col("pairs") > 0)),
        time_window(size),
        ["yard", "move"],
        pairs=F.sum("pairs"),
        gaps=F.sum(F.col("times") - F.col("pairs") * decimal_micros),
        delayed=F.sum("delayed"),
    )


def compute_delivery_metrics(totals: DataFrame) -> DataFrame:
    """Compute delivery metrics from the output of `aggregate_delivery_pairs`.

    Unloads yield mean dwell time and percent delayed. Loads yield mean turnaround time.
    """
    mean_seconds = F.col("gaps").cast("double") / F.col("pairs") / to_micros(SECOND)
    delay_percent = F.col("delayed") * 100.0 / F.col("pairs")
    metrics = F.when(
        F.col("move") == "LOAD", F.create_map(F.lit("TURNAROUND"), mean_seconds)
    ).otherwise(
        F.create_map(
            F.lit("AVG_DWELL"), mean_seconds, F.lit("DELAY_PERCENT"), delay_percent
        )
    )
    df = totals.select("*", F.explode(metrics).alias("metric", "metric_value"))
    return df.select("metric", "yard", "window_start", "window_end", "metric_value")


def estimate_dwell_percentiles(events: DataFrame) -> DataFrame:
    """Estimate per-yard percentiles of dwell time, in seconds from an unload to the next delivery."""
    unloads_and_deliveries = select_moves_and_deliveries(events, "UNLOAD")
    # An event can be both a move and a delivery. Its move row sorts after all deliveries with the
    # same timestamp, including its own.
    markers = unloads_and_deliveries.withColumn(
        "as_move", F.explode(F.lit([False, True]))
    ).where(
        F.when(F.col("as_move"), F.col("move").isNotNull()).otherwise(
            F.col("delivered")
        )
    )
    timeline = Timeline.of(markers, _CONTAINER_KEY, ["event_time", "as_move", "seq"])
    df = timeline.scan(
        delivered_at=following(F.when(~F.col("as_move"), F.col("event_time")))
    ).rows
    dwells = df.where(F.col("as_move") & F.col("delivered_at").isNotNull())
    dwell_seconds = units_between("event_time", "delivered_at", SECOND)
    quantiles = F.percentile_approx(
        dwell_seconds, [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY
    )
    return dwells.groupBy("yard").agg(
        *alias_columns(
            dwell_count=F.count("*"),
            p50_seconds=quantiles[0],
            p90_seconds=quantiles[1],
            p99_seconds=quantiles[2],
        )
    )


def with_delivery_deadlines(events: DataFrame, timeout: timedelta) -> DataFrame:
    """Select events with a non-null event time and add a `deadline` to each LOAD.

    Only LOAD and DELIVERED events keep their container ID. Other events only advance event time.
    """
    event_type = F.col("event_type")
    container_id = F.when(event_type.isin("LOAD", "DELIVERED"), F.col("container_id"))
    deadline = F.when(event_type == "LOAD", add_duration("event_time", timeout))
    valid_events = events.where(F.col("event_time").isNotNull())
    return valid_events.select(
        "seq",
        "event_time",
        *alias_columns(container_id=container_id, deadline=deadline),
    )


def find_overdue_loads(events: DataFrame, watermark: Column) -> DataFrame:
    """Return loads with no delivery or repeat load by their deadline, once `watermark` has reached it."""
    return find_missed_deadlines(
        events.where(F.col("container_id").isNotNull()), _CONTAINER_KEY, watermark
    ).select(
        F.col("seq").alias("load_seq"),
        "container_id",
        F.col("event_time").alias("load_time"),
        "deadline",
    )


def undelivered_container_alerts(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    timeout: timedelta = DAY,
    delay: timedelta = 30 * SECOND,
) -> DataFrame:
    """Alert once on each loaded container that is not delivered within `timeout`.

    Events from any container advance the watermark, so containers with no further events also time out.
    """
    run = Run(spark, "undelivered_container_alerts", source, options)
    alert_message = F.format_string(
        "Container %s, loaded at %s UTC, was not delivered in time",
        "container_id",
        format_utc("load_time"),
    )
    table = run.table(keys=["load_seq"], line=alert_message)

    def process_slice(time_slice: EventTimeSlice) -> BatchOutputs:
        time_slice.keep(
            find_pending_deadlines(time_slice.rows, _CONTAINER_KEY, time_slice.horizon)
        )
        return {table: find_overdue_loads(time_slice.rows, time_slice.horizon)}

    events = with_delivery_deadlines(run.stream(CONTAINER_EVENTS), timeout)
    add_event_ordered_query(
        run, events, process_slice, delay, key="container_id", deadline="deadline"
    )
    return run.result(table)


def yard_delivery_kpis(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    size: timedelta = MINUTE,
    limit: timedelta = DAY,
    delay: timedelta = 10 * SECOND,
) -> DataFrame:
    """Report mean dwell, mean turnaround and the percentage of delayed deliveries per yard and minute.

    A delivery matches earlier moves regardless of their age, so it updates those moves' windows.
    """
    run = Run(spark, "yard_delivery_kpis", source, options)
    table = run.table(keys=["metric", "yard", "window_start"], compacts=True)
    event_state = run.state("steps", lookup="container_id")
    totals_state = run.state("pair-totals", _PAIR_GROUP_KEYS, lookup="window_start")
    late_table = run.table("yard_delivery_kpis_late_rows")
    progress = ProgressLog(run.marks("progress"), delay)

    def process_batch(batch: Batch) -> BatchOutputs:
        prev_progress = progress.before(batch)
        is_late = ~is_after(
            F.col("event_time"), prev_progress.settled if options.live else None
        )
        new_events = batch.append(event_state, batch.rows.where(~is_late))
        progress.after(batch, prev_progress, new_events)
        stored_events = batch.stored_for(
            event_state, new_events, new_events, _CONTAINER_KEY
        )
        events = new_events.withColumn("fresh", F.lit(True)).union(
            stored_events.withColumn("fresh", F.lit(False))
        )
        totals = batch.cache(
            batch.accumulate(
                totals_state,
                aggregate_delivery_pairs(events, size, limit, F.col("fresh")),
            )
        )
        late_outputs = {late_table: batch.rows.where(is_late)} if options.live else {}
        return {
            totals_state: totals,
            table: compute_delivery_metrics(totals),
            **late_outputs,
        }

    run.process(
        select_moves_and_deliveries(run.stream(CONTAINER_EVENTS), "LOAD", "UNLOAD"),
        process_batch,
    )
    return run.result(table)


def container_dwell_pairs(
    spark: SparkSession, source: str, *, max_gap: timedelta | None = None
) -> DataFrame:
    """Pair every unload with each later delivery of its container."""
    pairs = join_moves_to_deliveries(
        read_table(spark, source, CONTAINER_EVENTS), "UNLOAD", max_gap
    )
    return pairs.withColumnsRenamed(
        {"seq": "unload_seq", "event_time": "unload_time", "seconds": "dwell_seconds"}
    )


def container_turnaround_pairs(
    spark: SparkSession, source: str, *, max_gap: timedelta | None = None
) -> DataFrame:
    """Pair every load with each later delivery of its container."""
    pairs = join_moves_to_deliveries(
        read_table(spark, source, CONTAINER_EVENTS), "LOAD", max_gap
    )
    return pairs.withColumnsRenamed(
        {"seq": "load_seq", "event_time": "load_time", "seconds": "turnaround_seconds"}
    )


def approx_dwell_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the p50, p90 and p99 unload-to-delivery times per yard."""
    return estimate_dwell_percentiles(read_table(spark, source, CONTAINER_EVENTS))
