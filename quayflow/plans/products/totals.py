"""Windowed aggregations of cargo scans."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.functions.text import default_if_empty
from quayflow.functions.times import (
    MINUTE,
    SECOND,
    time_bucket_index,
    time_bucket_start,
    add_duration,
)
from quayflow.operators.timeline import Timeline, running_max
from quayflow.operators.windows import (
    aggregate_by_window,
    move_columns_first,
    alias_columns,
    time_window,
    with_window_bounds,
)
from quayflow.sources.feeds import PRODUCT_EVENTS
from quayflow.sources.tables import inline_table
from quayflow.streaming.batches import Batch, BatchOutputs
from quayflow.streaming.options import BACKLOG_OPTIONS, Options
from quayflow.streaming.run import Run

# Grouping columns for each level of the product hierarchy.
LEVELS = {
    "PRODUCT": ("category", "product_name", "product_id", "status"),
    "SUBCATEGORY": ("category", "product_name"),
    "CATEGORY": ("category",),
}


def aggregate_by_status(scans: DataFrame, size: timedelta) -> DataFrame:
    """Aggregate quantity, weight, and delivered and unloaded scan counts by category and window."""
    totals = aggregate_by_window(
        scans,
        time_window(size),
        ["category"],
        total_quantity=F.sum("quantity"),
        total_weight=F.sum("weight_kg"),
        delivered_count=F.count_if(F.col("status") == "DELIVERED"),
        unloaded_count=F.count_if(F.col("status") == "UNLOADED"),
        avg_weight=F.avg("weight_kg"),
    )
    return move_columns_first(totals, "category")


def aggregate_by_level(scans: DataFrame, size: timedelta) -> DataFrame:
    """Compute window totals at every hierarchy level in a single pass, using grouping sets."""
    group_columns = LEVELS["PRODUCT"]
    level = (
        F.when(F.grouping("product_id") == 0, "PRODUCT")
        .when(F.grouping("product_name") == 0, "SUBCATEGORY")
        .otherwise("CATEGORY")
    )
    aggregations = alias_columns(
        agg_level=level,
        total_qty=F.sum("quantity"),
        total_weight=F.sum("weight_kg"),
        avg_weight=F.when(level == "PRODUCT", F.avg("weight_kg")),
        event_count=F.count("*"),
    )
    windowed = scans.select(time_window(size), *group_columns, "quantity", "weight_kg")
    grouped = windowed.groupingSets(
        [["window", *keys] for keys in LEVELS.values()], "window", *group_columns
    )
    return move_columns_first(
        with_window_bounds(grouped.agg(*aggregations)), "agg_level"
    )


def aggregate_by_category(
    scans: DataFrame,
    size: timedelta,
    condition: Column | bool = True,
    **extra_aggregations: Column,
) -> DataFrame:
    """Aggregate count, quantity and weight of scans matching `condition`, by non-null category and window."""
    condition = F.lit(condition)
    totals = aggregate_by_window(
        scans.where(F.col("category").isNotNull()),
        time_window(size),
        ["category"],
        total_products=F.count_if(condition),
        total_quantity=F.sum(F.when(condition, F.col("quantity"))),
        total_weight=F.sum(F.when(condition, F.col("weight_kg"))),
        **extra_aggregations,
    )
    return move_columns_first(totals, "category")


def count_by_warehouse(scans: DataFrame, size: timedelta) -> DataFrame:
    """Return the scan count and latest event time per destination warehouse and window."""
    warehouse = default_if_empty(F.col("destination")).alias("warehouse")
    counts = aggregate_by_window(
        scans,
        time_window(size),
        [warehouse],
        event_count=F.count("*"),
        last_event_time=F.max("event_time"),
    )
    return move_columns_first(counts, "warehouse")


def with_late_flag(
    scans: DataFrame,
    size: timedelta,
    patience: timedelta,
    order_by: Sequence[str] = ("seq",),
    row_count: int | None = None,
) -> DataFrame:
    """Add `is_late`, which is true for scans that arrive after their window has closed.

    A window closes once the maximum event time seen reaches its end plus the allowed lateness
    (`patience`).
    """
    timeline = Timeline.of(scans, [], order_by, row_count).scan(
        seen=running_max(F.col("event_time"), inclusive=False)
    )
    closes_at = add_duration(
        time_bucket_start(time_bucket_index("event_time", size) + 1, size), patience
    )
    return timeline.rows.withColumn(
        "is_late", (F.col("seen") >= closes_at).eqNullSafe(True)
    ).drop("seen")


def _nullify_unused_on_time_fields(flagged: DataFrame) -> DataFrame:
    """For on-time scans, null out the columns that the aggregation does not use, to reduce cache size."""
    agg_columns = ("category", "event_time", "quantity", "weight_kg")
    other_columns = (name for name in PRODUCT_EVENTS.columns if name not in agg_columns)
    return flagged.select(
        "is_late",
        *agg_columns,
        *(F.when(F.col("is_late"), F.col(name)).alias(name) for name in other_columns),
    )


def product_status_totals(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    size: timedelta = 10 * SECOND,
    delay: timedelta = 5 * SECOND,
) -> DataFrame:
    """Aggregate quantity, weight and delivery progress by category and window."""
    run = Run(spark, "product_status_totals", source, options)
    return run.windows(
        aggregate_by_status(run.timed(run.stream(PRODUCT_EVENTS), delay), size),
        ["category"],
    )


def product_hierarchy_totals(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    size: timedelta = MINUTE,
    delay: timedelta = 2 * SECOND,
) -> DataFrame:
    """Aggregate product events per window at product, subcategory and category level."""
    run = Run(spark, "product_hierarchy_totals", source, options)
    totals = aggregate_by_level(run.timed(run.stream(PRODUCT_EVENTS), delay), size)
    return run.windows(totals, ["agg_level", *LEVELS["PRODUCT"]])


def product_category_upserts(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    size: timedelta = MINUTE,
    delay: timedelta = 5 * SECOND,
) -> DataFrame:
    """Publish category totals as keyed upserts, so that restarts and reprocessing are idempotent."""
    run = Run(spark, "product_category_upserts", source, options)
    topic = run.topic("productAgg", ["category", "window_start"])
    run.send(
        aggregate_by_category(run.timed(run.stream(PRODUCT_EVENTS), delay), size),
        topic,
        "update",
    )
    return run.result(topic)


def warehouse_throughput(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    size: timedelta = 5 * MINUTE,
    delay: timedelta = 30 * SECOND,
) -> DataFrame:
    """Count product events by destination warehouse and window."""
    run = Run(spark, "warehouse_throughput", source, options)
    counts = count_by_warehouse(run.timed(run.stream(PRODUCT_EVENTS), delay), size)
    return run.windows(counts, ["warehouse"])


def product_on_time_totals(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    size: timedelta = MINUTE,
    patience: timedelta = 5 * SECOND,
) -> DataFrame:
    """Aggregate on-time scans, and count late scans and write them to a separate table.

    Lateness is evaluated per row in arrival order. Spark's built-in watermark only advances between
    micro-batches, so the rows it drops would depend on batch boundaries.
    """
    run = Run(spark, "product_on_time_totals", source, options)
    totals_table = run.table(
        keys=["category", "window_start", "window_end"], lookup="window_start"
    )
    late_table = run.table("late_products")
    max_time_state = run.state("newest", whole=True)

    def process_batch(batch: Batch) -> BatchOutputs:
        scans = batch.with_stored(max_time_state, batch.rows)
        flagged = with_late_flag(
            scans, size, patience, ["fresh", "seq"], batch.measures["row_count"]
        ).where("fresh")
        flagged = batch.cache(_nullify_unused_on_time_fields(flagged))
        # This write populates the cache. Concurrent writes would each compute it, on different executors.
        batch.append(
            late_table, flagged.where("is_late").select(PRODUCT_EVENTS.columns)
        )
        batch_totals = aggregate_by_category(
            flagged, size, ~F.col("is_late"), late_products=F.count_if("is_late")
        )
        batch_max_time = inline_table(
            scans.sparkSession, [[batch.measures["newest"]]], "event_time timestamp"
        )
        return {
            totals_table: batch.accumulate(totals_table, batch_totals),
            max_time_state: batch.with_stored(max_time_state, batch_max_time)
            .orderBy(F.desc("event_time"))
            .limit(1)
            .drop("fresh"),
        }

    events = run.timed(run.stream(PRODUCT_EVENTS), delay=None)
    run.process_in_arrival_order(
        events,
        process_batch,
        row_count=F.count("*"),
        newest=F.max(F.unix_micros("event_time")),
    )
    return run.result(totals_table)
