"""Daily mall sales from point-of-sale receipts that may arrive late or be duplicated."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayflow.functions.times import utc_date, utc_midnight
from quayflow.operators.keyed import last_per_key
from quayflow.operators.windows import alias_columns
from quayflow.session import materialize
from quayflow.sources.feeds import MALL_RECEIPTS
from quayflow.sources.tables import read_table
from quayflow.streaming.batches import Batch, BatchOutputs
from quayflow.streaming.options import BACKLOG_OPTIONS, Options
from quayflow.streaming.run import Run

# Maps each aggregation level to its output table and grouping column.
LEVELS = {
    "SHOP": ("shop_aggregates", "shop_number"),
    "FLOOR": ("floor_aggregates", "floor_number"),
}

_SHOP_DAY_KEYS = ("txn_day", "shop_number")
_TOTAL_COLUMNS = ("total_transactions", "total_amount")


def deduplicate_receipts(receipts: DataFrame) -> DataFrame:
    """Deduplicate receipts by `seq` and add `txn_day`, the local date at the point of sale."""
    txn_day = F.col("transaction_date").cast("date").alias("txn_day")
    projected = receipts.select(
        "seq",
        "received_at",
        txn_day,
        "floor_number",
        "shop_number",
        "transaction_amount",
    )
    return projected.dropDuplicates(["seq"])


def aggregate_daily_sales(receipts: DataFrame) -> DataFrame:
    """Aggregate daily transaction counts and amounts per shop number and per floor."""
    units_by_level = F.create_map(
        *(
            expr
            for level, (_, unit_column) in LEVELS.items()
            for expr in (F.lit(level), unit_column)
        )
    )
    exploded = deduplicate_receipts(receipts).select(
        "*", F.explode(units_by_level).alias("agg_level", "unit_number")
    )
    return exploded.groupBy("agg_level", "txn_day", "unit_number").agg(
        *alias_columns(
            total_transactions=F.count("*"), total_amount=F.sum("transaction_amount")
        )
    )


def aggregate_daily_loads(receipts: DataFrame) -> DataFrame:
    """Aggregate the transaction count and amount that each `load_day` adds per shop and transaction day."""
    return (
        deduplicate_receipts(receipts)
        .groupBy(utc_date("received_at").alias("load_day"), *_SHOP_DAY_KEYS)
        .agg(
            *alias_columns(
                added_transactions=F.count("*"),
                added_amount=F.sum("transaction_amount"),
            )
        )
    )


def compute_restatements(
    loads: DataFrame, previous_entries: DataFrame | None = None
) -> DataFrame:
    """Compute how each load changes the daily shop totals, continuing from the log's `previous_entries`."""
    if previous_entries is not None:
        opening_totals = last_per_key(previous_entries, _SHOP_DAY_KEYS, ["load_day"])
        loads = loads.union(
            opening_totals.select(F.lit(None), *_SHOP_DAY_KEYS, *_TOTAL_COLUMNS)
        )
    # Each window partition has one row per load, regardless of the number of receipts.
    running_window = Window.partitionBy(*_SHOP_DAY_KEYS).orderBy("load_day")
    return loads.select(
        "load_day",
        *_SHOP_DAY_KEYS,
        F.when(F.row_number().over(running_window) == 1, "INSERT")
        .otherwise("UPDATE")
        .alias("change_kind"),
        "added_transactions",
        F.sum("added_transactions").over(running_window).alias("total_transactions"),
        F.sum("added_amount").over(running_window).alias("total_amount"),
    ).where(F.col("load_day").isNotNull())


def mall_daily_sales(
    spark: SparkSession, source: str, options: Options = BACKLOG_OPTIONS
) -> DataFrame:
    """Upsert daily sales per shop and per floor into two keyed tables.

    Every receipt's `seq` is retained in streaming state, so duplicates are detected however late they arrive.
    """
    run = Run(spark, "mall_daily_sales", source, options)
    tables = {
        level: run.table(name, ["txn_day", unit_column], compacts=True)
        for level, (name, unit_column) in LEVELS.items()
    }

    def process_batch(batch: Batch) -> BatchOutputs:
        updates = batch.cache(batch.rows)
        return {
            table: updates.where(F.col("agg_level") == level)
            .drop("agg_level")
            .toDF(*table.keys, *_TOTAL_COLUMNS)
            for level, table in tables.items()
        }

    receipts = run.stream(MALL_RECEIPTS).where(
        F.col("topic").isin(*run.topics_of(MALL_RECEIPTS))
    )
    run.process(aggregate_daily_sales(receipts), process_batch, "update")
    run.execute()
    shops, floors = (
        table.read().select(F.lit(level), "*") for level, table in tables.items()
    )
    return shops.union(floors).toDF(
        "agg_level", "txn_day", "unit_number", *_TOTAL_COLUMNS
    )


def mall_late_day_restatement(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    through: date | None = None,
) -> DataFrame:
    """Merge each daily load of receipts into the shop totals and log the changes.

    A run processes loads from the last logged load day, which may have been incomplete, up to and
    including `through`. It writes totals rather than increments and writes the log last, so reruns
    and retries after a failure are idempotent.
    """
    run = Run(spark, "mall_late_day_restatement", source, options)
    totals = run.table("shop_totals", _SHOP_DAY_KEYS, compacts=True)
    log = run.table("shop_restatements", ["load_day", *_SHOP_DAY_KEYS])
    receipts = read_table(spark, source, MALL_RECEIPTS)
    if through:
        receipts = receipts.where(
            F.col("received_at") < utc_midnight(through + timedelta(days=1))
        )

    previous_entries = log.read_like(
        compute_restatements(aggregate_daily_loads(receipts))
    )
    if last_load_day := previous_entries.agg(F.max("load_day")).first()[0]:
        receipts = receipts.where(F.col("received_at") >= utc_midnight(last_load_day))
        previous_entries = previous_entries.where(F.col("load_day") < last_load_day)
    restatements = materialize(
        compute_restatements(aggregate_daily_loads(receipts), previous_entries),
        "restatements",
    )
    totals.deliver(
        last_per_key(restatements, _SHOP_DAY_KEYS, ["load_day"]).select(
            *_SHOP_DAY_KEYS, *_TOTAL_COLUMNS
        )
    )
    log.deliver(restatements)
    return log.read()
