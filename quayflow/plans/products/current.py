"""Current product state, derived from each product's latest scan."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.functions.times import MINUTE, time_bucket_index
from quayflow.operators.keyed import last_per_key, semi_join, anti_join
from quayflow.operators.sequences import EVENT_ORDER
from quayflow.plans.products.totals import aggregate_by_category
from quayflow.sinks.messages import DELETED_COLUMN, with_deletions
from quayflow.sources.feeds import PRODUCT_EVENTS
from quayflow.streaming.batches import Batch, BatchOutputs
from quayflow.streaming.options import BACKLOG_OPTIONS, Options
from quayflow.streaming.run import Run

_PRODUCT_KEYS = ["product_id"]


def get_latest_scans(scans: DataFrame, *columns: str) -> DataFrame:
    """Return each product's latest scan by event time, regardless of arrival order."""
    timestamped = scans.where(F.col("event_time").isNotNull())
    return last_per_key(
        timestamped.select("product_id", "seq", *columns, "event_time"),
        _PRODUCT_KEYS,
        EVENT_ORDER,
    )


def recompute_window_totals(
    upserts: DataFrame, retractions: DataFrame, window_scans: DataFrame, size: timedelta
) -> DataFrame:
    """Recompute window totals after applying `upserts` and `retractions` to the stored `window_scans`.

    Affected windows are fully re-aggregated, since subtracting weights would accumulate
    floating-point errors. A window that becomes empty is returned with 0 products.
    """
    active_scans = upserts.union(
        anti_join(window_scans, retractions, _PRODUCT_KEYS)
    ).withColumn("counts", F.lit(True))
    return aggregate_by_category(
        active_scans.union(retractions.withColumn("counts", F.lit(False))),
        size,
        F.col("counts"),
    )


def latest_product_state(
    spark: SparkSession, source: str, options: Options = BACKLOG_OPTIONS
) -> DataFrame:
    """Upsert the latest event for each product."""
    run = Run(spark, "latest_product_state", source, options)
    value_columns = (
        "container_id",
        "ship_id",
        "product_name",
        "category",
        "quantity",
        "weight_kg",
        "status",
    )
    return run.upsert(
        get_latest_scans(run.stream(PRODUCT_EVENTS), *value_columns), _PRODUCT_KEYS
    )


def deduplicated_category_totals(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    size: timedelta = MINUTE,
) -> DataFrame:
    """Aggregate products by category and window, counting only each product's latest event.

    A newer event retracts the previous one, which updates or deletes the previous window's totals.
    The latest events are stored by product, to look up that window, and by window, to recompute it.
    """
    run = Run(spark, "deduplicated_category_totals", source, options)
    table = run.table(keys=["category", "window_start"], compacts=True)
    product_state = run.state("products", _PRODUCT_KEYS, lookup="product_id")
    window_state = run.state("members", ["period", "seq"], lookup="period")
    value_columns = ("category", "quantity", "weight_kg", "period")

    def process_batch(batch: Batch) -> BatchOutputs:
        incoming = batch.cache(get_latest_scans(batch.rows, *value_columns))
        existing = batch.cache(
            batch.stored_for(product_state, incoming, incoming, _PRODUCT_KEYS)
        )
        upserts = batch.cache(
            get_latest_scans(incoming.union(existing), *value_columns).join(
                existing, "seq", "left_anti"
            )
        )
        upserts, retractions = upserts.select(incoming.columns), semi_join(
            existing, upserts, _PRODUCT_KEYS
        )
        window_scans = batch.stored_for(
            window_state, incoming, upserts.union(retractions), ["category", "period"]
        )
        totals = recompute_window_totals(upserts, retractions, window_scans, size)
        return {
            product_state: upserts,
            window_state: with_deletions(upserts, retractions),
            table: totals.withColumn(DELETED_COLUMN, F.col("total_products") == 0),
        }

    scans = run.stream(PRODUCT_EVENTS).withColumn(
        "period", time_bucket_index("event_time", size)
    )
    run.process(
        scans.select("product_id", "seq", *value_columns, "event_time"), process_batch
    )
    return run.result(table)
