"""Container and cargo tracking across feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.operators.windows import alias_columns
from quayflow.plans.inspections.results import has_failed
from quayflow.plans.products.current import get_latest_scans
from quayflow.sources.feeds import (
    CONTAINER_EVENTS,
    INSPECTION_EVENTS,
    PRODUCT_EVENTS,
    TRUCK_EVENTS,
)
from quayflow.sources.tables import read_table


def _aggregate_by_container(df: DataFrame, **aggregations: Column) -> DataFrame:
    return df.groupBy("container_id").agg(*alias_columns(**aggregations))


def summarise_inspections(inspections: DataFrame) -> DataFrame:
    """Return each container's failed inspection count and latest result by arrival order."""
    return _aggregate_by_container(
        inspections,
        flagged_count=F.count_if(has_failed()),
        last_inspection_result=F.max_by("inspection_result", "seq"),
    )


def trace_containers(
    events: DataFrame, products: DataFrame, inspections: DataFrame, trucks: DataFrame
) -> DataFrame:
    """Return one summary row for each container that appears in any feed.

    Each feed is aggregated to one row per container before they are combined, to avoid fan-out.
    """
    event_time = F.col("event_time")
    event_type = F.col("event_type")
    latest = F.max_by(
        F.struct("status", "location_code"),
        F.when(event_time.isNotNull(), F.struct(event_time, "seq")),
    )
    feed_summaries = (
        _aggregate_by_container(
            events,
            event_count=F.count("*"),
            first_load_time=F.min(F.when(event_type == "LOAD", event_time)),
            last_delivery_time=F.max(F.when(event_type == "DELIVERED", event_time)),
            last_status=latest["status"],
            last_location=latest["location_code"],
        ),
        _aggregate_by_container(products, product_count=F.count_distinct("product_id")),
        summarise_inspections(inspections),
        _aggregate_by_container(trucks, truck_count=F.count_distinct("truck_id")),
    )
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), feed_summaries
    )
    aggregations = {name: F.max(name) for name in combined.columns[1:]}
    journeys = _aggregate_by_container(
        combined.where(F.col("container_id") != ""), **aggregations
    )
    return journeys.fillna(
        0, [name for name in aggregations if name.endswith("_count")]
    )


def find_at_risk_cargo(products: DataFrame, inspections: DataFrame) -> DataFrame:
    """Aggregate products last scanned in a container that has ever failed an inspection.

    Results are grouped by last inspection result, category and product status.
    """
    flagged_containers = summarise_inspections(inspections).where(
        F.col("flagged_count") > 0
    )
    scans = products.where(F.col("product_id").isNotNull())
    latest_scans = get_latest_scans(
        scans, "container_id", "category", "status", "quantity", "weight_kg"
    )
    # Pre-aggregate so that a container with many products contributes only a few rows to the join.
    cargo = latest_scans.groupBy(
        "container_id", "category", F.col("status").alias("product_status")
    ).agg(
        *alias_columns(
            products=F.count("*"),
            total_quantity=F.sum("quantity"),
            total_weight=F.sum("weight_kg"),
        )
    )
    sums = (
        F.sum(name).alias(name)
        for name in ("products", "total_quantity", "total_weight")
    )
    return (
        cargo.join(flagged_containers, "container_id")
        .groupBy("last_inspection_result", "category", "product_status")
        .agg(F.count("*").alias("containers"), *sums)
    )


def container_journeys(spark: SparkSession, source: str) -> DataFrame:
    """Build one track-and-trace record per container from four feeds."""
    feeds = (CONTAINER_EVENTS, PRODUCT_EVENTS, INSPECTION_EVENTS, TRUCK_EVENTS)
    return trace_containers(*(read_table(spark, source, feed) for feed in feeds))


def flagged_cargo_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Report how much cargo is in, or was unloaded from, flagged or held containers."""
    return find_at_risk_cargo(
        *(
            read_table(spark, source, feed)
            for feed in (PRODUCT_EVENTS, INSPECTION_EVENTS)
        )
    )
