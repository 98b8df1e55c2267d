"""Data quality checks for cargo scans: valid scans are enriched, invalid scans are dead-lettered."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.functions.rules import violated_rules, is_violated
from quayflow.functions.text import strip, title_case
from quayflow.functions.times import MINUTE, parse_utc_timestamp, add_duration, utc_date
from quayflow.operators.windows import alias_columns
from quayflow.plans.products.catalog import CATALOG, STATUSES
from quayflow.sources.feeds import PRODUCT_EVENTS
from quayflow.streaming.batches import Batch, BatchOutputs
from quayflow.streaming.options import BACKLOG_OPTIONS, Options
from quayflow.streaming.run import Run

# Required fields, mapped from source field name to column name.
REQUIRED_FIELDS = {
    "productId": "product_id",
    "containerId": "container_id",
    "shipId": "ship_id",
    "name": "product_name",
    "category": "category",
    "quantity": "quantity",
    "weightKg": "weight_kg",
    "status": "status",
    "timestamp": "time_text",
}

# Validation thresholds. Ranges are inclusive.
QUANTITY_RANGE = (1, 10_000)
WEIGHT_RANGE_KG = (0.5, 100_000.0)
CLOCK_TOLERANCE = 5 * MINUTE
STALE_AGE_THRESHOLD = timedelta(days=3651)
MIN_AUTOMOBILE_WEIGHT_KG = 100
MIN_FOOD_DELIVERY_QUANTITY = 5

INGESTION_SYSTEM = "quayflow"
PARTITION_COLUMNS = ("partition_category", "partition_date")


def check_quality(scans: DataFrame, reference_time: Column) -> DataFrame:
    """Add the parsed `scanned_at` timestamp and an `errors` array of violated rules to each scan."""
    category, status, quantity, weight = map(
        F.col, ("category", "status", "quantity", "weight_kg")
    )
    scanned_at = F.col("scanned_at")
    dtypes = dict(scans.dtypes)

    def is_missing(name: str) -> Column:
        return (
            is_violated(~F.col(name).isin("", "null"))
            if dtypes[name] == "string"
            else F.col(name).isNull()
        )

    rules = {
        **{
            f"missing_field_{field}": is_missing(name)
            for field, name in REQUIRED_FIELDS.items()
        },
        "invalid_category": is_violated(category.isin(*CATALOG)),
        "invalid_status": is_violated(status.isin(*STATUSES)),
        "invalid_quantity": is_violated(quantity.between(*QUANTITY_RANGE)),
        "invalid_weight": is_violated(weight.between(*WEIGHT_RANGE_KG)),
        "invalid_shipId": is_violated(F.col("ship_id").startswith("SHIP_")),
        "invalid_containerId": is_violated(F.col("container_id").startswith("CONT_")),
        "invalid_timestamp_format": scanned_at.isNull(),
        "timestamp_in_future": scanned_at
        > add_duration(reference_time, CLOCK_TOLERANCE),
        "timestamp_too_old": scanned_at
        <= add_duration(reference_time, -STALE_AGE_THRESHOLD),
        "auto_weight_too_low": (category == "Automobile")
        & (weight < MIN_AUTOMOBILE_WEIGHT_KG),
        "food_delivery_qty_too_low": (
            (category == "Food")
            & (status == "DELIVERED")
            & (quantity < MIN_FOOD_DELIVERY_QUANTITY)
        ),
    }
    parsed = scans.withColumn("scanned_at", parse_utc_timestamp(F.col("time_text")))
    return parsed.withColumn("errors", violated_rules(rules))


def enrich_valid_scans(
    validated: DataFrame, system: str = INGESTION_SYSTEM
) -> DataFrame:
    """Return valid scans with normalised names, derived weights, ingestion metadata and partition columns."""
    # Round as a decimal rather than a double, so that halfway values are represented exactly.
    weight = F.col("weight_kg").cast("decimal(23,17)")
    quantity = F.col("quantity").cast("decimal(5,0)")
    partition_by_category = F.map_from_arrays(
        F.lit(list(CATALOG)), F.lit([name.lower() for name in CATALOG])
    )
    derived_columns = {
        "product_name": title_case(strip(F.col("product_name"))),
        "total_weight_kg": F.bround(weight * quantity, 2).cast("double"),
        "density_kg_per_unit": F.bround(weight / quantity, 3).cast("double"),
        "processed_at": F.current_timestamp(),
        "ingestion_system": F.lit(system),
        "partition_category": partition_by_category[F.col("category")],
        "partition_date": utc_date("scanned_at"),
    }
    return (
        validated.where(F.size("errors") == 0)
        .withColumns(derived_columns)
        .drop("scanned_at", "errors")
    )


def dead_letters(validated: DataFrame) -> DataFrame:
    """Wrap each invalid scan, unchanged, in a dead-letter record with its errors and failure time."""
    event = F.struct(*validated.drop("scanned_at", "errors").columns)
    return validated.where(F.size("errors") > 0).select(
        *alias_columns(
            error_reason=F.col("errors"),
            raw_event=event,
            failed_at=F.current_timestamp(),
        )
    )


def _checked_stream(run: Run, wall_clock: bool) -> DataFrame:
    reference_time = F.current_timestamp() if wall_clock else F.col("received_at")
    return check_quality(run.stream(PRODUCT_EVENTS, costly=True), reference_time)


def product_quality_gate(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    system: str = INGESTION_SYSTEM,
    wall_clock: bool = False,
) -> DataFrame:
    """Write each product event once, to either the enriched output or the dead-letter output.

    Timestamps are validated against `received_at`, so that replays are deterministic. Set
    `wall_clock` to validate against processing time instead.
    """
    run = Run(spark, "product_quality_gate", source, options)
    valid_sink = run.json_lines("valid_products")
    dead_letter_sink = run.json_lines("dead_letters")

    def process_batch(batch: Batch) -> BatchOutputs:
        validated = batch.cache(batch.rows)
        return {
            valid_sink: enrich_valid_scans(validated, system),
            dead_letter_sink: dead_letters(validated),
        }

    run.process(_checked_stream(run, wall_clock), process_batch)
    run.execute()
    valid_df = valid_sink.read().select(
        "seq", F.lit(True), F.array().cast("array<string>")
    )
    invalid_df = dead_letter_sink.read().select(
        "raw_event.seq", F.lit(False), "error_reason"
    )
    return valid_df.union(invalid_df).toDF("seq", "is_valid", "errors")


def product_enrichment(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    system: str = INGESTION_SYSTEM,
    wall_clock: bool = False,
) -> DataFrame:
    """Enrich valid product events and write them partitioned by category and date."""
    run = Run(spark, "product_enrichment", source, options)
    sink = run.json_lines("enriched_products", PARTITION_COLUMNS)
    run.process(
        _checked_stream(run, wall_clock),
        lambda batch: {sink: enrich_valid_scans(batch.rows, system)},
    )
    return run.result(sink).select(
        "seq",
        "product_id",
        "product_name",
        "total_weight_kg",
        "density_kg_per_unit",
        *PARTITION_COLUMNS,
    )
