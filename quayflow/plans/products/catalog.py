"""Validation of raw product messages against the product catalog."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.functions.rules import violated_rules, is_violated
from quayflow.functions.variants import as_bigint, as_double, as_string, member
from quayflow.sinks.messages import json_object
from quayflow.sources.payloads import is_object, with_document
from quayflow.streaming.batches import Batch, BatchOutputs
from quayflow.streaming.options import BACKLOG_OPTIONS, Options
from quayflow.streaming.run import Run

# Allowed product names per category, and allowed product statuses.
CATALOG = {
    "Food": ("Rice", "Wheat", "Bananas", "Apples", "Oranges"),
    "Automobile": ("Car", "Truck", "Motorbike", "SpareParts"),
    "Electronics": ("TV", "Laptop", "Smartphone", "Tablet", "Router"),
    "Furniture": ("Chair", "Table", "Sofa", "Bed", "Desk"),
    "Clothing": ("Shirt", "Jeans", "Shoes", "Jacket"),
}
STATUSES = ("IN_CONTAINER", "UNLOADED", "DELIVERED")

NOT_AN_OBJECT = "Invalid JSON"

# Error message for each validated field, in reporting order.
ERRORS = {
    "category": "Invalid category",
    "name": "Invalid product name",
    "quantity": "Invalid quantity",
    "weightKg": "Invalid weight",
    "status": "Invalid status",
}


def _raw_field_values() -> Column:
    """Parse the validated fields as raw strings, since a variant would render 5.0 as 5."""
    return F.from_json("payload", ", ".join(f"{name} string" for name in ERRORS))


def validate_against_catalog(
    messages: DataFrame, catalog: Mapping[str, Sequence[str]] = CATALOG
) -> DataFrame:
    """Return each message with its validation `errors` and an `is_valid` flag."""
    values = {name: member(F.col("document"), name) for name in ERRORS}
    overflows_bigint = (
        as_double(values["quantity"]) >= 2.0**63
    ) & _raw_field_values()["quantity"].rlike(r"^\d+$")
    parsed = with_document(messages).withColumns(
        {
            **{
                name: as_string(values[name]) for name in ("category", "name", "status")
            },
            "is_counted": F.coalesce(
                as_bigint(values["quantity"]) > 0, overflows_bigint
            ),
            "is_weighed": as_double(values["weightKg"]) > 0,
        }
    )
    category = F.col("category")
    catalog_matches = (
        (category == key) & F.col("name").isin(*names) for key, names in catalog.items()
    )
    violations = {
        "category": is_violated(category.isin(*catalog)),
        "name": category.isin(*catalog) & is_violated(reduce(or_, catalog_matches)),
        "quantity": is_violated(F.col("is_counted")),
        "weightKg": is_violated(F.col("is_weighed")),
        "status": is_violated(F.col("status").isin(*STATUSES)),
    }
    errors = violated_rules({error: violations[name] for name, error in ERRORS.items()})
    validated = parsed.withColumn(
        "errors", F.when(is_object(), errors).otherwise(F.lit([NOT_AN_OBJECT]))
    )
    return validated.select(
        "seq", (F.size("errors") == 0).alias("is_valid"), "errors", "payload"
    )


def rejection_messages(rejected: DataFrame) -> DataFrame:
    """Build an `{errors, event}` JSON `value` per rejected message. Field errors include the invalid value.

    The original payload is embedded verbatim, or as a string if it is not a JSON object.
    """
    values_by_error = F.map_from_arrays(
        F.lit(list(ERRORS.values())), F.array(*(f"written.{name}" for name in ERRORS))
    )
    error_details = F.transform(
        "errors",
        lambda error: F.concat_ws(
            ": ", error, F.coalesce(values_by_error[error], F.lit("null"))
        ),
    )
    embedded_json = F.concat(
        F.lit('{"errors":'),
        F.to_json(error_details),
        F.lit(',"event":'),
        "payload",
        F.lit("}"),
    )
    quoted_json = json_object("errors", F.col("payload").alias("event"))
    value = F.when(F.array_contains("errors", NOT_AN_OBJECT), quoted_json).otherwise(
        embedded_json
    )
    return rejected.withColumn("written", _raw_field_values()).select(
        value.alias("value")
    )


def product_catalog_validation(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    topic: str = "productEvent",
    catalog: Mapping[str, Sequence[str]] = CATALOG,
) -> DataFrame:
    """Route raw product messages to the valid or invalid topic, and record each validation result."""
    run = Run(spark, "product_catalog_validation", source, options)
    valid_topic = run.topic("validated_products")
    invalid_topic = run.topic("invalid_products")
    results_table = run.table()

    def process_batch(batch: Batch) -> BatchOutputs:
        validated = batch.cache(batch.rows)
        return {
            results_table: validated,
            valid_topic: validated.where("is_valid").select(
                F.col("payload").alias("value")
            ),
            invalid_topic: rejection_messages(validated.where("NOT is_valid")),
        }

    run.process(validate_against_catalog(run.messages(topic), catalog), process_batch)
    return run.result(results_table)
