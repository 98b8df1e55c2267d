"""Schema drift detection: the JSON fields in raw topics and type conflicts between producers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayflow.operators.windows import alias_columns
from quayflow.session import materialize
from quayflow.sources.feeds import TOPIC_MESSAGES
from quayflow.sources.payloads import objects_with_field_types
from quayflow.sources.tables import read_table, repartition_if_few_splits


def profile_json_fields(messages_df: DataFrame) -> DataFrame:
    """Return the message count and first and last seen times per topic, top-level field and JSON type.

    `absent_messages` counts the topic's objects that lack the field. `is_usual` flags the field's most
    frequent non-null type, with ties broken alphabetically.
    """
    fields_df = objects_with_field_types(messages_df).select(
        "topic",
        "received_at",
        F.posexplode_outer("member_types").alias("place", "member_name", "json_type"),
    )
    # Count each object at its first field (or its null row, if empty) to get all metrics in a single pass.
    agg_exprs = alias_columns(
        messages=F.count("*"),
        objects=F.count_if(F.coalesce("place", F.lit(0)) == 0),
        first_seen=F.min("received_at"),
        last_seen=F.max("received_at"),
    )
    keys = ("topic", "member_name", "json_type")
    counts_df = materialize(fields_df.groupBy(*keys).agg(*agg_exprs), "members")
    topic_totals_df = materialize(
        counts_df.groupBy("topic").agg(F.sum("objects").alias("topic_objects")),
        "topics",
    )

    # Window partitions stay small: a field has at most one row for each of the seven types.
    field_window = Window.partitionBy("topic", "member_name")
    has_value = F.col("json_type") != "null"
    rank = F.row_number().over(
        field_window.orderBy(has_value.desc(), F.desc("messages"), "json_type")
    )
    drift_columns = alias_columns(
        absent_messages=F.col("topic_objects") - F.sum("messages").over(field_window),
        is_usual=has_value & (rank == 1),
    )
    field_counts_df = counts_df.dropna(subset="member_name").join(
        topic_totals_df, "topic"
    )
    return field_counts_df.select(
        *keys, "messages", *drift_columns, "first_seen", "last_seen"
    )


def topic_schema_drift(spark: SparkSession, source: str) -> DataFrame:
    """Profile the fields and JSON types of each raw topic to detect schema drift.

    Only messages that are exactly one JSON object are counted. Resent messages are not deduplicated.
    """
    return profile_json_fields(
        repartition_if_few_splits(
            read_table(spark, source, TOPIC_MESSAGES), source, TOPIC_MESSAGES
        )
    )
