"""Raw topic ingestion, either as a passthrough or with decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.functions.times import utc_date
from quayflow.sources.feeds import CONTAINER_EVENTS, TOPIC_MESSAGES
from quayflow.sources.payloads import decode_strict, drop_unparsable
from quayflow.streaming.batches import Batch, BatchOutputs
from quayflow.streaming.options import BACKLOG_OPTIONS, Options
from quayflow.streaming.run import Run

_CONTAINER_COLUMNS = (
    "container_id",
    "ship_id",
    "container_size",
    "seal_number",
    "event_type",
    "location_code",
    "status",
    "weight_kg",
    "event_time",
)


def ship_feed_replay(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    topic: str = "shipEvent",
) -> DataFrame:
    """Forward each message of the raw ship topic once, unchanged."""
    run = Run(spark, "ship_feed_replay", source, options)
    return run.append(run.messages(topic, costly=False).drop("topic"))


def container_feed_strict_ingest(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    topic: str = "containerEvent",
    strict: bool = False,
) -> DataFrame:
    """Decode the raw container topic, rejecting messages that do not match its schema.

    A rejected message is quarantined with its payload, or fails the job if `strict` is set.
    """
    run = Run(spark, "container_feed_strict_ingest", source, options)
    accepted_table = run.table("accepted_containers")
    quarantine_table = run.table("quarantined_containers")

    def process_batch(batch: Batch) -> BatchOutputs:
        decoded_df = batch.cache(batch.rows)
        return {
            accepted_table: decoded_df.where("accepted").select(
                "seq", "received_at", *_CONTAINER_COLUMNS
            ),
            quarantine_table: decoded_df.where("NOT accepted").select(
                TOPIC_MESSAGES.columns
            ),
        }

    run.process(
        decode_strict(run.messages(topic), CONTAINER_EVENTS.fields, fail=strict),
        process_batch,
    )
    run.execute()
    accepted_df = accepted_table.read().select(
        "seq", F.lit(True).alias("accepted"), *_CONTAINER_COLUMNS
    )
    rejected_df = quarantine_table.read().select("seq", F.lit(False).alias("accepted"))
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def usable_message_archive(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    pattern: str = ".*",
) -> DataFrame:
    """Archive messages that contain a non-null JSON value, partitioned by date received."""
    run = Run(spark, "usable_message_archive", source, options)
    archive = run.json_lines("message_archive", ["received_day"])
    usable_df = drop_unparsable(run.messages(pattern=pattern)).drop("document")
    run.send(usable_df.withColumn("received_day", utc_date("received_at")), archive)
    return run.result(archive)
