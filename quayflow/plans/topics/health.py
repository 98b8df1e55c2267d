"""Feed health metrics: JSON validity and out-of-order events."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.functions.times import (
    HOUR,
    SECOND,
    to_micros,
    time_bucket_index,
    time_bucket_start,
)
from quayflow.operators.keyed import sum_per_key
from quayflow.operators.sequences import running_totals
from quayflow.operators.timeline import Timeline, running_max
from quayflow.operators.windows import alias_columns
from quayflow.sources.feeds import (
    CONTAINER_EVENTS,
    PAYMENTS,
    PRODUCT_EVENTS,
    SHIP_EVENTS,
    TOPIC_MESSAGES,
)
from quayflow.sources.payloads import with_document
from quayflow.sources.tables import read_table, repartition_if_few_splits
from quayflow.streaming.batches import Batch, BatchOutputs
from quayflow.streaming.options import BACKLOG_OPTIONS, Options
from quayflow.streaming.run import Run


def with_json_status(messages_df: DataFrame) -> DataFrame:
    """Label each message with a `status`, which is 'valid' if the payload is exactly one JSON value of any type."""
    status = F.when(F.col("document").isNotNull(), "valid").otherwise("invalid")
    return with_document(messages_df).select("seq", status.alias("status"), "payload")


def compute_topic_health(messages_df: DataFrame) -> DataFrame:
    """Count usable messages, and unusable ones by reason, per topic and hour received."""
    payload = F.col("payload")
    document = F.col("document")
    hour = time_bucket_start(time_bucket_index("received_at", HOUR), HOUR).alias(
        "hour_start"
    )
    agg_exprs = alias_columns(
        messages=F.count("*"),
        no_body=F.count_if(payload.isNull()),
        malformed=F.count_if(payload.isNotNull() & document.isNull()),
        json_nulls=F.count_if(F.is_variant_null(document)),
        usable=F.count_if(document.isNotNull() & ~F.is_variant_null(document)),
        first_seq=F.min("seq"),
        last_seq=F.max("seq"),
    )
    return with_document(messages_df).groupBy("topic", hour).agg(*agg_exprs)


def count_out_of_order_rows(
    feeds: Mapping[str, DataFrame], delays: Sequence[int]
) -> DataFrame:
    """For each feed and delay in seconds, count rows that lag the running max event time by more than the delay.

    Times are compared as `epoch_micros`, a decimal wide enough for any integer a producer may send.
    """
    tagged_dfs = (
        df.select(F.lit(name).alias("feed"), "seq", "epoch_micros")
        for name, df in feeds.items()
    )
    events_df = reduce(DataFrame.union, tagged_dfs).dropna(subset="epoch_micros")
    running_max_df = (
        Timeline.of(events_df, ["feed"], ["seq"])
        .scan(newest=running_max(F.col("epoch_micros")))
        .rows
    )
    lag = (F.col("newest") - F.col("epoch_micros")).cast("double") / to_micros(SECOND)
    late_counts = (
        F.struct(
            *alias_columns(delay_seconds=F.lit(d), rows_behind=F.count_if(lag > d))
        )
        for d in delays
    )
    totals_df = running_max_df.groupBy("feed").agg(
        *alias_columns(
            timed_rows=F.count("*"),
            max_lag_seconds=F.max(lag),
            behind=F.array(*late_counts),
        )
    )
    late_ratio = (F.col("rows_behind") / F.col("timed_rows")).alias("share_behind")
    return totals_df.select("*", F.inline("behind")).select(
        "feed",
        "delay_seconds",
        "timed_rows",
        "rows_behind",
        late_ratio,
        "max_lag_seconds",
    )


def ship_feed_json_audit(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    topic: str = "shipEvent",
) -> DataFrame:
    """Label every raw ship message as valid or invalid JSON, and keep a running count of each."""
    run = Run(spark, "ship_feed_json_audit", source, options)
    audit_table = run.table()
    totals_table = run.table("json_totals", whole=True)
    statuses = ["valid", "invalid"]

    def process_batch(batch: Batch) -> BatchOutputs:
        messages_df = batch.rows
        counts_df = messages_df.agg(
            *(
                F.count_if(F.col("status") == status).alias(status)
                for status in statuses
            )
        )
        previous_totals_df = batch.stored(totals_table, counts_df)
        initial_totals_df = previous_totals_df.unpivot(
            [], statuses, "status", "status_number"
        )
        increments_df = messages_df.select(
            "seq", "status", F.lit(1).alias("status_number"), "payload"
        )
        return {
            audit_table: running_totals(
                increments_df, ["status"], ["status_number"], initial_totals_df
            ),
            totals_table: sum_per_key(counts_df.union(previous_totals_df), keys=[]),
        }

    run.process_in_arrival_order(with_json_status(run.messages(topic)), process_batch)
    return run.result(audit_table)


def topic_health_report(spark: SparkSession, source: str) -> DataFrame:
    """Report per topic and hour how many raw messages are usable, and why the others are not."""
    return compute_topic_health(
        repartition_if_few_splits(
            read_table(spark, source, TOPIC_MESSAGES), source, TOPIC_MESSAGES
        )
    )


def stream_disorder_report(
    spark: SparkSession, source: str, *, delays: Sequence[int] = (2, 5, 10, 30, 60)
) -> DataFrame:
    """Report how many rows per feed a live job would treat as late, for each watermark delay in use."""
    time_exprs = dict.fromkeys(
        (CONTAINER_EVENTS, SHIP_EVENTS, PRODUCT_EVENTS), F.unix_micros("event_time")
    )
    time_exprs[PAYMENTS] = F.col("timestamp_ms").cast("decimal(19,0)") * 1000
    feeds = {
        feed.name: read_table(spark, source, feed).withColumn(
            "epoch_micros", time_exprs[feed]
        )
        for feed in time_exprs
    }
    return count_out_of_order_rows(feeds, delays)
