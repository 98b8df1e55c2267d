"""Kafka source. Requires Spark's `spark-sql-kafka` connector on the classpath."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEME = "kafka://"


@dataclass(frozen=True)
class Subscription:
    """A list of topics, or a regex that must match the full topic name."""

    topics: Sequence[str] = ()
    pattern: str | None = None

    def __post_init__(self) -> None:
        if bool(self.topics) == bool(self.pattern):
            raise ValueError("subscribe to either a list of topics or a pattern")

    def includes(self, topic: Column) -> Column:
        """Return a predicate that filters captured messages to the subscribed topics."""
        if self.pattern:
            return topic.rlike(rf"\A(?:{self.pattern})\z")
        return topic.isin(*self.topics)


def reader_options(
    source: str, subscription: Subscription, start: str, max_offsets: int | None = None
) -> dict[str, str]:
    """Build the Kafka reader options for a source URI of the form `kafka://host:port[,host:port]`."""
    options = {
        "kafka.bootstrap.servers": source.removeprefix(SCHEME),
        "startingOffsets": start,
    }
    if subscription.pattern:
        options["subscribePattern"] = subscription.pattern
    else:
        options["subscribe"] = ",".join(subscription.topics)
    if max_offsets:
        options["maxOffsetsPerTrigger"] = str(max_offsets)
    return options


def as_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the schema of captured messages.

    No single number is both unique across topics and ordered across partitions, so `seq` is a struct here.
    Its topic, partition and offset identify a message, and it sorts by the record timestamp first.
    This matches arrival order on topics that use broker timestamps (`LogAppendTime`).
    """
    return records.select(
        F.struct("timestamp", "topic", "partition", "offset").alias("seq"),
        F.col("timestamp").alias("received_at"),
        "topic",
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )


def stream_topics(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Read a stream of raw messages from the topics subscribed to in `options`."""
    return as_messages(spark.readStream.format("kafka").options(**options).load())
