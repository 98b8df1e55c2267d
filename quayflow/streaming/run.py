"""Job run context that manages input streams, output sinks and streaming queries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayflow.files import HadoopFileSystem
from quayflow.functions.times import to_interval_string
from quayflow.operators.windows import alias_columns
from quayflow.session import new_scratch_path, shuffle_partitions
from quayflow.sinks import console, messages
from quayflow.sinks.folders import BatchFolder
from quayflow.sinks.outputs import JsonLines, Mirror, StateStore, Table, Topic
from quayflow.sources import kafka
from quayflow.sources.feeds import TOPIC_MESSAGES, Feed
from quayflow.sources.tables import (
    empty_table,
    read_table,
    repartition_if_few_splits,
    stream_table,
)
from quayflow.streaming.batches import Batch, BatchOutputs, Step
from quayflow.streaming.options import Options
from quayflow.streaming.progress import BatchMetadataLog
from quayflow.streaming.settings import stream_settings

_POLL_SECONDS = 1


@dataclass
class _QuerySpec:
    """A streaming DataFrame and the step that processes its micro-batches."""

    name: str
    stream: DataFrame
    step: Step
    mode: str
    has_run: bool = False

    def handle(self, first_batch_id: int, df: DataFrame, batch_id: int) -> None:
        if self.mode == "update":
            # Spark 4.1 cannot cache a batch that reports an aggregate's output ordering. Coalescing clears it.
            df = df.coalesce(shuffle_partitions(df.sparkSession))
        Batch(df, first_batch_id + batch_id, first_batch_id).process(self.step)
        self.has_run = True

    def rehearse(self, first_batch_id: int) -> None:
        empty_df = empty_table(self.stream.sparkSession, self.stream.schema)
        Batch(empty_df, first_batch_id, first_batch_id, rehearsal=True).process(
            self.step
        )


class Run:
    """Creates a job's sources and sinks from its options and runs its streaming queries.

    `source` is a directory of Parquet tables, or `kafka://host:port`.
    """

    def __init__(self, spark: SparkSession, name: str, source: str, options: Options):
        self.spark = spark
        self.name = name
        self.source = source
        self.options = options
        self.output = (options.output or new_scratch_path(spark, name)).rstrip("/")
        self.checkpoint = f"{options.checkpoint or self.output + '/checkpoints'}/{name}"
        self._notes = HadoopFileSystem(spark, self.checkpoint)
        self._is_new = not self._notes.exists(self.checkpoint)
        self._folders: list[BatchFolder] = []
        self._flows: list[_QuerySpec] = []

    def topics_of(self, feed: Feed) -> Sequence[str]:
        """Return the feed's source topics, applying any override from the options."""
        return self.options.topics.get(feed.name, feed.topics)

    def stream(self, feed: Feed, *, costly: bool = False) -> DataFrame:
        """Read a feed as a stream with its declared schema. Set `costly` if per-row processing is expensive."""
        if self._reads_kafka:
            return feed.decode(self.messages(*self.topics_of(feed)))
        df = stream_table(self.spark, self.source, feed, self.options.batch_limit)
        if (last_skipped_seq := self._last_skipped_seq(feed)) is not None:
            df = df.where(F.col("seq") > last_skipped_seq)
        return repartition_if_few_splits(df, self.source, feed) if costly else df

    def messages(
        self, *topics: str, pattern: str | None = None, costly: bool = True
    ) -> DataFrame:
        """Read raw messages from the given topics, or those matching `pattern`, as a single stream."""
        options = self.options
        subscription = kafka.Subscription(topics, pattern)
        if self._reads_kafka:
            base_options = kafka.reader_options(
                self.source, subscription, options.start, options.batch_limit
            )
            return kafka.stream_topics(self.spark, {**base_options, **options.kafka})
        messages_df = self.stream(TOPIC_MESSAGES).where(
            subscription.includes(F.col("topic"))
        )
        return (
            repartition_if_few_splits(messages_df, self.source, TOPIC_MESSAGES)
            if costly
            else messages_df
        )

    def lookup_table(self, feed: Feed) -> DataFrame:
        """Read a static lookup table for stream enrichment."""
        if self._reads_kafka and not self.options.lookups:
            raise ValueError(
                f"{self.name} needs a lookups folder that holds {feed.name}"
            )
        return read_table(self.spark, self.options.lookups or self.source, feed)

    def timed(
        self, df: DataFrame, delay: timedelta | None, time_col: str = "event_time"
    ) -> DataFrame:
        """Drop rows with a null event time. Live runs get a watermark of `delay`, if set; backfills get none."""
        df = df.where(F.col(time_col).isNotNull())
        marker_path = f"{self.checkpoint}/has-closed-windows.json"
        if self.options.live and delay is not None:
            self._notes.remember(marker_path, lambda: True)
            return df.withWatermark(time_col, to_interval_string(delay))
        if self._notes.exists(marker_path):
            # A late row would reopen its window with empty state and overwrite the complete result.
            raise ValueError(
                f"{self.checkpoint} has forgotten closed windows; resume it live and with a delay"
            )
        return df

    def table(
        self,
        name: str | None = None,
        keys: Sequence[str] = (),
        *,
        whole: bool = False,
        compacts: bool = False,
        lookup: str | None = None,
        line: Column | None = None,
    ) -> Table:
        """Create a table sink, named after the job by default. `line` formats a row for the console."""
        name = name or self.name
        mirrors = self._console(name, line)
        if database := self.options.database:

            def write_to_database(df: DataFrame, batch_id: int) -> None:
                if whole:
                    database.replace(df, name)
                elif keys:
                    database.upsert(df, name, keys)
                else:
                    database.append(df, name, f"{self.checkpoint}/{batch_id}")

            mirrors.append(write_to_database)
        return Table(
            self.folder(name),
            keys,
            whole,
            compacts,
            lookup,
            mirrors,
            self.options.file_rows,
        )

    def topic(
        self,
        name: str,
        keys: Sequence[str] = (),
        *,
        part: str | None = None,
        lookup: str | None = None,
    ) -> Topic:
        """Create a topic sink. Queries that share a topic each write to their own `part` partition directory."""
        mirrors = self._console(name)
        if self.options.broker:
            kafka_options = {
                **self.options.kafka,
                "kafka.bootstrap.servers": self.options.broker,
            }
            mirrors.append(lambda df, _: messages.send(df, name, keys, kafka_options))
        folder = self.folder(f"topics/{name}/part={part}" if part else f"topics/{name}")
        return Topic(
            folder,
            keys,
            lookup=lookup,
            mirrors=mirrors,
            file_rows=self.options.file_rows,
        )

    def json_lines(self, name: str, partition_by: Sequence[str] = ()) -> JsonLines:
        """Create a JSON Lines file sink."""
        mirrors = self._console(name)
        rows_per_file = self.options.file_rows
        return JsonLines(
            self.folder(name),
            mirrors=mirrors,
            file_rows=rows_per_file,
            partition_by=partition_by,
        )

    def folder(self, name: str) -> BatchFolder:
        """Register and return the directory for the named output."""
        self._folders.append(BatchFolder(self.spark, f"{self.output}/{name}"))
        return self._folders[-1]

    def state(
        self,
        name: str,
        keys: Sequence[str] = (),
        *,
        whole: bool = False,
        lookup: str | None = None,
    ) -> StateStore:
        """Create a table for job state, stored alongside Spark's checkpoint data."""
        return StateStore(
            BatchFolder(self.spark, f"{self.checkpoint}/{name}"),
            keys,
            whole,
            lookup=lookup,
        )

    def marks(self, name: str) -> BatchMetadataLog:
        """Create a log of per-batch metadata, such as the latest timestamp seen."""
        return BatchMetadataLog(self.state(name).folder)

    @property
    def window_mode(self) -> str:
        """Output mode for windows: emit once on close in live runs, or on every update in backfills."""
        return "append" if self.options.live else "update"

    def process(
        self, stream: DataFrame, step: Step, mode: str = "append", name: str = "main"
    ) -> None:
        """Register a query that calls `step` on each micro-batch of the stream."""
        self._flows.append(_QuerySpec(name, stream, step, mode))

    def process_in_arrival_order(
        self, stream: DataFrame, step: Step, **measures: Column
    ) -> None:
        """Like `process`, for a step that requires batches in arrival order. Each batch is cached.

        Kafka batches define the arrival order. Files may be read out of `seq` order, in which case
        the job fails before writing any output from them. The validation pass also computes the
        aggregates in `measures`, which are available to the step as `batch.measures`.
        """
        seq_log = self.marks("last-seq")
        if not self._reads_kafka:
            measures["seq_range"] = F.struct(F.min("seq"), F.max("seq"))

        def validate_and_get_last_seq(batch: Batch) -> int | None:
            (min_seq, max_seq), previous_seq = batch.measures[
                "seq_range"
            ], seq_log.before(batch)
            if None not in (min_seq, previous_seq) and min_seq < previous_seq:
                raise ValueError(
                    f"{self.name} needs its input in order of arrival, but seq {min_seq} came after seq {previous_seq}; "
                    "start it with a new output and checkpoint, and with no batch limit if files overlap in seq"
                )
            return previous_seq if max_seq is None else max_seq

        def validate_and_process(batch: Batch) -> BatchOutputs:
            batch.cache(batch.rows)
            if measures:
                batch.measures = (
                    batch.rows.agg(*alias_columns(**measures)).first().asDict()
                )
            if not self._reads_kafka:
                seq_log.record(batch, partial(validate_and_get_last_seq, batch))
            return step(batch)

        self.process(stream, validate_and_process)

    def send(
        self, stream: DataFrame, output: Table, mode: str = "append", name: str = "main"
    ) -> None:
        """Register a query that writes a stream to a single sink."""
        self.process(stream, lambda batch: {output: batch.rows}, mode, name)

    def execute(self) -> None:
        """Run all queries concurrently until they terminate. If one fails, stop the others and raise its error."""
        active_queries: list[StreamingQuery] = []
        # A new checkpoint continues numbering after the batches already written to the outputs.
        first_batch_id = self._notes.remember(
            f"{self.checkpoint}/first-batch.json",
            lambda: max(folder.next_number() for folder in self._folders),
        )
        try:
            for spec in self._flows:
                active_queries.append(self._start(spec, first_batch_id))
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            for query in active_queries:
                query.stop()
        for spec in self._flows:
            if not spec.has_run:
                spec.rehearse(first_batch_id)

    def result(self, output: Table) -> DataFrame:
        """Run the queries and return the contents of `output`."""
        self.execute()
        return output.read()

    def append(self, stream: DataFrame, line: Column | None = None) -> DataFrame:
        """Append a stream to a table named after the job and return the table's contents."""
        table = self.table(line=line)
        self.send(stream, table)
        return self.result(table)

    def upsert(self, agg_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert a streaming aggregate into a table named after the job and return the table's contents."""
        table = self.table(keys=keys, compacts=True)
        self.send(agg_df, table, "update")
        return self.result(table)

    def windows(
        self, agg_df: DataFrame, keys: Sequence[str] = (), line: Column | None = None
    ) -> DataFrame:
        """Like `upsert`, for an aggregate grouped by time window and `keys`."""
        table = self.table(keys=["window_start", *keys], line=line)
        self.send(agg_df, table, self.window_mode)
        return self.result(table)

    @property
    def _reads_kafka(self) -> bool:
        return self.source.startswith(kafka.SCHEME)

    def _last_skipped_seq(self, feed: Feed) -> int | None:
        """Return the highest pre-existing `seq` if the checkpoint was created to read only new rows."""
        marker_path = f"{self.checkpoint}/{feed.name}-skipped.json"
        if self._notes.exists(marker_path):
            return self._notes.read_json(marker_path)
        if self.options.start == "earliest" or not self._is_new:
            return None
        max_seq_df = read_table(self.spark, self.source, feed).agg(F.max("seq"))
        return self._notes.remember(marker_path, lambda: max_seq_df.first()[0])

    def _console(self, name: str, line: Column | None = None) -> list[Mirror]:
        limit = self.options.console_limit
        return (
            [lambda df, _: console.print_rows(df, name, limit, line)]
            if self.options.console
            else []
        )

    def _start(self, spec: _QuerySpec, first_batch_id: int) -> StreamingQuery:
        writer = spec.stream.writeStream.outputMode(spec.mode).foreachBatch(
            partial(spec.handle, first_batch_id)
        )
        if self.options.live and not self.options.once:
            writer = writer.trigger(
                processingTime=to_interval_string(self.options.trigger)
            )
        else:
            writer = writer.trigger(availableNow=True)
        with stream_settings(self.spark, self._notes.is_local):
            return writer.start(checkpointLocation=f"{self.checkpoint}/{spec.name}")
