"""Stream processing for jobs whose results depend on per-key event order.

Spark's keyed state API passes all rows of a key to one Python call, unsorted, which does not scale
to a hot key in a large backlog. These jobs instead run ordinary DataFrame code on every
micro-batch, together with rows from earlier ones. One implementation thus serves tables, backlogs
and live streams, stays in the JVM, and can split hot keys.

Which earlier rows are needed depends on the allowed lateness:

* If it is bounded, a row is buffered until the watermark passes it. Its results are then final,
  and the job retains only the state that later rows need, such as a card's recent payments or an open shift.
* If it is unbounded, an earlier event can always still arrive. Results are published immediately and rows
  are stored by event time. A later batch reads back only the time range that its rows can affect,
  recomputes it with and without them, and emits the difference. Its cost scales with its size and
  lateness, not with the length of the history.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayflow.functions.times import timestamp_literal, add_duration
from quayflow.operators.keyed import semi_join
from quayflow.operators.ranges import build_value_filter
from quayflow.sinks.messages import diff_snapshots
from quayflow.sinks.outputs import Table
from quayflow.streaming.batches import Batch, BatchOutputs
from quayflow.streaming.progress import Progress, ProgressLog, is_after
from quayflow.streaming.run import Run


@dataclass
class EventTimeSlice:
    """An event-time range to compute results for.

    Attributes:
        batch: The micro-batch.
        opening: The initial state: rows retained from before the slice.
        events: Input rows, of which only those in (`start`, `end`] are processed.
        timeless: New rows with a null event time, which cannot be ordered.
        is_final: Whether the slice is closed to further rows.
    """

    batch: Batch
    opening: DataFrame
    events: DataFrame
    timeless: DataFrame
    start: int | None
    end: int | None
    is_final: bool
    kept: DataFrame | None = None

    @property
    def rows(self) -> DataFrame:
        """The union of the slice's rows (`fresh` is true) and its initial state (`fresh` is false)."""
        event_time = F.col("event_time")
        slice_df = self.events.where(
            is_after(event_time, self.start) & (event_time <= self.horizon)
        )
        return slice_df.withColumn("fresh", F.lit(True)).union(
            self.opening.withColumn("fresh", F.lit(False))
        )

    @property
    def horizon(self) -> Column:
        """The end timestamp of the slice. Deadlines at or before it have expired."""
        return timestamp_literal(self.end)

    def completes(self, end_time: Column) -> Column:
        """Return whether a result that covers rows up to `end_time` should be emitted in this slice.

        With unbounded lateness, all results are treated as complete at the end of the input.
        """
        is_complete = end_time <= self.horizon if self.is_final else F.lit(True)
        return is_after(end_time, self.start) & is_complete

    def side(self, name: str) -> DataFrame:
        """Return the rows of the named input stream."""
        return self.rows.where(F.col("side") == name)

    def shared(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame used for both the results and the retained state, if the slice is final."""
        return self.batch.cache(df) if self.is_final else df

    def keep(self, df: DataFrame) -> None:
        """Set the rows to retain as state for later results. `df` must have the stream's columns."""
        self.kept = df.select(self.opening.columns)


def add_event_ordered_query(
    run: Run,
    stream: DataFrame | Mapping[str, DataFrame],
    step: Callable[[EventTimeSlice], BatchOutputs],
    delay: timedelta | None,
    *,
    key: str | None = None,
    deadline: str | None = None,
    memory: timedelta | None = None,
    recall_from: Sequence[Table] = (),
    adds_up: bool = False,
    name: str = "main",
) -> None:
    """Add a query that passes a stream to `step` one `event_time` slice at a time.

    Args:
        run: The run that the query belongs to.
        stream: One stream, or several by name. The slowest stream determines the watermark.
        step: Computes a slice's results for keyed outputs and sets the rows to retain as state.
        delay: The allowed lateness in a live run. Later rows go to the output `<name>_late_rows`.
        key: An input column that partitions the rows into groups with independent results.
        deadline: A column of timestamps at which a key's results can change without any new row.
        memory: The maximum time between rows that affect the same result. If set, `step` need not call `keep`.
        recall_from: Outputs that together contain every row, used instead of a separate history table.
        adds_up: Whether `step` adds its results to those already published, and so needs no earlier rows.
        name: Identifies the query within its job.
    """
    sides = [] if isinstance(stream, DataFrame) else list(stream)
    if sides:
        tagged_dfs = (df.withColumn("side", F.lit(side)) for side, df in stream.items())
        stream = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
        )
    allowed_lateness = delay if run.options.live else None
    takes_snapshots = memory is None and not adds_up
    history = (
        None
        if recall_from or adds_up
        else run.state(f"{name}-history", lookup="event_time")
    )
    ordered_step = _EventOrderedStep(
        step,
        key,
        deadline,
        memory,
        ProgressLog(
            run.marks(f"{name}-progress"), allowed_lateness, sides, takes_snapshots
        ),
        history,
        records=[history] if history else recall_from,
        kept=run.state(f"{name}-kept", whole=True),
        held=run.state(f"{name}-held", whole=True),
        snapshots=run.state(f"{name}-snapshots"),
        late=run.table(f"{run.name if name == 'main' else name}_late_rows"),
    )
    run.process(stream, ordered_step, name=name)


@dataclass
class _EventOrderedStep:
    """The micro-batch step for `add_event_ordered_query`. `records` are the tables that store earlier rows."""

    step: Callable[[EventTimeSlice], BatchOutputs]
    key: str | None
    deadline: str | None
    memory: timedelta | None
    log: ProgressLog
    history: Table | None
    records: Sequence[Table]
    kept: Table
    held: Table
    snapshots: Table
    late: Table

    def __call__(self, batch: Batch) -> BatchOutputs:
        before = self.log.before(batch)
        event_time = F.col("event_time")
        input_df = batch.rows
        state_df = batch.rows.limit(0)
        if before.is_final:
            input_df = input_df.union(batch.stored(self.held, input_df))
        if before.is_final or (self.records and before.unsettled_since > batch.first):
            state_df = self.kept.read_like(
                input_df, before.unsettled_since - 1, before.unsettled_since
            )
        if self.log.delay is not None:
            batch.cache(input_df)
        elif self.history:
            input_df = batch.append(self.history, input_df)
        after = self.log.after(batch, before, input_df)

        null_time_df = input_df.where(event_time.isNull())
        current = EventTimeSlice(
            batch,
            state_df,
            input_df,
            null_time_df,
            before.settled,
            after.horizon,
            after.is_final,
        )
        if self.records and before.unsettled_since < batch.number:
            published = self._published_stretch(current, before, after)
            events_df = input_df.union(published.events)
            current = replace(
                current,
                opening=published.opening,
                events=events_df,
                start=published.start,
            )
            old = self.step(published)
            new = self.step(current)
            outputs = {
                table: diff_snapshots(old[table], new[table], table.keys)
                for table in new
            }
        else:
            outputs = dict(self.step(current))

        if after.late_rows:
            outputs[self.late] = input_df.where(~is_after(event_time, before.settled))
        if after.is_final:
            if self.memory is not None:
                current.keep(
                    current.rows.where(
                        add_duration(event_time, self.memory) >= current.horizon
                    )
                )
            outputs[self.held] = input_df.where(
                event_time.isNotNull() & is_after(event_time, after.horizon)
            )
            outputs[self.kept] = current.kept
        return outputs

    def _published_stretch(
        self, current: EventTimeSlice, before: Progress, after: Progress
    ) -> EventTimeSlice:
        """Return the previously published slice that the rows in `current` can affect."""
        batch = current.batch
        input_df = current.events
        event_time = F.col("event_time")
        published = replace(
            current, timeless=input_df.limit(0), end=before.horizon, is_final=False
        )
        if self.memory is None:
            published = self._from_snapshot(published, before, after)
            predicate = is_after(event_time, published.start)
        else:
            # Results near the range boundaries are incomplete, but identical with and without the new rows.
            predicate = build_value_filter(input_df, "event_time", self.memory)
            if after.is_final:
                predicate |= event_time >= add_duration(published.horizon, -self.memory)
        published.events = self._recall(batch, input_df, before, predicate)
        if self.key and not after.is_final:
            affected_keys_df = input_df.select(self.key)
            if self.deadline:
                deadline = F.col(self.deadline)
                is_expiring = is_after(deadline, before.horizon) & (
                    deadline <= current.horizon
                )
                affected_keys_df = affected_keys_df.union(
                    published.rows.where(is_expiring).select(self.key)
                )
            affected_keys_df = batch.cache(affected_keys_df.distinct())
            published.opening = semi_join(
                published.opening, affected_keys_df, [self.key]
            )
            published.events = semi_join(published.events, affected_keys_df, [self.key])
        return replace(
            published,
            opening=batch.cache(published.opening),
            events=batch.cache(published.events),
        )

    def _recall(
        self, batch: Batch, template_df: DataFrame, before: Progress, predicate: Column
    ) -> DataFrame:
        since = before.unsettled_since
        until = batch.number
        dfs = (
            table.read_like(template_df, since, until, lambda df: df.where(predicate))
            for table in self.records
        )
        return reduce(DataFrame.union, dfs)

    def _from_snapshot(
        self, previous: EventTimeSlice, before: Progress, after: Progress
    ) -> EventTimeSlice:
        """Advance the start of a slice to the latest state snapshot, writing it first if due in this batch."""
        batch = previous.batch
        for cutoff, batch_id in after.snapshots[-2:]:
            if batch_id == batch.number:
                in_range = is_after(F.col("event_time"), previous.start) & ~is_after(
                    F.col("event_time"), cutoff
                )
                skipped = replace(
                    previous,
                    events=self._recall(batch, previous.opening, before, in_range),
                    end=cutoff,
                )
                self.step(skipped)
                self.snapshots.deliver(skipped.kept, batch_id)
            previous = replace(
                previous,
                opening=self.snapshots.read_like(
                    previous.opening, batch_id, batch_id + 1
                ),
                start=cutoff,
            )
        self.snapshots.folder.discard_own(
            keep=[batch_id for _, batch_id in after.snapshots]
        )
        return previous
