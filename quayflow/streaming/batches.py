"""Micro-batch processing with concurrent writes to multiple outputs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass, field
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayflow.operators.keyed import sum_per_key, semi_join
from quayflow.operators.ranges import build_value_filter
from quayflow.session import materialized
from quayflow.sinks.outputs import Selection, Table

BatchOutputs = Mapping[Table, DataFrame]


@dataclass
class Batch:
    """A single micro-batch. `number` is its batch ID, and `first` is the first batch ID of its checkpoint.

    A `rehearsal` is a dry run that has no rows and stores nothing; it only determines the output schemas.
    `measures` are named aggregates of the rows, computed before the step runs.
    """

    rows: DataFrame
    number: int
    first: int
    rehearsal: bool = False
    measures: Mapping[str, Any] = field(default_factory=dict)
    _is_replay: bool = False
    _held: ExitStack = field(default_factory=ExitStack)

    @property
    def is_first(self) -> bool:
        return self.number == self.first

    def cache(self, df: DataFrame) -> DataFrame:
        """Persist a reused DataFrame until the batch's outputs are written."""
        self._held.callback(df.persist().unpersist)
        return df

    def materialize(self, df: DataFrame, label: str) -> DataFrame:
        """Like `cache`, but write to the shared directory, since chained caches slow down query planning."""
        return self._held.enter_context(materialized(df, label))

    def stored(
        self, table: Table, template_df: DataFrame, select: Selection = lambda df: df
    ) -> DataFrame:
        """Read the rows that earlier batches wrote to `table`, applying `select`. A replay gets the same rows."""
        return table.read_like(template_df, self.first, self.number, select)

    def stored_for(
        self,
        table: Table,
        template_df: DataFrame,
        keys_df: DataFrame,
        keys: Sequence[str],
    ) -> DataFrame:
        """Read the `stored` rows that match `keys_df` on `keys`, which must include the table's lookup column."""

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return semi_join(
                df.where(build_value_filter(keys_df, table.lookup)), keys_df, keys
            )

        return self.stored(table, template_df, filter_by_keys)

    def append(self, history: Table, df: DataFrame) -> DataFrame:
        """Append `df` to a table immediately and read it back instead of caching it."""
        if self.rehearsal:
            return df
        self._is_replay = not history.deliver(df, self.number)
        return history.read_like(df, self.number, self.number + 1)

    def with_stored(self, table: Table, df: DataFrame) -> DataFrame:
        """Union `df` (`fresh` is true) with the rows that earlier batches wrote to `table` (`fresh` is false)."""
        stored_df = self.stored(table, df).withColumn("fresh", F.lit(False))
        return df.withColumn("fresh", F.lit(True)).unionByName(stored_df)

    def accumulate(self, totals: Table, increments_df: DataFrame) -> DataFrame:
        """Return the updated running totals for the keys in `increments_df`, which has one row per key."""
        if self.is_first:
            return increments_df
        stored_df = self.stored_for(
            totals, increments_df, self.cache(increments_df), totals.keys
        )
        return sum_per_key(increments_df.union(stored_df), totals.keys)

    def process(self, step: Step) -> None:
        """Run `step` and write its results to each output that has not yet committed this batch."""
        with self._held:
            outputs = step(self)
            if self.rehearsal:
                for table, df in outputs.items():
                    table.describe(df)
            elif not all(self._deliver(outputs)) or self._is_replay:
                # Spark's stateful operators only commit their state when their rows are consumed.
                self.rows.write.format("noop").mode("append").save()

    def _deliver(self, outputs: BatchOutputs) -> list[bool]:
        def write_output(table: Table) -> bool:
            return table.deliver(outputs[table], self.number)

        if len(outputs) < 2:
            return [write_output(table) for table in outputs]
        # The threads inherit the stream's job group, so that stopping the stream cancels their jobs.
        spark = self.rows.sparkSession
        with ThreadPoolExecutor(len(outputs)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(spark)(write_output), table)
                for table in outputs
            ]
            return [future.result() for future in futures]


Step = Callable[[Batch], BatchOutputs]
