"""Named job outputs. Each is stored as a directory of batches and may be mirrored to other sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayflow.operators.keyed import last_per_key
from quayflow.sinks.folders import BatchFolder
from quayflow.sinks.messages import (
    DELETED_COLUMN,
    JSON_OPTIONS,
    is_deleted,
    message_columns,
)
from quayflow.sources.tables import empty_table

_WRITE_BATCH_COLUMN = "_written_in"

Mirror = Callable[[DataFrame, int], None]
Selection = Callable[[DataFrame], DataFrame]


def writer_with_max_records(df: DataFrame, max_records: int | None) -> DataFrameWriter:
    """Return a writer that limits each file to `max_records` rows, if set."""
    return (
        df.write.option("maxRecordsPerFile", max_records) if max_records else df.write
    )


@dataclass(eq=False)
class Table:
    """A Parquet output table.

    Batches are appended, upserted by `keys` (at most one row per key in a batch), or treated as full
    snapshots if `whole` is set. `compacts` enables compaction for frequently read tables. Setting a
    `lookup` column also enables it, and sorts compacted data by that column for data skipping.
    `mirrors` receive each batch before it is committed, giving at-least-once delivery. `file_rows` limits
    the rows per file, and `schema` is that of the DataFrame last passed to `describe` or `deliver`.
    """

    folder: BatchFolder
    keys: Sequence[str] = ()
    whole: bool = False
    compacts: bool = False
    lookup: str | None = None
    mirrors: Sequence[Mirror] = ()
    file_rows: int | None = None
    schema: StructType | None = None

    def describe(self, df: DataFrame) -> None:
        """Record the schema so that the output can be read even while it is empty."""
        self.schema = StructType(
            [field for field in df.schema if field.name != DELETED_COLUMN]
        )

    def deliver(self, df: DataFrame, batch_id: int | None = None) -> bool:
        """Write a batch, using the next batch ID by default. Return False if it was already committed."""
        self.describe(df)
        if batch_id is None:
            batch_id = self.folder.next_number()
        is_new = not self.folder.has(batch_id)
        if is_new:
            self._commit(df, batch_id)
        if self.compacts or self.lookup:
            self.folder.pack(batch_id, partial(self._merge, df))
        return is_new

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self.read_like(empty_table(self.folder.spark, self.schema))

    def read_like(
        self,
        template_df: DataFrame,
        since: int = 0,
        before: int | None = None,
        prefilter: Selection = lambda df: df,
    ) -> DataFrame:
        """Read the net result of batches [since, before), using the schema of `template_df`.

        `prefilter` runs before deduplication to the latest row per key, so it must keep all or none of a key's rows.
        """
        paths = self.folder.cover(
            since, self.folder.next_number() if before is None else before
        )
        paths = list(islice(paths, 1 if self.whole else None))
        if not paths:
            return empty_table(template_df.sparkSession, template_df.schema)
        stored_df = prefilter(self._load(self._encode(template_df, 0), paths))
        if self.keys:
            stored_df = (
                self._current(stored_df) if len(paths) > 1 else stored_df
            ).where(~F.col(DELETED_COLUMN))
        return self._decode(stored_df, template_df.schema)

    def _commit(self, df: DataFrame, batch_id: int) -> None:
        should_persist = self.mirrors and not df.is_cached
        if should_persist:
            df.persist()
        try:
            for mirror in self.mirrors:
                mirror(df, batch_id)
            self.folder.commit(
                batch_id, lambda path: self._save(self._encode(df, batch_id), path)
            )
        finally:
            if should_persist:
                df.unpersist()

    def _merge(
        self, template_df: DataFrame, input_paths: Sequence[str], output_path: str
    ) -> None:
        stored_df = self._load(self._encode(template_df, 0), input_paths)
        merged_df = self._current(stored_df) if self.keys else stored_df
        self._save(
            merged_df.sort(self.lookup) if self.lookup else merged_df, output_path
        )

    def _encode(self, df: DataFrame, batch_id: int) -> DataFrame:
        meta_columns = [
            is_deleted(df).alias(DELETED_COLUMN),
            F.lit(batch_id).cast("bigint").alias(_WRITE_BATCH_COLUMN),
        ]
        return df.select(*self._columns(df), *(meta_columns if self.keys else ()))

    def _current(self, stored_df: DataFrame) -> DataFrame:
        return last_per_key(stored_df, self.keys, [_WRITE_BATCH_COLUMN])

    def _columns(self, df: DataFrame) -> Sequence[Column | str]:
        return [name for name in df.columns if name != DELETED_COLUMN]

    def _decode(self, stored_df: DataFrame, schema: StructType) -> DataFrame:
        return stored_df.select(schema.names)

    def _save(self, df: DataFrame, path: str) -> None:
        writer_with_max_records(df, self.file_rows).parquet(path)

    def _load(self, template_df: DataFrame, paths: Sequence[str]) -> DataFrame:
        # Disable partition discovery, because batch and compacted directories are at different depths.
        return template_df.sparkSession.read.schema(template_df.schema).parquet(
            *paths, recursiveFileLookup=True
        )


class StateStore(Table):
    """Job state persisted between micro-batches. If `whole` is set, it deletes the obsolete snapshots it wrote."""

    def deliver(self, df: DataFrame, batch_id: int | None = None) -> bool:
        batch_id = self.folder.next_number() if batch_id is None else batch_id
        is_new = super().deliver(df, batch_id)
        if self.whole:
            # Keep the previous snapshot, which is needed to replay this batch.
            self.folder.discard_own(keep=(batch_id - 1, batch_id))
        return is_new


class Topic(Table):
    """JSON messages stored as Kafka-style `key` and `value` columns, plus the `lookup` column if set."""

    def messages(self) -> DataFrame:
        """Return the `value` of every current message."""
        return self.read_like(
            empty_table(self.folder.spark, StructType().add("value", "string"))
        )

    def _current(self, stored_df: DataFrame) -> DataFrame:
        return last_per_key(stored_df, ["key"], [_WRITE_BATCH_COLUMN])

    def _columns(self, df: DataFrame) -> Sequence[Column | str]:
        lookup_columns = [name for name in df.columns if name == self.lookup]
        return [
            *message_columns(df, [key for key in self.keys if key in df.columns]),
            *lookup_columns,
        ]

    def _decode(self, stored_df: DataFrame, schema: StructType) -> DataFrame:
        if schema.names == ["value"]:
            return stored_df.select("value")
        return stored_df.select(F.inline(F.array(F.from_json("value", schema))))


@dataclass(eq=False)
class JsonLines(Table):
    """An append-only JSON Lines output, partitioned by the `partition_by` columns."""

    partition_by: Sequence[str] = ()

    def _save(self, df: DataFrame, path: str) -> None:
        if self.partition_by:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            df = df.hint("rebalance", *self.partition_by)
        writer_with_max_records(df, self.file_rows).options(**JSON_OPTIONS).partitionBy(
            *self.partition_by
        ).json(path)

    def _load(self, template_df: DataFrame, paths: Sequence[str]) -> DataFrame:
        reader = template_df.sparkSession.read.schema(template_df.schema).option(
            "basePath", self.folder.path
        )
        return reader.json(list(paths))
