"""An output directory that commits each batch ID exactly once."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Container, Iterator

from pyspark.sql import SparkSession

from quayflow.files import HadoopFileSystem

# Compaction fan-in: the number of batches, or lower-level compacted directories, merged at each level.
PACK_SIZE = 8

_PREFIX = "batch="


class BatchFolder:
    """A directory of atomically committed subdirectories `batch=0`, `batch=1`, etc.

    Each batch is written to a staging path that Spark's readers ignore, and then renamed. Like Spark's
    own streaming checkpoints, this requires a file system with atomic renames.

    Compaction writes a merged copy of consecutive batches under `_packs`, also hidden from those readers.
    With compaction, the number of directories needed to read a batch range is logarithmic in its length.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.files = HadoopFileSystem(spark, path)
        self._written: list[int] = []

    def path_of(self, batch_id: int) -> str:
        return f"{self.path}/{_PREFIX}{batch_id}"

    def has(self, batch_id: int) -> bool:
        return self.files.exists(self.path_of(batch_id))

    def numbers(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        names = self.files.names(self.path)
        return sorted(
            int(name.removeprefix(_PREFIX))
            for name in names
            if name.startswith(_PREFIX)
        )

    def next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1

    def cover(self, since: int, before: int) -> Iterator[str]:
        """Yield the fewest compacted and single-batch paths that cover batches [since, before), newest first."""
        while before > since:
            starts = (start for start in _compaction_starts(before) if start >= since)
            start = min(
                (
                    start
                    for start in starts
                    if self.files.exists(self._pack(start, before))
                ),
                default=None,
            )
            if start is not None:
                yield self._pack(start, before)
            elif self.has(start := before - 1):
                yield self.path_of(start)
            before = start

    def commit(self, batch_id: int, write: Callable[[str], None]) -> None:
        """Call `write` with a staging path, then atomically publish the result as the batch."""
        self._publish(self.path_of(batch_id), write)
        self._written.append(batch_id)

    def pack(self, batch_id: int, merge: Callable[[list[str], str], None]) -> None:
        """If this batch ends a compaction range, call `merge` to compact the directories that cover it."""
        start = min(_compaction_starts(batch_id + 1), default=None)
        if start is not None and not self.files.exists(
            path := self._pack(start, batch_id + 1)
        ):
            self._publish(
                path,
                lambda staging_path: merge(
                    list(self.cover(start, batch_id + 1)), staging_path
                ),
            )

    def discard_own(self, keep: Container[int]) -> None:
        """Delete only the batches written by this instance, except those in `keep`."""
        for batch_id in [
            batch_id for batch_id in self._written if batch_id not in keep
        ]:
            self.files.remove(self.path_of(batch_id))
            self._written.remove(batch_id)

    def _pack(self, start: int, before: int) -> str:
        return f"{self.path}/_packs/{start}-{before - 1}"

    def _publish(self, path: str, write: Callable[[str], None]) -> None:
        staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        write(staging_path)
        self.files.rename(staging_path, path)


def _compaction_starts(before: int) -> Iterator[int]:
    size = PACK_SIZE
    while before % size == 0:
        yield before - size
        size *= PACK_SIZE
