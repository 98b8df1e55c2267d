"""Stream progress tracking, by event time and by arrival order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayflow.functions.times import HOUR, timestamp_literal, to_micros
from quayflow.sinks.folders import BatchFolder
from quayflow.streaming.batches import Batch

# State snapshots are taken at hour boundaries, so most small batches do not write one.
SNAPSHOT_INTERVAL = HOUR
MAX_SNAPSHOTS = 64


@dataclass
class BatchMetadataLog:
    """A write-ahead log of batch metadata, committed before the outputs so that a replay gets the same values."""

    folder: BatchFolder

    def before(self, batch: Batch) -> Any:
        """Return the previous batch's metadata, or None for the first batch."""
        return None if batch.is_first else self._read(batch.number - 1)

    def last(self) -> Any:
        """Return the latest batch's metadata, or None if the log is empty."""
        batch_ids = self.folder.numbers()
        return self._read(batch_ids[-1]) if batch_ids else None

    def record(self, batch: Batch, compute: Callable[[], Any]) -> Any:
        """Return the batch's metadata, computing and committing it unless this is a replay. A dry run gets None."""
        if batch.rehearsal:
            return None
        if not self.folder.has(batch.number):
            self.folder.commit(
                batch.number,
                lambda path: self.folder.files.write_json(
                    f"{path}/marks.json", compute()
                ),
            )
            self.folder.discard_own(keep=(batch.number - 1, batch.number))
        return self._read(batch.number)

    def _read(self, batch_id: int) -> Any:
        return self.folder.files.read_json(
            f"{self.folder.path_of(batch_id)}/marks.json"
        )


@dataclass(frozen=True)
class Progress:
    """The progress of an ordered stream after a batch. Times are in epoch microseconds.

    Attributes:
        unsettled_since: The ID of the first batch whose results may still be updated.
        newest: The maximum event time seen in each stream.
        horizon: The event time up to which results are published.
        settled: The watermark up to which results are final. Rows at or before it are late.
        is_final: Whether the batch ran with bounded lateness, making its published results final.
        late_rows: The number of late rows in the batch.
        snapshots: The (event time, batch ID) of each snapshot that processing can resume from, oldest first.
    """

    unsettled_since: int
    newest: dict[str, int] = field(default_factory=dict)
    horizon: int | None = None
    settled: int | None = None
    is_final: bool = False
    late_rows: int = 0
    snapshots: Sequence[Sequence[int]] = ()


def is_after(timestamp: Column, cutoff: int | None) -> Column:
    """Return whether `timestamp` is after `cutoff` (epoch microseconds). Always true if `cutoff` is None."""
    return F.lit(True) if cutoff is None else timestamp > timestamp_literal(cutoff)


@dataclass
class ProgressLog:
    """Computes and records the `Progress` of each batch."""

    marks: BatchMetadataLog
    delay: timedelta | None
    sides: Sequence[str] = ()
    takes_snapshots: bool = False

    def before(self, batch: Batch) -> Progress:
        """Return the progress at the start of the batch."""
        return Progress(
            **(self.marks.before(batch) or {"unsettled_since": batch.first})
        )

    def after(self, batch: Batch, before: Progress, df: DataFrame) -> Progress:
        """Record and return the progress after the batch has ingested `df`."""
        recorded = self.marks.record(
            batch, lambda: asdict(self._measure(df, before, batch.number))
        )
        return Progress(**recorded) if recorded else before

    def _measure(self, df: DataFrame, before: Progress, batch_id: int) -> Progress:
        event_time = F.unix_micros("event_time")
        time_by_side = {
            side: F.when(F.col("side") == side, event_time) for side in self.sides
        } or {"all": event_time}
        is_on_time = is_after(F.col("event_time"), before.settled)
        agg_exprs = (
            F.count_if(~is_on_time),
            F.min(F.when(is_on_time, event_time)),
            *map(F.max, time_by_side.values()),
        )
        late_count, min_time, *batch_max_times = df.agg(*agg_exprs).first()
        max_times = dict(before.newest)
        for side, batch_max in zip(time_by_side, batch_max_times, strict=True):
            if batch_max is not None:
                max_times[side] = max(batch_max, max_times.get(side, batch_max))

        horizon_candidates = [] if before.horizon is None else [before.horizon]
        snapshots = []
        if self.takes_snapshots and horizon_candidates and not before.is_final:
            snapshots = _update_snapshots(before, min_time, batch_id)
        if self.delay is None:
            horizon = max([*horizon_candidates, *max_times.values()], default=None)
            return Progress(
                before.unsettled_since,
                max_times,
                horizon,
                before.settled,
                False,
                late_count,
                snapshots,
            )
        if len(max_times) == len(time_by_side):
            # A row exactly `delay` behind is still on time, so the watermark is one microsecond earlier.
            horizon_candidates.append(
                min(max_times.values()) - to_micros(self.delay) - 1
            )
        horizon = max(horizon_candidates, default=None)
        return Progress(
            batch_id + 1, max_times, horizon, horizon, True, late_count, snapshots
        )


def _update_snapshots(
    before: Progress, min_time: int | None, batch_id: int
) -> list[Sequence[int]]:
    """Drop the snapshots invalidated by the batch's rows, and add one if a later hour boundary is unaffected."""
    valid_until = before.horizon if min_time is None else min(min_time, before.horizon)
    cutoff = valid_until - valid_until % to_micros(SNAPSHOT_INTERVAL) - 1
    snapshots = [snapshot for snapshot in before.snapshots if snapshot[0] <= cutoff]
    last_cutoff = snapshots[-1][0] if snapshots else before.settled
    if last_cutoff is None or last_cutoff < cutoff:
        snapshots.append((cutoff, batch_id))
    # Repeatedly downsampling the older half spaces snapshots in proportion to their age.
    split_index = MAX_SNAPSHOTS // 2 if len(snapshots) > MAX_SNAPSHOTS else 0
    return snapshots[:split_index:2] + snapshots[split_index:]
