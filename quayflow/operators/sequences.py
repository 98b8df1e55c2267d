"""Pattern detection over per-key event sequences, ordered by `event_time` and then `seq`."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayflow.functions.times import to_micros
from quayflow.operators.keyed import last_per_key
from quayflow.operators.timeline import (
    Timeline,
    following,
    running_max,
    previous,
    total,
)

EVENT_ORDER = ("event_time", "seq")

_MAX_TIME = (1 << 63) - 1


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    amount_cols: Sequence[str],
    initial_totals: DataFrame | None = None,
) -> DataFrame:
    """Replace each amount with its per-key running total, in arrival order (`seq`).

    `initial_totals` provides each key's starting totals, which default to zero.
    """
    df = df.withColumn("_counted", F.lit(True))
    if initial_totals is not None:
        df = df.unionByName(
            initial_totals.withColumn("_counted", F.lit(False)),
            allowMissingColumns=True,
        )
    timeline = Timeline.of(df, keys, ["_counted", "seq"])
    totals = timeline.scan(**{name: total(F.col(name)) for name in amount_cols}).rows
    return totals.where("_counted").drop("_counted")


def with_last_n_values(
    timeline: Timeline, output_col: str, value: Column, n: int
) -> Timeline:
    """Add an array of the last `n` values, oldest first and ending with the current row's.

    `value` must not be null.
    """
    lag_cols = [f"_back_{offset}" for offset in range(1, n)]
    null_count = sum(F.col(column).isNull().cast("int") for column in lag_cols)
    recent_values = F.slice(F.array(*reversed(lag_cols), value), null_count + 1, n)
    return (
        timeline.lags(value, lag_cols)
        .derive(**{output_col: recent_values})
        .drop(*lag_cols)
    )


def with_trailing_count(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    time: Column,
    lookback: timedelta,
    *,
    distinct_times: bool = False,
) -> Timeline:
    """Add a per-key rolling count of the rows at most `lookback` older, up to and including the current row.

    If `distinct_times` is set, rows with the same timestamp are counted once.
    """
    return with_trailing_range_count(
        df,
        keys,
        output_col,
        F.unix_micros(time),
        to_micros(lookback),
        distinct_times=distinct_times,
    )


def with_trailing_range_count(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    time: Column,
    lookback: int,
    *,
    distinct_times: bool = False,
) -> Timeline:
    """Like `with_trailing_count`, but `time` and `lookback` are integers in the same unit.

    Each row contributes +1 at its time and -1 when it leaves the window, so a running total gives
    the count. A range window frame would rescan the whole window for every row.
    """
    events = df.withColumn("_expires", F.explode(F.array(F.lit(False), F.lit(True))))
    expires = F.col("_expires")
    events = events.withColumn(
        "_at",
        F.when(
            expires, F.least(time, F.lit(_MAX_TIME - lookback)) + lookback
        ).otherwise(time),
    )
    timeline = Timeline.of(events, keys, ["_at", "_expires", "seq"])
    delta = F.when(expires, -1).otherwise(1)
    if distinct_times:
        dedup_key = F.struct("_at", "_expires")
        timeline = timeline.scan(_moment_before=previous(dedup_key))
        delta = F.when(F.col("_moment_before") == dedup_key, 0).otherwise(delta)
    return (
        timeline.scan(**{output_col: total(delta)})
        .where(~expires)
        .drop("_moment_before")
    )


def find_explicit_open_cycles(
    df: DataFrame, keys: Sequence[str], opens: Column
) -> DataFrame:
    """Find cycles in a sequence of open and close events, ignoring events that do not change the state.

    A cycle starts at the first open event and ends at the next close event. Returns those rows with
    `opened_at`, which is the cycle's start time on closing rows and null on opening rows.
    """
    timeline = Timeline.of(df, keys, EVENT_ORDER).derive(_opens=opens)
    timeline = timeline.scan(_was_open=previous(F.col("_opens")))
    transitions = timeline.where(
        F.col("_opens") != F.coalesce("_was_open", F.lit(False))
    )
    return _with_opened_at(transitions).drop("_was_open")


def find_implicit_open_cycles(
    df: DataFrame, keys: Sequence[str], closes: Column
) -> DataFrame:
    """Like `find_explicit_open_cycles`, but any row, even a close event, opens a cycle if none is open.

    A cycle is always open after a non-closing row. Subsequent close events alternate between closing
    and opening, so the parity of their distance from that row determines which they do.
    """
    timeline = Timeline.of(df, keys, EVENT_ORDER).derive(
        _closes=F.coalesce(closes, F.lit(False))
    )
    timeline = timeline.scan(_rank=total(F.lit(1))).stored()
    non_closing_rank = F.when(~F.col("_closes"), F.col("_rank"))
    timeline = timeline.scan(_anchor=running_max(non_closing_rank, inclusive=False))
    timeline = timeline.derive(
        _opens=(F.col("_rank") - F.coalesce("_anchor", F.lit(1))) % 2 == 0
    )
    transitions = timeline.where(F.col("_opens") | F.col("_closes"))
    return _with_opened_at(transitions).drop("_closes", "_rank", "_anchor")


def find_unclosed_cycles(cycles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the opening row of each cycle that is still open."""
    return last_per_key(cycles, keys, EVENT_ORDER).where(F.col("opened_at").isNull())


def _with_opened_at(transitions: Timeline) -> DataFrame:
    df = transitions.scan(opened_at=previous(F.col("event_time"))).rows
    return df.withColumn(
        "opened_at", F.when(~F.col("_opens"), F.col("opened_at"))
    ).drop("_opens")


def find_missed_deadlines(
    df: DataFrame, keys: Sequence[str], cutoff: Column
) -> DataFrame:
    """Return the rows whose `deadline` expired, at or before `cutoff`, without a subsequent event for their key.

    An event exactly at the deadline is on time. Rows with a null deadline only satisfy other rows' deadlines.
    """
    df = (
        Timeline.of(df, keys, EVENT_ORDER)
        .scan(_next=following(F.col("event_time")))
        .rows
    )
    is_unmet = F.col("_next").isNull() | (F.col("_next") > F.col("deadline"))
    return df.where(is_unmet & (F.col("deadline") <= cutoff)).drop("_next")


def find_pending_deadlines(
    df: DataFrame, keys: Sequence[str], cutoff: Column
) -> DataFrame:
    """Return each key's latest row if its `deadline` is after `cutoff`."""
    return last_per_key(df, keys, EVENT_ORDER).where(F.col("deadline") > cutoff)
