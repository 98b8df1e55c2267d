"""Compact literal filters built from a batch's values, for Parquet predicate pushdown and data skipping."""

from __future__ import annotations

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayflow.functions.times import MINUTE, to_micros

MAX_RANGES = 32
MAX_LITERALS = 1_000

_FIRST, _LAST = -(1 << 63), (1 << 63) - 1


def build_value_filter(
    df: DataFrame, column: str, margin: timedelta = timedelta(0)
) -> Column:
    """Build a filter that matches a superset of the values in a column of `df`, including null if present.

    Timestamps within `margin` of those values also match. Timestamps and bigints are covered by ranges
    that exclude the largest gaps, so an outlier does not pull in every value up to it. Other types use
    an IN list if there are few distinct values, and are otherwise left unfiltered.
    """
    col = F.col(column)
    dtype = dict(df.dtypes)[column]
    if dtype not in ("timestamp", "bigint"):
        values = [row[0] for row in df.select(col).distinct().take(MAX_LITERALS + 1)]
        if len(values) > MAX_LITERALS:
            return F.lit(True)
        return col.isin([value for value in values if value is not None]) | (
            col.isNull() & F.lit(None in values)
        )

    ranges, has_null = _compute_covering_ranges(df, column, margin)
    return _overlaps_any_range(column, column, ranges) | (
        col.isNull() & F.lit(has_null)
    )


def build_time_overlap_filter(
    times: DataFrame, start: str, end: str, margin: timedelta = timedelta(0)
) -> Column:
    """Build a filter that matches at least the [`start`, `end`] intervals within `margin` of any value in `times`."""
    ranges, _ = _compute_covering_ranges(times.toDF("time"), "time", margin)
    return _overlaps_any_range(start, end, ranges)


def _overlaps_any_range(start: str, end: str, ranges: list[tuple[str, str]]) -> Column:
    # A single SQL expression needs one JVM call instead of hundreds per micro-batch.
    return F.expr(
        " OR ".join(
            f"(`{end}` >= {low} AND `{start}` <= {high})" for low, high in ranges
        )
        or "false"
    )


def _compute_covering_ranges(
    df: DataFrame, column: str, margin: timedelta
) -> tuple[list[tuple[str, str]], bool]:
    """Return the SQL bounds of a few ranges covering a timestamp or integer column, and whether it has nulls."""
    is_timestamp = dict(df.dtypes)[column] == "timestamp"
    number, template = (
        (F.unix_micros(column), "timestamp_micros({}L)")
        if is_timestamp
        else (F.col(column), "{}L")
    )
    bins, has_null = _occupied(
        df.select(number.alias("number")), to_micros(MINUTE) if is_timestamp else 1
    )
    widest_gaps = sorted(
        range(1, len(bins)), key=lambda index: bins[index - 1][1] - bins[index][0]
    )
    splits = sorted({0, *widest_gaps[: MAX_RANGES - 1], len(bins)})
    bounds = (
        (bins[i][0] - to_micros(margin), bins[j - 1][1] + to_micros(margin))
        for i, j in pairwise(splits)
    )
    return [
        (template.format(max(low, _FIRST)), template.format(min(high, _LAST)))
        for low, high in bounds
    ], has_null


def _occupied(df: DataFrame, resolution: int) -> tuple[list[tuple[int, int]], bool]:
    """Return the sorted (min, max) of `number` for each non-empty bin, and whether any value is null.

    Bins are log-scaled by distance from the median, so there are at most a few hundred.
    """
    median = df.agg(F.percentile_approx("number", 0.5, 100)).scalar()
    distance = (F.col("number").cast("double") - median) / resolution
    binned = df.withColumn(
        "cell", F.signum(distance) * F.floor(8 * F.log1p(F.abs(distance)))
    )
    bounds = [
        (low, high)
        for _, low, high in binned.groupBy("cell")
        .agg(F.min("number"), F.max("number"))
        .collect()
    ]
    return (
        sorted(pair for pair in bounds if pair[0] is not None),
        (None, None) in bounds,
    )
