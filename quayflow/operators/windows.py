"""Tumbling and sliding window aggregations for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayflow.functions.times import to_interval_string


def time_window(
    size: timedelta, slide: timedelta | None = None, time: str = "event_time"
) -> Column:
    """Assign rows to epoch-aligned, half-open time windows. Rows with a null timestamp are excluded."""
    return F.window(time, to_interval_string(size), to_interval_string(slide or size))


def with_window_bounds(df: DataFrame) -> DataFrame:
    """Replace `window` with leading `window_start` and `window_end` columns."""
    start = F.col("window.start").alias("window_start")
    end = F.col("window.end").alias("window_end")
    return df.select(start, end, *(name for name in df.columns if name != "window"))


def move_columns_first(df: DataFrame, *columns: str) -> DataFrame:
    """Reorder the columns so that the given ones come first."""
    return df.select(*columns, *(name for name in df.columns if name not in columns))


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def aggregate_by_window(
    df: DataFrame, window: Column, keys: Sequence[Column | str], **measures: Column
) -> DataFrame:
    """Return one row per non-empty window and key, with the window bounds, keys and measures in that order."""
    return with_window_bounds(df.groupBy(window, *keys).agg(*alias_columns(**measures)))


def distinct_in_window(
    df: DataFrame, window: Column, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Deduplicate to one row per `window`, key and non-null value.

    Counting the result gives an exact distinct count on a stream. The values are distributed
    across all tasks, whereas collecting a set per window would accumulate them in a single task.
    """
    non_null_df = df.where(F.col(value_col).isNotNull())
    return non_null_df.select(window, *keys, value_col).dropDuplicates()
