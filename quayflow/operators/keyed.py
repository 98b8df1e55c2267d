"""Per-key deduplication and aggregation, and null-safe joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's last row by `order_by`. The row is kept whole, so nulls are not filled from older rows.

    This is implemented as an aggregation, so each task emits one row per key regardless of skew, and it
    works on streams in update mode.
    """
    return _pick_per_key(df, keys, order_by, F.max_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's first row by `order_by`. See `last_per_key`."""
    return _pick_per_key(df, keys, order_by, F.min_by)


def _pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected_row = agg_func(F.struct(*value_cols), F.struct(*order_by))
    return df.groupBy(*keys).agg(selected_row.alias("_row")).select(*keys, "_row.*")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the left rows whose key exists in `right`, using null-safe equality."""
    return null_safe_join(left, right.select(*keys).distinct(), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the left rows whose key does not exist in `right`, using null-safe equality."""
    return null_safe_join(left, right.select(*keys).distinct(), keys, "left_anti")


def sum_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum every non-key column by key, preserving its data type so the results can be re-aggregated."""
    sums = (
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in df.dtypes
        if name not in keys
    )
    return df.groupBy(*keys).agg(*sums)
