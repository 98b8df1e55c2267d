"""Skew-aware running aggregates over ordered rows, grouped by key.

`Window.partitionBy(key)` sorts all rows of a key in a single task. A `Timeline` first samples the
input and range-partitions each hot key into slices of consecutive rows. The window runs per slice.
The state carried over from preceding slices (such as their sum or last value) is aggregated
separately into one row per slice and broadcast back, so the result exactly matches that of a
regular window. If there are no hot keys, only the regular window runs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quayflow.operators.keyed import null_safe_join
from quayflow.session import materialize, shuffle_partitions

# Session config: keys with fewer rows than this threshold are never sliced.
HOT_KEY_ROWS_SETTING = "spark.quayflow.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 30_000

# The sorted sample, the slice boundaries and the broadcast summaries are all bounded by MAX_SLICES.
MAX_SLICES = 1 << 17
_MIN_TASKS = 8
_SLICES_PER_TASK = 8
_SAMPLES_PER_SLICE = 16
_SAMPLES_PER_HOT_KEY = 60

HOT_KEY, SLICE = "_hot_key", "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over a timeline. Create one with the factory functions below."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    inclusive: bool = True
    backward: bool = False

    def over(
        self, value: Column, partition_cols: Sequence[str], order: Sequence[str]
    ) -> Column:
        return self.aggregate(value).over(self._frame(partition_cols, order))

    def summary(self, sort_key: Column) -> Column:
        """Return an expression that aggregates a whole slice, regardless of input row order."""
        if self.aggregate is not _last_non_null:
            return self.aggregate(self.value)
        agg_func = F.min_by if self.backward else F.max_by
        return agg_func(self.value, F.when(self.value.isNotNull(), sort_key))

    def _frame(self, partition_cols: Sequence[str], order: Sequence[str]) -> WindowSpec:
        # Spark evaluates a growing frame in linear time, but a shrinking frame in quadratic time.
        direction = F.desc if self.backward else F.asc
        window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order))
        return window.rowsBetween(
            Window.unboundedPreceding, 0 if self.inclusive else -1
        )


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _null_safe_add(near: Column, far: Column) -> Column:
    return F.coalesce(near + far, near, far)


def total(value: Column, *, backward: bool = False) -> RunningAggregate:
    """Compute the running sum including the current row, in reverse order if `backward`."""
    return RunningAggregate(value, F.sum, _null_safe_add, backward=backward)


def running_max(value: Column, *, inclusive: bool = True) -> RunningAggregate:
    """Compute the maximum value up to each row."""
    return RunningAggregate(value, F.max, F.greatest, inclusive)


def latest(value: Column, *, backward: bool = False) -> RunningAggregate:
    """Forward-fill nulls with the last non-null value, or backward-fill if `backward`."""
    return RunningAggregate(value, _last_non_null, F.coalesce, backward=backward)


def previous(value: Column) -> RunningAggregate:
    """Get the last non-null value before each row. Wrap the value in a struct to include nulls."""
    return RunningAggregate(value, _last_non_null, F.coalesce, inclusive=False)


def following(value: Column) -> RunningAggregate:
    """Get the first non-null value after each row."""
    return RunningAggregate(
        value, _last_non_null, F.coalesce, inclusive=False, backward=True
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by `keys` and sorted by `order`.

    Chained steps share one shuffle. Each step after the first needs an extra shuffle of the
    hot-key rows to compute its slice summaries.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_hot_keys: bool

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
    ) -> Timeline:
        """Detect hot keys and split them into slices. If `keys` is empty, all rows form one timeline.

        This scans `rows` eagerly and more than once, so cache or materialize an expensive input.
        If `keys` is empty, passing `row_count` saves one scan. It only affects partition balance,
        never results.
        """
        spark = rows.sparkSession
        min_hot_key_rows = int(
            spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
        )
        num_tasks = min(
            max(shuffle_partitions(spark), _MIN_TASKS), MAX_SLICES // _SLICES_PER_TASK
        )
        if keys or row_count is None:
            total_rows, max_key_rows = _estimate_sizes(
                rows, keys, min(1.0, _SAMPLES_PER_HOT_KEY / min_hot_key_rows)
            )
        else:
            total_rows = max_key_rows = row_count
        skew_threshold = max(min_hot_key_rows, total_rows // num_tasks)
        if max_key_rows <= skew_threshold:
            return cls(rows, keys, order, has_hot_keys=False)
        cuts = _sample_slice_boundaries(
            rows,
            keys,
            order,
            skew_threshold,
            slice_rows=total_rows // (num_tasks * _SLICES_PER_TASK) + 1,
        )
        return cls(
            _assign_slices(rows, cuts, keys, order), keys, order, has_hot_keys=True
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far, in no particular order."""
        return self.sliced.drop(HOT_KEY, SLICE)

    def where(self, condition: Column) -> Timeline:
        """Filter rows by `condition`. Subsequent steps only see the matching rows."""
        return replace(self, sliced=self.sliced.where(condition))

    def drop(self, *columns: str) -> Timeline:
        """Drop the given columns."""
        return replace(self, sliced=self.sliced.drop(*columns))

    def derive(self, **columns: Column) -> Timeline:
        """Add columns computed from the current row only."""
        return replace(self, sliced=self.sliced.withColumns(columns))

    def stored(self) -> Timeline:
        """Materialize the timeline if it has hot keys, so subsequent steps do not recompute it."""
        return (
            replace(self, sliced=materialize(self.sliced, "timeline"))
            if self.has_hot_keys
            else self
        )

    def scan(self, **aggregates: RunningAggregate) -> Timeline:
        """Add one column per running aggregate."""
        df = self.sliced.withColumns(
            {
                name: agg.over(agg.value, self._groups, self.order)
                for name, agg in aggregates.items()
            }
        )
        if self.has_hot_keys:
            merged = {
                name: agg.merge(F.col(name), F.col("_inherited")[name])
                for name, agg in aggregates.items()
            }
            df = df.join(
                F.broadcast(self._inherited(aggregates)), [HOT_KEY, SLICE], "left"
            )
            df = df.withColumns(merged).drop("_inherited")
        return replace(self, sliced=df)

    def lags(self, value: Column, names: Sequence[str]) -> Timeline:
        """Add one column per name, with `value` lagged by 1, 2, ... rows respectively."""
        window = Window.partitionBy(*self._groups).orderBy(*self.order)
        offsets = {name: offset for offset, name in enumerate(names, 1)}
        local_lags = {
            name: F.lag(value, offset).over(window) for name, offset in offsets.items()
        }
        if not self.has_hot_keys:
            return replace(self, sliced=self.sliced.withColumns(local_lags))

        df = self.sliced.withColumns(
            {**local_lags, "_rank": F.row_number().over(window)}
        )
        df = df.join(
            F.broadcast(self._tails(value, len(names))), [HOT_KEY, SLICE], "left"
        )
        merged = {
            name: F.coalesce(name, F.get("_tail", offset - F.col("_rank")))
            for name, offset in offsets.items()
        }
        return replace(self, sliced=df.withColumns(merged).drop("_tail", "_rank"))

    @property
    def _groups(self) -> Sequence[str]:
        return [*self.keys, HOT_KEY, SLICE] if self.has_hot_keys else self.keys

    def _tails(self, value: Column, count: int) -> DataFrame:
        """Return one row per hot-key slice with the `count` values preceding it, nearest first."""
        reverse_window = Window.partitionBy(HOT_KEY, SLICE).orderBy(
            *map(F.desc, self.order)
        )
        last_rows = (
            self.sliced.where(F.col(HOT_KEY).isNotNull())
            .select(
                HOT_KEY,
                SLICE,
                value.alias("value"),
                F.row_number().over(reverse_window).alias("back"),
            )
            .where(F.col("back") <= count)
        )
        key_window = Window.partitionBy(HOT_KEY).orderBy(SLICE, F.desc("back"))
        tail = F.array(
            *(F.lag("value", offset + 1).over(key_window) for offset in range(count))
        )
        is_first_in_slice = ~F.lag(SLICE).over(key_window).eqNullSafe(F.col(SLICE))
        tails = last_rows.withColumns({"_tail": tail, "begins": is_first_in_slice})
        return tails.where("begins").select(HOT_KEY, SLICE, "_tail")

    def _inherited(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Return one row per hot-key slice with each aggregate computed over the preceding slices."""
        sort_key = F.struct(*self.order)
        summaries = (
            self.sliced.where(F.col(HOT_KEY).isNotNull())
            .groupBy(HOT_KEY, SLICE)
            .agg(
                *(agg.summary(sort_key).alias(name) for name, agg in aggregates.items())
            )
        )
        prefix_aggregates = (
            replace(agg, inclusive=False)
            .over(F.col(name), [HOT_KEY], [SLICE])
            .alias(name)
            for name, agg in aggregates.items()
        )
        return summaries.select(
            HOT_KEY, SLICE, F.struct(*prefix_aggregates).alias("_inherited")
        )


def _estimate_sizes(
    rows: DataFrame, keys: Sequence[str], fraction: float
) -> tuple[int, int]:
    """Estimate the total row count and the row count of the most frequent key from a sample."""
    sample = rows.sample(fraction, seed=0).select(
        F.xxhash64(F.lit(0), *keys).alias("key")
    )
    # The top two rollup counts are the grand total and the count of the most frequent key.
    top_counts = sample.rollup("key").count().orderBy(F.desc("count")).take(2)
    total_rows, max_key_rows = [
        round(row["count"] / fraction) for row in top_counts
    ] or (0, 0)
    return total_rows, max_key_rows


def _sample_slice_boundaries(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    skew_threshold: int,
    slice_rows: int,
) -> DataFrame:
    """Return each key with over `skew_threshold` rows, with an ID and sorted slice lower bounds (`_cuts`).

    Both the keys and the bounds come from a sample, which only affects partition balance, never results.
    """
    stride = min(_SAMPLES_PER_SLICE, slice_rows)
    fraction = stride / slice_rows
    sort_keys = F.sort_array(F.collect_list(F.struct(*order))).alias("_positions")
    sampled = rows.sample(fraction, seed=0).groupBy(*keys).agg(sort_keys)
    cuts = F.filter("_positions", lambda _, index: index % stride == stride - 1)
    hot_keys = sampled.where(F.size("_positions") > skew_threshold * fraction)
    return hot_keys.select(
        *keys, cuts.alias("_cuts"), F.monotonically_increasing_id().alias(HOT_KEY)
    )


def _assign_slices(
    rows: DataFrame, cuts: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Assign each row a slice index by binary search over its key's boundaries. Non-hot keys get slice 0."""
    # Collect the boundaries as literals so they stay the same across steps and task retries.
    cuts_table = cuts.toArrow()
    cuts = rows.sparkSession.createDataFrame(cuts_table, cuts.schema)
    if keys:
        rows = null_safe_join(rows, F.broadcast(cuts), keys, "left")
    else:
        rows = rows.withColumns(
            {name: cuts.select(name).scalar() for name in cuts.columns}
        )
    rows = rows.withColumns({SLICE: F.lit(0), "_position": F.struct(*order)})
    for bit in reversed(
        range(max(map(len, cuts_table["_cuts"]), default=0).bit_length())
    ):
        probe = F.col(SLICE) + (1 << bit)
        boundary_reached = F.get("_cuts", probe - 1) <= F.col("_position")
        rows = rows.withColumn(
            SLICE, F.when(boundary_reached, probe).otherwise(F.col(SLICE))
        )
    return rows.drop("_cuts", "_position")
