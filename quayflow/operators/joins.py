"""As-of, interval and range joins.

Time predicates are rewritten as equi-joins on time buckets or as running aggregates over a timeline,
so no join builds a per-key Cartesian product unless all of those pairs belong in the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayflow.functions.rules import is_violated
from quayflow.functions.times import time_bucket_index, add_duration
from quayflow.operators.timeline import Timeline, latest, total
from quayflow.session import shuffle_partitions

# Target block size and maximum number of hot keys to salt in a many-to-many join.
# Other keys are joined unsalted, so the limit caps the broadcast size without affecting the result.
_BLOCK_ROWS = 1_000
_MAX_HOT_KEYS = 10_000
_SAMPLES_PER_BLOCK = 10

_MICROSECOND = timedelta(microseconds=1)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    id_cols: tuple[str, str],
    block_rows: int = _BLOCK_ROWS,
) -> DataFrame:
    """Inner-join on `keys`, salting hot keys to spread their output across tasks.

    Both sides of a hot key are split into blocks by a hash of their column in `id_cols`, and each
    pair of left and right blocks is joined independently.
    """
    spark = left.sparkSession
    num_partitions = shuffle_partitions(spark)
    salted_keys = [*keys, "_block_0", "_block_1"]
    hot_keys = _find_hot_keys(
        left, right, keys, block_rows, most_cells=4 * num_partitions
    )
    hot_keys_table = hot_keys.toArrow()
    if not hot_keys_table.num_rows:
        return left.join(right, list(keys))
    hot_keys = spark.createDataFrame(hot_keys_table, hot_keys.schema)

    def add_salt(df: DataFrame, side: int) -> DataFrame:
        num_blocks, num_other_blocks = (
            F.coalesce(F.col("_blocks")[i], F.lit(1)) for i in (side, 1 - side)
        )
        return (
            df.join(F.broadcast(hot_keys), list(keys), "left")
            .withColumn(f"_block_{side}", F.pmod(F.hash(id_cols[side]), num_blocks))
            .withColumn(
                f"_block_{1 - side}",
                F.explode(F.sequence(F.lit(0), num_other_blocks - 1)),
            )
            .drop("_blocks")
            # An explicit count stops AQE from coalescing partitions with small input but large output.
            .repartition(num_partitions, *salted_keys)
        )

    return (
        add_salt(left, 0)
        .join(add_salt(right, 1).hint("merge"), salted_keys)
        .drop("_block_0", "_block_1")
    )


def _find_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    block_rows: int,
    most_cells: int,
) -> DataFrame:
    """Estimate from a sample which keys need multiple blocks, with the block count per side in `_blocks`."""
    samples_per_block = min(_SAMPLES_PER_BLOCK, block_rows)
    tagged_keys = left.select(*keys, F.lit(True).alias("is_left")).union(
        right.select(*keys, F.lit(False))
    )
    num_cells = F.col("left") * F.col("right")

    def estimate_blocks(is_side: Column) -> Column:
        return F.greatest(F.ceil(F.count_if(is_side) / samples_per_block), F.lit(1))

    def cap_blocks(side: str, other_side: str) -> Column:
        max_blocks = F.greatest(
            F.lit(math.isqrt(most_cells)), F.floor(most_cells / F.col(other_side))
        )
        return F.least(side, max_blocks).cast("int")

    return (
        tagged_keys.sample(samples_per_block / block_rows, seed=0)
        .dropna()
        .groupBy(*keys)
        .agg(
            estimate_blocks(F.col("is_left")).alias("left"),
            estimate_blocks(~F.col("is_left")).alias("right"),
        )
        .where(num_cells > 1)
        .orderBy(num_cells.desc())
        .limit(_MAX_HOT_KEYS)
        .select(
            *keys,
            F.array(cap_blocks("left", "right"), cap_blocks("right", "left")).alias(
                "_blocks"
            ),
        )
    )


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_cols: tuple[str, str],
    id_cols: tuple[str, str],
    tolerance: timedelta,
) -> DataFrame:
    """Join rows with equal keys whose `time_cols` differ by at most `tolerance` in either direction.

    Each right row is assigned to one time bucket, and each left row to the one or two its interval overlaps.
    """
    bucket_width = max(4 * tolerance, _MICROSECOND)
    lower_bound = add_duration(time_cols[0], -tolerance)
    upper_bound = add_duration(time_cols[0], tolerance)
    buckets = F.sequence(
        time_bucket_index(lower_bound, bucket_width),
        time_bucket_index(upper_bound, bucket_width),
    )
    pairs = many_to_many_join(
        left.withColumn("_bucket", F.explode(buckets)),
        right.withColumn("_bucket", time_bucket_index(time_cols[1], bucket_width)),
        [key, "_bucket"],
        id_cols,
    )
    return pairs.where(F.col(time_cols[1]).between(lower_bound, upper_bound)).drop(
        "_bucket"
    )


def interval_anti_join(
    left: DataFrame, right: DataFrame, key: str, tolerance: timedelta
) -> DataFrame:
    """Return the left rows with no same-key right row within `tolerance` before or after their `event_time`.

    Buckets are twice the tolerance wide, so each interval spans two. If it contains any right row, it
    contains the first bucket's latest or the second bucket's earliest, so no row pairs are generated.
    """
    bucket_width = max(2 * tolerance, _MICROSECOND)
    time, step = F.col("event_time"), F.col("step")
    lower_bound = add_duration(time, -tolerance)
    upper_bound = add_duration(time, tolerance)
    bucket_bounds = (
        right.select(key, time, F.explode(F.lit([0, 1])).alias("step"))
        .groupBy(key, (time_bucket_index(time, bucket_width) - step).alias("_bucket"))
        .agg(
            F.max(F.when(step == 0, time)).alias("_before"),
            F.min(F.when(step == 1, time)).alias("_after"),
        )
        # AQE splits a skewed bucket only if the join does not read directly from the aggregate.
        .hint("rebalance")
    )
    is_matched = (F.col("_before") >= lower_bound) | (F.col("_after") <= upper_bound)
    bucketed = left.withColumn("_bucket", time_bucket_index(lower_bound, bucket_width))
    return (
        bucketed.join(bucket_bounds, [key, "_bucket"], "left")
        .where(is_violated(is_matched))
        .select(left.columns)
    )


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add a struct column with the key's latest version as of each row's `event_time`, or null if none exists.

    Ties on `event_time` are broken by the highest `seq`.
    """
    version = F.struct(*versions.drop(key, "event_time", "seq").columns).alias(
        output_col
    )
    valid_versions = versions.dropna(subset=[key, "event_time"]).select(
        key, "event_time", "seq", version
    )
    combined = df.withColumn("_asks", F.lit(True)).unionByName(
        valid_versions.withColumn("_asks", F.lit(False)), allowMissingColumns=True
    )
    timeline = Timeline.of(combined, [key], ["event_time", "_asks", "seq"])
    return (
        timeline.scan(**{output_col: latest(F.col(output_col))})
        .rows.where("_asks")
        .drop("_asks")
    )


def sum_over_ranges(
    ranges: DataFrame,
    points: DataFrame,
    key: str,
    bound_cols: tuple[str, str],
    measures: Sequence[str],
) -> DataFrame:
    """For each range, sum the measures of same-key points whose `event_time` is within its inclusive bounds.

    Each sum is the running total at the range's end minus that at its start, so overlapping ranges
    add no extra cost. Measures must be integers or decimals, and `ranges` must have no duplicate rows.
    """
    endpoints = F.array(
        F.struct(F.col(bound_cols[0]).alias("event_time"), F.lit(-1).alias("_sign")),
        F.struct(F.col(bound_cols[1]).alias("event_time"), F.lit(1).alias("_sign")),
    )
    events = ranges.select("*", F.inline(endpoints)).unionByName(
        points.select(key, "event_time", "seq", *measures, F.lit(0).alias("_sign")),
        allowMissingColumns=True,
    )
    timeline = Timeline.of(events, [key], ["event_time", "_sign", "seq"])
    totals = timeline.scan(**{name: total(F.col(name)) for name in measures}).rows

    def total_at(sign: int, name: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("_sign") == sign, F.col(name))), F.lit(0))

    range_sums = (
        (total_at(1, name) - total_at(-1, name)).alias(name) for name in measures
    )
    return totals.where(F.col("_sign") != 0).groupBy(*ranges.columns).agg(*range_sums)
