"""Daily berth utilization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.functions.times import (
    DAY,
    SECOND,
    to_micros,
    micros_between,
    time_bucket_index,
    time_bucket_start,
    utc_date,
)
from quayflow.operators.timeline import Timeline, following, total
from quayflow.operators.windows import alias_columns
from quayflow.plans.ships.reports import get_completed_calls
from quayflow.session import materialize
from quayflow.sources.feeds import SHIP_EVENTS
from quayflow.sources.tables import read_table


def compute_occupancy_intervals(calls: DataFrame) -> DataFrame:
    """Return each berth's occupied intervals [`since`, `until`) during which the active calls do not change.

    `present` counts the active calls, and `arrivals` counts those that begin at the interval's start.
    Simultaneous arrivals and departures are netted, so back-to-back calls do not overlap.
    """
    arrival = F.struct(*alias_columns(since=F.col("arrival_time"), change=F.lit(1)))
    departure = F.struct(
        *alias_columns(since=F.col("departure_time"), change=F.lit(-1))
    )
    events = calls.where(F.col("berth_id").isNotNull()).select(
        "berth_id", F.inline(F.array(arrival, departure))
    )
    change = F.col("change")
    net_changes = events.groupBy("berth_id", "since").agg(
        *alias_columns(change=F.sum(change), arrivals=F.count_if(change > 0))
    )
    timeline = Timeline.of(
        materialize(net_changes, "berth-moves"), ["berth_id"], ["since"]
    )
    intervals = timeline.scan(
        present=total(change), until=following(F.col("since"))
    ).rows
    return intervals.where(F.col("present") > 0).drop("change")


def compute_daily_utilization(intervals: DataFrame) -> DataFrame:
    """Compute call count, peak concurrency and occupied time per berth and UTC day.

    The intervals from `compute_occupancy_intervals` are split at midnight instead of the calls. They
    never overlap, so the cost scales with the output size however many long calls share a berth.
    """
    days = F.sequence(time_bucket_index("since", DAY), time_bucket_index("until", DAY))
    midnight = time_bucket_start(F.col("day"), DAY)
    next_midnight = time_bucket_start(F.col("day") + 1, DAY)
    duration_micros = micros_between(
        F.greatest("since", midnight), F.least("until", next_midnight)
    )
    active_calls = F.col("present")
    daily_intervals = intervals.withColumn("day", F.explode(days)).where(
        duration_micros > 0
    )
    return daily_intervals.groupBy(
        "berth_id", utc_date(midnight).alias("berth_day")
    ).agg(
        *alias_columns(
            calls=F.sum(
                F.when(F.col("since") <= midnight, active_calls).otherwise(
                    F.col("arrivals")
                )
            ),
            peak_calls=F.max(active_calls),
            busy_seconds=F.sum(duration_micros) / to_micros(SECOND),
            overlap_seconds=F.sum(
                F.when(active_calls > 1, duration_micros).otherwise(0)
            )
            / to_micros(SECOND),
            utilization=F.sum(duration_micros) / to_micros(DAY),
        )
    )


def berth_daily_utilization(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily utilization and port call overlap for each berth.

    A call spans from its arrival (inclusive) to its last reported departure (exclusive).
    """
    return compute_daily_utilization(
        compute_occupancy_intervals(
            get_completed_calls(read_table(spark, source, SHIP_EVENTS))
        )
    )
