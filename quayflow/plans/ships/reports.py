"""Ship report filters and expressions shared by several jobs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayflow.functions.times import whole_units_between
from quayflow.operators.keyed import last_per_key


def filter_reports(changelog: DataFrame, *event_types: str) -> DataFrame:
    """Drop delete records from the changelog and filter to the given event types, if any."""
    reports_df = changelog.where(~F.col("is_delete"))
    return (
        reports_df.where(F.col("event_type").isin(*event_types))
        if event_types
        else reports_df
    )


def get_completed_calls(changelog: DataFrame) -> DataFrame:
    """Return `departure_time` and `berth_id` from the latest valid departure report per ship and `arrival_time`."""
    departures_df = filter_reports(changelog, "DEPARTURE").where(
        F.col("ship_id").isNotNull() & (F.col("departure_time") > F.col("arrival_time"))
    )
    keys = ["ship_id", "arrival_time"]
    return last_per_key(
        departures_df.select(*keys, "departure_time", "berth_id", "seq"), keys, ["seq"]
    ).drop("seq")


def dwell_time(unit: timedelta) -> Column:
    """Return the time from arrival to departure in whole units, negative if departure precedes arrival."""
    return whole_units_between("arrival_time", "departure_time", unit)
