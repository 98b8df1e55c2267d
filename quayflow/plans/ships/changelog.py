"""Ship changelog processing: current snapshots, version history and as-of lookups."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.functions.times import MINUTE
from quayflow.operators.joins import as_of_join
from quayflow.operators.keyed import last_per_key
from quayflow.operators.sequences import EVENT_ORDER
from quayflow.operators.timeline import Timeline, following
from quayflow.sinks.messages import DELETED_COLUMN
from quayflow.sources.feeds import CONTAINER_EVENTS, SHIP_EVENTS
from quayflow.sources.tables import read_table
from quayflow.streaming.batches import BatchOutputs
from quayflow.streaming.options import BACKLOG_OPTIONS, Options
from quayflow.streaming.ordered import EventTimeSlice, add_event_ordered_query
from quayflow.streaming.run import Run

_KG_PER_TEU = 1000.0
_CONTAINER_COLUMNS = ("seq", "container_id", "ship_id", "container_size", "weight_kg")


def get_latest_changes(changelog: DataFrame) -> DataFrame:
    """Return the latest change for each ship by arrival order, including deletes."""
    changes = changelog.where(F.col("ship_id").isNotNull()).drop("received_at")
    return last_per_key(changes, ["ship_id"], ["seq"]).withColumnRenamed(
        "seq", "last_seq"
    )


def ship_versions(changelog: DataFrame, *columns: str) -> DataFrame:
    """Return the changelog with `event_time` set to each row's effective time.

    Tombstones have no payload, so they take effect at `received_at` and their `columns` are null.
    """
    is_delete = F.col("is_delete")
    effective_time = F.when(is_delete, F.col("received_at")).otherwise(
        F.col("event_time")
    )
    payload_columns = (F.when(~is_delete, F.col(name)).alias(name) for name in columns)
    versions = changelog.select(
        "seq",
        "ship_id",
        effective_time.alias("event_time"),
        is_delete,
        *payload_columns,
    )
    return versions.dropna(subset=["ship_id", "event_time"])


def validity_periods(changelog: DataFrame) -> DataFrame:
    """Return each ship version with its half-open validity interval [`valid_from`, `valid_to`)."""
    attribute_columns = ("ship_name", "capacity_teu", "total_containers", "status")
    timeline = Timeline.of(
        ship_versions(changelog, *attribute_columns), ["ship_id"], EVENT_ORDER
    )
    versions = timeline.scan(valid_to=following(F.col("event_time"))).rows
    is_zero_length = F.col("valid_to").eqNullSafe(F.col("event_time"))
    return versions.where(~F.col("is_delete") & ~is_zero_length).select(
        "ship_id",
        F.col("event_time").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "seq",
        *attribute_columns,
    )


def with_ship_state(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Join timestamped container events to their ship's capacity and status as of the event time."""
    capacity = F.col("ship.capacity_teu").cast("double")
    return as_of_join(events, versions, "ship_id", "ship").select(
        *_CONTAINER_COLUMNS,
        capacity.alias("capacity_teu"),
        F.try_divide("weight_kg", capacity * _KG_PER_TEU).alias("utilization_ratio"),
        F.col("ship.status").alias("ship_status"),
        "location_code",
        F.col("status").alias("container_status"),
        "event_time",
    )


def ship_changelog_snapshot(
    spark: SparkSession, source: str, options: Options = BACKLOG_OPTIONS
) -> DataFrame:
    """Apply the ship changelog, including deletes, to a table of current ships.

    Tombstones are retained in streaming state, so an older report arriving late cannot restore a deleted ship.
    """
    run = Run(spark, "ship_changelog_snapshot", source, options)
    changes = get_latest_changes(run.stream(SHIP_EVENTS))
    return run.upsert(
        changes.withColumnRenamed("is_delete", DELETED_COLUMN), ["ship_id"]
    )


def ship_topic_snapshot(
    spark: SparkSession, source: str, options: Options = BACKLOG_OPTIONS
) -> DataFrame:
    """Maintain a table of current ships from the raw topic, treating key-only messages as tombstones."""
    run = Run(spark, "ship_topic_snapshot", source, options)
    changes = get_latest_changes(SHIP_EVENTS.decode(run.messages(*SHIP_EVENTS.topics)))
    return run.upsert(
        changes.withColumnRenamed("is_delete", DELETED_COLUMN), ["ship_id"]
    )


def containers_with_ship_state(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    delay: timedelta = MINUTE,
) -> DataFrame:
    """Enrich each container event with its ship's capacity and status as of the event time."""
    run = Run(spark, "containers_with_ship_state", source, options)
    table = run.table(keys=["seq"])

    def process_slice(time_slice: EventTimeSlice) -> BatchOutputs:
        versions = time_slice.side("ships")
        time_slice.keep(last_per_key(versions, ["ship_id"], EVENT_ORDER))
        ship_states = versions.select(
            "seq", "ship_id", "event_time", "capacity_teu", "status"
        )
        return {table: with_ship_state(time_slice.side("containers"), ship_states)}

    streams = {
        "containers": run.stream(CONTAINER_EVENTS).select(
            *_CONTAINER_COLUMNS, "location_code", "status", "event_time"
        ),
        "ships": ship_versions(run.stream(SHIP_EVENTS), "capacity_teu", "status"),
    }
    add_event_ordered_query(run, streams, process_slice, delay, key="ship_id")
    return run.result(table)


def ship_version_history(spark: SparkSession, source: str) -> DataFrame:
    """Build an SCD Type 2 history from the ship changelog for point-in-time lookups."""
    return validity_periods(read_table(spark, source, SHIP_EVENTS))
