"""Default Spark settings for streaming queries, applied unless already set on the session."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from quayflow.session import is_local

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

STREAM_SETTINGS = {
    # Keep state on disk rather than on the heap, and upload only the changelog on each commit.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge a hot key's events into sessions before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Narrow event rows compress so well that a default 1 MB partition takes many seconds to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "192k",
    # Unlike the legacy INT96 default, this type has statistics that support predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# On local disks, Spark's default checkpoint file manager spawns a process for each rename.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_QUERY_START_LOCK = threading.Lock()


@contextmanager
def stream_settings(spark: SparkSession, on_local_disk: bool) -> Iterator[None]:
    """Apply the defaults while a query starts, then restore the session config. The query keeps its own copy."""
    defaults = {**STREAM_SETTINGS, **(LOCAL_DISK_SETTINGS if on_local_disk else {})}
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _QUERY_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
