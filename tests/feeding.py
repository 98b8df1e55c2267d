"""Test harness that delivers small synthetic feeds to jobs one file at a time."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayflow import Options
from quayflow.jobs import JOBS, writes_outputs
from quayflow.sources.feeds import TOPIC_MESSAGES, Feed

START = datetime(2026, 3, 7)

# Schema of the records returned by Spark's Kafka connector.
KAFKA_RECORD_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def at(seconds: float = 0, **more: float) -> datetime:
    """Return the naive UTC timestamp at the given offset from `START`."""
    return START + timedelta(seconds=seconds, **more)


def millis(seconds: float = 0, **more: float) -> int:
    """Return the timestamp at the given offset from `START`, in epoch milliseconds."""
    return (at(seconds, **more) - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


class JobHarness:
    """Runs jobs on an input directory that gains one file per write. All runs share an output directory."""

    def __init__(self, spark: SparkSession, base_dir: Path):
        self.spark = spark
        self.source = base_dir / "input"
        self.output = base_dir / "output"
        self._seq = count(1)
        self._files = count()

    def add(self, name: str, table: pa.Table) -> None:
        table_dir = self.source / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        temp_path = table_dir / "_draft"
        pq.write_table(table, temp_path)
        temp_path.rename(table_dir / f"part-{next(self._files):04}.parquet")

    def send(self, feed: Feed, columns: str = "", *rows: tuple, **defaults) -> None:
        """Append rows with the named columns. `seq` auto-increments; omitted columns with no default are null."""
        records = [
            {"seq": next(self._seq), "received_at": START, "is_delete": False}
            | defaults
            | dict(zip(columns.split(), row, strict=True))
            for row in rows
        ]
        self.add(
            feed.name,
            pa.Table.from_pylist(
                records, to_arrow_schema(StructType.fromDDL(feed.schema))
            ),
        )

    def publish(self, topic: str, *payloads: str | None) -> None:
        """Append raw messages for a topic to the input."""
        self.send(TOPIC_MESSAGES, "payload", *zip(payloads), topic=topic)

    def run(self, name: str, options: dict | None = None, **job_kwargs) -> DataFrame:
        """Run a streaming job over its backlog, or compute a report."""
        job = JOBS[name]
        if writes_outputs(job):
            job_kwargs["options"] = Options(
                **{"output": str(self.output), **(options or {})}
            )
        return job(self.spark, str(self.source), **job_kwargs)

    def run_live(self, name: str, **job_kwargs) -> DataFrame:
        """Process the available input in live mode, then stop."""
        return self.run(name, {"live": True, "once": True}, **job_kwargs)

    def read(self, name: str, file_format: str = "parquet") -> DataFrame:
        """Read an output directory with the plain Spark reader, as an external consumer would."""
        return self.spark.read.format(file_format).load(str(self.output / name))
