"""Readers for Parquet feeds, and helpers that build DataFrames from literals."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayflow.files import HadoopFileSystem
from quayflow.sources.feeds import Feed

_ROW_GROUP_BYTES = 128 << 20


def table_path(data_dir: str, feed: Feed) -> str:
    """Return the path of a feed in `data_dir`, either a single Parquet file or a directory of them."""
    return f"{data_dir.rstrip('/')}/{feed.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read all rows of a feed using its declared schema."""
    return (
        spark.read.schema(feed.schema)
        .parquet(table_path(data_dir, feed))
        .select(feed.columns)
    )


def stream_table(
    spark: SparkSession, data_dir: str, feed: Feed, max_files: int | None = None
) -> DataFrame:
    """Read a feed as a stream of existing and newly arriving files."""
    # By default, Spark ignores a new file that was last modified a week before the newest.
    reader = spark.readStream.schema(feed.schema).option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(data_dir, feed)
    if HadoopFileSystem(spark, path).is_file(path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = f"{path.removesuffix('parquet')}{{parquet}}"
    return reader.parquet(path).select(feed.columns)


def _has_few_splits(spark: SparkSession, path: str) -> bool:
    """Return whether a Parquet table has too few estimated input splits to use half the cores."""
    parallelism = spark.sparkContext.defaultParallelism
    file_count, size_bytes = HadoopFileSystem(spark, path).usage(path)
    return max(file_count, size_bytes / _ROW_GROUP_BYTES) < parallelism / 2


def repartition_if_few_splits(df: DataFrame, data_dir: str, feed: Feed) -> DataFrame:
    """Repartition a feed with few input splits across all cores, ahead of expensive per-row work.

    A large feed is already read in parallel and is not shuffled.
    """
    spark = df.sparkSession
    if _has_few_splits(spark, table_path(data_dir, feed)):
        return df.repartition(spark.sparkContext.defaultParallelism, "seq")
    return df


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame with exact size statistics from literal rows, such as a small lookup table."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(0).selectExpr(*columns).limit(0)
