"""Serialize rows as JSON messages and write them to Kafka."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tombstone flag for keyed outputs: a row where this column is true deletes its key.
DELETED_COLUMN = "_deleted"

# Include null fields and keep microsecond precision in timestamps.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def json_object(*columns: Column | str) -> Column:
    """Serialize the columns as a JSON object string."""
    return F.to_json(F.struct(*columns), JSON_OPTIONS)


def is_deleted(df: DataFrame) -> Column:
    """Return the tombstone flag column, or a false literal if `df` does not have one."""
    return F.col(DELETED_COLUMN) if DELETED_COLUMN in df.columns else F.lit(False)


def with_deletions(upserts_df: DataFrame, deleted_keys_df: DataFrame) -> DataFrame:
    """Combine upserts and deleted keys into one batch for a keyed output."""
    tombstones_df = deleted_keys_df.withColumn(DELETED_COLUMN, F.lit(True))
    return upserts_df.withColumn(DELETED_COLUMN, F.lit(False)).unionByName(
        tombstones_df, allowMissingColumns=True
    )


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the upserts and deletes that turn `old_df` into `new_df`, omitting unchanged rows."""
    row = F.struct(*(name for name in new_df.columns if name not in keys))
    null = F.lit(None)
    combined_df = old_df.select(*keys, row.alias("_old"), null.alias("_new")).union(
        new_df.select(*keys, null, row)
    )
    paired_df = combined_df.groupBy(*keys).agg(
        F.max("_old").alias("_old"), F.max("_new").alias("_new")
    )
    changed_df = paired_df.where(~F.col("_old").eqNullSafe(F.col("_new")))
    # A tombstone keeps the old values so that a filter on them matches both it and the row it deletes.
    flagged_df = changed_df.withColumns(
        {"_row": F.coalesce("_new", "_old"), DELETED_COLUMN: F.col("_new").isNull()}
    )
    return flagged_df.select(*keys, "_row.*", DELETED_COLUMN).select(
        *new_df.columns, DELETED_COLUMN
    )


def message_columns(df: DataFrame, keys: Sequence[str] = ()) -> list[Column]:
    """Build the message `key` and `value` columns. Tombstones have a null value.

    If `value` is the only data column, it is treated as already serialized and sent unchanged.
    """
    data_columns = [name for name in df.columns if name != DELETED_COLUMN]
    key = json_object(*keys) if keys else F.lit(None).cast("string")
    value = F.col("value") if data_columns == ["value"] else json_object(*data_columns)
    return [key.alias("key"), F.when(~is_deleted(df), value).alias("value")]


def send(
    df: DataFrame, topic: str, keys: Sequence[str], options: Mapping[str, str]
) -> None:
    """Write rows to a Kafka topic with at-least-once delivery."""
    messages_df = df.select(message_columns(df, keys))
    messages_df.write.format("kafka").options(**options).option("topic", topic).save()
