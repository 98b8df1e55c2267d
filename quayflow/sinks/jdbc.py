"""Idempotent appends and upserts to database tables.

Executors write a batch in parallel to a staging table, and one transaction moves it into the
target. The database's JDBC jar must be on Spark's classpath.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.session import materialized
from quayflow.sinks.messages import DELETED_COLUMN, is_deleted
from quayflow.sources.tables import inline_table

# The table that records which batches were appended.
COMMIT_LOG_TABLE = "quayflow_deliveries"

# Columns of these types are stored as JSON text.
_NESTED_TYPES = ("array", "map", "struct")

_DERBY_TEXT = "VARCHAR(32672)"
_ROW_NUMBER = "staged_row"
_REMOVES = "staged_removal"
_CREATE_TABLE_LOCK = threading.Lock()


@dataclass(frozen=True)
class Database:
    """A JDBC URL with its connection properties, such as `user` and `password`."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.jdbc(self.url, table, properties=dict(self.properties))

    def append(self, df: DataFrame, table: str, idempotency_key: str) -> None:
        """Append rows, unless a batch with this idempotency key was already committed to the table."""
        spark = df.sparkSession
        commit_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{table}/{idempotency_key}").hex
        self._create(
            inline_table(spark, [], "receipt string"),
            COMMIT_LOG_TABLE,
            "receipt VARCHAR(32)",
        )
        with self._staged(df, table) as staging_table, self._transaction(
            spark
        ) as execute:
            already_committed = execute(
                f"""DELETE FROM {COMMIT_LOG_TABLE} WHERE "receipt" = '{commit_id}'"""
            )
            execute(f"INSERT INTO {COMMIT_LOG_TABLE} VALUES ('{commit_id}')")
            if not already_committed:
                execute(self._insert(df, staging_table, table))

    def upsert(self, df: DataFrame, table: str, keys: Sequence[str]) -> None:
        """Insert, replace or delete rows by key, using null-safe key comparison."""
        self._create_keyed(df, table, keys)
        key_pairs = [
            (self._comparable(df, "s", key), f'{table}."{key}"') for key in keys
        ]
        # Handle null keys in a separate statement so that non-null keys can use the index.
        keys_equal = " AND ".join(
            f"{source_key} = {target_key}" for source_key, target_key in key_pairs
        )
        any_null = " OR ".join(f"{source_key} IS NULL" for source_key, _ in key_pairs)
        null_safe_equal = " AND ".join(
            f"({a} = {b} OR {a} IS NULL AND {b} IS NULL)" for a, b in key_pairs
        )
        with self._staged(df, table) as staging_table, self._transaction(
            df.sparkSession
        ) as execute:
            for condition in (keys_equal, f"({any_null}) AND {null_safe_equal}"):
                execute(
                    f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staging_table} s WHERE {condition})"
                )
            execute(self._insert(df, staging_table, table))

    def replace(self, df: DataFrame, table: str) -> None:
        """Overwrite the table's contents with `df`."""
        with self._staged(df, table) as staging_table, self._transaction(
            df.sparkSession
        ) as execute:
            execute(f"DELETE FROM {table}")
            execute(self._insert(df, staging_table, table))

    def _comparable(self, df: DataFrame, table: str, column: str) -> str:
        qualified_name = f'{table}."{column}"'
        return (
            f"CAST({qualified_name} AS {_DERBY_TEXT})"
            if self._is_clob(df, column)
            else qualified_name
        )

    def _is_clob(self, df: DataFrame, column: str) -> bool:
        """Return whether Spark stores the column as a Derby CLOB, which cannot be compared or indexed."""
        return self.url.startswith("jdbc:derby") and dict(df.dtypes)[column].startswith(
            ("string", *_NESTED_TYPES)
        )

    def _insert(self, df: DataFrame, staging_table: str, table: str) -> str:
        """Build the INSERT statement, deduplicating by row ID because a retried task stages its rows again."""
        names = df.drop(DELETED_COLUMN).columns
        columns = ", ".join(f'"{name}"' for name in names)
        values = ", ".join(
            f'{self._comparable(df, "s", name)} AS "{name}"' for name in names
        )
        return (
            f"INSERT INTO {table} ({columns}) SELECT {columns} FROM ("
            f'SELECT DISTINCT s."{_ROW_NUMBER}", {values} FROM {staging_table} s WHERE s."{_REMOVES}" = 0'
            ") staged"
        )

    def _write(self, df: DataFrame, table: str, **options: str) -> None:
        properties = {
            **self.properties,
            "numPartitions": str(self.connections),
            **options,
        }
        df.write.jdbc(self.url, table, mode="append", properties=properties)

    def _create(
        self, df: DataFrame, table: str, column_types: str | None = None
    ) -> None:
        options = {"createTableColumnTypes": column_types} if column_types else {}
        with _CREATE_TABLE_LOCK:
            self._write(df.limit(0), table, **options)

    def _create_keyed(self, df: DataFrame, table: str, keys: Sequence[str]) -> None:
        """Create the target table and a unique index if missing. A primary key would reject null keys."""
        column_types = ", ".join(
            f"`{key}` {_DERBY_TEXT}" for key in keys if self._is_clob(df, key)
        )
        self._create(
            _nested_columns_to_json(df).drop(DELETED_COLUMN), table, column_types
        )
        columns = ", ".join(f'"{key}"' for key in keys)
        with _CREATE_TABLE_LOCK, closing(self._connect(df.sparkSession)) as connection:
            metadata = connection.getMetaData()
            stored_name = (
                table.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.lower()
            )
            with closing(
                metadata.getIndexInfo(None, None, stored_name, True, True)
            ) as indexes:
                has_index = indexes.next()
            if not has_index:
                connection.createStatement().executeUpdate(
                    f"CREATE UNIQUE INDEX {table}_key ON {table} ({columns})"
                )

    @contextmanager
    def _staged(self, df: DataFrame, table: str) -> Iterator[str]:
        """Create the target if missing, write `df` with row IDs to a temporary staging table, and yield its name."""
        df = _nested_columns_to_json(df)
        self._create(df.drop(DELETED_COLUMN), table)
        meta_columns = {
            _ROW_NUMBER: F.monotonically_increasing_id(),
            _REMOVES: is_deleted(df).cast("int"),
        }
        staging_df = df.withColumns(meta_columns).drop(DELETED_COLUMN)
        staging_table = f"quayflow_staging_{uuid.uuid4().hex}"
        self._create(staging_df, staging_table)
        try:
            with materialized(staging_df, "staged") as materialized_df:
                self._write(materialized_df, staging_table)
            yield staging_table
        finally:
            with self._transaction(df.sparkSession) as execute:
                execute(f"DROP TABLE {staging_table}")

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[Callable[[str], int]]:
        """Open a transaction and yield a function that executes a statement and returns the affected row count."""
        connection = self._connect(spark)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement().executeUpdate
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _connect(self, spark: SparkSession) -> Any:
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)


def _nested_columns_to_json(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.to_json(name)
            for name, dtype in df.dtypes
            if dtype.startswith(_NESTED_TYPES)
        }
    )
