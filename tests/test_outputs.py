"""Test that sinks write batches idempotently and round-trip data unchanged."""

from __future__ import annotations

import json
import random

import pytest

from quayflow.sinks import console, folders
from quayflow.sinks.folders import BatchFolder
from quayflow.sinks.jdbc import Database
from quayflow.sinks.messages import DELETED_COLUMN, message_columns
from quayflow.sinks.outputs import JsonLines, StateStore, Table, Topic
from quayflow.sources.feeds import ITEM_CATEGORIES, MALL_RECEIPTS, USER_ACTIVITY
from quayflow.sources.tables import inline_table
from tests.compare import sort_rows, collect_rows
from tests.feeding import at

CHANGE_SCHEMA = f"name string, n int, {DELETED_COLUMN} boolean"


@pytest.fixture
def folder(spark, tmp_path):
    return BatchFolder(spark, str(tmp_path / "out"))


@pytest.fixture
def database(tmp_path):
    """Return an in-memory Derby database embedded in the Spark JVM."""
    return Database(f"jdbc:derby:memory:{tmp_path.name};create=true")


@pytest.mark.parametrize("kind", [Table, Topic, JsonLines])
def test_round_trip(spark, folder, kind):
    rows = [
        (1, 'quote " line\nbreak \u2028 😀', 0.1 + 0.2, at(1.000001), ["a", "b"]),
        (2**62, "", -1e300, at().replace(year=1), []),
        (None, None, None, None, None),
    ]
    df = inline_table(
        spark,
        rows,
        "n bigint, text string, x double, time timestamp, tags array<string>",
    )
    sink = kind(folder)
    assert (
        sink.deliver(df, 0) and not sink.deliver(df, 0) and sink.deliver(df.limit(0), 1)
    )
    assert sink.read().dtypes == df.dtypes
    assert collect_rows(sink.read()) == sort_rows(rows)


@pytest.mark.parametrize("kind", [Table, Topic, StateStore])
def test_upserts_and_deletes_survive_compaction(spark, folder, monkeypatch, kind):
    monkeypatch.setattr(folders, "PACK_SIZE", 2)
    rng, sink, expected = (
        random.Random(5),
        kind(folder, keys=["name"], compacts=True),
        {},
    )
    for batch_id in range(7):
        changes = [
            (name, batch_id, rng.random() < 0.3)
            for name in rng.sample([None, "", *"abcd"], 3)
        ]
        sink.deliver(inline_table(spark, changes, CHANGE_SCHEMA))
        expected |= {name: None if deleted else n for name, n, deleted in changes}
        assert collect_rows(sink.read()) == sort_rows(
            item for item in expected.items() if item[1] is not None
        )
    assert {path.split("/")[-2] for path in sink.read().inputFiles()} == {
        "0-3",
        "4-5",
        "batch=6",
    }


def test_state_store_deletes_only_its_own_versions(spark, folder):
    for _ in range(2):
        state = StateStore(BatchFolder(spark, folder.path), whole=True)
        for num_rows in range(4):
            state.deliver(spark.range(num_rows))
    assert folder.numbers() == [2, 3, 6, 7] and state.read().count() == 3


def test_messages_use_json_keys_preserve_nulls_and_encode_deletes_as_tombstones(spark):
    changes_df = inline_table(
        spark, [("a", None, False), (None, 1, True)], CHANGE_SCHEMA
    )
    assert collect_rows(changes_df.select(message_columns(changes_df, ["name"]))) == [
        ('{"name":"a"}', '{"name":"a","n":null}'),
        ('{"name":null}', None),
    ]


def test_console_indicates_truncated_output(spark, capsys):
    console.print_rows(spark.range(3), "numbers", limit=2)
    *lines, footer = capsys.readouterr().out.splitlines()
    assert [json.loads(line.removeprefix("[numbers] ")) for line in lines] == [
        {"id": 0},
        {"id": 1},
    ]
    assert "and more" in footer


def test_database_upserts(spark, database):
    base_df = inline_table(
        spark,
        [("a", 1, False), (None, 1, False), ("b", 1, False), ("c", 1, False)],
        CHANGE_SCHEMA,
    )
    updates_df = inline_table(
        spark, [("a", None, False), (None, 2, False), ("b", None, True)], CHANGE_SCHEMA
    )
    for changes_df in (base_df, updates_df, updates_df):
        database.upsert(changes_df, "things", ["name"])
    assert collect_rows(database.read(spark, "things")) == [
        (None, 2),
        ("a", None),
        ("c", 1),
    ]
    database.replace(updates_df, "things")
    assert collect_rows(database.read(spark, "things")) == [(None, 2), ("a", None)]


def test_upserted_table_rejects_duplicate_keys(spark, database):
    database.upsert(
        inline_table(spark, [("a", 1, False)], CHANGE_SCHEMA), "things", ["name"]
    )
    with pytest.raises(Exception, match="duplicate key"):
        inline_table(spark, [("a", 2)], "name string, n int").write.jdbc(
            database.url, "things", "append"
        )


def test_file_rows_option_limits_rows_per_file(port):
    port.publish("shipEvent", *map(str, range(7)))
    globs = {
        "ship_feed_replay": "ship_feed_replay/*/*.parquet",
        "usable_message_archive": "message_archive/*/*/*.json",
    }
    for job, pattern in globs.items():
        assert (
            port.run(job, {"file_rows": 1}).count()
            == len(list(port.output.glob(pattern)))
            == 7
        )


def test_database_appends_are_idempotent_across_batch_replays_and_task_retries(
    spark, database, monkeypatch
):
    original_write = Database._write

    def write_twice(*args, **kwargs):
        original_write(*args, **kwargs)
        original_write(*args, **kwargs)

    monkeypatch.setattr(Database, "_write", write_twice)
    duplicates_df = inline_table(
        spark, [("a", ["x"]), ("a", ["x"])], "name string, tags array<string>"
    )
    for batch_id in ("first", "first", "second"):
        database.append(duplicates_df, "things", batch_id)
    assert collect_rows(database.read(spark, "things")) == [("a", '["x"]')] * 4


def test_jobs_mirror_their_tables_to_a_database(spark, port, database):
    port.send(ITEM_CATEGORIES, "item_id category", (1, "games"))
    for amount in (1.5, 2.0):
        receipts = [(1, 7, at()), (2, 7, at()), (2, None, None)]
        columns = "floor_number shop_number transaction_date"
        port.send(
            MALL_RECEIPTS,
            columns,
            *receipts,
            topic="mallFloor1",
            transaction_amount=amount,
        )
        port.run("mall_daily_sales", {"database": database})
        port.send(USER_ACTIVITY, "user_id item_id", (5, 1))
        port.run("category_recommendations", {"database": database})
    assert collect_rows(database.read(spark, "shop_aggregates")) == [
        (None, None, 2, 3.5),
        (at().date(), 7, 4, 7.0),
    ]
    assert database.read(spark, "floor_aggregates").count() == 3
    assert (
        collect_rows(database.read(spark, "recommendations"))
        == [(5, "games", "Based on your interest in games")] * 2
    )
