"""Tests for jobs that read and write Kafka topics, using a file-backed fake in place of the connector."""

from __future__ import annotations

import json

import pytest

from quayflow import Options
from quayflow.jobs import JOBS
from quayflow.sinks import messages
from quayflow.sources import kafka
from quayflow.sources.feeds import INSPECTION_EVENTS, ITEM_CATEGORIES, PRODUCT_EVENTS
from quayflow.sources.tables import inline_table
from tests.compare import collect_rows
from tests.feeding import KAFKA_RECORD_SCHEMA, at, millis

SOURCE = "kafka://broker.invalid:9092"


class FakeBroker:
    """Parquet-backed fake Kafka broker that records subscriptions and sent messages."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, str(folder)
        self.subscriptions, self.sent = [], []

    def produce(self, topic, *values, partition=0, offset=0, time=at()):
        records = [
            (None, value.encode(), topic, partition, record_offset, time)
            for record_offset, value in enumerate(values, offset)
        ]
        inline_table(self.spark, records, KAFKA_RECORD_SCHEMA).write.mode(
            "append"
        ).parquet(self.folder)

    def stream_topics(self, spark, options):
        self.subscriptions.append(options)
        return kafka.as_messages(
            spark.readStream.schema(KAFKA_RECORD_SCHEMA).parquet(self.folder)
        )

    def send(self, df, topic, keys, options):
        for key, value in collect_rows(df.select(messages.message_columns(df, keys))):
            self.sent.append(
                (options["kafka.bootstrap.servers"], topic, key, json.loads(value))
            )


@pytest.fixture
def broker(spark, tmp_path, monkeypatch):
    broker = FakeBroker(spark, tmp_path / "records")
    monkeypatch.setattr(kafka, "stream_topics", broker.stream_topics)
    monkeypatch.setattr(messages, "send", broker.send)
    return broker


def test_consumes_json_and_produces_keyed_json(spark, broker):
    scan = json.dumps(
        {
            "category": "Food",
            "quantity": 2,
            "weightKg": 1.5,
            "timestamp": "2026-03-07T00:00:10Z",
        }
    )
    broker.produce("scans", scan, "{cut off", scan)
    options = Options(
        broker="out.invalid:9092",
        topics={"product_events": ["scans"]},
        kafka={"minPartitions": "9"},
    )
    totals_df = JOBS["product_category_upserts"](spark, SOURCE, options)
    assert collect_rows(totals_df) == [("Food", at(0), at(60), 2, 4, 3.0)]
    assert [
        (subscription["subscribe"], subscription["minPartitions"])
        for subscription in broker.subscriptions
    ] == [("scans", "9")]

    [(servers, topic, key, value)] = broker.sent
    assert (servers, topic, value["total_quantity"]) == (
        "out.invalid:9092",
        "productAgg",
        4,
    )
    assert json.loads(key) == {
        "category": "Food",
        "window_start": "2026-03-07T00:00:00.000000Z",
    }


def test_lookup_tables_are_read_from_lookups_folder(spark, broker, port):
    broker.produce("user_activity", '{"user_id": 5, "item_id": 1}')
    with pytest.raises(ValueError, match="lookups folder"):
        JOBS["category_recommendations"](spark, SOURCE)
    port.send(ITEM_CATEGORIES, "item_id category", (1, "games"))
    recommendations_df = JOBS["category_recommendations"](
        spark, SOURCE, Options(lookups=str(port.source))
    )
    assert collect_rows(recommendations_df, "user_id", "recommended_category") == [
        (5, "games")
    ]


def test_same_offset_in_pattern_matched_topics_gets_distinct_seq(spark, broker):
    for topic in ("returns", "salestransactions"):
        broker.produce(topic, '{"quantity": 1}')
    assert (
        JOBS["inventory_feed_ingest"](spark, SOURCE).select("seq").distinct().count()
        == 2
    )


def test_broker_timestamp_orders_messages_across_partitions(spark, broker):
    def make_inspection(result):
        return json.dumps({"containerId": "A", "result": result})

    broker.produce("inspections", make_inspection("HELD"), partition=0, offset=900)
    broker.produce(
        "inspections",
        make_inspection("PENDING"),
        make_inspection("RELEASED"),
        partition=1,
        offset=5,
        time=at(hours=1),
    )
    assert collect_rows(
        JOBS["latest_inspection_state"](spark, SOURCE), "last_inspection_result"
    ) == [("RELEASED",)]


def test_ordered_job_recomputes_results_for_out_of_order_messages(spark, broker, port):
    for offset, (second, location) in enumerate([(9, "NY"), (1, "CA")]):
        broker.produce(
            "payments",
            json.dumps({"card_id": "A", "location": location, "ts": millis(second)}),
            offset=offset,
        )
        scores_df = JOBS["card_fraud_scores"](
            spark, SOURCE, Options(output=str(port.output))
        )
    assert collect_rows(scores_df, "seq.offset", "score") == [(0, 50), (1, 0)]


def test_detects_late_scans_across_runs(spark, broker, port):
    for offset, second in enumerate([70, 1]):
        scan = json.dumps(
            {"category": "Food", "timestamp": f"{at(second).isoformat()}Z"}
        )
        broker.produce(PRODUCT_EVENTS.topics[0], scan, offset=offset)
        totals_df = JOBS["product_on_time_totals"](
            spark, SOURCE, Options(output=str(port.output))
        )
    assert collect_rows(totals_df, "total_products", "late_products") == [
        (0, 1),
        (1, 0),
    ]
    assert collect_rows(port.read("late_products"), "seq.offset") == [(1,)]


def test_query_failure_stops_other_queries_in_job(spark, port, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError("simulated outage")

    monkeypatch.setattr(messages, "send", raise_connection_error)
    port.send(INSPECTION_EVENTS, "container_id", ("A",))
    with pytest.raises(Exception, match="simulated outage"):
        port.run(
            "latest_inspection_state", {"live": True, "broker": "out.invalid:9092"}
        )
    assert not spark.streams.active
    assert (
        port.run("latest_inspection_state").count()
        == port.read("topics/inspection_state_changes").count()
        == 1
    )
