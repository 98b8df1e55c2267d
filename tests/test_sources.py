"""Tests for raw message decoding. All payloads are synthetic, many intentionally malformed."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from quayflow.sources import kafka
from quayflow.sources.feeds import MALL_RECEIPTS, PAYMENTS, PRODUCT_EVENTS, SHIP_EVENTS
from quayflow.sources.payloads import (
    Field,
    decode_lenient,
    decode_strict,
    drop_unparsable,
    with_document,
)
from quayflow.sources.tables import inline_table
from tests.compare import collect_rows
from tests.feeding import KAFKA_RECORD_SCHEMA, at, millis

FIELDS = (
    Field("name", "string"),
    Field("n", "int"),
    Field("x", "double"),
    Field("time", "timestamp", "t"),
)


def messages(spark, payloads):
    return inline_table(spark, enumerate(payloads), "seq bigint, payload string")


def is_standard_json(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        json.loads(payload, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return False
    return True


def test_json_validation_matches_standard_parser(spark):
    payloads = [
        *(
            None,
            "",
            " ",
            "null",
            " true\n",
            "17",
            "-",
            "01",
            "1.",
            ".5",
            "+1",
            "1e999",
            "NaN",
            "Infinity",
        ),
        *(
            '"a"',
            '"a\tb"',
            '"\\x"',
            "'a'",
            "[]",
            "[1,]",
            "{}",
            "{a:1}",
            '{"a":1,}',
            '{"a":1,"a":2}',
            "\ufeff{}",
        ),
        *(
            "{}{}",
            "{} x",
            "1,2",
            "1] [2",
            "1,2]",
            '{"a":{"b":1,"b":2}}',
            "/**/1",
            "\x0c1",
            "nullx",
            "1\x00",
        ),
    ]
    rng = random.Random(2)
    valid_json = '{"a": [1, -2.5e3, null], "b": {"c": "d\\n\\u00e9"}, "e": true}'
    for _ in range(3000):
        position = rng.randrange(len(valid_json) + 1)
        noise = rng.choice(["", *'{}[]",:\\ 0e.-n'])
        payloads.append(
            valid_json[:position]
            + noise
            + valid_json[position + rng.choice([0, 1, 2, 99]) :]
        )
    parsed_df = with_document(messages(spark, payloads)).select(
        "seq", "payload", F.col("document").isNotNull()
    )
    assert collect_rows(parsed_df) == [
        (seq, p, is_standard_json(p)) for seq, p in enumerate(payloads)
    ]


def test_parses_json_exceeding_spark_parser_limits(spark):
    nested = "[" * 50_000 + "]" * 50_000
    digits = "7" * 5_000
    long_key = '"' + "k" * 60_000 + '"'
    valid = [
        nested,
        "[" * 1000 + "]" * 1000,
        digits,
        f"{{{long_key}: 1}}",
        '{"a":' * 3000 + '"]"' + "}" * 3000,
    ]
    malformed = [
        nested[:-1],
        nested + "]",
        nested.replace("[]", "[,]"),
        nested.replace("[]", "[}"),
        "0" + digits,
        f"{{{long_key}}}",
    ]
    parsed_df = with_document(messages(spark, valid + malformed)).select(
        "seq", F.col("document").isNotNull()
    )
    assert collect_rows(parsed_df) == [
        (seq, seq < len(valid)) for seq in range(len(valid + malformed))
    ]
    oversized_payload = f'{{"n": 5, "x": 0.5{"0" * 2000}, {long_key}: {nested}, "name": "é", "t": {digits}}}'
    decoded_df = decode_lenient(messages(spark, [oversized_payload]), FIELDS)
    assert collect_rows(decoded_df, "name", "n", "x", "time") == [("é", 5, 0.5, None)]


def test_lenient_decoding_returns_null_on_type_mismatch(spark):
    expected_by_payload = {
        ' {"t": "2026-03-07T00:00:01", "x": 2, "n": -5, "name": "a\\"\\u00e9"}': (
            'a"é',
            -5,
            2.0,
            at(1),
        ),
        '{"name": 17, "n": "5", "x": "2.5", "t": 0}': (None, None, None, None),
        '{"name": ["a"], "n": 5.0, "x": true, "t": "yesterday"}': (
            None,
            None,
            None,
            None,
        ),
        '{"n": 2147483648, "x": 1e2}': (None, None, 100.0, None),
        '{"n": 5e0, "x": 0.1}': (None, None, 0.1, None),
        '{"n": 1, "name": "a", "n": 2147483647, "name": null}': (
            None,
            2147483647,
            None,
            None,
        ),
        '{"Name": "a", "more": {"n": 1}}': (None, None, None, None),
    }
    skipped_payloads = [
        None,
        "",
        "null",
        '[{"n": 1}]',
        '"{}"',
        '{"n": 1',
        '{"n": 1}{"n": 2}',
    ]
    decoded_df = decode_lenient(
        messages(spark, [*expected_by_payload, *skipped_payloads]), FIELDS
    ).drop("payload")
    assert collect_rows(decoded_df) == [
        (seq, *values) for seq, values in enumerate(expected_by_payload.values())
    ]


def test_strict_decoding_rejects_message_with_any_invalid_field(spark):
    raw_df = messages(
        spark,
        [
            '{"name": "a", "n": null, "other": []}',
            '{"name": "a", "t": "noon"}',
            "[]",
            None,
        ],
    )
    assert collect_rows(decode_strict(raw_df, FIELDS), "seq", "accepted", "name") == [
        (0, True, "a"),
        (1, False, None),
        (2, False, None),
        (3, False, None),
    ]


def test_unparsable_messages_and_nulls_are_dropped(spark):
    raw_df = messages(spark, ['{"a":1}', "null", "{bad", None, "0"])
    assert collect_rows(drop_unparsable(raw_df), "seq") == [(0,), (4,)]


def decode_kafka_records(spark, feed, *records):
    rows = [
        (
            key and key.encode(),
            value and value.encode(),
            feed.topics[0],
            0,
            offset,
            at(offset),
        )
        for offset, (key, value) in enumerate(records)
    ]
    raw_df = kafka.as_messages(inline_table(spark, rows, KAFKA_RECORD_SCHEMA))
    decoded_df = feed.decode(raw_df)
    assert (
        decoded_df.dtypes
        == raw_df.dtypes[:1] + inline_table(spark, [], feed.schema).dtypes[1:]
    )
    return decoded_df


def test_tombstone_decodes_as_ship_delete(spark):
    ships_df = decode_kafka_records(
        spark, SHIP_EVENTS, ("A", '{"capacityTEU": 300}'), ("A", None), ("B", "{cut")
    )
    assert collect_rows(
        ships_df, "received_at", "ship_id", "is_delete", "capacity_teu"
    ) == [
        (at(0), "A", False, 300),
        (at(1), "A", True, None),
    ]


def test_payment_decoding_supports_producer_field_aliases(spark):
    payments_df = decode_kafka_records(
        spark,
        PAYMENTS,
        (
            None,
            json.dumps(
                {
                    "transaction_id": "a",
                    "card_id": "C1",
                    "timestamp": "2026-03-07T00:00:01Z",
                }
            ),
        ),
        (None, json.dumps({"txn_id": 7, "card_number": "C2", "ts": millis(2)})),
    )
    assert collect_rows(payments_df, "card_id", "transaction_id", "timestamp_ms") == [
        ("C1", "a", millis(1)),
        ("C2", "7", millis(2)),
    ]


def test_preserves_local_timestamps_and_raw_timestamp_strings(spark):
    receipts_df = decode_kafka_records(
        spark, MALL_RECEIPTS, (None, '{"transaction_date": "2026-03-07 00:00:05"}')
    )
    assert collect_rows(receipts_df, "topic", "transaction_date") == [
        ("mallFloor1", at(5))
    ]
    scans_df = decode_kafka_records(
        spark, PRODUCT_EVENTS, (None, '{"timestamp": "2026-03-07T02:00:00+02:00"}')
    )
    assert collect_rows(scans_df, "time_text", "event_time") == [
        ("2026-03-07T02:00:00+02:00", at(0))
    ]


def test_seq_is_unique_across_topics_and_partitions_and_increases_with_offset(spark):
    records = [
        (None, None, t, p, offset, at())
        for t in "ab"
        for p in (0, 9999)
        for offset in (0, 1, 2**40)
    ]
    raw_df = kafka.as_messages(inline_table(spark, records, KAFKA_RECORD_SCHEMA))
    seqs = [row["seq"] for row in raw_df.collect()]
    assert len(set(seqs)) == len(records)
    assert all(seqs[i] < seqs[i + 1] < seqs[i + 2] for i in range(0, len(seqs), 3))


def test_kafka_reader_options():
    assert kafka.reader_options(
        "kafka://a:1,b:2", kafka.Subscription(["x", "y"]), "latest", 50
    ) == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "subscribe": "x,y",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "50",
    }
    pattern_options = kafka.reader_options(
        "kafka://a:1", kafka.Subscription(pattern="x.*"), "earliest"
    )
    assert (
        pattern_options["subscribePattern"] == "x.*"
        and "subscribe" not in pattern_options
    )
    with pytest.raises(ValueError):
        kafka.Subscription(["x"], "x.*")
