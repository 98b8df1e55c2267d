"""Tests for fixity audits, using synthetic archives with injected corruption."""

from __future__ import annotations

import gzip
import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from quayflow.llm.fixity import (
    MerkleTrees,
    audit_replicas,
    build_merkle_trees,
    find_mismatched_records,
)
from quayflow.llm.warc import read_archives, iter_record_spans
from quayflow.sources.tables import inline_table
from tests.compare import collect_rows

pytestmark = pytest.mark.side_by_side


def record(record_id):
    body = f"page {record_id} quotes\r\n\r\nWARC/1.1\r\n".encode() + b"x" * (
        record_id * 37 % 200
    )
    header = f"WARC/1.1\r\nWARC-Record-ID: <{record_id}>\r\ncontent-length: {len(body)}\r\n\r\n"
    return header.encode() + body + b"\r\n\r\n"


RECORDS = [record(record_id) for record_id in range(40)]
OFFSETS = [0, *accumulate(map(len, RECORDS))]
ARCHIVE = b"".join(RECORDS)
GZIP_MEMBERS = [gzip.compress(raw_record, mtime=0) for raw_record in RECORDS]


def flip_bits(content, *offsets):
    return bytes(byte ^ (offset in offsets) for offset, byte in enumerate(content))


def make_merkle_trees(spark, *rows):
    archives_df = inline_table(
        spark, rows, "replica string, archive string, content binary"
    )
    return build_merkle_trees(
        archives_df.withColumns({"offset": F.lit("extra"), "digest": F.lit(1)}),
        range_bytes=600,
        fanout=4,
    )


def collect_corruption(spark, trusted=None, **replica_contents):
    trees = make_merkle_trees(
        spark,
        *((replica, "one", content) for replica, content in replica_contents.items()),
    )
    corrupted_df = audit_replicas(trees, trusted).where("status != 'intact'")
    return collect_rows(corrupted_df, "replica", "offset", "status", "record_id")


@pytest.mark.parametrize("pieces", [RECORDS, GZIP_MEMBERS])
def test_record_spans_cover_every_byte_despite_corruption(pieces):
    content, rng = b"".join(pieces), random.Random(1)
    spans = iter_record_spans(memoryview(content))
    assert [(content[start:end], record_id) for start, end, record_id in spans] == [
        (p, f"<{n}>") for n, p in enumerate(pieces)
    ]
    for _ in range(60):
        corrupted = flip_bits(content, *rng.sample(range(len(content)), 5))[
            : rng.randrange(len(content))
        ]
        assert (
            b"".join(
                corrupted[start:end]
                for start, end, _ in iter_record_spans(memoryview(corrupted))
            )
            == corrupted
        )


def test_majority_vote_detects_altered_and_missing_records(spark):
    corrupted = flip_bits(ARCHIVE, OFFSETS[4] - 6, OFFSETS[31] - 6)
    assert collect_corruption(
        spark, a=ARCHIVE, b=corrupted, c=ARCHIVE[: OFFSETS[39]]
    ) == [
        ("b", OFFSETS[3], "altered", "<3>"),
        ("b", OFFSETS[30], "altered", "<30>"),
        ("c", OFFSETS[39], "missing", "<39>"),
    ]


def test_records_after_insertion_are_reported_as_moved(spark):
    corrupted = ARCHIVE[: OFFSETS[38] + 3] + b"??" + ARCHIVE[OFFSETS[38] + 3 :]
    statuses = {
        row[3]: row[2]
        for row in collect_corruption(spark, trusted="a", a=ARCHIVE, b=corrupted)
        if row[3]
    }
    assert statuses == {"<38>": "altered", "<39>": "moved"}


def test_tied_vote_is_reported_as_disputed(spark):
    report = collect_corruption(spark, a=ARCHIVE, b=flip_bits(ARCHIVE, OFFSETS[8] - 6))
    assert report == [(replica, OFFSETS[7], "disputed", "<7>") for replica in "ab"]


def test_skips_matching_subtrees(spark):
    trees = make_merkle_trees(
        spark, ("a", "one", ARCHIVE), ("b", "one", flip_bits(ARCHIVE, OFFSETS[21] - 6))
    )
    differing_leaves_df = trees.levels[0].withColumn("digest", F.col("replica"))
    mismatches_df = find_mismatched_records(
        MerkleTrees([differing_leaves_df, *trees.levels[1:]], trees.widths)
    )
    assert collect_rows(mismatches_df, "offset") == [
        (offset,) for offset in OFFSETS if offset // 600 == OFFSETS[20] // 600
    ]


def test_root_hash_depends_on_record_order_but_not_other_archives(spark):
    pair_row = ("a", "pair", RECORDS[0] + RECORDS[1])
    other_rows = ("a", "swapped", RECORDS[1] + RECORDS[0]), ("a", "tall", ARCHIVE)
    roots = dict(
        collect_rows(
            make_merkle_trees(spark, pair_row, *other_rows).roots, "archive", "root"
        )
    )
    assert (
        make_merkle_trees(spark, pair_row).roots.first().root
        == roots["pair"]
        != roots["swapped"]
    )


def test_audits_compressed_archives_in_replica_directories(spark, port):
    content = b"".join(GZIP_MEMBERS)
    offset = len(b"".join(GZIP_MEMBERS[:5]))
    files = {"a/x.warc.gz": content, "a/y.warc": ARCHIVE}
    files |= {"b/deep/x.warc.gz": flip_bits(content, offset + 30), "b/notes": b"?"}
    for path, file_bytes in files.items():
        (port.source / path).parent.mkdir(parents=True, exist_ok=True)
        (port.source / path).write_bytes(file_bytes)
    trees = build_merkle_trees(
        read_archives(spark, {replica: str(port.source / replica) for replica in "ab"})
    )
    assert collect_rows(audit_replicas(trees, trusted="a").drop("root")) == [
        ("x.warc.gz", "a", "intact", None, None, None),
        ("x.warc.gz", "b", "altered", offset, len(GZIP_MEMBERS[5]), "<5>"),
        ("y.warc", "a", "intact", None, None, None),
        ("y.warc", "b", "absent", None, None, None),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    malformed = b"no archive " * 900
    rows = [
        (None, None, None),
        ("a", "", b""),
        ("a", "junk", malformed),
        ("a", "junk", malformed),
        (None, "junk", malformed),
    ]
    report = collect_rows(
        audit_replicas(make_merkle_trees(spark, *rows)), "archive", "replica", "status"
    )
    assert report == [
        (archive, replica, "intact")
        for archive in ("", "junk")
        for replica in ("", "a")
    ]
    assert audit_replicas(make_merkle_trees(spark)).isEmpty()
