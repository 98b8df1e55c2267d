"""Tests for substring deduplication and suffix arrays against brute-force references."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from hashlib import sha256
from itertools import compress

import numpy as np
import pytest

from quayflow.llm.passages import remove_duplicate_substrings
from quayflow.llm.queries import repeated_passages
from quayflow.llm.suffixes import compute_lcp, merge_sorted_runs, build_suffix_array
from tests.compare import database, sort_rows, collect_rows
from tests.llm.corpus import make_documents, random_prose

pytestmark = pytest.mark.side_by_side


def expected_removals(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        keep_mask = bytearray([1]) * len(text)
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                keep_mask[start : start + length] = bytes(length)
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"\0+", keep_mask)
        ], bytes(compress(text, keep_mask))


def assert_removals(spark, rows, length, **kwargs):
    result = remove_duplicate_substrings(
        make_documents(spark, rows), length, **kwargs
    ).collect()
    actual = (
        (doc_id, size, list(map(tuple, spans)), bytes(deduped))
        for doc_id, size, spans, deduped in result
    )
    assert sort_rows(actual) == sort_rows(expected_removals(rows, length))


def test_suffix_array_and_lcp_match_brute_force():
    rng = random.Random(1)
    texts = [b"", b"\0", b"\0" * 99, b"ab" * 70, bytes(range(256)) * 2]
    texts += [
        bytes(rng.choices(b"\0a\xff"[: rng.randint(2, 3)], k=rng.randint(1, 90))) * 3
        for _ in range(60)
    ]
    for text in texts:
        data = np.frombuffer(text, np.uint8)
        index = build_suffix_array(data)
        suffixes = [text[start:] for start in index.order]
        assert suffixes == sorted(text[start:] for start in range(len(text)))
        expected_lcp = [
            min(len(os.path.commonprefix(pair)), 37)
            for pair in zip([b"", *suffixes], suffixes, strict=False)
        ]
        assert (index.depth[index.order] > expected_lcp).all()
        for positions in (np.arange(len(text)), np.flatnonzero(data)):
            assert compute_lcp(data, index, positions, 37).tolist() == [
                expected_lcp[rank] for rank in index.rank[positions]
            ]


def test_merges_sorted_runs():
    rng = random.Random(2)
    runs = [
        sorted(rng.choices([0, 1, 255], k=4) for _ in range(rng.randint(1, 9)))
        for _ in range(301)
    ]
    rows = np.array([row for run in runs for row in run], np.uint8)
    order = merge_sorted_runs(
        rows, np.repeat(np.arange(len(runs)), list(map(len, runs)))
    )
    assert rows[order].tolist() == sorted(rows.tolist())


def test_matches_reference_on_shared_tables(spark, data_root):
    rows = (
        database(data_root / "sf0.001")
        .sql("SELECT doc_id, text FROM documents ORDER BY 1")
        .fetchall()
    )
    expected = [
        (doc_id, size, size - len(deduped), len(spans), sha256(deduped).hexdigest())
        for doc_id, size, spans, deduped in expected_removals(rows, 200)
    ]
    assert (
        collect_rows(repeated_passages(spark, str(data_root / "sf0.001"))) == expected
    )


@pytest.mark.parametrize(
    ("length", "shard_bytes", "merge_rows"),
    [(2, 5, 1), (9, 64, 3), (13, 150, 10_000), (13, 100_000, 2), (40, 97, 2)],
)
def test_result_is_independent_of_sharding_and_anchor_skew(
    spark, length, shard_bytes, merge_rows
):
    rng = random.Random(length)
    alphabet = "ab\0é" if length > 2 else [chr(code_point) for code_point in range(128)]
    phrases = [
        "".join(rng.choices(alphabet, k=rng.randint(1, length))) for _ in range(25)
    ]
    rows = [
        (doc_id, "".join(rng.choices([*phrases, *alphabet], k=rng.randint(0, 30))))
        for doc_id in range(70)
    ]
    assert_removals(spark, rows, length, shard_bytes=shard_bytes, merge_rows=merge_rows)


def test_length_threshold_document_boundaries_and_edge_cases(spark):
    rng = random.Random(3)
    at_threshold, below_threshold, split_text, duplicate_text, long_text = (
        random_prose(rng, size) for size in (9, 9, 9, 9, 6000)
    )
    rows = [
        (1, f"<{at_threshold[:200]}>{below_threshold[:199]}"),
        (2, f"{below_threshold[:199]}[{at_threshold[:200]}]"),
        (3, split_text[:150]),
        (4, split_text[150:300]),
        (5, split_text),
        (6, "z" * 200),
        (7, "y" * 201),
        (8, None),
        (8, ""),
        (9, duplicate_text),
        (9, duplicate_text),
        (None, f"{long_text}é{long_text[1000:1300]}"),
    ]
    assert_removals(spark, rows, 200)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_and_null_text(spark, rows):
    assert_removals(spark, rows, 200)
