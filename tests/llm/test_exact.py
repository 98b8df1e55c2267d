"""Tests for exact deduplication, using reference SQL and forced hash collisions."""

from __future__ import annotations

import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from quayflow.jobs import get_reference_sql
from quayflow.llm import exact
from quayflow.llm.queries import exact_copies
from tests.compare import assert_matches_sql, sort_rows, collect_rows
from tests.llm.corpus import make_documents, get_physical_plan

pytestmark = pytest.mark.side_by_side

LONG_TEXT = "long text " * 300_000

# Input doc_id and text, followed by the expected keep_id, group_size and kept values.
CASES = [
    (1, "a b", 3, 4, False),
    (4, "ab\v\f", 3, 4, False),
    (3, "\ta\nb", 3, 4, True),
    (None, "a  b", 3, 4, False),
    (5, "a b", 5, 1, True),
    (5, "AB", 5, 1, True),
    (6, None, 8, 3, False),
    (7, "", 8, 3, False),
    (8, "\r", 8, 3, True),
    (9, "é😀", 9, 2, True),
    (9, "é😀", 9, 2, True),
    (None, "ba", None, 1, True),
    (11, LONG_TEXT, 10, 2, False),
    (10, LONG_TEXT, 10, 2, True),
    (12, LONG_TEXT + ".", 12, 1, True),
]
ROWS = [case[:2] for case in CASES]
EXPECTED_ROWS = sort_rows((case[0], *case[2:]) for case in CASES)
COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_matches_reference_sql_without_python_udfs(spark, data_root):
    result_df = exact_copies(spark, str(data_root / "sf0.01"))
    assert (
        assert_matches_sql(
            result_df, get_reference_sql(exact_copies), data_root / "sf0.01"
        )
        > 0
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))


def test_handles_ties_nulls_and_duplicate_rows(spark):
    result_df = exact.find_exact_duplicates(make_documents(spark, ROWS))
    assert collect_rows(result_df, *COLUMNS) == EXPECTED_ROWS
    assert collect_rows(result_df.where("doc_id = 6"), "text_sha256") == [
        (sha256(b"").hexdigest(),)
    ]


def test_resolves_hash_collisions_by_comparing_bytes(spark):
    result_df = exact.find_exact_duplicates(
        make_documents(spark, ROWS), digest=lambda content: F.length(content) % 3
    )
    assert collect_rows(result_df, *COLUMNS) == EXPECTED_ROWS


def test_detects_hash_collisions_when_duplicates_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(exact, "BROADCAST_ROWS", 0)
    assert (
        collect_rows(
            exact.find_exact_duplicates(make_documents(spark, ROWS), digest=F.length),
            *COLUMNS,
        )
        == EXPECTED_ROWS
    )


def test_keeps_smallest_id_when_prefer_longest_is_disabled(spark):
    result_df = exact.find_exact_duplicates(
        make_documents(spark, ROWS[:4]), prefer_longest=False
    )
    assert collect_rows(result_df, "keep_id") == [(1,)] * 4


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    corpus_df = make_documents(spark, ROWS)
    deduplicated_df = exact.drop_exact_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert collect_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        {case[:2] for case in CASES if case[-1]}
    )


def test_empty_corpus(spark):
    assert exact.drop_exact_duplicates(make_documents(spark, [])).isEmpty()
