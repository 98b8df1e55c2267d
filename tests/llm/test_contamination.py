"""Tests for benchmark contamination detection, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re

import pytest

from quayflow.llm.contamination import drop_contaminated, find_contamination
from quayflow.llm.queries import benchmark_leaks
from quayflow.sources.tables import inline_table
from tests.compare import database, sort_rows, collect_rows
from tests.llm.corpus import make_documents, random_prose, random_words

pytestmark = pytest.mark.side_by_side


def shingles(text):
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)}


def expected_leaks(docs, items, threshold=0.8):
    docs, items = (
        [(key, shingles(text)) for key, text in rows] for rows in (docs, set(items))
    )
    containments = (
        (doc_id, item_id, len(doc_ngrams & item_ngrams) / len(item_ngrams))
        for doc_id, doc_ngrams in docs
        for item_id, item_ngrams in items
        if item_ngrams
    )
    return sort_rows(row for row in containments if row[2] >= threshold)


def make_benchmark(spark, items):
    return inline_table(spark, items, "item_id long, text string")


def test_matches_brute_force_on_shared_dataset(spark, data_root):
    db = database(data_root / "sf0.01")
    docs = db.sql("SELECT doc_id, text FROM documents").fetchall()
    expected = expected_leaks(docs, db.table("benchmark").fetchall())
    assert (
        expected
        and collect_rows(benchmark_leaks(spark, str(data_root / "sf0.01"))) == expected
    )


@pytest.mark.parametrize(
    ("threshold", "block_bytes"),
    [(0.8, 1 << 20), (0.8, 6000), (0.5, 1 << 20), (1.0, 1 << 20)],
)
def test_detects_edited_and_fragmented_items_of_varying_length(
    spark, threshold, block_bytes
):
    rng = random.Random(3)
    items = [
        (item_id, " ".join(random_words(rng, size, "fr")))
        for item_id, size in enumerate([*range(3, 40), 69, 133, 500])
    ]
    docs = [
        (None, items[9][1].upper()),
        (1, None),
        (2, ""),
        (3, random_prose(rng, 20_000) + items[4][1]),
    ]
    for doc_id in range(4, 600):
        tokens = rng.choice(items)[1].split()
        for _ in range(rng.randint(0, 2)):
            tokens.insert(
                rng.randrange(len(tokens)), random_prose(rng, rng.randint(1, 30))
            )
        docs.append((doc_id, ", ".join(tokens[rng.randint(0, 3) :])))
    docs += docs[:5]
    items += [items[9], (None, items[9][1]), (98, None), (99, "")]
    matches_df = find_contamination(
        make_documents(spark, docs),
        make_benchmark(spark, items),
        5,
        threshold,
        block_bytes,
    )
    assert collect_rows(
        matches_df, "doc_id", "item_id", "containment"
    ) == expected_leaks(docs, items, threshold)


def test_does_not_match_across_document_boundaries(spark):
    corpus_df = make_documents(
        spark, [(1, "a b c"), (2, "d e f"), (2, "So: A b, c d e!"), (None, None)]
    ).coalesce(1)
    clean_df = drop_contaminated(
        corpus_df.sortWithinPartitions("text"),
        make_benchmark(spark, [(1, "a b c d e")]),
    )
    assert clean_df.columns == corpus_df.columns
    assert collect_rows(clean_df, "doc_id", "text") == [
        (None, None),
        (1, "a b c"),
        (2, "d e f"),
    ]


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            make_documents(spark, [(1, "a b c d e")]), make_benchmark(spark, [])
        ).count()
        == 1
    )
    assert drop_contaminated(
        make_documents(spark, []), make_benchmark(spark, [(1, "a b c d e")])
    ).isEmpty()
