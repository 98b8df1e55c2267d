"""Tests for source mixing by Poisson sampling: source proportions, copy counts and global shuffle order."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quayflow.llm import mixing
from quayflow.llm.mixing import mix_sources, compute_sampling_rates
from quayflow.sources.tables import inline_table
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import make_documents

pytestmark = pytest.mark.side_by_side


def make_corpus(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return make_documents(
        spark,
        [
            (doc_id, "x" * (doc_id % 2), None, source)
            for doc_id, source in enumerate(sources)
        ],
    )


def make_rates(spark, **rates):
    return inline_table(spark, rates.items(), "source string, rate double")


def test_sampling_rates_match_hand_computed_values(spark):
    corpus = make_corpus(spark, {"big": 36, "small": 4})
    assert_rows_equal(
        collect_rows(compute_sampling_rates(corpus)),
        [("big", 36, 0.75, 30 / 36), ("small", 4, 0.25, 2.5)],
    )
    rates_by_length = compute_sampling_rates(
        corpus, {"small": 3, "absent": 9}, epochs=2, size=F.length("text")
    )
    assert_rows_equal(
        collect_rows(rates_by_length), [("big", 18, 0, 0), ("small", 2, 1, 20)]
    )
    with pytest.raises(ValueError, match="not negative"):
        compute_sampling_rates(corpus, {"big": -1})


def test_mix_matches_target_proportions_and_is_globally_shuffled(spark):
    corpus = make_corpus(spark, {"hot": 8000, "rare": 200, None: 1000, "unlisted": 800})
    mixed_df = mix_sources(
        corpus, compute_sampling_rates(corpus, {"hot": 2, "rare": 5, None: 3})
    )
    assert set(mixed_df.columns) == set(corpus.columns)
    rows = mixed_df.select("doc_id", "copy", "source", "shuffle_key").collect()
    assert Counter(row.source for row in rows) == pytest.approx(
        {"hot": 2000, "rare": 5000, None: 3000}, rel=0.08
    )
    assert Counter(row.source for row in rows[:1000]) == pytest.approx(
        {"hot": 200, "rare": 500, None: 300}, rel=0.25
    )
    keys = [row.shuffle_key for row in rows]
    assert keys == sorted(keys) and len({row[:2] for row in rows}) == len(rows)


def test_copy_counts_are_poisson_distributed_at_low_and_high_rates(spark):
    mixed_df = mix_sources(
        make_corpus(spark, {"low": 20_000, "high": 60}),
        make_rates(spark, low=1.5, high=2000.0),
    )
    counts = collect_rows(
        mixed_df.groupBy("source", "doc_id").count(), "source", "count"
    )
    low, high = (
        Counter(count for source, count in counts if source == name)
        for name in ("low", "high")
    )
    for count in range(1, 7):
        assert low[count] / 20_000 == pytest.approx(
            math.exp(-1.5) * 1.5**count / math.factorial(count), abs=0.01
        )
    assert sum(high.elements()) / 60 == pytest.approx(2000, abs=20)
    assert sum((count - 2000) ** 2 for count in high.elements()) / 60 == pytest.approx(
        2000, rel=0.5
    )


def test_mix_is_deterministic_for_a_given_seed(spark, monkeypatch):
    corpus = make_corpus(spark, {"a": 200})
    rates = make_rates(spark, a=1.0)
    baseline = mix_sources(corpus, rates).collect()
    monkeypatch.setattr(mixing, "BROADCAST_BYTES", 0)
    assert (
        baseline
        == mix_sources(corpus.repartition(7), rates).collect()
        != mix_sources(corpus, rates, seed=1).collect()
    )


def test_edge_case_rows_and_empty_input(spark):
    corpus = make_documents(
        spark,
        [(None, None), (1, ""), (2, "long " * 200_000), (3, "twice"), (3, "twice")],
    )
    copies = dict(
        collect_rows(
            mix_sources(corpus, compute_sampling_rates(corpus, epochs=12))
            .groupBy("doc_id")
            .count()
        )
    )
    assert copies.keys() == {None, 1, 2, 3} and copies[3] % 2 == 0
    assert mix_sources(
        make_documents(spark, []), compute_sampling_rates(make_documents(spark, []))
    ).isEmpty()
