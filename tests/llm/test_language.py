"""Tests for language identification, using held-out documents and a pure-Python naive Bayes reference."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from quayflow.llm.arrays import CHUNK_BYTES, count_unique
from quayflow.llm.language import (
    fit_language_model,
    filter_by_language_score,
    iter_letter_contexts,
    count_ngrams,
)
from quayflow.llm.queries import document_languages, read_corpus_table
from tests.compare import collect_rows
from tests.llm.corpus import SYLLABLES, make_documents, random_prose

pytestmark = pytest.mark.side_by_side


def ngrams(text):
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        padded = f" {word}  "
        for pos, letter in enumerate(word):
            yield from (letter, *(padded[pos : pos + order] for order in (2, 3, 4)))


def hashed_ngrams(text, max_order, bits):
    for word in (
        "".join(chars)
        for is_word, chars in groupby((text or "").lower(), str.isalpha)
        if is_word
    ):
        padded = [0, *map(ord, word), *[0] * max_order]
        for pos in range(len(word)):
            state = 0
            for code_point in [padded[pos + 1], padded[pos], *padded[pos + 2 :]][
                :max_order
            ]:
                state = ((state ^ state >> 15) + code_point) * 0x9E3779B1 % 2**32
                yield state >> (32 - bits)


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions_df = document_languages(spark, data_dir).join(
        read_corpus_table(spark, data_dir), "doc_id"
    )
    pairs = collect_rows(
        predictions_df.where("held_out AND score BETWEEN 0 AND 1"), "lang", "lang_pred"
    )
    assert len(pairs) > 200 and sum(
        label == prediction for label, prediction in pairs
    ) >= 0.99 * len(pairs)


def test_posteriors_match_unhashed_reference(spark):
    training = [
        (1, "The other, hand", "en"),
        (2, "in there", "en"),
        (3, "Leçon où que", "fr"),
        (4, "hand", None),
    ]
    model = fit_language_model(make_documents(spark, training), bits=20, smoothing=0.5)
    input_df = make_documents(spark, enumerate(["le", "E", "x-on", "que 4 the"]))
    for text, language, score in collect_rows(
        input_df.select("text", model.identify("text").alias("it")), "text", "it.*"
    ):
        joint = {}
        for label, prior in (("en", 2 / 3), ("fr", 1 / 3)):
            counts = Counter(
                gram
                for _, train_text, lang in training
                if lang == label
                for gram in ngrams(train_text)
            )
            total = counts.total() + 0.5 * 2**20
            joint[label] = prior * math.prod(
                (counts[gram] + 0.5) / total for gram in ngrams(text)
            )
        assert language == max(joint, key=joint.get)
        assert score == pytest.approx(joint[language] / sum(joint.values()), abs=1e-4)


def test_identifies_and_filters_edge_case_texts(spark):
    rng = random.Random(1)
    training = [
        (None, random_prose(rng, 9, language), language)
        for language in SYLLABLES
        for _ in range(5)
    ]
    model = fit_language_model(
        make_documents(
            spark, [*training, *training[:1], (1, None, "en"), (2, "", "fr")]
        )
    )
    mostly_russian = random_prose(rng, 3000) + random_prose(rng, 9000, "ru")
    input_df = make_documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 + 😀 _"),
            (4, mostly_russian),
            (None, "OUMENT QUEAU"),
        ],
    )
    predictions = collect_rows(
        input_df.select("doc_id", model.identify("text")["lang"])
    )
    assert predictions == [(None, "fr"), (1, "und"), (2, "und"), (3, "und"), (4, "ru")]
    filtered_df = filter_by_language_score(input_df, model, min_score=0)
    assert filtered_df.columns == input_df.columns and collect_rows(
        filtered_df, "doc_id"
    ) == [(None,), (4,)]


def test_tie_predicts_first_language_and_is_filtered_out(spark):
    corpus = make_documents(
        spark, [(doc_id, "same", language) for doc_id, language in enumerate("cab")]
    )
    model = fit_language_model(corpus)
    assert corpus.select(model.identify("text")).first()[0] == (
        "a",
        pytest.approx(1 / 3),
    )
    assert filter_by_language_score(corpus, model).isEmpty()


def test_empty_training_set(spark):
    model = fit_language_model(make_documents(spark, []))
    input_df = make_documents(spark, [(1, "text"), (2, "42")])
    assert collect_rows(input_df.select(model.identify("text")["lang"])) == [
        ("und",),
        ("und",),
    ]
    assert collect_rows(filter_by_language_score(input_df, model), "doc_id") == [(1,)]


def test_repeated_contexts_are_hashed_once():
    [(bounds, contexts, buckets)] = iter_letter_contexts(
        pa.array(["The tide, " * 1000, None, "tide the"]), 4, 18
    )
    assert bounds.tolist() == [0, 7000, 7000, 7007] and len(contexts) == 7007
    assert buckets.shape == (4, 7)


@pytest.mark.parametrize("max_order", [1, 2, 4, 9])
@pytest.mark.parametrize("alphabet", ["aB ÿ", "aЖ1 港ｚ", "a𐐨𠀀𰀀😀\0"])
def test_ngram_counts_match_reference(alphabet, max_order):
    rng = random.Random(2)
    texts = [
        None,
        "",
        "42",
        *["".join(rng.choices(alphabet, k=size)) for size in (1, 2, 50, 3000)] * 2,
    ]
    groups = np.arange(len(texts)) % 3
    totals = np.zeros((3, 2**16), np.int64)
    for flat_indices, counts in count_ngrams(pa.array(texts), groups, max_order, 16):
        np.add.at(totals.ravel(), flat_indices, counts)
    expected = np.zeros_like(totals)
    for group, text in zip(groups, texts, strict=True):
        for bucket in hashed_ngrams(text, max_order, 16):
            expected[group, bucket] += 1
    assert np.array_equal(totals, expected)


def test_scores_all_letters_in_multi_chunk_text(spark):
    repeats = CHUNK_BYTES // 2
    model = fit_language_model(
        make_documents(spark, [(1, "abc " * repeats, "a"), (1, "xyz " * repeats, "x")])
    )
    balanced = "abc " * repeats + "xyz " * repeats
    input_df = make_documents(
        spark, [(1, balanced), (2, balanced + "xyz"), (3, "1 " * CHUNK_BYTES)]
    )
    tie, x_majority, no_letters = collect_rows(
        input_df.select("doc_id", model.identify("text").alias("it")), "doc_id", "it.*"
    )
    assert (
        tie[2] == pytest.approx(0.5)
        and x_majority[1:] == ("x", 1)
        and no_letters[1:] == ("und", 0)
    )


@pytest.mark.parametrize(
    "values", [[], [0], [3, 0, 3, 1, 3], [[1, 1], [0, 3]], [-1, 0, 0], [2**40, 5, 5]]
)
def test_count_unique_matches_numpy_for_dense_and_sparse_values(values):
    values = np.array(values, np.intp)
    assert np.array_equal(count_unique(values), np.unique(values, return_counts=True))
