"""Tests for the quality and toxicity classifiers. The toxic examples are synthetic."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from quayflow.llm.boosting import GradientBoosting
from quayflow.llm.frames import sample_labelled_documents
from quayflow.llm.quality import FEATURE_NAMES, fit_quality_model, compute_features
from quayflow.llm.queries import quality_scores, read_corpus_table, toxicity_scores
from quayflow.llm.toxicity import fit_toxicity_model
from tests.compare import database, collect_rows
from tests.llm.corpus import make_documents, make_labels, random_prose

pytestmark = pytest.mark.side_by_side

EDGE_CASE_TEXTS = [(900, None), (901, ""), (None, "No id."), (902, " \n"), (902, " \n")]
EDGE_CASE_LABELS = [(900, 0), (901, None), (None, 1), (902, 7), (0, 0), (999, 1)]


@pytest.mark.parametrize(
    ("job", "label"), [(quality_scores, "quality"), (toxicity_scores, "toxic")]
)
def test_held_out_false_positive_rate_and_recall(spark, data_root, job, label):
    data_dir = str(data_root / "sf0.1")
    scored_df = (
        job(spark, data_dir)
        .where("held_out")
        .join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
    )
    (_, false_positive_rate), (_, recall) = collect_rows(
        scored_df.groupBy(label).avg("predicted")
    )
    assert false_positive_rate < 0.05 and recall > 0.9


@pytest.mark.parametrize("job", [quality_scores, toxicity_scores])
def test_held_out_labels_do_not_affect_scores(spark, port, data_root, job):
    data_dir = data_root / "sf0.001"
    scores = collect_rows(job(spark, str(data_dir)))
    db = database(data_dir)
    held_out_filter = f"doc_id IN {tuple(row[0] for row in scores if row[1])}"
    flipped_labels = ", ".join(
        f"if({held_out_filter}, 1 - {name}, {name}) AS {name}"
        for name in ("quality", "toxic")
    )
    port.add(
        "labels",
        db.sql(f"SELECT doc_id, {flipped_labels} FROM labels").to_arrow_table(),
    )
    port.add(
        "documents",
        db.sql("SELECT doc_id, text FROM documents ORDER BY text").to_arrow_table(),
    )
    assert collect_rows(job(spark, str(port.source))) == scores


def test_sample_respects_size_limit(spark):
    corpus_df = make_documents(
        spark, [(doc_id, str(doc_id)) for doc_id in range(0, 1000, 5)]
    )
    assert (
        sample_labelled_documents(
            corpus_df, make_labels(spark, [(doc_id, 1) for doc_id in range(1000)]), 30
        ).count()
        == 30
    )


def test_features_match_expected_values_regardless_of_batching():
    texts = ["Go go go go!", None, "Ab ab ab 12.\n\n# é\n# é", "", "x"]
    features = compute_features(pa.array(texts))
    assert np.array_equal(
        features,
        np.vstack([compute_features(pa.array([text], pa.string())) for text in texts]),
    )
    assert not features[[1, 3]].any()
    expected = {
        "characters": 21,
        "words": 8,
        "lines": 3,
        "letter_share": 8 / 21,
        "capital_share": 1 / 21,
        "space_share": 8 / 21,
        "symbol_share": 2 / 21,
        "letterless_word_share": 3 / 8,
        "stuttered_word_share": 1 / 8,
        "repeated_word_share": 3 / 8,
        "repeated_pair_share": 1 / 8,
        "stopped_line_share": 1 / 3,
        "repeated_line_share": 1 / 3,
    }
    assert {
        name: features[2, FEATURE_NAMES.index(name)] for name in expected
    } == pytest.approx(expected)


def test_gradient_boosting_learns_xor_and_matches_manual_tree_traversal():
    samples = np.random.default_rng(5).normal(size=(3000, 4))
    labels = ((samples[:, 0] > 0.3) ^ (samples[:, 2] > -0.5)).astype(int)
    model = GradientBoosting(trees=20, depth=3).fit(samples[:2500], labels[:2500])
    scores = model.probabilities(samples[2500:])
    assert np.mean((scores > 0.5) == labels[2500:]) > 0.97
    for sample, score in zip(samples[2500:2520], scores, strict=False):
        margin = model.baseline
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves, strict=True
        ):
            node = 1
            while node < len(leaves):
                node = 2 * node + int(sample[features[node]] > thresholds[node])
            margin += leaves[node - len(leaves)]
        assert score == pytest.approx(1 / (1 + math.exp(-margin)))


def test_quality_model_scores_full_text_and_handles_edge_cases(spark):
    rng = random.Random(6)
    docs = [
        (doc_id, random_prose(rng, 5) + " $$$ |" * 99 * (1 - doc_id % 2))
        for doc_id in range(60)
    ]
    labels_df = make_labels(
        spark, [*((doc_id, doc_id % 2) for doc_id in range(60)), *EDGE_CASE_LABELS]
    )
    model = fit_quality_model(make_documents(spark, docs + EDGE_CASE_TEXTS), labels_df)
    test_df = make_documents(
        spark,
        [
            (1, random_prose(rng, 5)),
            (2, random_prose(rng, 5000) + " $$$ |" * 99_000),
            *EDGE_CASE_TEXTS,
        ],
    )
    scores = dict(collect_rows(test_df.select("doc_id", model.score("text"))))
    assert scores[1] > 0.9 and scores[2] < 0.1 and scores[900] == scores[901]
    assert all(0 <= score <= 1 for score in scores.values())


def test_toxicity_model_locates_toxic_sentences_from_document_labels(spark):
    rng = random.Random(8)
    remarks = [
        "You are a grubworm!",
        "You are a friend!",
        "What a slimetoad.",
        "What a day.",
    ]
    docs = [
        (doc_id, f"{random_prose(rng, 6)} {remarks[doc_id % 4]} {random_prose(rng, 6)}")
        for doc_id in range(1, 120)
    ]
    labels_df = make_labels(
        spark,
        [*((doc_id, 1 - doc_id % 2) for doc_id in range(1, 120)), *EDGE_CASE_LABELS],
    )
    model = fit_toxicity_model(make_documents(spark, docs + EDGE_CASE_TEXTS), labels_df)

    text = f"Café 😀. You are a friend! {'What a day. ' * 50_000}Go, Slimetoad 3.5 times?\nA grubworm\nWhat a day."
    test_df = make_documents(
        spark, [(1, text), (2, "What a day. " * 50_000), *EDGE_CASE_TEXTS]
    )
    predictions = dict(test_df.select("doc_id", model.assess("text")).collect())
    toxic = predictions.pop(1)
    assert [text[start:end] for start, end, _ in toxic.sentences] == [
        "Go, Slimetoad 3.5 times?",
        "A grubworm",
    ]
    assert (
        toxic.score
        >= 1 - math.prod(1 - sentence.score for sentence in toxic.sentences)
        > 0.9
    )
    assert all(
        non_toxic.score < 0.1 and not non_toxic.sentences
        for non_toxic in predictions.values()
    )


def test_empty_training_data(spark):
    empty_inputs = (make_documents(spark, []), make_labels(spark, []))
    test_df = make_documents(spark, [(1, "Some text.")])
    quality = fit_quality_model(*empty_inputs).score("text")
    toxicity = fit_toxicity_model(*empty_inputs).assess("text")["score"]
    assert collect_rows(test_df.select(quality, toxicity)) == [
        (0.5, pytest.approx(0, abs=1e-3))
    ]
    assert empty_inputs[0].select(quality, toxicity).isEmpty()
