"""Toxicity scoring with multiple-instance learning: a sentence model trained on document labels.

A sentence is toxic with probability `1 - exp(-hazard)`, where the hazard is the sum of the weights of
its words and stems. A document is toxic if any of its sentences is (noisy-OR). Sentence labels are
latent, so expectation maximisation (EM) alternates between inferring them and re-estimating the
weights. The fitted model can then locate the toxic sentences in new documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayflow.llm.arrays import (
    CHUNK_ROWS,
    Characters,
    HashIndex,
    change_mask,
    iter_chunks,
    to_list_array,
    segment_ids,
    records,
    find_true_runs,
    hash_spans,
    count_unique,
    count_unique_pairs,
)
from quayflow.llm.frames import (
    collect_training_examples,
    sample_labelled_documents,
    map_texts,
)
from quayflow.session import materialized

MAX_TRAINING_ROWS = 20_000
MAX_FEATURES = 4096

# Word prefixes of these lengths serve as stems, so inflections and compounds share features.
STEM_LENGTHS = (3, 5, 7)

# The low bits of each hash are reserved for a row index, so both can be sorted as one integer.
_ROW_MASK = np.uint64(CHUNK_ROWS - 1)

_PREDICTION_SCHEMA = (
    "score double, sentences array<struct<start: int, end: int, score: double>>"
)
_BAG_SCHEMA = "array<struct<sentence: int, cue: int>>"


class _Sentences:
    """Sentences in a chunk of texts, split at newlines, CJK terminators, and `.!?` before whitespace.

    `forms` has one column per word, holding the hashes of the word and its stems.
    """

    def __init__(self, texts: pa.Array):
        characters = Characters(texts)
        code_points, (starts, ends) = characters.points, find_true_runs(
            characters.where(np.strings.isalnum)
        )
        form_ends = np.array(
            [ends, *(np.minimum(ends, starts + length) for length in STEM_LENGTHS)]
        )
        self.forms = hash_spans(code_points, starts, form_ends) & ~_ROW_MASK

        breaks = np.flatnonzero(characters.among("\n.!?。！？"))
        break_chars = code_points[breaks].view("<U1")
        next_chars = code_points.take(breaks + 1, mode="clip").view("<U1")
        breaks = breaks[
            ~np.isin(break_chars, list(".!?")) | np.strings.isspace(next_chars)
        ]
        next_break = np.repeat(
            breaks, np.diff(np.searchsorted(starts, breaks), prepend=0)
        )
        is_first_word = change_mask(next_break)
        self.of_word = np.cumsum(is_first_word) - 1
        self.bounds = np.searchsorted(starts[is_first_word], characters.bounds)
        self.rows = segment_ids(self.bounds)
        offsets = characters.bounds[self.rows]
        stops = next_break[is_first_word]
        self.starts = starts[is_first_word] - offsets
        self.ends = stops + (code_points[stops] != ord("\n")) - offsets

    def cues(self, vocabulary: HashIndex) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence, feature) index pairs of vocabulary matches, ordered by sentence."""
        positions, feature_ids = vocabulary.find(self.forms.ravel())
        return count_unique_pairs(
            self.of_word.take(positions, mode="wrap"), feature_ids
        )[:2]


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model with feature `weights` over a `vocabulary`. `leak` is a document's baseline hazard."""

    vocabulary: HashIndex
    weights: np.ndarray
    leak: float

    def assess(self, text: Column | str, min_sentence_score: float = 0.3) -> Column:
        """Return a struct of the text's toxicity `score` and its flagged `sentences`.

        Each sentence has a `start` and an exclusive `end` in code points, and its own `score`. A text
        that is null or has no words yields no sentences and is scored from the leak term alone.
        """

        def score_chunk(texts: pa.Array) -> pa.StructArray:
            sentences = _Sentences(texts)
            sentence_ids, feature_ids = sentences.cues(self.vocabulary)
            scores = -np.expm1(
                -np.bincount(
                    sentence_ids, self.weights[feature_ids], len(sentences.rows)
                )
            )
            flagged = np.flatnonzero(scores >= min_sentence_score)
            starts, ends = (
                offsets[flagged].astype(np.int32)
                for offsets in (sentences.starts, sentences.ends)
            )
            spans = records(start=starts, end=ends, score=scores[flagged])
            return records(
                score=_noisy_or(scores, sentences.rows, len(texts), self.leak),
                sentences=to_list_array(
                    spans, np.searchsorted(flagged, sentences.bounds)
                ),
            )

        return map_texts(text, score_chunk, _PREDICTION_SCHEMA)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_features: int = MAX_FEATURES,
    smoothing: float = 1.0,
    num_iterations: int = 6,
) -> ToxicityModel:
    """Fit a model on a sample of at most `max_rows` documents with a 0/1 `label`, joined on `doc_id`.

    The `max_features` words and stems most associated with label 1 are selected on the cluster, and only
    their occurrences are collected. `smoothing` is a pseudo-count of non-toxic sentences per feature, which
    suppresses rare words that merely co-occur with toxic ones. Without toxic examples, every text scores 0.
    """
    with materialized(
        sample_labelled_documents(documents, labels, max_rows).distinct(), "sample"
    ) as sample:
        hashes = _select_feature_hashes(sample, max_features)
        vocabulary = HashIndex(hashes)
        bag = map_texts(
            "text", lambda texts: _build_feature_bags(texts, vocabulary), _BAG_SCHEMA
        )
        bags, targets = collect_training_examples(sample, bag, max_rows)
    return ToxicityModel(
        vocabulary,
        *_fit_weights_em(bags, targets, len(hashes), smoothing, num_iterations),
    )


def _fit_weights_em(
    bags: pa.ListArray,
    labels: np.ndarray,
    num_features: int,
    smoothing: float,
    num_iterations: int,
) -> tuple[np.ndarray, float]:
    """Estimate the feature weights and the leak term by expectation maximisation."""
    local_ids, feature_ids = (field.to_numpy() for field in bags.flatten().flatten())
    doc_ids = pc.list_parent_indices(bags).to_numpy()
    sentence_keys, sentence_ids = np.unique(
        doc_ids << 32 | local_ids, return_inverse=True
    )
    smoothed_counts = np.bincount(feature_ids, minlength=num_features) + smoothing

    # Initialise each weight from the smoothed fraction of the feature's documents that are toxic.
    docs, features, _ = count_unique_pairs(doc_ids, feature_ids)
    toxic_rate = np.bincount(features, labels[docs], num_features) / (
        np.bincount(features, minlength=num_features) + 3
    )
    weights, leak = toxic_rate**2 / 2, 0.01
    for _ in range(num_iterations):
        scores = -np.expm1(
            -np.bincount(sentence_ids, weights[feature_ids], len(sentence_keys))
        )
        # Per document, the ratio of expected activations given its label to those expected a priori.
        posterior_ratio = labels / np.maximum(
            _noisy_or(scores, sentence_keys >> 32, len(labels), leak), 1e-12
        )
        weights = (
            weights
            * np.bincount(feature_ids, posterior_ratio[doc_ids], num_features)
            / smoothed_counts
        )
        leak *= posterior_ratio.sum() / (len(labels) + 1)
    return weights, float(leak)


def _noisy_or(
    scores: np.ndarray, doc_ids: np.ndarray, num_docs: int, leak: float
) -> np.ndarray:
    """Combine sentence scores and the leak term into a toxicity probability for each document."""
    non_toxic_prob = np.full(num_docs, np.exp(-leak))
    np.multiply.at(non_toxic_prob, doc_ids, 1 - scores)
    return 1 - non_toxic_prob


def _select_feature_hashes(sample: DataFrame, max_features: int) -> np.ndarray:
    """Return the sorted hashes of the word forms whose toxic rate most significantly exceeds the base rate."""

    def count_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"], 1 << 21):
                sentences = _Sentences(batch["text"][chunk])
                packed, _ = count_unique(
                    sentences.forms
                    | sentences.rows[sentences.of_word].astype(np.uint64)
                )
                forms = packed & ~_ROW_MASK
                labels = batch["label"][chunk].to_numpy()[packed & _ROW_MASK]
                starts = np.flatnonzero(change_mask(forms))
                toxic = np.add.reduceat(labels, starts, dtype=np.int64)
                total = np.diff(starts, append=len(forms))
                yield pa.record_batch(
                    {
                        "form": forms[starts].view(np.int64),
                        "toxic": toxic,
                        "total": total,
                    }
                )

    base_rate = sample.agg(F.avg("label")).first()[0] or 0.0
    toxic, total = F.sum("toxic"), F.sum("total")
    by_form = sample.mapInArrow(
        count_forms, "form long, toxic long, total long"
    ).groupBy("form")
    excess = (toxic - base_rate * total) / F.sqrt(total)
    # A toxic word makes its documents toxic, so require a majority of them to be labelled toxic.
    candidates = by_form.agg(
        excess.alias("excess"), ((toxic >= 2) & (toxic > total / 2)).alias("leans")
    ).where("leans")
    selected = (
        candidates.orderBy(F.desc("excess"), "form").limit(max_features).toArrow()
    )
    return np.sort(selected["form"].to_numpy().view(np.uint64))


def _build_feature_bags(texts: pa.Array, vocabulary: HashIndex) -> pa.ListArray:
    """Return a list of (sentence, feature) index pairs for each text."""
    sentences = _Sentences(texts)
    sentence_ids, feature_ids = sentences.cues(vocabulary)
    local_ids = sentence_ids - sentences.bounds[sentences.rows[sentence_ids]]
    occurrences = records(
        sentence=local_ids.astype(np.int32), cue=feature_ids.astype(np.int32)
    )
    return to_list_array(occurrences, np.searchsorted(sentence_ids, sentences.bounds))
