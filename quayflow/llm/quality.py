"""Document quality classifier using gradient-boosted trees over full-text statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from quayflow.llm.arrays import (
    CHUNK_ROWS,
    Characters,
    Words,
    to_list_array,
    segment_ids,
    mix64,
    segment_sums,
    count_unique,
)
from quayflow.llm.boosting import GradientBoosting, TreeEnsemble
from quayflow.llm.frames import (
    collect_training_examples,
    sample_labelled_documents,
    map_texts,
)

MAX_TRAINING_ROWS = 50_000

FEATURE_NAMES = (
    "characters",
    "words",
    "lines",
    "letter_share",
    "capital_share",
    "digit_share",
    "space_share",
    "stop_share",
    "comma_share",
    "symbol_share",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "letterless_word_share",
    "stuttered_word_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_pair_share",
    "repeated_triple_share",
    "words_per_line",
    "stopped_line_share",
    "repeated_line_share",
)

_HASH_BITS = np.uint64(64 - (CHUNK_ROWS - 1).bit_length())


@dataclass(frozen=True)
class QualityModel:
    """A tree ensemble trained on the features in `FEATURE_NAMES`."""

    forest: TreeEnsemble

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text has label 1. Null is scored as an empty string."""
        return map_texts(
            text,
            lambda texts: pa.array(self.forest.probabilities(compute_features(texts))),
            "double",
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: GradientBoosting | None = None,
) -> QualityModel:
    """Train on a sample of at most `max_rows` documents with a `label` of 0 or 1, joined on `doc_id`.

    Features are computed on the executors, so the text is never collected to the driver. If there are
    no valid labels, every text scores 0.5.
    """
    sample = sample_labelled_documents(documents, labels, max_rows)
    features, targets = collect_training_examples(
        sample, quality_features("text"), max_rows
    )
    feature_matrix = features.flatten().to_numpy().reshape(-1, len(FEATURE_NAMES))
    return QualityModel((boosting or GradientBoosting()).fit(feature_matrix, targets))


def quality_features(text: Column | str) -> Column:
    """Return an array column of text features in `FEATURE_NAMES` order."""

    def featurize_chunk(texts: pa.Array) -> pa.ListArray:
        return to_list_array(
            compute_features(texts).ravel(),
            np.arange(len(texts) + 1) * len(FEATURE_NAMES),
        )

    return map_texts(text, featurize_chunk, "array<double>")


def compute_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of `FEATURE_NAMES` per text. Words split on whitespace. Ratios with a zero denominator are 0."""
    characters = Characters(texts, lower=False)
    is_space, is_letter, is_digit = map(
        characters.where, (np.strings.isspace, np.strings.isalpha, np.strings.isdigit)
    )
    is_terminator = characters.among(".!?。")
    is_comma = characters.among(",;:")
    words = Words(characters, ~is_space)
    lines = Words(characters, characters.points != ord("\n"))
    char_count = np.diff(characters.bounds) - 1
    word_count = np.diff(words.bounds)
    line_count = np.diff(lines.bounds)

    def char_ratio(mask: np.ndarray, padding: int = 0) -> np.ndarray:
        return (segment_sums(mask, characters.bounds, np.int32) - padding) / np.maximum(
            char_count, 1
        )

    def mean(values: np.ndarray, tokens: Words = words) -> np.ndarray:
        return segment_sums(values, tokens.bounds) / np.maximum(
            np.diff(tokens.bounds), 1
        )

    word_lengths = words.ends - words.starts
    letter_cumsum = np.concatenate(([0], np.cumsum(is_letter, dtype=np.int32)))
    previous_hashes = _lag_hashes(words.hashes, words.bounds)
    bigrams = mix64(previous_hashes) + words.hashes
    trigrams = mix64(_lag_hashes(bigrams, words.bounds)) + words.hashes
    repeated_word_ratio, top_word_ratio = _repetition_ratios(words.hashes, words.bounds)
    columns = {
        "characters": char_count,
        "words": word_count,
        "lines": line_count,
        "letter_share": char_ratio(is_letter),
        "capital_share": char_ratio(characters.where(np.strings.isupper)),
        "digit_share": char_ratio(is_digit),
        "space_share": char_ratio(is_space, padding=1),
        "stop_share": char_ratio(is_terminator),
        "comma_share": char_ratio(is_comma),
        "symbol_share": char_ratio(
            ~(is_space | is_letter | is_digit | is_terminator | is_comma)
        ),
        "mean_word_length": mean(word_lengths),
        "short_word_share": mean(word_lengths <= 3),
        "long_word_share": mean(word_lengths > 15),
        "letterless_word_share": mean(
            letter_cumsum[words.ends] == letter_cumsum[words.starts]
        ),
        "stuttered_word_share": mean(previous_hashes == words.hashes),
        "top_word_share": top_word_ratio,
        "repeated_word_share": repeated_word_ratio,
        "repeated_pair_share": _repetition_ratios(bigrams, words.bounds)[0],
        "repeated_triple_share": _repetition_ratios(trigrams, words.bounds)[0],
        "words_per_line": word_count / np.maximum(line_count, 1),
        "stopped_line_share": mean(is_terminator[lines.ends - 1], lines),
        "repeated_line_share": _repetition_ratios(lines.hashes, lines.bounds)[0],
    }
    return np.column_stack([columns[name] for name in FEATURE_NAMES])


def _lag_hashes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lag the hashes by one within each text, filling the first position with 0."""
    shifted = np.concatenate((np.zeros(1, np.uint64), hashes))
    shifted[offsets] = 0
    return shifted[:-1]


def _repetition_ratios(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fraction of hashes that repeat an earlier one and the fraction equal to the most frequent."""
    sizes = np.diff(offsets)
    keys, counts = count_unique(
        segment_ids(offsets).astype(np.uint64) << _HASH_BITS
        | hashes >> (np.uint64(64) - _HASH_BITS)
    )
    row_indices = (keys >> _HASH_BITS).astype(np.intp)
    max_counts = np.zeros(len(sizes), np.int64)
    np.maximum.at(max_counts, row_indices, counts)
    return (sizes - np.bincount(row_indices, minlength=len(sizes))) / np.maximum(
        sizes, 1
    ), max_counts / np.maximum(sizes, 1)
