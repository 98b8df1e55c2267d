"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language across all labelled texts, pre-aggregating within each task. The
resulting log-probability matrix has a bounded size and is broadcast. Scoring multiplies it by the
sparse n-gram count matrix of a batch of texts.

A letter's n-grams are determined by its context: the letter and its nearest neighbours in the word.
Contexts repeat often, so both steps hash, count and look up n-grams per distinct context, not per letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayflow.llm.arrays import (
    CHUNK_BYTES,
    Characters,
    iter_chunks,
    segment_ids,
    records,
    segment_sums,
    count_unique,
)
from quayflow.llm.frames import map_texts, broadcast_object

UNDETERMINED = "und"

MAX_LANGUAGES = 1 << 11
MAX_CELLS = 1 << 23

_MAX_BITS = 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes classifier. `log_likelihoods` has one row per language and `2 ** bits` hash bucket columns."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: Broadcast
    max_order: int
    bits: int

    def identify(self, text: Column | str) -> Column:
        """Return a struct with the most likely `lang` and its posterior probability as `score`.

        Texts that are null or contain no letters get `und` and 0, as do all texts if the model has no
        languages. Ties go to the language that sorts first.
        """
        return map_texts(text, self._identify, "lang string, score double")

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            text_log_likelihoods = np.zeros((len(self.languages), len(texts)))
            has_letters = np.zeros(len(texts), bool)
            for bounds, context_ids, buckets in iter_letter_contexts(
                texts, self.max_order, self.bits
            ):
                has_letters |= np.diff(bounds) > 0
                for totals, row in zip(
                    text_log_likelihoods, self.log_likelihoods.value, strict=True
                ):
                    context_scores = row.take(buckets).sum(axis=0, dtype=np.float64)
                    totals += segment_sums(context_scores.take(context_ids), bounds)
            log_joint = (text_log_likelihoods.T + self.log_priors)[has_letters]
            predictions[has_letters] = log_joint.argmax(axis=1)
            scores[has_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return records(
            lang=pa.array([*self.languages, UNDETERMINED]).take(predictions),
            score=scores,
        )


def iter_letter_contexts(
    texts: pa.Array, max_order: int, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the letter contexts of a chunk of texts in bounded-size blocks, regardless of text length.

    Each block contains the per-text offsets, each letter's context id, and the hash buckets of the
    contexts' n-grams, with one row per order and one column per context.

    Each letter of the lowercased text produces one n-gram per order: the letter itself, and longer
    n-grams starting one position before it. Non-letters map to a single boundary symbol that ends n-grams.
    """
    characters = Characters(texts)
    is_letter = characters.where(np.strings.isalpha)
    symbols = np.pad(characters.points * is_letter, (1, max_order))
    letter_indices = np.flatnonzero(is_letter)

    for start in range(0, len(letter_indices), CHUNK_BYTES):
        block = letter_indices[start : start + CHUNK_BYTES]
        unique_contexts, context_ids = _unique_columns(
            _context_symbols(symbols, block, max_order)
        )
        yield np.searchsorted(block, characters.bounds), context_ids, _hash_ngrams(
            unique_contexts, bits
        )


def _context_symbols(
    symbols: np.ndarray, letter_indices: np.ndarray, max_order: int
) -> list[np.ndarray]:
    """Return one column per letter: the letter, the preceding symbol, then the following symbols.

    `symbols` must start with a boundary symbol.
    """
    rows, in_word = [], True
    for offset in (0, -1, *range(1, max_order - 1))[:max_order]:
        rows.append(symbols[1 + offset :].take(letter_indices) * in_word)
        if offset > 0:
            in_word = rows[-1] != 0
    return rows


def _unique_columns(rows: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Deduplicate columns like `np.unique(rows, axis=1, return_inverse=True)`, without the cost of sorting."""
    base = max(int(row.max()) for row in rows) + 1
    keys = np.zeros(
        len(rows[0]), np.uint32 if base ** len(rows) <= 2**32 else np.uint64
    )
    key_space = 1
    for row in rows:
        if key_space * base > 2**64:
            # Re-encode the partial keys as dense codes to avoid overflow.
            codes, unique_keys = pd.factorize(keys)
            keys = codes.astype(np.uint64)
            key_space = len(unique_keys)
        keys = keys * base + row
        key_space = key_space * base
    # Sized for a chunk in a script with three bytes per letter, such as Chinese. Smaller alphabets repeat more.
    codes, unique_keys = pd.factorize(keys, size_hint=CHUNK_BYTES // 3)
    unique_indices = np.empty(len(unique_keys), np.intp)
    unique_indices[codes] = np.arange(len(codes))
    return [row.take(unique_indices) for row in rows], codes


def _hash_ngrams(contexts: list[np.ndarray], bits: int) -> np.ndarray:
    """Return the hash buckets of the n-grams formed by the first n rows of `contexts`, for each n."""
    buckets, hashes = [], np.zeros_like(contexts[0])
    for row in contexts:
        hashes = ((hashes ^ (hashes >> np.uint32(15))) + row) * _HASH_MULTIPLIER
        buckets.append(hashes >> np.uint32(32 - bits))
    return np.array(buckets, np.intp)


def count_ngrams(
    texts: pa.Array, group_ids: np.ndarray, max_order: int, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield partial n-gram counts for a chunk of texts, given the group id of each text.

    Each result holds indices into a flattened group-by-bucket matrix and the counts to add. Indices may repeat.
    """
    for bounds, context_ids, buckets in iter_letter_contexts(texts, max_order, bits):
        num_contexts = buckets.shape[1]
        pairs, counts = count_unique(
            (group_ids * num_contexts).take(segment_ids(bounds)) + context_ids
        )
        group, context = np.divmod(pairs, num_contexts)
        for order_buckets in buckets:
            yield (group << bits) + order_buckets.take(context), counts


def fit_language_model(
    labelled_docs: DataFrame, max_order: int = 4, bits: int = 18, smoothing: float = 0.1
) -> LanguageModel:
    """Train on the `text` of all rows with a non-null `lang`. Rows are not deduplicated.

    `bits` is reduced if there are so many languages that the matrix would exceed `MAX_CELLS`.
    """
    labelled_docs = labelled_docs.where(F.col("lang").isNotNull())
    doc_counts = dict(
        sorted(labelled_docs.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    languages = tuple(doc_counts)
    bits = min(bits, _MAX_BITS, (MAX_CELLS // max(len(languages), 1)).bit_length() - 1)
    language_to_id = {language: i for i, language in enumerate(languages)}

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(languages) << bits, np.int64)
        for batch in batches:
            language_ids = np.array(
                [language_to_id[language] for language in batch["lang"].to_pylist()]
            )
            for chunk in iter_chunks(batch["text"]):
                for cells, counts in count_ngrams(
                    batch["text"][chunk], language_ids[chunk], max_order, bits
                ):
                    np.add.at(totals, cells, counts)
        nonzero_cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": nonzero_cells, "count": totals[nonzero_cells]})

    texts = labelled_docs.select("lang", F.make_valid_utf8("text").alias("text"))
    cell_counts = (
        texts.mapInArrow(count_partition_ngrams, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.full((len(languages), 1 << bits), float(smoothing))
    counts.ravel()[cell_counts[0].to_numpy()] += cell_counts[1].to_numpy()
    log_likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    log_priors = np.log(np.divide(list(doc_counts.values()), sum(doc_counts.values())))
    return LanguageModel(
        languages,
        log_priors,
        broadcast_object(labelled_docs.sparkSession, log_likelihoods),
        max_order,
        bits,
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents that contain a letter and score at least `min_score`, preserving all columns.

    A model with no languages cannot score texts, so only the letter check applies in that case.
    """
    if not model.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    # Only a text without letters scores exactly 0.
    return documents.where(
        model.identify("text")["score"] >= max(min_score, np.finfo(float).tiny)
    )
