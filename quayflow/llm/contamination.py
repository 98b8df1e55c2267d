"""Benchmark contamination detection using size-partitioned MinHash containment search.

Containment is the fraction of an item's distinct word shingles that occur in a document. Jaccard
similarity is a poor proxy because it approaches zero as the document grows. Instead, each item is
reduced to a bottom-k MinHash sketch, and the fraction of the sketch found in a document estimates its
containment (Broder 1997; Koslicki and Zabeti 2019).

Items are partitioned by size, and each partition derives its sketch length from its upper size bound,
as in Zhu et al., "LSH Ensemble", VLDB 2016. The length exceeds the number of shingles a matching item
may be missing, so there are no false negatives. Candidates are verified against the actual shingles.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayflow.llm.arrays import (
    Characters,
    HashIndex,
    Words,
    iter_chunks,
    to_list_array,
    segment_ids,
    hash_spans,
    count_unique_pairs,
)
from quayflow.llm.frames import (
    document_key,
    prepare_lookup_table,
    map_texts,
    broadcast_object,
)
from quayflow.session import materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
BLOCK_BYTES = 32 << 20

# Minimum sketch hits per candidate, so that a single common phrase is not enough to qualify.
_MIN_HITS = 3

_MATCHES_SCHEMA = "array<struct<item_id: long, containment: double>>"


class _Shingles:
    """Shingle `hashes` for a chunk of texts, with per-text offsets in `bounds`."""

    def __init__(self, texts: pa.Array, width: int):
        self._words = Words(Characters(texts))
        self._width = width
        rows = segment_ids(self._words.bounds)
        hashes = hash_spans(self._words.hashes, slice(-width), slice(width, None))
        self._firsts = np.flatnonzero(rows[: len(hashes)] == rows[width - 1 :])
        self.rows, self.hashes = rows[self._firsts], hashes[self._firsts]
        self.bounds = np.searchsorted(self.rows, np.arange(len(texts) + 1))

    def spelled(self, row: int, target_hashes: np.ndarray) -> set[tuple[str, ...]]:
        """Return one text's shingles as word tuples, keeping those whose hash is in `target_hashes`."""
        row_slice = slice(*self.bounds[row : row + 2])
        starts = self._firsts[row_slice][np.isin(self.hashes[row_slice], target_hashes)]
        return {
            self._words.spelled(slice(start, start + self._width)) for start in starts
        }


class _BenchmarkIndex:
    """MinHash sketch index for a block of benchmark items, with their texts for verification."""

    def __init__(self, items: pa.Table, width: int, threshold: float):
        self.ids, self.texts = (column.combine_chunks() for column in items.columns)
        self.width, self.threshold = width, threshold
        sketches, required_hits = [], []
        for chunk in iter_chunks(self.texts):
            shingles = _Shingles(self.texts[chunk], width)
            for sorted_hashes in map(
                np.unique, np.split(shingles.hashes, shingles.bounds[1:-1])
            ):
                sketches.append(
                    sorted_hashes[
                        : self._sketch_length(
                            _partition_upper_bound(len(sorted_hashes))
                        )
                    ]
                )
                required_hits.append(
                    len(sketches[-1]) - self._may_lack(len(sorted_hashes))
                )
        values = np.concatenate([np.empty(0, np.uint64), *sketches])
        order = np.argsort(values)
        self.values = HashIndex(values[order])
        self.needed = np.array(required_hits, int)
        self.item_of_value = np.repeat(
            np.arange(len(sketches)), list(map(len, sketches))
        )[order]

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return the matching item ids and their containment scores for each text."""
        shingles = _Shingles(texts, self.width)
        rows = []
        matches = []
        candidate_rows, candidate_items = self._candidates(shingles)
        for row in np.unique(candidate_rows):
            items = candidate_items[candidate_rows == row]
            candidate_shingles = _Shingles(self.texts.take(items), self.width)
            doc_shingles = shingles.spelled(row, candidate_shingles.hashes)
            for i, item in enumerate(items):
                item_shingles = candidate_shingles.spelled(i, candidate_shingles.hashes)
                if len(item_shingles - doc_shingles) <= self._may_lack(
                    len(item_shingles)
                ):
                    rows.append(row)
                    matches.append(
                        (
                            self.ids[item].as_py(),
                            len(item_shingles & doc_shingles) / len(item_shingles),
                        )
                    )
        match_type = pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])
        return to_list_array(
            pa.array(matches, match_type),
            np.searchsorted(rows, np.arange(len(texts) + 1)),
        )

    def _candidates(self, shingles: _Shingles) -> tuple[np.ndarray, np.ndarray]:
        """Return the text and item indices of pairs with the required number of sketch hits."""
        shingle_indices, value_indices = self.values.find(shingles.hashes)
        rows, value_indices, _ = count_unique_pairs(
            shingles.rows[shingle_indices], value_indices
        )
        rows, items, hits = count_unique_pairs(rows, self.item_of_value[value_indices])
        return rows[hits >= self.needed[items]], items[hits >= self.needed[items]]

    def _sketch_length(self, partition_bound: int) -> int:
        return self._may_lack(partition_bound) + _MIN_HITS

    def _may_lack(self, size: int) -> int:
        return size - math.ceil(round(self.threshold * size, 9))


def _partition_upper_bound(size: int) -> int:
    """Round `size` up to a power of two, the upper bound of its size partition."""
    return 1 << max(size - 1, 0).bit_length()


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `item_id`, `containment` and the document's `identity` for each row-item match.

    `benchmark` has an integer `item_id` and `text`. Words are lowercased runs of letters and digits.
    Items that are null or shorter than one shingle are not evidence of contamination and never
    match; duplicate items count once. The benchmark is broadcast in blocks of about `block_bytes`,
    and the documents are scanned once per block and never shuffled.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    items = benchmark.select(
        F.col("item_id").cast("long"), F.make_valid_utf8("text").alias("text")
    ).distinct()
    items = materialize(items, "benchmark")
    total_bytes = (
        items.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0]
        or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)

    def search_block(block_id: int) -> DataFrame:
        block_items = items.where(
            F.pmod(F.xxhash64(*items.columns), F.lit(num_blocks)) == block_id
        ).toArrow()
        index = broadcast_object(
            documents.sparkSession,
            _BenchmarkIndex(block_items, shingle_words, min_containment),
        )
        matches = map_texts(
            "text", lambda texts: index.value.search(texts), _MATCHES_SCHEMA
        )
        return documents.select(
            "doc_id", F.inline(matches), document_key().alias("identity")
        )

    return reduce(DataFrame.union, map(search_block, range(num_blocks)))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all columns."""
    matches = find_contamination(documents, benchmark, shingle_words, min_containment)
    contaminated_keys = prepare_lookup_table(
        matches.select("identity").distinct(), "leaks"
    )
    return documents.join(
        contaminated_keys, document_key() == contaminated_keys["identity"], "left_anti"
    )
