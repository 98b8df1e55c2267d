"""Near-duplicate detection with SimHash (Charikar 2002; Manku, Jain and Das Sarma 2007)."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayflow.llm.frames import (
    with_group_representative,
    document_key,
    filter_kept_documents,
    map_texts,
)
from quayflow.llm.hamming import build_similarity_edges
from quayflow.operators.graph import components
from quayflow.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# Matches the seed of Spark's `xxhash64`, so fingerprints can be reproduced in SQL.
_SEED = 42


def simhash_fingerprint(
    text: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the SimHash as a long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A to Z are lowercased. Shingles are space-joined, and duplicates
    are counted. A text with too few words forms one shingle, and null or blank text gives 0.
    """

    def fingerprint_text(data: bytes | None) -> bytes:
        words = (data or b"").lower().split()
        shingles = zip(
            *(words[start:] for start in range(min(shingle_words, len(words)))),
            strict=False,
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def fingerprint_chunk(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(map(fingerprint_text, texts.cast(pa.binary()).to_pylist())),
                "<i8",
            )
        )

    return map_texts(text, fingerprint_chunk, "long")


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id`, `group_size`, `kept` and `identity` for each row.

    Documents are linked if their fingerprints are within Hamming distance `max_distance`, and each
    connected component is a group. The smallest id (nulls last) is kept and used as the component id.
    Texts without words share fingerprint 0 and so form a group. Rows with the same id and text get the
    same result. Fingerprints are deduplicated before the similarity search.
    """
    fingerprints = documents.select(
        document_key().alias("identity"),
        simhash_fingerprint("text", shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    component_labels = components(
        build_similarity_edges(
            fingerprints.select("fingerprint").distinct(), max_distance
        )
    )
    members = fingerprints.join(
        component_labels.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    members = materialize(
        members.withColumn("component", F.coalesce("component", "fingerprint")),
        "members",
    )
    return with_group_representative(members, ["component"], F.col("identity")).select(
        "identity.doc_id",
        "fingerprint",
        F.col("winner.doc_id").alias("component_id"),
        "group_size",
        (F.col("winner") == F.col("identity")).alias("kept"),
        "identity",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, per group found by `find_near_duplicates`."""
    return filter_kept_documents(
        documents, find_near_duplicates(documents, shingle_words, max_distance)
    )
