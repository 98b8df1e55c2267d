"""Tests for SimHash near-duplicate detection against reference fingerprints and brute-force pairwise comparison."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from quayflow.llm.hamming import iter_close_pairs, build_similarity_edges
from quayflow.llm.queries import near_copies
from quayflow.llm.simhash import drop_near_duplicates, find_near_duplicates
from quayflow.sources.tables import inline_table
from tests.compare import database, sort_rows, collect_rows
from tests.llm.corpus import make_documents, random_prose

pytestmark = pytest.mark.side_by_side


def simhash(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [
            " ".join(tokens[start : start + 3])
            for start in range(max(len(tokens) - 2, 1))
        ]
        if tokens
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def expected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def brute_force_near_pairs(hashes, max_distance=3):
    return {
        (left, right)
        for left in hashes
        for right in hashes
        if left < right and (left ^ right).bit_count() <= max_distance
    }


def make_clustered_hashes(seed):
    """Generate 64-bit hashes forming a dense cluster, a chain with distant endpoints, and isolated values."""
    rng = random.Random(seed)
    centre = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 18)
    chain = [rng.getrandbits(64)]
    for _ in range(150):
        chain.append(
            chain[-1]
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 9)))
        for _ in range(300)
    }
    return sorted({*cluster, *chain, *(rng.getrandbits(64) for _ in range(100))})


def test_matches_reference_on_shared_tables(spark, data_root):
    rows = (
        database(data_root / "sf0.001")
        .sql("SELECT doc_id, text FROM documents ORDER BY 1")
        .fetchall()
    )
    fingerprints = {doc_id: simhash(text) for doc_id, text in rows}
    components = expected_components(
        fingerprints.values(), brute_force_near_pairs(fingerprints.values())
    )
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[value]
            ),
        )
        for doc_id, value in fingerprints.items()
    ]
    assert collect_rows(near_copies(spark, str(data_root / "sf0.001"))) == expected


@pytest.mark.parametrize("pivots", [1, 24])
def test_pivot_pruning_preserves_all_close_pairs(pivots):
    hashes = np.array(make_clustered_hashes(1), np.uint64)
    pair_batches = iter_close_pairs(np.zeros(len(hashes), int), hashes, 3, pivots)
    pairs = [
        sorted(pair)
        for indices in pair_batches
        for pair in hashes[np.transpose(indices)].tolist()
    ]
    assert sort_rows(pairs) == sorted(brute_force_near_pairs(hashes.tolist()))


@pytest.mark.parametrize(
    ("distance", "cell_rows"), [(3, 1000), (3, 12), (1, 30), (0, 1)]
)
def test_splitting_oversized_cells_preserves_connected_components(
    spark, distance, cell_rows
):
    hashes = make_clustered_hashes(2)
    fingerprints_df = inline_table(
        spark,
        zip(np.array(hashes, np.uint64).view(np.int64).tolist()),
        "fingerprint long",
    )
    edges = [
        (src % 2**64, dst % 2**64)
        for src, dst in collect_rows(
            build_similarity_edges(fingerprints_df, distance, cell_rows=cell_rows)
        )
    ]
    assert expected_components(hashes, edges) == expected_components(
        hashes, brute_force_near_pairs(hashes, distance)
    )


def test_finds_and_drops_near_duplicates_in_edge_case_rows(spark):
    long_text = random_prose(random.Random(9), 5000)
    rows = [
        (5, None),
        (6, ""),
        (None, " \n"),
        (7, "Two\vWORDS"),
        (8, "two words"),
        (8, "É x"),
        (9, "é x"),
        (9, "é x"),
    ]
    rows += [(None, "a b c d"), (11, long_text), (10, long_text + " And more.")]
    corpus = make_documents(spark, rows)
    actual = collect_rows(
        find_near_duplicates(corpus), "doc_id", "component_id", "fingerprint"
    )
    expected = zip(rows, [5, 5, 5, 7, 7, 8, 9, 9, None, 10, 10], strict=True)
    assert sort_rows((*ids, value % 2**64) for *ids, value in actual) == sort_rows(
        (doc_id, component, simhash(text)) for (doc_id, text), component in expected
    )
    deduped_df = drop_near_duplicates(corpus)
    assert deduped_df.columns == corpus.columns
    assert collect_rows(deduped_df, "doc_id", "text") == sort_rows(
        rows[index] for index in (0, 3, 5, 6, 8, 10)
    )


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()
