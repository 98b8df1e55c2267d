"""Hamming distance similarity search over 64-bit fingerprints using pivot distance tables.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a lower
bound on the distance between them. A table of distances to many pivots can therefore prune pairs that
differ too much in any coordinate, and only the remaining candidates are compared.

Each table covers one cell of fingerprints. Cells overlap so that every close pair shares one: if the
bits are split into `max_distance + 1` parts, a close pair matches exactly on at least one part.
Oversized cells are split recursively on the bits that vary within them, so no cell is ever truncated.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayflow.llm.arrays import change_mask, mix64
from quayflow.llm.frames import group_by_bucket
from quayflow.session import materialize

NUM_PIVOTS = 24
CELL_ROWS = 1024

_GROUP_ROWS = 100_000


def build_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int,
    num_pivots: int = NUM_PIVOTS,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return edges (`one`, `other`) with the same connected components as all close `fingerprint` pairs.

    The nodes are distinct fingerprint values. Each task returns a spanning forest of the pairs it
    found, so the edge count is linear in the row count.
    """
    # A cell above this size has at least one varying bit per part, so splitting always terminates.
    cell_rows = max(cell_rows, 1 << max_distance)
    cells = _partition_into_cells(fingerprints, max_distance + 1, cell_rows)

    def build_spanning_forest(group: pa.Table) -> pa.Table:
        values = group["fingerprint"].to_numpy()
        unique_values, nodes = np.unique(values, return_inverse=True)
        roots = np.arange(len(unique_values))
        for left, right in iter_close_pairs(
            group["cell"].to_numpy(), values.view(np.uint64), max_distance, num_pivots
        ):
            roots = _union_sets(roots, nodes[left], nodes[right])
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table(
            {"one": unique_values[non_roots], "other": unique_values[roots[non_roots]]}
        )

    return group_by_bucket(cells, "cell", cells.count(), _GROUP_ROWS).applyInArrow(
        build_spanning_forest, "one long, other long"
    )


def compute_pivot_distances(fingerprints: np.ndarray, num_pivots: int) -> np.ndarray:
    """Return the Hamming distances from fingerprints (columns) to fixed pseudo-random pivots (rows)."""
    pivots = mix64(np.arange(1, num_pivots + 1, dtype=np.uint64))
    return np.array(
        [np.bitwise_count(fingerprints ^ pivot) for pivot in pivots], np.int8
    )


def iter_close_pairs(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int, num_pivots: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of close pairs within each cell, in batches of at most one pair per row."""
    distances = compute_pivot_distances(fingerprints, num_pivots)
    order = np.lexsort((distances[0], cells))
    distances = distances[:, order]
    fingerprints = fingerprints[order]
    # After sorting by distance to the first pivot, a row's candidates lie in a short window after it.
    sort_keys = np.cumsum(change_mask(cells[order])) * 256 + distances[0]
    window_sizes = np.searchsorted(
        sort_keys, sort_keys + max_distance, "right"
    ) - np.arange(len(sort_keys))
    active = np.arange(len(sort_keys))
    for lag in range(1, window_sizes.max(initial=0)):
        candidates = active = active[window_sizes[active] > lag]
        for pivot_distances in distances[1:]:
            candidates = candidates[
                np.abs(pivot_distances[candidates] - pivot_distances[candidates + lag])
                <= max_distance
            ]
            if not len(candidates):
                break
        matches = candidates[
            np.bitwise_count(fingerprints[candidates] ^ fingerprints[candidates + lag])
            <= max_distance
        ]
        yield order[matches], order[matches + lag]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's union-find sets, compressing paths so every node points to its set's minimum."""
    while (roots[left] != roots[right]).any():
        pair_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _partition_into_cells(
    fingerprints: DataFrame, num_parts: int, cell_rows: int
) -> DataFrame:
    """Return (`cell`, `fingerprint`) assignments with at most `cell_rows` rows per cell."""
    pending = fingerprints.select(
        "fingerprint",
        F.lit(0).alias("cell"),
        _split_bits_into_masks(F.lit(-1).cast("long"), num_parts),
    )
    completed = []
    while True:
        exploded = pending.select(
            "cell", "fingerprint", F.explode("masks").alias("mask")
        )
        cell = F.xxhash64(
            "cell", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        assignments = materialize(
            exploded.select(cell.alias("cell"), "fingerprint"), "cells"
        )
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        cell_stats = assignments.groupBy("cell").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized_cells = cell_stats.where(F.col("size") > cell_rows).select(
            "cell", _split_bits_into_masks(F.col("varying"), num_parts)
        )
        oversized_cells = materialize(oversized_cells, "crowded-cells")
        if oversized_cells.isEmpty():
            return reduce(DataFrame.union, completed, assignments)
        completed.append(assignments.join(oversized_cells, "cell", "left_anti"))
        pending = assignments.join(oversized_cells, "cell")


def _split_bits_into_masks(bits: Column, num_parts: int) -> Column:
    """Distribute the set bits round-robin across `num_parts` bitmasks, returned as `masks`."""
    single_bit_masks = F.lit(
        [1 << position for position in range(63)] + [-(1 << 63)]
    ).cast("array<long>")
    set_bits = F.filter(single_bit_masks, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(part: Column) -> Column:
        part_bits = F.filter(set_bits, lambda _, i: i % num_parts == part)
        return F.aggregate(
            part_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_parts - 1)), build_mask).alias(
        "masks"
    )
