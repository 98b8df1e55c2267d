"""NumPy suffix arrays for shards that fit in one task: construction, longest common prefixes (LCP) and merging."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quayflow.llm.arrays import change_mask

# Two group ids and a position must fit in one 63-bit sort key.
MAX_BYTES = (1 << 21) - 1

_LANE_STEPS = 8
_BLOCK_BYTES = 64


class SuffixArray(NamedTuple):
    """Suffix start positions in sorted `order`, and the inverse mapping from start position to `rank`.

    `depth` is the prefix length examined to sort each suffix, which exceeds its LCP with any other suffix.
    """

    order: np.ndarray
    rank: np.ndarray
    depth: np.ndarray


def build_suffix_array(data: np.ndarray) -> SuffixArray:
    """Build the suffix array of a byte array.

    Uses prefix doubling as in Larsson and Sadakane, "Faster suffix sorting" (2007). Suffixes are first
    grouped by as many symbols as fit in a key. Each pass then sorts only the groups that are still
    tied, by the group of the suffix `depth` bytes ahead, which doubles the sorted depth.
    """
    size = len(data)
    position_bits = len(data).bit_length()
    codes = np.cumsum(np.bincount(data, minlength=256) > 0)
    symbol_bits = max(int(codes[-1]).bit_length(), 1)
    depth = (63 - position_bits) // symbol_bits
    symbols = np.pad(codes.take(data), (0, depth))
    keys = np.zeros(size, np.int64)
    for step in range(depth):
        keys <<= symbol_bits
        keys |= symbols[step : step + size]

    # A group's id is the index of its first slot. Slot 0 is reserved for the empty suffix.
    suffixes = np.arange(size)
    slots = np.arange(1, size + 1)
    order = np.empty(size + 1, np.intp)
    group_by_suffix = np.zeros(size + 1, np.intp)
    depths = np.full(size, depth, np.int32)
    while len(slots):
        keys <<= position_bits
        keys |= suffixes
        keys.sort()
        order[slots] = suffixes = keys & ((1 << position_bits) - 1)
        keys >>= position_bits
        is_group_start = change_mask(keys)
        group_by_suffix[suffixes] = group_ids = np.maximum.accumulate(
            slots * is_group_start
        )
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = group_ids[tied] << position_bits | group_by_suffix[depth:][suffixes]
        depths[suffixes] = depth = 2 * depth
    return SuffixArray(order[1:], group_by_suffix[:size] - 1, depths)


def compute_lcp(
    data: np.ndarray, suffix_array: SuffixArray, positions: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP length, capped at `limit`, of each suffix at `positions` and its predecessor in sorted order.

    `positions` must be ascending. Kasai et al. (2001) visit suffixes in text order, because the LCP drops
    by at most one from each position to the next. Here the positions are split into short lanes that
    advance in lockstep, and each comparison covers a block of bytes.
    """
    blocks = sliding_window_view(np.pad(data, (0, limit + _BLOCK_BYTES)), _BLOCK_BYTES)
    lcp = np.empty(len(positions), np.intp)
    match_ends = np.zeros(len(positions), np.intp)
    for step in range(min(_LANE_STEPS, len(positions))):
        starts = positions[step::_LANE_STEPS]
        ranks = suffix_array.rank[starts]
        lanes = np.arange(len(starts))
        predecessors = suffix_array.order[ranks - 1]
        lengths = np.maximum(match_ends[: len(starts)] - starts, 0)
        while len(lanes):
            mismatches = (
                blocks[starts[lanes] + lengths[lanes]]
                != blocks[predecessors[lanes] + lengths[lanes]]
            )
            has_mismatch = mismatches.any(axis=1)
            lengths[lanes] += np.where(
                has_mismatch, mismatches.argmax(axis=1), _BLOCK_BYTES
            )
            lanes = lanes[~has_mismatch & (lengths[lanes] < limit)]
        lengths = np.minimum(
            lengths, np.minimum(len(data) - np.maximum(starts, predecessors), limit)
        ) * (ranks > 0)
        lcp[step::_LANE_STEPS], match_ends = lengths, starts + lengths
    return lcp


def merge_sorted_runs(suffixes: np.ndarray, run_ids: np.ndarray) -> np.ndarray:
    """Return the indices that merge sorted runs of byte rows, with runs numbered 0, 1, 2 and so on.

    Each pass inserts the rows of every odd run into the preceding run by binary search.
    Rows are prefixed with the id of their run pair, so one search handles all pairs.
    """
    prefixed = np.pad(suffixes, ((0, 0), (4, 0)))
    keys = as_byte_strings(prefixed)
    order = np.arange(len(suffixes))
    while run_ids.any():
        is_odd, run_ids = run_ids % 2 == 1, run_ids // 2
        prefixed[:, :4] = run_ids.astype(">u4").view(np.uint8).reshape(-1, 4)
        evens, odds = order[~is_odd], order[is_odd]
        order = np.insert(
            evens, np.searchsorted(keys[evens], keys[odds], "right"), odds
        )
    return order


def as_byte_strings(rows: np.ndarray) -> np.ndarray:
    """View contiguous byte rows as fixed-width strings that sort lexicographically."""
    return rows.view(f"S{rows.shape[1]}")[:, 0]


def compute_adjacent_lcp(rows: np.ndarray) -> np.ndarray:
    """Return the LCP length, in bytes, of each row and the previous row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)
