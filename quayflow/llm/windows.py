"""Duplicate detection for fixed-length byte windows, within a shard and across excerpts of many shards.

Each window's anchor is its minimizer: the short substring with the smallest hash. Equal windows have
equal anchors at equal offsets, so only windows with the same anchor need to be compared. Adjacent
windows usually share an anchor, and each such run is processed as a unit. The windows in a run start
between `far` and `near` bytes before the anchor.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quayflow.llm.arrays import change_mask, find_true_runs, hash_spans
from quayflow.llm.suffixes import (
    MAX_BYTES,
    SuffixArray,
    as_byte_strings,
    compute_lcp,
    merge_sorted_runs,
    compute_adjacent_lcp,
    build_suffix_array,
)

Columns = dict[str, np.ndarray]


@dataclass(frozen=True)
class ByteWindows:
    """Sliding windows of `length` bytes, split into shards of `shard_bytes` start positions each."""

    length: int
    shard_bytes: int

    def __post_init__(self):
        if self.length < 2 or not 0 < self.shard_bytes <= MAX_BYTES - self.length:
            raise ValueError(
                f"a window needs at least 2 bytes, and with its shard at most {MAX_BYTES}"
            )

    @property
    def reach(self) -> int:
        """The maximum offset of an anchor within a window."""
        return self.length - max(self.length // 6, 1)

    def index(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, Columns]:
        """Index concatenated texts, returning a mask of within-shard duplicate windows and all shards' runs.

        The runs contain one occurrence of each distinct window in a shard. Their `rank` is the
        order of their anchors in that shard's suffix array.
        """
        is_valid = cover(
            bounds[:-1],
            np.maximum(bounds[1:] - self.length + 1, bounds[:-1]),
            len(data),
        )
        is_duplicate = np.zeros(len(data), bool)
        shard_runs = []
        for start in range(0, len(data) - self.length + 1, self.shard_bytes):
            shard = data[start : start + self.shard_bytes + self.length - 1]
            shard_slice = slice(start, start + len(shard) - self.length + 1)
            suffixes = build_suffix_array(shard)
            is_duplicate[shard_slice], is_first = self._repeats(
                shard, suffixes, is_valid[shard_slice]
            )
            runs = self._stretches(shard, is_first)
            ranks = np.argsort(np.argsort(suffixes.rank[runs["anchor"]]))
            shard_runs.append(runs | {"anchor": runs["anchor"] + start, "rank": ranks})
        dtypes = {
            "key": np.int64,
            "anchor": np.int32,
            "near": np.int32,
            "far": np.int32,
            "rank": np.int32,
        }
        return is_duplicate, {
            name: np.concatenate(
                [np.empty(0, dtype), *(part[name] for part in shard_runs)], dtype=dtype
            )
            for name, dtype in dtypes.items()
        }

    def excerpts(
        self, data: bytes, anchors: np.ndarray, far: np.ndarray
    ) -> list[bytes]:
        """Return each run's excerpt: the `far` bytes before its anchor, then `length` bytes from the anchor on."""
        shard_ends = (
            (self.shard_of(anchors - far) + 1) * self.shard_bytes + self.length - 1
        )
        # Truncate each suffix at the end of its shard so that excerpts preserve suffix array order.
        spans = np.column_stack(
            (
                anchors - far,
                np.minimum(anchors + self.length, shard_ends),
                far + self.length,
            )
        )
        return [
            data[start:end].ljust(size, b"\0") for start, end, size in spans.tolist()
        ]

    def shard_of(self, starts: np.ndarray) -> np.ndarray:
        """Return the shard index for each window start."""
        return starts.astype(np.int64) // self.shard_bytes

    def unmatched(
        self, data: np.ndarray, bounds: np.ndarray, runs: Columns
    ) -> tuple[np.ndarray, ...]:
        """Return the excerpt index, start and end of each range of windows that are unique across excerpts.

        Excerpts must be ordered by `bundle`, shard and `rank`. Their suffixes are merged, and the bytes
        before each anchor are reversed and sorted. Windows at the same offset from their anchors are then
        equal if and only if the longest common prefix (LCP) is long enough in both orders.
        """
        count = len(bounds) - 1
        near = runs["near"]
        far = runs["far"]
        padded = np.pad(data, (self.reach, 0))
        anchors = bounds[:-1] + far
        after = sliding_window_view(padded, self.length)[anchors + self.reach]
        before = np.ascontiguousarray(
            sliding_window_view(padded, self.reach)[anchors, ::-1]
        )
        is_new_group = change_mask(runs["bundle"]) | change_mask(
            self.shard_of(runs["anchor"] - far)
        )
        fwd_order = merge_sorted_runs(after, np.cumsum(is_new_group) - 1)
        rev_order = np.argsort(as_byte_strings(before))
        fwd_lcp = compute_adjacent_lcp(after[fwd_order])
        rev_lcp = compute_adjacent_lcp(before[rev_order])

        near = near[fwd_order]
        far = far[fwd_order]
        rev_rank = np.argsort(rev_order)[fwd_order]
        is_unique = np.zeros((count, self.reach + 2), bool)
        for offset in range(near.min(), far.max() + 1):
            rows = np.flatnonzero((near <= offset) & (offset <= far))
            suffix_groups = np.cumsum(fwd_lcp < self.length - offset)
            prefix_groups = np.cumsum(rev_lcp < offset)
            keys = np.sort(
                (suffix_groups[rows] * (count + 1) + prefix_groups[rev_rank[rows]])
                * count
                + rows
            )
            is_boundary = np.append(change_mask(keys // count), True)
            is_unique[
                keys[is_boundary[:-1] & is_boundary[1:]] % count, self.reach - offset
            ] = True

        starts, ends = find_true_runs(is_unique.ravel())
        rows, columns = np.divmod(starts, self.reach + 2)
        range_starts = runs["anchor"][fwd_order[rows]] - self.reach + columns
        return fwd_order[rows], range_starts, range_starts + ends - starts

    def _repeats(
        self, shard: np.ndarray, suffixes: SuffixArray, is_valid: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the duplicates and first occurrences among windows that lie within a single text."""
        candidates = np.flatnonzero(suffixes.depth > self.length)
        order = np.argsort(suffixes.rank[candidates])
        group_ids = np.cumsum(
            compute_lcp(shard, suffixes, candidates, self.length)[order] < self.length
        )
        is_valid_candidate = np.pad(is_valid, (0, self.length))[candidates[order]]
        group_ids = group_ids[is_valid_candidate]
        positions = candidates[order][is_valid_candidate]
        group_starts = np.flatnonzero(change_mask(group_ids))
        group_sizes = np.diff(group_starts, append=len(group_ids))
        is_duplicate = np.zeros(len(is_valid), bool)
        is_duplicate[positions[np.repeat(group_sizes > 1, group_sizes)]] = True
        is_first = is_valid & ~is_duplicate
        is_first[np.minimum.reduceat(positions, group_starts)] = True
        return is_duplicate, is_first

    def _stretches(self, shard: np.ndarray, is_selected: np.ndarray) -> Columns:
        anchor_length = self.length - self.reach
        hashes = hash_spans(shard, slice(-anchor_length), slice(anchor_length, None))
        # Pack the position into the low bits, so the minimum carries its position and ties go to the leftmost.
        minima = hashes & ~np.uint64(MAX_BYTES) | np.arange(
            len(hashes), dtype=np.uint64
        )
        covered = 1
        while covered <= self.reach:
            step = min(covered, self.reach + 1 - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        window_anchors = np.where(is_selected, minima.view(np.int64) & MAX_BYTES, -1)
        bounds = np.flatnonzero(np.append(change_mask(window_anchors), True))
        selected_runs = np.flatnonzero(is_selected[bounds[:-1]])
        starts = bounds[selected_runs]
        ends = bounds[selected_runs + 1]
        anchors = window_anchors[bounds[selected_runs]]
        keys = hashes[anchors].view(np.int64)
        return {
            "key": keys,
            "anchor": anchors,
            "near": anchors - ends + 1,
            "far": anchors - starts,
        }


def cover(
    starts: np.ndarray, ends: np.ndarray, size: int, weights: np.ndarray | int = 1
) -> np.ndarray:
    """Return a mask of length `size` that is true where the covering spans have a positive total weight."""
    deltas = np.zeros(size + 1, np.int32)
    weights = np.asarray(weights, np.int32)
    np.add.at(deltas, starts, weights)
    np.add.at(deltas, ends, -weights)
    return np.cumsum(deltas, out=deltas)[:-1] > 0
