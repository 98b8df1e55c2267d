"""NumPy building blocks for working on many texts at once, inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for the arrays made from a chunk to stay in the processor's cache.
CHUNK_BYTES = 1 << 18
CHUNK_ROWS = 1 << 12

# Odd 64-bit multipliers with well-spread bits: the golden ratio, and the two of SplitMix64.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def iter_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Runs of whole texts with at most `limit` bytes. A longer text is a run of its own."""
    bounds = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        fitting = int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        stop = min(max(fitting, start + 1), start + CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where pieces of these sizes start when laid end to end, followed by their total."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element of the pieces between `bounds`, the number of its piece."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """The totals of the pieces between `bounds`, which span the last axis. Empty pieces give 0."""
    filled = np.flatnonzero(np.diff(bounds))
    totals = np.zeros((*values.shape[:-1], len(bounds) - 1), dtype)
    totals[..., filled] = np.add.reduceat(values, bounds[filled], axis=-1, dtype=dtype)
    return totals


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and exclusive ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def change_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first does."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def count_unique(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and how often each occurs."""
    if (
        values.dtype == np.intp
        and values.max(initial=0) < values.size
        and values.min() >= 0
    ):
        # A counter per possible value takes no more room than a sorted copy, and far less time.
        counts = np.bincount(values.ravel())
        distinct = np.flatnonzero(counts > 0)
        return distinct, counts[distinct]
    ordered = np.sort(values, axis=None)
    firsts = np.flatnonzero(change_mask(ordered))
    return ordered[firsts], np.diff(firsts, append=len(ordered))


def count_unique_pairs(
    ones: np.ndarray, others: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As `tally`, for pairs of row or column numbers."""
    pairs, counts = count_unique(ones << 32 | others)
    return *np.divmod(pairs, 1 << 32), counts


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit values in which every input bit reaches every output bit."""
    for multiplier in _MIX_MULTIPLIERS:
        values = (values ^ (values >> np.uint64(30))) * multiplier
    return values ^ (values >> np.uint64(31))


def hash_spans(
    symbols: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """A 64-bit hash of each span's content, from prefix sums, so that its length costs nothing."""
    powers = np.cumprod(np.full(len(symbols) + 1, _HASH_BASE))
    prefixes = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols.astype(np.uint64, copy=False) * powers[:-1], out=prefixes[1:])
    unwind = np.uint64(pow(int(_HASH_BASE), -len(symbols), 1 << 64))
    return mix64((prefixes[ends] - prefixes[starts]) * powers[::-1][starts] * unwind)


def concat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries end to end, and the bounds between them. Null is empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, starts, data = values.buffers()
    bounds = np.frombuffer(starts, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Columns side by side, as one Arrow array of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """The pieces between `bounds`, as one Arrow array of lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


class Characters:
    """The code points of some texts, end to end. A line break follows each text."""

    def __init__(self, texts: pa.Array, lower: bool = True):
        texts = texts.cast(pa.string()).fill_null("")
        lines = pc.binary_join_element_wise(
            pc.utf8_lower(texts) if lower else texts, "", "\n"
        )
        self.text = str(concat_bytes(lines)[0], "utf-8")
        self.points = np.frombuffer(self.text.encode("utf-32-le"), "<u4")
        self.bounds = sizes_to_offsets(pc.utf8_length(lines).to_numpy())
        self._alphabet = np.arange(self.points.max(initial=0) + 1, dtype="<u4").view(
            "<U1"
        )

    def where(self, test: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Which characters pass a test on arrays of strings, such as `np.strings.isalpha`."""
        return test(self._alphabet).take(self.points)

    def among(self, characters: str) -> np.ndarray:
        """Which characters are one of the given ones."""
        return self.where(lambda alphabet: np.isin(alphabet, list(characters)))


class Words:
    """The runs of some characters, by default of letters and digits, with `bounds` between texts."""

    def __init__(self, characters: Characters, inside: np.ndarray | None = None):
        self.starts, self.ends = find_true_runs(
            characters.where(np.strings.isalnum) if inside is None else inside
        )
        self.hashes = hash_spans(characters.points, self.starts, self.ends)
        self.bounds = np.searchsorted(self.starts, characters.bounds)
        self._text = characters.text

    def spelled(self, which: slice) -> tuple[str, ...]:
        """A run of the words, as strings."""
        spans = zip(self.starts[which].tolist(), self.ends[which].tolist(), strict=True)
        return tuple(self._text[start:end] for start, end in spans)


class HashIndex:
    """Sorted 64-bit hashes, behind a bitmap that turns most absent values away without a search."""

    def __init__(self, hashes: np.ndarray):
        self._hashes = hashes
        bits = min(len(hashes).bit_length() + 6, 26)
        self._shift = np.uint64(64 - bits)
        self._occupied = np.zeros(1 << bits, bool)
        self._occupied[hashes >> self._shift] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places `i` and `j` at which `values[i]` equals hash `j`, ordered by `i`."""
        likely = np.flatnonzero(self._occupied[values >> self._shift])
        first, end = (
            np.searchsorted(self._hashes, values[likely], side)
            for side in ("left", "right")
        )
        bounds = sizes_to_offsets(end - first)
        match = segment_ids(bounds)
        return likely[match], first[match] + np.arange(len(match)) - bounds[match]
