"""Exact substring deduplication: remove long passages that repeat in a corpus, using suffix arrays.

1. Documents are packed into compressed bundles. Each shard of a bundle gets a suffix array, whose
   longest common prefixes identify duplicate windows within the shard.
2. Each shard emits the anchor hashes of its distinct windows (see `windows`). Windows whose anchor
   occurs only once are unique, so their bytes are never sent to the merge.
3. For the rest, shards emit excerpts in suffix order. The sorted runs of all shards are merged by
   binary search, one range of anchors per task, and compared byte by byte.
4. The results are cogrouped with the bundles, and the duplicate bytes are removed.

Hashes are used only for partitioning. Window equality is always decided by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayflow.llm.arrays import (
    change_mask,
    iter_chunks,
    concat_bytes,
    to_list_array,
    sizes_to_offsets,
    records,
    find_true_runs,
    segment_sums,
)
from quayflow.llm.frames import group_by_bucket
from quayflow.llm.windows import ByteWindows, cover
from quayflow.session import materialize

MIN_BYTES = 200
SHARD_BYTES = 1 << 16
MERGE_ROWS = 20_000

_SHARDS_PER_BUNDLE = 4

_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_SEGMENTS_SCHEMA = (
    "array<struct<key: long, anchor: int, near: int, far: int, rank: int>>"
)
_BUNDLE_SCHEMA = f"doc_ids array<long>, bounds array<long>, data binary, repeats {_SPANS_SCHEMA}, stretches {_SEGMENTS_SCHEMA}"
_EXCERPT_SCHEMA = (
    "key long, anchor int, near int, far int, rank int, bundle long, bytes binary"
)

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def remove_duplicate_substrings(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    merge_rows: int = MERGE_ROWS,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the maximal `removed` byte spans and the `kept` bytes for each row.

    A byte of the UTF-8 text is removed if it lies in a substring of `min_bytes` that also occurs elsewhere,
    in the same document or another. All occurrences are removed, so a long duplicated row becomes empty.
    Matches never cross documents, and null text is treated as empty. A span may end inside a character, so
    `kept` is binary. `shard_bytes` and `merge_rows` bound per-task memory and do not affect the result.
    """
    windows = ByteWindows(min_bytes, shard_bytes)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    bundles = texts.mapInArrow(partial(_pack, windows), _BUNDLE_SCHEMA)
    bundles = materialize(
        bundles.withColumn("bundle", F.monotonically_increasing_id()), "bundles"
    )

    excerpts = _materialize_with_shuffle_cleanup(
        _find_candidate_excerpts(bundles, windows), "excerpts"
    )
    merge_groups = group_by_bucket(
        _split_hot_anchors(excerpts, windows, merge_rows),
        "key",
        excerpts.count(),
        merge_rows,
    )
    unmatched = merge_groups.applyInArrow(
        lambda group: _merge(windows, group), "bundle long, start long, end long"
    )
    # A candidate window counts as a duplicate unless the merge reports it as unmatched. This lets identical
    # excerpts be deduplicated before the merge without propagating the result back to each copy.
    first_start, last_start = (
        F.col("anchor").cast("long") - F.col(offset) for offset in ("far", "near")
    )
    candidates = excerpts.select(
        "bundle",
        first_start.alias("start"),
        (last_start + 1).alias("end"),
        F.lit(1).alias("weight"),
    )
    weighted_spans = candidates.unionByName(
        _materialize_with_shuffle_cleanup(unmatched, "unmatched").withColumn(
            "weight", F.lit(-1)
        )
    )

    cogrouped = (
        bundles.drop("stretches")
        .groupBy("bundle")
        .cogroup(weighted_spans.groupBy("bundle"))
    )
    output_schema = f"doc_id long, n_bytes long, removed {_SPANS_SCHEMA}, kept binary"
    return cogrouped.applyInArrow(
        lambda bundle, spans: _remove_duplicate_spans(windows, bundle, spans),
        output_schema,
    )


def _pack(
    windows: ByteWindows, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunks(
            batch["text"], _SHARDS_PER_BUNDLE * windows.shard_bytes
        ):
            data, offsets = concat_bytes(batch["text"][chunk])
            is_duplicate, segments = windows.index(data, offsets)
            starts, ends = find_true_runs(is_duplicate)
            yield pa.record_batch(
                {
                    "doc_ids": _to_single_list_array(batch["doc_id"][chunk]),
                    "bounds": _to_single_list_array(offsets),
                    "data": [zstandard.compress(data, 1)],
                    "repeats": _to_single_list_array(records(start=starts, end=ends)),
                    "stretches": _to_single_list_array(records(**segments)),
                }
            )


def _to_single_list_array(values: np.ndarray | pa.Array) -> pa.ListArray:
    return to_list_array(values, np.array([0, len(values)]))


def _find_candidate_excerpts(bundles: DataFrame, windows: ByteWindows) -> DataFrame:
    """Return the segments whose anchor occurs more than once, along with their bytes.

    A unique anchor has a single location, so an aggregation can find the segments to exclude. This
    avoids a join that frequent anchors could skew.
    """
    anchors = bundles.select(
        "bundle", F.posexplode("stretches.key").alias("number", "key")
    )
    location_aggs = F.min("bundle").alias("bundle"), F.min("number").alias("number")
    unique_anchors = (
        anchors.groupBy("key")
        .agg(*location_aggs, F.count("*").alias("uses"))
        .where(F.col("uses") == 1)
    )

    def extract_excerpts(bundle: pa.Table, excluded: pa.Table) -> pa.Table:
        segments = pa.Table.from_struct_array(bundle["stretches"][0].values)
        segments = segments.take(
            np.delete(np.arange(len(segments)), excluded["number"].to_numpy())
        )
        data = zstandard.decompress(bundle["data"][0].as_py())
        excerpts = windows.excerpts(
            data, segments["anchor"].to_numpy(), segments["far"].to_numpy()
        )
        bundle_ids = pa.repeat(bundle["bundle"][0], len(excerpts))
        return segments.append_column("bundle", bundle_ids).append_column(
            "bytes", pa.array(excerpts, pa.binary())
        )

    grouped = bundles.select("bundle", "data", "stretches").groupBy("bundle")
    return grouped.cogroup(
        unique_anchors.select("bundle", "number").groupBy("bundle")
    ).applyInArrow(extract_excerpts, _EXCERPT_SCHEMA)


def _materialize_with_shuffle_cleanup(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame and have Spark delete its upstream shuffle files as soon as it is stored."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _split_hot_anchors(
    excerpts: DataFrame, windows: ByteWindows, max_rows: int
) -> DataFrame:
    """Re-key the excerpts of hot anchors until no key has more than `max_rows` rows.

    Each pass splits them into narrower offset bands. A band's key hashes all bytes that its windows
    have in common, so it becomes more selective, and at a width of 1 it covers the whole window.
    """
    excerpts = excerpts.withColumn("copies", F.lit(1))
    finished_dfs = []
    width = windows.reach + 1
    while width > 1:
        hot_keys = excerpts.groupBy("key").count().where(F.col("count") > max_rows)
        hot_keys = materialize(hot_keys.select("key"), "crowded-anchors")
        if hot_keys.isEmpty():
            break
        finished_dfs.append(excerpts.join(hot_keys, "key", "left_anti"))
        width = -(-width // 4)
        excerpts = materialize(
            _split_into_bands(
                excerpts.join(hot_keys, "key", "left_semi"), windows, width
            ),
            "excerpts",
        )
    return reduce(DataFrame.unionByName, finished_dfs, excerpts)


def _split_into_bands(
    excerpts: DataFrame, windows: ByteWindows, width: int
) -> DataFrame:
    """Split excerpts into bands of `width` offsets and deduplicate the parts, summing their `copies`."""
    band, far = F.col("band"), F.col("far")
    band_end = F.least(band + (width - 1), F.lit(windows.reach))
    new_near = F.greatest("near", band)
    new_far = F.least(far, band_end)
    bands = F.sequence(F.col("near") - F.col("near") % width, far, F.lit(width))
    parts = excerpts.withColumn("band", F.explode(bands)).withColumns(
        {
            "key": F.xxhash64(
                "key",
                band,
                F.substring("bytes", far - band + 1, windows.length - band_end + band),
            ),
            "near": new_near,
            "far": new_far,
            "bytes": F.substring("bytes", far - new_far + 1, new_far + windows.length),
        }
    )
    content = F.substring("bytes", 1, far - F.col("near") + windows.length)
    representative = F.min(F.struct("bundle", "anchor", "rank", "bytes")).alias(
        "instance"
    )
    deduplicated = parts.groupBy("key", "near", "far", content).agg(
        representative, F.sum("copies").alias("copies")
    )
    return deduplicated.select("key", "near", "far", "instance.*", "copies")


def _merge(windows: ByteWindows, excerpts: pa.Table) -> pa.Table:
    """Return bundle-relative spans of start positions for windows with no duplicate among the excerpts."""
    columns = {
        name: excerpts[name].to_numpy()
        for name in ("bundle", "anchor", "near", "far", "rank", "copies")
    }
    order = np.lexsort(
        (
            columns["rank"],
            windows.shard_of(columns["anchor"] - columns["far"]),
            columns["bundle"],
        )
    )
    columns = {name: values[order] for name, values in columns.items()}
    row_indices, starts, ends = windows.unmatched(
        *concat_bytes(excerpts["bytes"].take(order).combine_chunks()), columns
    )
    spans = pa.table(
        {"bundle": columns["bundle"][row_indices], "start": starts, "end": ends}
    )
    return spans.filter(columns["copies"][row_indices] == 1)


def _remove_duplicate_spans(
    windows: ByteWindows, bundle: pa.Table, weighted_spans: pa.Table
) -> pa.Table:
    data = np.frombuffer(zstandard.decompress(bundle["data"][0].as_py()), np.uint8)
    offsets = bundle["bounds"][0].values.to_numpy()
    within_shard_mask = cover(
        *(field.to_numpy() for field in bundle["repeats"][0].values.flatten()),
        len(data),
    )
    cross_shard_mask = cover(
        weighted_spans["start"].to_numpy(),
        weighted_spans["end"].to_numpy(),
        len(data),
        weighted_spans["weight"].to_numpy(),
    )

    starts, ends = find_true_runs(within_shard_mask | cross_shard_mask)
    ends = ends + windows.length - 1
    is_span_start = change_mask(np.searchsorted(offsets, starts, "right")) | (
        starts > np.roll(ends, 1)
    )
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]

    span_offsets = np.searchsorted(starts, offsets)
    doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    kept_offsets = sizes_to_offsets(
        np.diff(offsets) - segment_sums(ends - starts, span_offsets, np.int64)
    ).astype(np.int32)
    kept_buffers = [
        None,
        pa.py_buffer(kept_offsets),
        pa.py_buffer(data[~cover(starts, ends, len(data))]),
    ]
    return pa.table(
        {
            "doc_id": bundle["doc_ids"][0].values,
            "n_bytes": np.diff(offsets),
            "removed": to_list_array(
                records(start=starts - doc_starts, end=ends - doc_starts), span_offsets
            ),
            "kept": pa.Array.from_buffers(pa.binary(), len(offsets) - 1, kept_buffers),
        }
    )
