"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from quayflow.llm.arrays import iter_chunks
from quayflow.session import materialize, shuffle_partitions

BROADCAST_ROWS = 500_000


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to cache-sized chunks of whole texts, after replacing invalid UTF-8 sequences."""

    @F.arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in iter_chunks(texts)])

    return apply_in_chunks(F.make_valid_utf8(text))


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object along with its class, which may not be importable on executors."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def uniform(*seeds: Column | str) -> Column:
    """Return a deterministic pseudo-random number in [0, 1) derived from the seeds."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(1 << 53)


def prepare_lookup_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame of fixed-width rows for use in a join.

    Small tables are broadcast. Otherwise both sides are shuffled, and because the materialized table
    no longer comes from an aggregate, adaptive query execution can split skewed join keys.
    """
    materialized = materialize(df, label)
    return (
        F.broadcast(materialized)
        if materialized.count() <= BROADCAST_ROWS
        else materialized
    )


def group_by_bucket(
    df: DataFrame, key: str, total_rows: int, rows_per_bucket: int
) -> GroupedData:
    """Combine many small hash-key groups into buckets of about `rows_per_bucket` rows, several per task."""
    num_buckets = max(
        math.ceil(total_rows / rows_per_bucket), 4 * shuffle_partitions(df.sparkSession)
    )
    return df.withColumn("group", F.pmod(key, F.lit(num_buckets))).groupBy("group")


def document_key() -> Column:
    """Build a composite document key that handles null or reused ids. It sorts by id, nulls last."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("unnamed"), doc_id, F.xxhash64("text").alias("text_hash")
    )


def with_group_representative(
    df: DataFrame, keys: list[str], rank: Column
) -> DataFrame:
    """Add `winner` (the group's minimum rank) and `group_size` to a materialized DataFrame."""
    groups = df.groupBy(*keys).agg(
        F.min(rank).alias("winner"), F.count("*").alias("group_size")
    )
    duplicate_groups = prepare_lookup_table(
        groups.where(F.col("group_size") > 1), "groups"
    )
    singleton_defaults = {
        "winner": F.coalesce("winner", rank),
        "group_size": F.coalesce("group_size", F.lit(1)),
    }
    return df.join(duplicate_groups, keys, "left").withColumns(singleton_defaults)


def filter_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked `kept` in the per-row `decisions`, deduplicated by `identity`.

    Only dropped or duplicated keys are joined to the documents, so no text is shuffled if there are few.
    """
    key_stats = decisions.groupBy("identity").agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("rows")
    )
    flagged_keys = prepare_lookup_table(
        key_stats.where(~F.col("kept") | (F.col("rows") > 1)), "exceptions"
    )
    join_condition = document_key() == flagged_keys["identity"]
    unflagged_docs = documents.join(flagged_keys, join_condition, "left_anti")
    duplicate_keys = flagged_keys.where("kept")
    if duplicate_keys.isEmpty():
        return unflagged_docs
    return unflagged_docs.union(
        documents.join(duplicate_keys, join_condition, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return `text` and `label` for a hash-based sample of at most `max_rows` document ids.

    `labels` has `doc_id` and `label`. Labels other than 0 and 1 are ignored, and conflicts resolve to 1.
    """
    valid_labels = labels.where(F.col("label").isin(0, 1)).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    valid_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label")),
        "labels",
    )
    # Downsample to about twice the target size first to keep the merge step of `limit` small.
    candidates = valid_labels.where(
        uniform("doc_id") * valid_labels.count() < 2 * max_rows + 100
    )
    sampled_labels = candidates.orderBy(uniform("doc_id"), "doc_id").limit(max_rows)
    return (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "label")
    )


def collect_training_examples(
    sample: DataFrame, features: Column, max_rows: int
) -> tuple[pa.Array, np.ndarray]:
    """Collect features and labels for up to `max_rows` texts from `sample_labelled_documents`.

    The order is deterministic. Rows are deduplicated by text and label so that heavily duplicated
    texts cannot bias a model.
    """
    examples = sample.select(
        F.xxhash64("text", "label").alias("key"), "label", features.alias("features")
    )
    table = examples.dropDuplicates(["key"]).orderBy("key").limit(max_rows).toArrow()
    return table["features"].combine_chunks(), table["label"].to_numpy()
