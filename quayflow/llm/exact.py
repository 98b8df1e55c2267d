"""Exact deduplication using only Spark built-in functions.

Documents are grouped by a 128-bit content hash, so choosing which one to keep shuffles no text.
To guard against hash collisions, the contents within each group are also compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayflow.llm.frames import (
    BROADCAST_ROWS,
    with_group_representative,
    document_key,
    filter_kept_documents,
)
from quayflow.session import materialize

WHITE_SPACE = " \t\n\v\f\r"


def md5(content: Column) -> Column:
    """Return the MD5 digest as 16 raw bytes."""
    return F.unhex(F.md5(content))


def find_exact_duplicates(
    documents: DataFrame,
    ignore: str = WHITE_SPACE,
    prefer_longest: bool = True,
    digest: Callable[[Column], Column] = md5,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `identity` for each row.

    Texts are duplicates if they match after removing the characters in `ignore`. `text_sha256` hashes
    this normalized text, and null is treated as empty. If `prefer_longest` is set, each group keeps the
    text with the most code points. Otherwise, or on a tie, it keeps the smallest id (nulls last).
    Rows with the same id and text are redeliveries of one document: each counts toward `group_size`,
    and all get the same result.
    """
    text = F.coalesce("text", F.lit(""))
    content = reduce(lambda acc, char: F.replace(acc, F.lit(char)), ignore, text).cast(
        "binary"
    )
    length_rank = -F.char_length(text) if prefer_longest else F.lit(0)
    contents = documents.select(
        document_key().alias("identity"),
        length_rank.alias("brevity"),
        content.alias("content"),
    )
    contents = contents.withColumn("hash", digest(F.col("content")))
    doc_hashes = materialize(
        contents.withColumn("text_sha256", F.sha2("content", 256)).drop("content"),
        "hashes",
    )

    grouped = with_group_representative(
        _resolve_hash_collisions(doc_hashes, contents),
        ["hash", "variant"],
        F.struct("brevity", "identity"),
    )
    return grouped.select(
        "identity.doc_id",
        F.col("winner.identity.doc_id").alias("keep_id"),
        "group_size",
        (F.col("winner.identity") == F.col("identity")).alias("kept"),
        "text_sha256",
        "identity",
    )


def drop_exact_duplicates(
    documents: DataFrame, ignore: str = WHITE_SPACE, prefer_longest: bool = True
) -> DataFrame:
    """Keep one row per distinct text, as selected by `find_exact_duplicates`, preserving all columns."""
    return filter_kept_documents(
        documents, find_exact_duplicates(documents, ignore, prefer_longest)
    )


def _resolve_hash_collisions(doc_hashes: DataFrame, contents: DataFrame) -> DataFrame:
    """Add a `variant` column that distinguishes different contents with the same hash."""
    collisions = materialize(_find_hash_collisions(doc_hashes, contents), "collisions")
    if collisions.isEmpty():
        return doc_hashes.withColumn("variant", F.lit(1))
    non_colliding = doc_hashes.join(collisions, "hash", "left_anti").withColumn(
        "variant", F.lit(1)
    )
    colliding = contents.join(collisions, "hash", "left_semi")
    hash_window = Window.partitionBy("hash").orderBy("content")
    variants = (
        colliding.select("hash", "content")
        .distinct()
        .withColumn("variant", F.row_number().over(hash_window))
    )
    resolved = colliding.join(materialize(variants, "variants"), ["hash", "content"])
    return non_colliding.unionByName(
        resolved.withColumn("text_sha256", F.sha2("content", 256)).drop("content")
    )


def _find_hash_collisions(doc_hashes: DataFrame, contents: DataFrame) -> DataFrame:
    """Return the hashes shared by different contents. Each task shuffles a given content only once."""
    shared_hashes = doc_hashes.groupBy("hash").count().where(F.col("count") > 1)
    candidates = doc_hashes.join(
        materialize(shared_hashes, "shared-hashes"), "hash", "left_semi"
    )
    candidates = materialize(candidates.select("identity"), "suspects")
    if candidates.count() <= BROADCAST_ROWS:
        # Documents with a unique hash need no comparison. Above the broadcast limit, filtering them
        # out would require the same full shuffle of the texts as comparing them.
        contents = contents.join(F.broadcast(candidates), "identity", "left_semi")
    variant_counts = (
        contents.select("hash", "content").distinct().groupBy("hash").count()
    )
    return variant_counts.where(F.col("count") > 1).select("hash")
