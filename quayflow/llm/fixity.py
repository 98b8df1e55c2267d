"""Fixity checks for web archive replicas using Merkle trees.

The leaves of an archive's tree are its records. Each internal node covers a range of byte offsets
and hashes its children in order. Unlike record numbers, byte ranges stay aligned across replicas when
corruption merges or splits records. Comparison starts at the roots and descends only into nodes
that differ.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayflow.llm.warc import hash_records
from quayflow.session import materialize

RANGE_BYTES = 1 << 16
FANOUT = 16
MAX_REPLICAS = 1000


@dataclass(frozen=True)
class MerkleTrees:
    """Materialized nodes (`replica`, `archive`, `offset`, `digest`) by level, from leaves to roots.

    Each node in `levels[i + 1]` covers `widths[i]` bytes.
    """

    levels: list[DataFrame]
    widths: list[int]

    @property
    def roots(self) -> DataFrame:
        """The `root` digest per `replica` and `archive`, independent of all other archives."""
        return self.levels[-1].select(
            "replica", "archive", F.col("digest").alias("root")
        )


def build_merkle_trees(
    archives: DataFrame, range_bytes: int = RANGE_BYTES, fanout: int = FANOUT
) -> MerkleTrees:
    """Build one Merkle tree per (`replica`, `archive`, `content`) row. Duplicate rows count once."""
    if range_bytes < 1 or fanout < 2:
        raise ValueError(
            "a range needs at least one byte, and a node room for two children"
        )
    record = F.min(F.struct("sha256", "length", "record_id")).alias("record")
    leaves = hash_records(archives).groupBy("replica", "archive", "offset").agg(record)
    leaf_digest = F.sha2(
        F.concat_ws(" ", F.lit("record"), "offset", "record.sha256"), 256
    )
    levels = [materialize(leaves.withColumn("digest", leaf_digest), "records")]
    widths = []
    max_offset = levels[0].agg(F.max("offset")).first()[0] or 0

    child_digests = F.sort_array(F.collect_list(F.struct("offset", "digest")))["digest"]
    combined_digest = F.sha2(F.concat_ws(" ", F.lit("range"), child_digests), 256)
    # A node with one child reuses its digest, so a root does not depend on the height of other trees.
    digest = F.when(F.size(child_digests) == 1, child_digests[0]).otherwise(
        combined_digest
    )
    while not widths or widths[-1] <= max_offset:
        widths.append(range_bytes * fanout ** len(widths))
        nodes = (
            levels[-1]
            .groupBy("replica", "archive", _range_start(widths[-1]))
            .agg(digest)
        )
        levels.append(
            materialize(nodes.toDF("replica", "archive", "offset", "digest"), "ranges")
        )
    return MerkleTrees(levels, widths)


def audit_replicas(trees: MerkleTrees, trusted: str | None = None) -> DataFrame:
    """Return `archive`, `replica`, `root`, `status`, `offset`, `length` and `record_id` per finding.

    The `trusted` replica is the source of truth at each offset, falling back to a strict majority of
    the replicas that hold the archive. A record is `altered`, `missing`, `unexpected`, `moved` (intact
    but shifted by earlier corruption) or, without a majority, `disputed`. An archive replica with no
    findings gets a single row: `intact`, or `absent` if the replica does not hold the archive.
    """
    replicas = sorted(
        row.replica
        for row in trees.roots.select("replica").distinct().take(MAX_REPLICAS + 1)
    )
    if len(replicas) > MAX_REPLICAS:
        raise ValueError(f"there are more than {MAX_REPLICAS} replicas")
    all_replicas = F.explode(F.lit(replicas).cast("array<string>"))
    expected = (
        trees.roots.select("archive").distinct().withColumn("replica", all_replicas)
    )
    report = expected.join(trees.roots, ["archive", "replica"], "left")
    report = report.join(
        _classify_mismatches(find_mismatched_records(trees), trusted),
        ["archive", "replica"],
        "left",
    )
    status = F.coalesce(
        "status", F.when(F.col("root").isNull(), "absent").otherwise("intact")
    )
    return report.select(
        "archive",
        "replica",
        "root",
        status.alias("status"),
        "offset",
        "length",
        "record_id",
    )


def find_mismatched_records(trees: MerkleTrees) -> DataFrame:
    """Return each `archive` and `offset` where the replicas in `holders` differ, with `records` by replica."""
    replicas = F.sort_array(
        F.collect_list("replica").over(Window.partitionBy("archive"))
    )
    nodes = trees.levels[-1].withColumn("holders", replicas)
    for children, width in zip(trees.levels[-2::-1], trees.widths[::-1], strict=True):
        parents = _find_mismatched_nodes(nodes).withColumnRenamed("offset", "parent")
        nodes = children.withColumn("parent", _range_start(width)).join(
            parents, ["archive", "parent"]
        )
    return _find_mismatched_nodes(
        nodes,
        F.map_from_entries(F.collect_list(F.struct("replica", "record"))).alias(
            "records"
        ),
    )


def _range_start(width: int) -> Column:
    return F.col("offset") - F.col("offset") % width


def _find_mismatched_nodes(nodes: DataFrame, *extra_aggs: Column) -> DataFrame:
    is_mismatch = (F.count("*") < F.size("holders")) | (
        F.min("digest") != F.max("digest")
    )
    compared = nodes.groupBy("archive", "offset", "holders").agg(
        is_mismatch.alias("differs"), *extra_aggs
    )
    return compared.where("differs").drop("differs")


def _classify_mismatches(mismatches: DataFrame, trusted: str | None) -> DataFrame:
    def get_record(replica: Column) -> Column:
        return F.try_element_at("records", replica)

    def has_majority(replica: Column) -> Column:
        matching_replicas = F.filter(
            "holders", lambda other: get_record(other).eqNullSafe(get_record(replica))
        )
        return 2 * F.size(matching_replicas) > F.size("holders")

    trusted_replicas = F.filter("holders", lambda replica: replica == F.lit(trusted))
    reference_replica = F.get(
        F.concat(trusted_replicas, F.filter("holders", has_majority)), 0
    )
    replica_rows = mismatches.withColumn("witness", reference_replica).withColumn(
        "replica", F.explode("holders")
    )
    actual = get_record(F.col("replica"))
    expected = get_record(F.col("witness"))
    status = (
        F.when(F.col("witness").isNull(), "disputed")
        .when(actual.eqNullSafe(expected), None)
        .when(actual.isNull(), "missing")
        .when(expected.isNull(), "unexpected")
        .otherwise("altered")
    )
    findings = replica_rows.select(
        "archive",
        "replica",
        "offset",
        status.alias("status"),
        F.coalesce(actual["length"], expected["length"]).alias("length"),
        F.coalesce(expected["record_id"], actual["record_id"]).alias("record_id"),
        F.coalesce(actual["sha256"], expected["sha256"]).alias("sha256"),
    ).dropna(subset="status")

    digest_window, status = Window.partitionBy("archive", "replica", "sha256"), F.col(
        "status"
    )
    has_missing, has_unexpected = (
        F.bool_or(status == kind).over(digest_window)
        for kind in ("missing", "unexpected")
    )
    move_status = F.when((status == "unexpected") & has_missing, "moved").when(
        (status == "missing") & has_unexpected, None
    )
    return findings.withColumn("status", move_status.otherwise(status)).dropna(
        subset="status"
    )
