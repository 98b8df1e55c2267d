"""Connected components and shortest paths, computed by distributed iteration regardless of graph size.

Nodes can be linked through a shared hub, given as distinct (`node`, `hub`) rows. A hub's nodes are
never expanded into pairs, so the row count is linear in the size of the hub.

Every aggregate is materialized to shared storage before it is joined. This truncates the lineage and
lets adaptive query execution (AQE) split a join skewed by one large hub or component, which AQE
will not do when the join reads directly from an aggregate on the same key.
"""

from __future__ import annotations

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayflow.session import materialize, materialized


def components(edges: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with its connected `component`, identified by a member node.

    Each iteration contracts every node into its minimum-hash neighbour. This shortens a path by a
    constant factor regardless of its IDs, so the number of iterations is logarithmic in its length
    (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
    """
    with ExitStack() as leaders_stack, ExitStack() as edges_stack:
        edges = edges_stack.enter_context(
            materialized(_simple_edges(edges, *edges.columns), "edges")
        )
        contractions = []
        while not edges.isEmpty():
            leaders = leaders_stack.enter_context(
                materialized(_select_leaders(edges, len(contractions)), "leaders")
            )
            contractions.append(leaders)
            for endpoint in ("low", "high"):
                edges = edges.join(
                    leaders.toDF(endpoint, f"{endpoint}_leader"), endpoint
                )
            contracted = materialized(
                _simple_edges(edges, "low_leader", "high_leader"), "edges"
            )
            with edges_stack.pop_all():
                edges = edges_stack.enter_context(contracted)

        labels = contractions.pop() if contractions else edges
        for leaders in reversed(contractions):
            labels = leaders.join(labels.toDF("leader", "component"), "leader", "left")
            labels = labels.select("node", F.coalesce("component", "leader"))
        return materialize(labels.toDF("node", "component"), "components")


def find_hub_components(memberships: DataFrame) -> DataFrame:
    """Find the connected components of nodes that share a hub, by linking each to the hub's smallest node."""
    anchors = memberships.groupBy("hub").agg(
        F.min("node").alias("anchor"), F.count("*").alias("size")
    )
    with materialized(anchors.where(F.col("size") > 1), "anchors") as shared_hubs:
        return components(memberships.join(shared_hubs, "hub").select("node", "anchor"))


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable `node`, its distance in `hops`, and its nearest `source` (the smallest on ties).

    This is a multi-source breadth-first search. Memberships are never rewritten: each iteration
    materializes only the hubs and nodes it reaches. The graph is undirected, so a hop can only
    revisit nodes from the previous two frontiers.
    """
    frontiers = [
        materialize(sources.select("node", F.col("node").alias("source")), "frontier")
    ]
    while not frontiers[-1].isEmpty():
        with materialized(
            _min_source_per_key(memberships.join(frontiers[-1], "node"), "hub"), "hubs"
        ) as hubs:
            reached = _min_source_per_key(memberships.join(hubs, "hub"), "node")
            visited = reduce(DataFrame.union, frontiers[-2:])
            frontiers.append(
                materialize(reached.join(visited, "node", "left_anti"), "frontier")
            )
    levels = (
        frontier.select("node", F.lit(hops).alias("hops"), "source")
        for hops, frontier in enumerate(frontiers)
    )
    return reduce(DataFrame.union, levels)


def _min_source_per_key(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(F.min("source").alias("source"))


def _simple_edges(rows: DataFrame, one: str, other: str) -> DataFrame:
    endpoints = F.least(one, other).alias("low"), F.greatest(one, other).alias("high")
    return rows.where(F.col(one) != F.col(other)).select(*endpoints).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's `leader`: the node with the smallest hash among itself and its neighbours."""
    ranked = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("leader"),
        )
        for endpoint in ("low", "high")
    )
    candidates = edges.select(
        F.explode(F.array("low", "high")).alias("node"), F.least(*ranked).alias("best")
    )
    return candidates.groupBy("node").agg(F.min("best")["leader"].alias("leader"))
