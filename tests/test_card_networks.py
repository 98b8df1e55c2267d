"""Tests for card ring detection and risk propagation against a breadth-first search reference."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quayflow.operators import graph
from quayflow.plans.payments import networks
from quayflow.sources.feeds import CARD_RISK, PAYMENTS
from tests.compare import database, sort_rows, collect_rows

pytestmark = pytest.mark.side_by_side


def distances_from(source_card, payments):
    cards_by_ip = defaultdict(set)
    for card, ip_address in set(payments):
        if card is not None and ip_address:
            cards_by_ip[ip_address].add(card)
    distances, frontier = {}, {source_card}
    for hops in range(len(payments)):
        distances |= dict.fromkeys(frontier, hops)
        frontier = {
            card for cards in cards_by_ip.values() if cards & frontier for card in cards
        } - set(distances)
        if not frontier:
            return distances


def expected_rings(payments):
    payment_counts, ring_stats = (
        Counter(card for card, _ in payments if card is not None),
        {},
    )
    for card in payment_counts:
        if card not in ring_stats:
            ring = distances_from(card, payments)
            ring_stats |= dict.fromkeys(
                ring,
                (min(ring), len(ring), sum(payment_counts[member] for member in ring)),
            )
    return sort_rows((card, *stats) for card, stats in ring_stats.items())


def expected_propagated_risk(payments, high_risk_cards):
    nearest_by_card = {}
    for source in set(high_risk_cards) & {card for card, _ in payments}:
        for card, hops in distances_from(source, payments).items():
            nearest_by_card[card] = min(
                nearest_by_card.get(card, (hops, source)), (hops, source)
            )
    return sort_rows((card, *nearest) for card, nearest in nearest_by_card.items())


def test_matches_reference_on_shared_tables(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    db = database(data_root / "sf0.01")
    payments = db.sql("SELECT card_id, ip_address FROM payments").fetchall()
    high_risk_cards = [
        card
        for (card,) in db.sql(
            "SELECT card_id FROM card_risk WHERE risk = 'high'"
        ).fetchall()
    ]
    assert collect_rows(networks.card_rings(spark, data_dir)) == expected_rings(
        payments
    )
    assert collect_rows(
        networks.card_risk_spread(spark, data_dir)
    ) == expected_propagated_risk(payments, high_risk_cards)


def make_card_chain(prefix, length, rng):
    cards = [f"{prefix}{number}" for number in rng.sample(range(1000), length)]
    return cards, [
        (card, f"{prefix}-{index + offset}")
        for index, card in enumerate(cards)
        for offset in (0, 1)
    ]


def test_chains_shared_gateway_and_edge_case_rows(port):
    rng = random.Random(4)
    (long_chain, long_edges), (short_chain, short_edges), (_, clean_edges) = (
        make_card_chain(prefix, length, rng)
        for prefix, length in (("L", 21), ("S", 8), ("C", 12))
    )
    gateway_edges = [
        (card, "gateway") for card in ["Z", "é", "😀", "\uffff", "", short_chain[-1]]
    ]
    edge_case_rows = [
        (None, "gateway"),
        ("alone", None),
        ("alone", ""),
        ("apart", ""),
        ("apart", None),
        ("Z", "gateway"),
    ]
    tie_edges = [(card, "tie") for card in ("😀😀", "\uffff\uffff", "between")]
    payments = (
        long_edges
        + short_edges
        + clean_edges
        + gateway_edges
        + edge_case_rows
        + tie_edges
    )
    high_risk_cards = [
        long_chain[0],
        long_chain[-1],
        short_chain[0],
        "alone",
        "never used",
        "😀😀",
        "\uffff\uffff",
    ]
    port.send(PAYMENTS, "card_id ip_address", *payments)
    port.send(
        CARD_RISK,
        "card_id risk",
        *((card, "high") for card in high_risk_cards),
        ("apart", "low"),
    )

    assert collect_rows(port.run("card_rings")) == expected_rings(payments)
    assert collect_rows(port.run("card_risk_spread")) == expected_propagated_risk(
        payments, high_risk_cards
    )


def test_skewed_gateway_join_is_split_across_tasks(spark, monkeypatch):
    session = spark.newSession()
    num_cards = 90_000
    max_partition_sizes = []
    skew_join_conf = {
        "shuffle.partitions": "16",
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.advisoryPartitionSizeInBytes": "32k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "adaptive.skewJoin.skewedPartitionFactor": "3",
    }
    for name, value in skew_join_conf.items():
        session.conf.set(f"spark.sql.{name}", value)
    original_simple_edges = graph._simple_edges

    def get_max_partition_size(df):
        return max(
            Counter(
                df.withColumn("task", F.spark_partition_id())
                .toArrow()["task"]
                .to_pylist()
            ).values()
        )

    def simple_edges_spy(df, *endpoints):
        if not max_partition_sizes:
            max_partition_sizes.append(get_max_partition_size(df))
        return original_simple_edges(df, *endpoints)

    monkeypatch.setattr(graph, "_simple_edges", simple_edges_spy)
    ip_address_expr = "if(id % 3 = 0, 'gateway', string(id)) AS ip_address"
    rings_df = networks.find_card_rings(
        session.range(num_cards).selectExpr("string(id) AS card_id", ip_address_expr)
    )
    assert (
        rings_df.where(F.col("ring_size") == num_cards // 3).count() == num_cards // 3
    )
    assert max(*max_partition_sizes, get_max_partition_size(rings_df)) < num_cards / 9
