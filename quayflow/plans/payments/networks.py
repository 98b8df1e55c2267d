"""Graph analysis of cards linked by shared IP addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.operators.graph import find_hub_components, find_nearest_sources
from quayflow.operators.windows import alias_columns
from quayflow.session import materialize
from quayflow.sources.feeds import CARD_RISK, PAYMENTS
from quayflow.sources.tables import read_table


def _count_payments_by_card_address(payments: DataFrame) -> DataFrame:
    """Count payments per card (`node`) and IP address (`hub`, null if unknown) in a single pass."""
    address = F.when(F.col("ip_address") != "", F.col("ip_address"))
    grouped = payments.where(F.col("card_id").isNotNull()).groupBy(
        *alias_columns(node=F.col("card_id"), hub=address)
    )
    return materialize(grouped.agg(F.count("*").alias("payments")), "address-use")


def _card_address_edges(payment_counts: DataFrame) -> DataFrame:
    return payment_counts.where(F.col("hub").isNotNull()).select("node", "hub")


def find_card_rings(payments: DataFrame) -> DataFrame:
    """Assign each card to a ring: its connected component in the graph of shared IP addresses."""
    payment_counts = _count_payments_by_card_address(payments)
    cards = (
        payment_counts.groupBy("node")
        .agg(F.sum("payments").alias("payments"))
        .join(find_hub_components(_card_address_edges(payment_counts)), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    cards = materialize(cards, "cards")
    rings = cards.groupBy("component").agg(
        *alias_columns(
            ring_id=F.min("node"),
            ring_size=F.count("*"),
            ring_payments=F.sum("payments"),
        )
    )
    return cards.join(materialize(rings, "rings"), "component").select(
        F.col("node").alias("card_id"), "ring_id", "ring_size", "ring_payments"
    )


def propagate_risk(payments: DataFrame, card_risks: DataFrame) -> DataFrame:
    """Return the cards reachable from a high-risk card, with the nearest one and its hop count."""
    payment_counts = _count_payments_by_card_address(payments)
    high_risk_cards = card_risks.where(F.col("risk") == "high").select(
        F.col("card_id").alias("node")
    )
    source_nodes = (
        payment_counts.select("node")
        .distinct()
        .join(high_risk_cards, "node", "left_semi")
    )
    reachable_cards = find_nearest_sources(
        _card_address_edges(payment_counts), source_nodes
    )
    return reachable_cards.toDF("card_id", "hops", "nearest_source")


def card_rings(spark: SparkSession, source: str) -> DataFrame:
    """Group cards into rings that are connected through shared IP addresses."""
    return find_card_rings(read_table(spark, source, PAYMENTS))


def card_risk_spread(spark: SparkSession, source: str) -> DataFrame:
    """Compute each card's distance to the nearest high-risk card through shared IP addresses."""
    payments, card_risks = (
        read_table(spark, source, feed) for feed in (PAYMENTS, CARD_RISK)
    )
    return propagate_risk(payments, card_risks)
