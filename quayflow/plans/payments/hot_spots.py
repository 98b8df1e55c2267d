"""Heavy-hitter detection for the cards, merchants and IP addresses in payments."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayflow.operators.windows import alias_columns
from quayflow.sources.feeds import PAYMENTS
from quayflow.sources.tables import read_table

ENTITY_COLUMNS = {"card": "card_id", "merchant": "merchant_id", "address": "ip_address"}


def find_heavy_hitters(
    df: DataFrame, entity_cols: Mapping[str, str], share: float
) -> DataFrame:
    """Find the values that account for at least `share` of the non-empty values of each entity kind.

    Avoids counting or shuffling every distinct value. The first pass finds a few hundred candidates
    per column, guaranteed to include every frequent value (Karp, Shenker and Papadimitriou, 2003).
    The second pass counts those candidates exactly and puts all other values in a single group.
    """
    has_value = {kind: F.col(name) != "" for kind, name in entity_cols.items()}
    frequent_item_dfs = (
        df.where(has_value[kind])
        .freqItems([name], share / 2)
        .toDF("values")
        .withColumn("kind", F.lit(kind))
        for kind, name in entity_cols.items()
    )
    candidates = {
        row["kind"]: row["values"]
        for row in reduce(DataFrame.union, frequent_item_dfs).collect()
    }

    def build_entity_struct(kind: str) -> Column:
        value = F.col(entity_cols[kind])
        candidate = F.when(value.isin(candidates[kind]), value)
        return F.when(
            has_value[kind],
            F.struct(*alias_columns(entity_kind=F.lit(kind), entity=candidate)),
        )

    entities = df.select(F.inline(F.array(*map(build_entity_struct, entity_cols))))
    counts = entities.groupBy("entity_kind", "entity").agg(
        F.count("*").alias("approx_count")
    )
    counts = counts.withColumn(
        "kind_total", F.sum("approx_count").over(Window.partitionBy("entity_kind"))
    )
    return counts.where(
        F.col("entity").isNotNull()
        & (F.col("approx_count") / F.col("kind_total") >= share)
    )


def approx_payment_hot_spots(
    spark: SparkSession, source: str, *, share: float = 0.005
) -> DataFrame:
    """Find the cards, merchants and IP addresses that account for a disproportionate share of payments."""
    return find_heavy_hitters(
        read_table(spark, source, PAYMENTS), ENTITY_COLUMNS, share
    )
