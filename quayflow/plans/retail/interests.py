"""Category recommendations based on each user's recent activity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.operators.keyed import last_per_key
from quayflow.operators.sequences import with_last_n_values
from quayflow.operators.timeline import Timeline
from quayflow.sources.feeds import ITEM_CATEGORIES, USER_ACTIVITY
from quayflow.sources.tables import inline_table
from quayflow.streaming.batches import Batch, BatchOutputs
from quayflow.streaming.options import BACKLOG_OPTIONS, Options
from quayflow.streaming.run import Run

_USER_KEYS = ["user_id"]


def with_category(df: DataFrame, item_categories: DataFrame) -> DataFrame:
    """Add each item's `category`, defaulting to 'unknown' for items missing from the lookup table."""
    return df.join(item_categories, "item_id", "left").fillna("unknown", ["category"])


def recommend_categories(
    events: DataFrame, keep: int, order_by: Sequence[str] = ("seq",)
) -> DataFrame:
    """Recommend each event's category and list the categories of the user's last `keep` events."""
    category = F.col("category")
    enriched = with_last_n_values(
        Timeline.of(events, _USER_KEYS, order_by), "recent_categories", category, keep
    ).rows
    return enriched.select(
        *order_by,
        "user_id",
        category.alias("recommended_category"),
        F.concat(F.lit("Based on your interest in "), category).alias("reason"),
        "recent_categories",
    )


def category_recommendations(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    keep: int = 3,
) -> DataFrame:
    """Write a category recommendation for every user event to a topic and a table.

    A third output logs each recommendation with the user's recent categories.
    """
    run = Run(spark, "category_recommendations", source, options)
    topic = run.topic("recommendations")
    table = run.table("recommendations")
    log = run.table()
    history_state = run.state("histories", _USER_KEYS, lookup="user_id")
    empty_history = inline_table(
        spark, [], "user_id bigint, recent_categories array<string>"
    )

    def process_batch(batch: Batch) -> BatchOutputs:
        stored_history = batch.stored_for(
            history_state, empty_history, batch.rows, _USER_KEYS
        )
        previous_events = stored_history.select(
            "user_id", F.posexplode("recent_categories").alias("place", "category")
        )
        new_events = batch.rows.withColumn("fresh", F.lit(True))
        combined = new_events.unionByName(
            previous_events.withColumn("fresh", F.lit(False)), allowMissingColumns=True
        )
        recommendations = (
            recommend_categories(combined, keep, ["fresh", "place", "seq"])
            .where("fresh")
            .drop("fresh", "place")
        )
        batch.cache(recommendations)
        output = recommendations.select("user_id", "recommended_category", "reason")
        latest_history = last_per_key(
            recommendations.select("seq", *empty_history.columns), _USER_KEYS, ["seq"]
        ).drop("seq")
        return {
            topic: output,
            table: output,
            log: recommendations,
            history_state: latest_history,
        }

    events = run.stream(USER_ACTIVITY).where(F.col("user_id").isNotNull())
    events = with_category(events, run.lookup_table(ITEM_CATEGORIES))
    run.process_in_arrival_order(
        events.select("seq", "user_id", "category"), process_batch
    )
    return run.result(log)
