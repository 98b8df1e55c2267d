"""Item recommendations from a model of each user's category preferences.

The model estimates the probability that a user picks an item as

    P(category | user) * P(item | category)

Both terms are estimated from counts of user-item interactions. Each user's category distribution is
smoothed toward the global one, so users with little history are recommended popular items.

Candidate generation avoids a user-item cross join. Within a category the model ranks by popularity,
so a user's top N unseen items are among the first N + S, where S is the number already seen there.
The same holds for the global ranking, which covers categories the user has not interacted with.
These candidate lists are therefore guaranteed to contain the user's top items.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayflow.functions.times import utc_literal
from quayflow.operators.keyed import null_safe_join, semi_join
from quayflow.operators.timeline import Timeline, total
from quayflow.operators.windows import alias_columns
from quayflow.plans.retail.interests import with_category
from quayflow.session import materialize
from quayflow.sources.feeds import ITEM_CATEGORIES, USER_ACTIVITY
from quayflow.sources.tables import read_table
from quayflow.streaming.options import BACKLOG_OPTIONS, Options
from quayflow.streaming.run import Run

_USER_ITEM_KEYS = ["user_id", "item_id"]


def build_interactions(
    activity: DataFrame, item_categories: DataFrame, cutoff: Column
) -> DataFrame:
    """Return one row per user-item pair, flagging interactions `before` the cutoff and at or `after` it."""
    is_before_cutoff = F.col("event_time") < cutoff
    pairs = activity.dropna(subset=[*_USER_ITEM_KEYS, "event_time"]).groupBy(
        *_USER_ITEM_KEYS
    )
    return with_category(
        pairs.agg(
            *alias_columns(
                before=F.bool_or(is_before_cutoff), after=F.bool_or(~is_before_cutoff)
            )
        ),
        item_categories,
    )


def compute_item_popularity(history: DataFrame) -> DataFrame:
    """Count the `users` who interacted with each item."""
    return history.groupBy("item_id", "category").agg(F.count("*").alias("users"))


def rank_items(popularity: DataFrame) -> DataFrame:
    """Add each item's popularity rank (`place`), both within its category and globally.

    `chart` is the item's category, or null for the global ranking. `chart_users` is the sum of
    `users` over that ranking.
    """
    exploded = popularity.withColumn(
        "chart", F.explode(F.array("category", F.lit(None)))
    )
    timeline = Timeline.of(
        exploded.withColumn("rarity", -F.col("users")), ["chart"], ["rarity", "item_id"]
    )
    totals = exploded.groupBy("chart").agg(F.sum("users").alias("chart_users"))
    return null_safe_join(
        timeline.scan(place=total(F.lit(1))).rows.drop("rarity"),
        totals,
        ["chart"],
        "inner",
    )


def generate_candidates(
    history: DataFrame, popularity: DataFrame, count: int, smoothing: float
) -> DataFrame:
    """Return unseen candidate items that include each user's top `count` by `score` and by `users`."""
    seen_counts = (
        history.select(
            "user_id", F.explode(F.array("category", F.lit(None))).alias("chart")
        )
        .groupBy("user_id", "chart")
        .agg(F.count("*").alias("seen_here"))
        .withColumn("seen", F.max("seen_here").over(Window.partitionBy("user_id")))
    )
    candidate_ranks = seen_counts.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.col("seen_here") + count))
    )
    candidates = null_safe_join(
        candidate_ranks, rank_items(popularity), ["chart", "place"], "inner"
    )

    total_interactions = popularity.agg(F.sum("users")).scalar()
    category_affinity = F.when(
        F.col("chart").isNotNull(), F.col("seen_here") / F.col("chart_users")
    ).otherwise(0)
    score = (
        F.col("users")
        * (category_affinity + smoothing / total_interactions)
        / (F.col("seen") + smoothing)
    )
    # The global ranking underestimates scores in categories the user has interacted with. This only
    # matters for items that are also candidates in their category, where the higher score is kept.
    scored = candidates.groupBy(*_USER_ITEM_KEYS, "category", "users").agg(
        F.max(score).alias("score")
    )
    return scored.join(history, _USER_ITEM_KEYS, "left_anti")


def select_top_items(candidates: DataFrame, rank_by: str, count: int) -> DataFrame:
    """Return each user's top `count` candidates by the `rank_by` column, numbered by `item_rank`."""
    rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.desc(rank_by), "item_id")
    )
    ranked = candidates.withColumn("item_rank", rank).where(F.col("item_rank") <= count)
    return ranked.select("user_id", "item_rank", "item_id", "category", "score")


def compute_hit_rates(
    interactions: DataFrame, methods: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row with the number of evaluated users and the hit rate of each recommendation method.

    The holdout set contains user-item pairs first seen at or after the cutoff whose user and item
    both appear before it. The hit rate is the share of its users who were recommended at least one
    of their holdout items.
    """
    history = interactions.where("before")
    holdout = interactions.where("after AND NOT before").select(*_USER_ITEM_KEYS)
    for key in _USER_ITEM_KEYS:
        holdout = semi_join(holdout, history, [key])
    for method, recommendations in methods.items():
        holdout = holdout.join(
            recommendations.select(*_USER_ITEM_KEYS, F.lit(1).alias(method)),
            _USER_ITEM_KEYS,
            "left",
        )
    hits_per_user = holdout.groupBy("user_id").agg(
        *(F.count(method).alias(method) for method in methods)
    )
    hit_rates = (
        F.avg((F.col(method) > 0).cast("int")).alias(f"{method}_hit_share")
        for method in methods
    )
    return hits_per_user.agg(F.count("*").alias("users"), *hit_rates)


def learned_item_recommendations(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    cutoff: datetime = datetime(2026, 1, 2, tzinfo=UTC),
    count: int = 5,
    smoothing: float = 1.0,
) -> DataFrame:
    """Learn user preferences from activity before the cutoff and recommend unseen items.

    `recommendation_quality` compares the model with a popularity baseline on later activity.
    """
    run = Run(spark, "learned_item_recommendations", source, options)
    activity = read_table(spark, source, USER_ACTIVITY)
    interactions = build_interactions(
        activity, run.lookup_table(ITEM_CATEGORIES), utc_literal(cutoff)
    )
    interactions = materialize(interactions, "interactions")
    history = interactions.where("before")
    popularity = materialize(compute_item_popularity(history), "popularity")
    candidates = materialize(
        generate_candidates(history, popularity, count, smoothing), "offers"
    )

    table = run.table(whole=True)
    table.deliver(select_top_items(candidates, "score", count))
    methods = {
        "model": table.read(),
        "popularity": select_top_items(candidates, "users", count),
    }
    run.table("recommendation_quality", whole=True).deliver(
        compute_hit_rates(interactions, methods)
    )
    return table.read()
