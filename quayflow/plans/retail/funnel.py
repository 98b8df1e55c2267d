"""User sessions and their progress through the view, add-to-cart and purchase funnel.

Each session is stored as a fixed-size summary, and summaries can be merged in any order. A late event
is therefore merged into the adjacent sessions without reprocessing their events.

One case cannot be decided from the summary alone: if the first cart event precedes all views and the
last follows all purchases, another may lie between them. Cart events are logged to resolve this case.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.functions.rules import is_violated
from quayflow.functions.times import (
    MINUTE,
    time_bucket_index,
    time_bucket_start,
    add_duration,
)
from quayflow.operators.keyed import semi_join
from quayflow.operators.ranges import build_value_filter, build_time_overlap_filter
from quayflow.operators.sequences import EVENT_ORDER
from quayflow.operators.timeline import Timeline, running_max, latest
from quayflow.operators.windows import alias_columns
from quayflow.plans.retail.interests import with_category
from quayflow.sinks.messages import DELETED_COLUMN, diff_snapshots, is_deleted
from quayflow.sources.feeds import ITEM_CATEGORIES, USER_ACTIVITY
from quayflow.streaming.batches import Batch, BatchOutputs
from quayflow.streaming.options import BACKLOG_OPTIONS, Options
from quayflow.streaming.run import Run

_SESSION_KEYS = ("user_id", "session_start")

# Aggregate function applied to each column when merging session summaries.
_MERGE_AGGREGATIONS = {
    "session_start": F.min,
    "last_action_time": F.max,
    "actions": F.sum,
    "entry": F.min,
    "first_view": F.min,
    "first_cart": F.min,
    "last_cart": F.max,
    "last_purchase": F.max,
    "converted": F.bool_or,
}


def build_partial_sessions(events: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate timestamped events with a `category` by user and time bucket.

    A bucket is too short to contain two sessions. Each task emits one row per user and bucket,
    however many events the user has.
    """

    def order_key_for(event_type: str) -> Column:
        return F.when(F.col("event_type") == event_type, F.struct(*EVENT_ORDER))

    summary_columns = alias_columns(
        session_start=F.col("event_time"),
        last_action_time=F.col("event_time"),
        actions=F.lit(1),
        entry=F.struct(*EVENT_ORDER, "category"),
        first_view=order_key_for("view"),
        first_cart=order_key_for("add_to_cart"),
        last_cart=order_key_for("add_to_cart"),
        last_purchase=order_key_for("purchase"),
        converted=F.lit(False),
    )
    return _merge_summaries(
        events.select("user_id", *summary_columns), _period("session_start", gap)
    )


def merge_partial_sessions(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each user's partial sessions that overlap or are at most `gap` apart.

    A session is `converted` if any of its partial sessions was, or if its first or last cart event
    lies between a view and a purchase.
    """
    start = F.col("session_start")
    timeline = Timeline.of(partial_sessions, ["user_id"], ["entry"])
    timeline = timeline.scan(
        open_until=running_max(add_duration("last_action_time", gap), inclusive=False)
    )
    timeline = timeline.scan(
        visit=latest(F.when(is_violated(start <= F.col("open_until")), start))
    )
    converted = (
        F.col("converted") | _is_conversion("first_cart") | _is_conversion("last_cart")
    )
    return _merge_summaries(timeline.rows, F.col("visit")).withColumn(
        "converted", converted.eqNullSafe(True)
    )


def find_conversion_candidates(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Return sessions whose conversion depends on an intermediate cart event, one row per `period` to search."""
    view = F.col("first_view")
    purchase = F.col("last_purchase")
    is_candidate = (
        ~F.col("converted")
        & (F.col("first_cart") < view)
        & (view < purchase)
        & (purchase < F.col("last_cart"))
    )
    periods = F.sequence(
        _period(view["event_time"], gap), _period(purchase["event_time"], gap)
    )
    return sessions.where(is_candidate).select(
        *_SESSION_KEYS, view, purchase, F.explode(periods).alias("period")
    )


def resolve_conversions(
    sessions: DataFrame, candidates: DataFrame, cart_events: DataFrame, gap: timedelta
) -> DataFrame:
    """Mark candidate sessions as `converted` if a cart event lies between their first view and last purchase."""
    carts = cart_events.select(
        "user_id",
        *alias_columns(period=_period("event_time", gap), cart=F.struct(*EVENT_ORDER)),
    )
    matches = carts.join(candidates, ["user_id", "period"]).where(
        _is_conversion("cart")
    )
    converted_keys = matches.select(
        *_SESSION_KEYS, F.lit(True).alias("answer")
    ).distinct()
    joined = sessions.join(converted_keys, list(_SESSION_KEYS), "left")
    return joined.withColumn("converted", F.coalesce("answer", "converted")).drop(
        "answer"
    )


def funnel_columns() -> list[Column | str]:
    """Return the output columns for a session whose conversion status is resolved."""
    view = F.col("first_view")
    depth = (
        F.when(F.col("converted"), 3)
        .when(view < F.col("last_cart"), 2)
        .otherwise(view.isNotNull().cast("int"))
    )
    return [
        *_SESSION_KEYS,
        "last_action_time",
        "actions",
        *alias_columns(entry_category=F.col("entry.category"), funnel_depth=depth),
    ]


def _period_length(gap: timedelta) -> timedelta:
    return gap + timedelta.resolution


def _period(time: Column | str, gap: timedelta) -> Column:
    return time_bucket_index(time, _period_length(gap))


def _is_conversion(cart_column: str) -> Column:
    return (F.col("first_view") < F.col(cart_column)) & (
        F.col(cart_column) < F.col("last_purchase")
    )


def _merge_summaries(summaries: DataFrame, group_key: Column) -> DataFrame:
    aggregations = (
        agg_func(name).alias(name) for name, agg_func in _MERGE_AGGREGATIONS.items()
    )
    return (
        summaries.groupBy("user_id", group_key.alias("_group"))
        .agg(*aggregations)
        .drop("_group")
    )


def user_session_funnel(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    gap: timedelta = 30 * MINUTE,
) -> DataFrame:
    """Incrementally sessionize user activity and track each session's progress from view to cart to purchase.

    Inactivity longer than `gap` ends a session. `funnel_depth` counts the steps completed in order.
    Late events are never dropped, even in live mode. If one merges sessions or moves a session's
    start earlier, the superseded session is retracted.
    """
    if gap < timedelta(0):
        raise ValueError("gap must not be negative")
    run = Run(spark, "user_session_funnel", source, options)
    table = run.table(keys=_SESSION_KEYS)
    session_state = run.state("visits", _SESSION_KEYS, lookup="last_action_time")
    cart_log = run.state("cart-additions", lookup="event_time")

    def read_adjacent_sessions(batch: Batch, partial_sessions: DataFrame) -> DataFrame:
        # Sessions only grow, so if an old version passes this filter, the latest version does too.
        boundaries = partial_sessions.select("session_start").union(
            partial_sessions.select("last_action_time")
        )
        overlap_filter = build_time_overlap_filter(
            boundaries, "session_start", "last_action_time", gap
        )
        return batch.stored(
            session_state,
            partial_sessions,
            lambda df: semi_join(
                df.where(overlap_filter), partial_sessions, ["user_id"]
            ),
        )

    def read_cart_events(
        batch: Batch, template: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        period_starts = candidates.select(
            time_bucket_start(F.col("period"), _period_length(gap)).alias("event_time")
        )
        return batch.stored(
            cart_log,
            template,
            lambda df: df.where(build_value_filter(period_starts, "event_time", gap)),
        )

    def process_batch(batch: Batch) -> BatchOutputs:
        cart_events = batch.rows.where(F.col("event_type") == "add_to_cart").select(
            "user_id", *EVENT_ORDER
        )
        cart_events = batch.append(cart_log, cart_events)
        partial_sessions = batch.materialize(
            build_partial_sessions(batch.rows, gap), "partial-visits"
        )
        existing = (
            partial_sessions.limit(0)
            if batch.is_first
            else batch.materialize(
                read_adjacent_sessions(batch, partial_sessions), "near-visits"
            )
        )
        merged = batch.materialize(
            merge_partial_sessions(partial_sessions.union(existing), gap), "visits"
        )
        if not (candidates := find_conversion_candidates(merged, gap)).isEmpty():
            merged = resolve_conversions(
                merged,
                candidates,
                cart_events.union(read_cart_events(batch, cart_events, candidates)),
                gap,
            )
        changes = batch.cache(
            merged
            if batch.is_first
            else diff_snapshots(existing, merged, _SESSION_KEYS)
        )
        return {
            session_state: changes,
            table: changes.select(
                *funnel_columns(), is_deleted(changes).alias(DELETED_COLUMN)
            ),
        }

    events = run.stream(USER_ACTIVITY).dropna(subset=["user_id", "event_time"])
    events = with_category(events, run.lookup_table(ITEM_CATEGORIES))
    run.process(
        events.select("user_id", *EVENT_ORDER, "event_type", "category"), process_batch
    )
    return run.result(table)
