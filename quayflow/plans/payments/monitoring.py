"""Windowed fraud metrics across all payments."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.functions.times import (
    SECOND,
    time_bucket_index,
    time_bucket_start,
    add_duration,
)
from quayflow.operators.windows import aggregate_by_window, alias_columns, time_window
from quayflow.plans.payments.basics import (
    FRAUD_AMOUNT_THRESHOLD,
    PAYMENT_WATERMARK_DELAY,
    fraud_label,
    read_payment_stream,
    with_event_time,
)
from quayflow.sources.feeds import CARD_RISK, PAYMENTS
from quayflow.sources.tables import inline_table
from quayflow.streaming.batches import BatchOutputs
from quayflow.streaming.options import BACKLOG_OPTIONS, Options
from quayflow.streaming.ordered import EventTimeSlice, add_event_ordered_query
from quayflow.streaming.run import Run

_WINDOW_SIZE = 30 * SECOND
_WINDOW_COLUMNS = ("window_start", "window_end")


def with_risk(df: DataFrame, risks: DataFrame) -> DataFrame:
    """Add each card's `risk`, plus a `risk_level` that defaults to 'unknown' when `risk` is null.

    Spark broadcasts the lookup table only if it is small, and otherwise splits partitions skewed by hot cards.
    """
    joined = df.join(risks, "card_id", "left")
    return joined.select(
        *df.columns, "risk", F.coalesce("risk", F.lit("unknown")).alias("risk_level")
    )


def count_high_risk(
    payments: DataFrame, risks: DataFrame, size: timedelta
) -> DataFrame:
    """Count total payments and high-risk card payments per window.

    Payments are pre-aggregated by window and card to avoid skew in the join with the risk table.
    """
    card_counts = aggregate_by_window(
        payments, time_window(size), ["card_id"], payments=F.count("*")
    )
    joined = card_counts.join(risks.where(F.col("risk") == "high"), "card_id", "left")
    high_risk_count = F.when(F.col("risk").isNotNull(), F.col("payments")).otherwise(0)
    return joined.groupBy(*_WINDOW_COLUMNS).agg(
        *alias_columns(
            total_txns=F.sum("payments"), high_risk_txns=F.sum(high_risk_count)
        )
    )


def compare_fraud_labels(
    payments: DataFrame, size: timedelta, limit: float
) -> DataFrame:
    """Count fraudulent and genuine payments per window, in separate columns."""
    is_fraud = fraud_label(limit) == "FRAUD"
    return aggregate_by_window(
        payments,
        time_window(size),
        [],
        fraud_count=F.count_if(is_fraud),
        genuine_count=F.count_if(~is_fraud),
    )


def count_labels_by_arrival(
    payments: DataFrame, size: timedelta, limit: float
) -> DataFrame:
    """Count payments per fraud label and `received_at` window."""
    window = time_window(size, time="received_at")
    return aggregate_by_window(
        payments, window, [fraud_label(limit)], txn_count=F.count("*")
    )


def _card_risk_table(run: Run, risks: Mapping[str, str] | None) -> DataFrame:
    if risks is None:
        return run.lookup_table(CARD_RISK)
    return inline_table(run.spark, risks.items(), CARD_RISK.schema)


def payments_with_risk(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    limit: float = FRAUD_AMOUNT_THRESHOLD,
    risks: Mapping[str, str] | None = None,
) -> DataFrame:
    """Enrich each payment with its card's risk and an amount-based fraud label.

    If provided, `risks` maps card IDs to risk levels and replaces the lookup table.
    """
    run = Run(spark, "payments_with_risk", source, options)
    payments = run.stream(PAYMENTS).select("seq", "transaction_id", "card_id", "amount")
    return run.append(
        with_risk(payments, _card_risk_table(run, risks)).select(
            "*", fraud_label(limit)
        )
    )


def high_risk_ratio(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    size: timedelta = _WINDOW_SIZE,
    risks: Mapping[str, str] | None = None,
    delay: timedelta = PAYMENT_WATERMARK_DELAY,
) -> DataFrame:
    """Report the fraction of payments made with high-risk cards per window.

    If provided, `risks` maps card IDs to risk levels and replaces the lookup table.
    """
    run = Run(spark, "high_risk_ratio", source, options)
    table = run.table(keys=_WINDOW_COLUMNS, lookup="window_start")
    risk_lookup = _card_risk_table(run, risks)
    window_end_inclusive = add_duration(
        time_bucket_start(time_bucket_index("event_time", size) + 1, size),
        -timedelta.resolution,
    )

    def process_slice(time_slice: EventTimeSlice) -> BatchOutputs:
        is_complete = time_slice.completes(window_end_inclusive)
        time_slice.keep(time_slice.rows.where(~is_complete))
        counts = time_slice.batch.accumulate(
            table,
            count_high_risk(time_slice.rows.where(is_complete), risk_lookup, size),
        )
        return {
            table: counts.withColumn(
                "fraud_ratio", F.col("high_risk_txns") / F.col("total_txns")
            )
        }

    payments = with_event_time(read_payment_stream(run, delay)).select(
        "card_id", "event_time"
    )
    add_event_ordered_query(run, payments, process_slice, delay, adds_up=True)
    return run.result(table)


def fraud_genuine_windows(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    size: timedelta = _WINDOW_SIZE,
    limit: float = FRAUD_AMOUNT_THRESHOLD,
    delay: timedelta = PAYMENT_WATERMARK_DELAY,
) -> DataFrame:
    """Compare fraudulent and genuine payment counts per event-time window."""
    run = Run(spark, "fraud_genuine_windows", source, options)
    payments = run.timed(with_event_time(read_payment_stream(run, delay)), delay)
    return run.windows(compare_fraud_labels(payments, size, limit))


def fraud_label_arrival_counts(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    size: timedelta = _WINDOW_SIZE,
    limit: float = FRAUD_AMOUNT_THRESHOLD,
    wall_clock: bool = False,
    delay: timedelta | None = None,
) -> DataFrame:
    """Count fraudulent and genuine payments per arrival-time window.

    Arrival time defaults to the broker's ingestion time, so replays are deterministic. With
    `wall_clock`, the job uses processing time instead, so no row can be late.
    """
    run = Run(spark, "fraud_label_arrival_counts", source, options)
    payments = run.stream(PAYMENTS)
    if wall_clock:
        payments = payments.withColumn("received_at", F.current_timestamp())
        delay = size
    counts = count_labels_by_arrival(
        run.timed(payments, delay, "received_at"), size, limit
    )
    return run.upsert(counts, ["window_start", "fraud_label"])
