"""Shared helpers for payment jobs: event-time handling and amount-based fraud labels."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayflow.functions.times import (
    DAY,
    MAX_EPOCH_MILLIS,
    SECOND,
    from_epoch_millis,
    add_duration,
)
from quayflow.sources.feeds import PAYMENTS
from quayflow.streaming.batches import Batch, BatchOutputs
from quayflow.streaming.run import Run

# A payment above this amount, in any currency, is labelled as fraud.
FRAUD_AMOUNT_THRESHOLD = 1000.0

# How long live jobs wait for late payments.
PAYMENT_WATERMARK_DELAY = 5 * SECOND

_MAX_FUTURE_SKEW = 365 * DAY


def with_event_time(payments: DataFrame) -> DataFrame:
    """Add `event_time`, converted from the epoch milliseconds in `timestamp_ms`."""
    return payments.withColumn("event_time", from_epoch_millis(F.col("timestamp_ms")))


def read_payment_stream(run: Run, delay: timedelta | None) -> DataFrame:
    """Stream payments with valid timestamps for an event-time job with watermark delay `delay`.

    A separate query quarantines payments with an out-of-range `timestamp_ms` in
    `<job>_undatable_rows`. Live jobs with a delay also quarantine payments timestamped far ahead of
    `received_at`, which would advance the watermark and make all subsequent payments late.
    """
    quarantine_table = run.table(f"{run.name}_undatable_rows")
    timestamp_ms = F.col("timestamp_ms")
    has_valid_timestamp = timestamp_ms.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS)
    if run.options.live and delay is not None:
        has_valid_timestamp &= timestamp_ms <= F.unix_millis(
            add_duration("received_at", _MAX_FUTURE_SKEW)
        )

    def quarantine_batch(batch: Batch) -> BatchOutputs:
        return {quarantine_table: batch.rows} if batch.rows.count() else {}

    run.process(
        run.stream(PAYMENTS).where(~has_valid_timestamp),
        quarantine_batch,
        name="undatable",
    )
    return run.stream(PAYMENTS).where(has_valid_timestamp)


def select_holder_payments(payments: DataFrame, holder_col: str) -> DataFrame:
    """Select the fraud rule inputs from payments with an event time and a non-null card or customer key."""
    keyed_payments = with_event_time(payments.where(F.col(holder_col).isNotNull()))
    valid_payments = keyed_payments.where(F.col("event_time").isNotNull())
    return valid_payments.select(
        "seq", holder_col, "amount", "location_code", "event_time"
    )


def fraud_label(threshold: float) -> Column:
    """Label amounts above `threshold` as FRAUD and all others, including nulls, as GENUINE."""
    return (
        F.when(F.col("amount") > threshold, "FRAUD")
        .otherwise("GENUINE")
        .alias("fraud_label")
    )
