"""Deduplication of resent payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.operators.keyed import first_per_key, anti_join
from quayflow.sources.feeds import PAYMENTS
from quayflow.streaming.batches import Batch, BatchOutputs
from quayflow.streaming.options import BACKLOG_OPTIONS, Options
from quayflow.streaming.run import Run

# Composite key of a payment. The transaction id alone is not unique, since senders reuse ids.
DEDUP_KEYS = ("transaction_id", "card_id", "amount", "timestamp_ms")


def deduplicate_payments(
    payments: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Return the first row of each payment not in `existing`. Rows with a null id are all kept."""
    has_id = F.col("transaction_id").isNotNull()
    deduplicated = first_per_key(payments.where(has_id), DEDUP_KEYS, ["seq"])
    if existing is not None:
        deduplicated = anti_join(deduplicated, existing, DEDUP_KEYS)
    return payments.where(~has_id).unionByName(deduplicated)


def payment_resend_removal(
    spark: SparkSession, source: str, options: Options = BACKLOG_OPTIONS
) -> DataFrame:
    """Deduplicate payments, no matter how late a duplicate arrives.

    The output table doubles as the deduplication state. A duplicate has the same event time as the
    original, so only files that overlap the batch's event times are read.
    """
    run = Run(spark, "payment_resend_removal", source, options)
    table = run.table("unique_payments", lookup="timestamp_ms")

    def process_batch(batch: Batch) -> BatchOutputs:
        return {
            table: deduplicate_payments(
                batch.rows, batch.stored_for(table, batch.rows, batch.rows, DEDUP_KEYS)
            )
        }

    run.process_in_arrival_order(run.stream(PAYMENTS), process_batch)
    return run.result(table).select("seq", *DEDUP_KEYS)
