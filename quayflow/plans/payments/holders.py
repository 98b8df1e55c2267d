"""Account-level and customer-level fraud alerts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.functions.rules import violated_rules
from quayflow.functions.times import (
    MINUTE,
    SECOND,
    time_bucket_index,
    time_bucket_start,
)
from quayflow.operators.sequences import with_trailing_count
from quayflow.operators.windows import distinct_in_window, time_window
from quayflow.plans.payments.basics import (
    FRAUD_AMOUNT_THRESHOLD,
    PAYMENT_WATERMARK_DELAY,
    read_payment_stream,
    select_holder_payments,
    with_event_time,
)
from quayflow.streaming.batches import BatchOutputs
from quayflow.streaming.options import BACKLOG_OPTIONS, Options
from quayflow.streaming.ordered import EventTimeSlice, add_event_ordered_query
from quayflow.streaming.run import Run


@dataclass(frozen=True)
class AccountRules:
    """Thresholds for the account fraud rules.

    A burst is at least `burst_count` payments above `burst_amount` in one `burst_window`.
    The multi-city rule uses `city_window`.
    """

    burst_amount: float = 5000.0
    burst_count: int = 3
    burst_window: timedelta = MINUTE
    city_window: timedelta = 4 * MINUTE


@dataclass(frozen=True)
class CustomerRules:
    """Thresholds for the customer fraud rules.

    Rapid use means payments in at least `rapid_seconds` distinct one-second buckets within `rapid_span`.
    """

    high_amount: float = FRAUD_AMOUNT_THRESHOLD
    rapid_seconds: int = 3
    rapid_span: timedelta = 10 * SECOND
    suspicious_locations: Sequence[str] = ("TX", "FL")


def build_account_alerts(payments: DataFrame, rules: AccountRules) -> DataFrame:
    """Return alerts for windows in which an account has a burst of large payments or is used in multiple cities.

    Both rules count evidence rows (large payments or distinct cities), so they share one aggregation.
    """
    large_payments = payments.where(F.col("amount") > rules.burst_amount).select(
        time_window(rules.burst_window),
        "account_id",
        F.lit("HIGH_VALUE_BURST").alias("alert_rule"),
    )
    distinct_cities = distinct_in_window(
        payments, time_window(rules.city_window), ["account_id"], "city"
    )
    evidence = large_payments.unionByName(
        distinct_cities.drop("city").withColumn("alert_rule", F.lit("MULTI_CITY"))
    )
    counts = evidence.groupBy("alert_rule", "account_id", "window").agg(
        F.count("*").alias("cnt")
    )
    min_count = F.when(F.col("alert_rule") == "MULTI_CITY", 2).otherwise(
        rules.burst_count
    )
    return counts.where(F.col("cnt") >= min_count).select(
        "alert_rule", "account_id", F.col("window.start").alias("window_start"), "cnt"
    )


def build_customer_alerts(payments: DataFrame, rules: CustomerRules) -> DataFrame:
    """Return one row per payment and violated `alert_rule`, with `active_seconds`.

    Expects customer payments from `select_holder_payments`.
    """
    second_bucket = time_bucket_start(time_bucket_index("event_time", SECOND), SECOND)
    timeline = with_trailing_count(
        payments,
        ["customer_id"],
        "active_seconds",
        second_bucket,
        rules.rapid_span,
        distinct_times=True,
    )
    violations = violated_rules(
        {
            "HIGH_AMOUNT": F.col("amount") > rules.high_amount,
            "RAPID_USE": F.col("active_seconds") >= rules.rapid_seconds,
            "SUSPICIOUS_LOCATION": F.col("location_code").isin(
                *rules.suspicious_locations
            ),
        }
    )
    return timeline.rows.select(
        *payments.columns,
        F.explode(violations).alias("alert_rule"),
        F.col("active_seconds").cast("int"),
    )


def account_fraud_alerts(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    rules: AccountRules = AccountRules(),
    delay: timedelta = PAYMENT_WATERMARK_DELAY,
) -> DataFrame:
    """Alert on accounts with bursts of large payments or activity in multiple cities.

    An alert is published as soon as it fires and updated as its count grows. The alert key includes
    the rule, so alerts from different rules do not overwrite each other.
    """
    run = Run(spark, "account_fraud_alerts", source, options)
    topic = run.topic("fraud_alerts", ["alert_rule", "account_id", "window_start"])
    payments = run.timed(with_event_time(read_payment_stream(run, delay)), delay)
    run.send(build_account_alerts(payments, rules), topic, "update")
    return run.result(topic)


def customer_fraud_alerts(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    rules: CustomerRules = CustomerRules(),
    delay: timedelta | None = None,
) -> DataFrame:
    """Alert on a customer's large payments, rapid use and suspicious locations."""
    run = Run(spark, "customer_fraud_alerts", source, options)
    table = run.table(keys=["seq", "alert_rule"])
    output_cols = (
        "seq",
        "alert_rule",
        "customer_id",
        "amount",
        "location_code",
        "active_seconds",
    )

    def process_slice(time_slice: EventTimeSlice) -> BatchOutputs:
        return {
            table: build_customer_alerts(time_slice.rows, rules)
            .where("fresh")
            .select(*output_cols)
        }

    payments = select_holder_payments(read_payment_stream(run, delay), "customer_id")
    add_event_ordered_query(
        run,
        payments,
        process_slice,
        delay,
        key="customer_id",
        memory=rules.rapid_span + SECOND,
    )
    return run.result(table)
