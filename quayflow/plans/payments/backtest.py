"""Backtesting of card rule thresholds against historical chargebacks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.operators.sequences import with_trailing_range_count
from quayflow.operators.timeline import Timeline, previous, total
from quayflow.operators.windows import alias_columns
from quayflow.plans.payments.cards import CardRules
from quayflow.session import materialize
from quayflow.sources.feeds import PAYMENTS
from quayflow.sources.tables import read_table

_MILLISECOND = timedelta(milliseconds=1)


def compute_payment_signals(payments: DataFrame, rules: CardRules) -> DataFrame:
    """Return `chargeback` and the `AMOUNT`, `VELOCITY` and `SCORE` signals per timestamped card payment.

    Times are compared as raw epoch milliseconds, so out-of-range `timestamp_ms` values are included.
    """
    timestamp_ms = F.col("timestamp_ms")
    valid_payments = payments.dropna(subset=["card_id", "timestamp_ms"])
    valid_payments = valid_payments.select(
        "seq", "card_id", timestamp_ms, "amount", "location_code", "chargeback"
    )
    timeline = with_trailing_range_count(
        valid_payments,
        ["card_id"],
        "tx_count",
        timestamp_ms,
        rules.velocity_span // _MILLISECOND,
    )
    with_previous = timeline.scan(
        before=previous(F.struct(timestamp_ms, "location_code"))
    ).rows
    is_recent = (
        F.try_subtract(timestamp_ms, "before.timestamp_ms")
        <= rules.travel_span // _MILLISECOND
    )
    distance = F.when(is_recent, rules.kilometres_from(F.col("before.location_code")))
    score = rules.score(F.col("tx_count") >= rules.velocity_count)
    signals = alias_columns(
        AMOUNT=F.col("amount"), VELOCITY=F.col("tx_count"), SCORE=score
    )
    return with_previous.withColumn("distance_km", distance).select(
        "chargeback", *signals
    )


def compute_threshold_curves(signals: DataFrame, label_col: str) -> DataFrame:
    """Compute alerts, true positives, precision and recall with each signal value as an inclusive threshold.

    Every column except the boolean `label_col` is a signal. Unlabelled rows are excluded. A null
    signal value raises no alert, but a positive row still counts in that signal's recall denominator.
    """
    signal_cols = [name for name in signals.columns if name != label_col]
    labelled = signals.dropna(subset=label_col).withColumns(
        {name: F.col(name).cast("double") for name in signal_cols}
    )
    by_threshold = labelled.unpivot(
        label_col, signal_cols, "signal", "threshold"
    ).groupBy("signal", "threshold")
    counts = materialize(
        by_threshold.agg(
            *alias_columns(alerts=F.count("*"), caught=F.count_if(label_col))
        ),
        "thresholds",
    )
    total_positives = (
        counts.where(F.col("signal") == signal_cols[0]).agg(F.sum("caught")).scalar()
    )

    # Amounts are nearly all distinct, so `signal` remains a hot key even after aggregation.
    timeline = Timeline.of(counts.dropna(subset="threshold"), ["signal"], ["threshold"])
    curves = timeline.scan(
        **{name: total(F.col(name), backward=True) for name in ("alerts", "caught")}
    ).rows
    metrics = alias_columns(
        alert_precision=F.col("caught") / F.col("alerts"),
        alert_recall=F.try_divide("caught", total_positives),
    )
    return curves.select(*counts.columns, *metrics)


def fraud_threshold_backtest(
    spark: SparkSession, source: str, *, rules: CardRules = CardRules()
) -> DataFrame:
    """Report the chargebacks detected and alerts raised at each amount, velocity and score threshold.

    Unlabelled payments are not evaluated, but still contribute to the signals of later payments.
    """
    return compute_threshold_curves(
        compute_payment_signals(read_table(spark, source, PAYMENTS), rules),
        "chargeback",
    )
