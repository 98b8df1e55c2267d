"""Fraud rules over each card's payment history: high amount, velocity and impossible travel."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayflow.functions.geo import (
    CoordinatesByCode,
    great_circle_km,
    lookup_coordinates,
)
from quayflow.functions.rules import violated_rules
from quayflow.functions.times import MINUTE, SECOND, add_duration, utc_date
from quayflow.operators.sequences import EVENT_ORDER, with_trailing_count
from quayflow.operators.timeline import Timeline, previous
from quayflow.operators.windows import alias_columns
from quayflow.plans.payments.basics import (
    PAYMENT_WATERMARK_DELAY,
    read_payment_stream,
    select_holder_payments,
)
from quayflow.plans.payments.monitoring import with_risk
from quayflow.sources.feeds import CARD_RISK, PAYMENTS
from quayflow.sources.tables import read_table
from quayflow.streaming.batches import BatchOutputs
from quayflow.streaming.options import BACKLOG_OPTIONS, Options
from quayflow.streaming.ordered import EventTimeSlice, add_event_ordered_query
from quayflow.streaming.run import Run

# Latitude and longitude, in degrees, of the known location codes.
LOCATION_COORDINATES = {
    "NY": (40.7128, -74.0060),
    "CA": (34.0522, -118.2437),
    "TX": (29.7604, -95.3698),
    "FL": (25.7617, -80.1918),
    "IL": (41.8781, -87.6298),
}

# The score for each rule violation, and the minimum total scores for fraud and high severity.
RULE_SCORES = {"HIGH_AMOUNT": 40, "VELOCITY": 30, "IMPOSSIBLE_TRAVEL": 50}
FRAUD_SCORE, SEVERE_SCORE = 40, 70

_CARD_KEY = ["card_id"]
_SCORE_COLUMNS = (
    "seq",
    "card_id",
    "amount",
    "location_code",
    "score",
    "status",
    "severity",
    "event_time",
)


@dataclass(frozen=True)
class CardRules:
    """Thresholds for the card fraud rules.

    - HIGH_AMOUNT: the amount exceeds `high_amount`.
    - VELOCITY: the card has at least `velocity_count` payments, including this one, within `velocity_span`.
    - IMPOSSIBLE_TRAVEL: the previous payment was within `travel_span` and over `travel_km` away.
    """

    high_amount: float = 200.0
    velocity_count: int = 3
    velocity_span: timedelta = 10 * SECOND
    travel_span: timedelta = 120 * SECOND
    travel_km: float = 500.0
    places: CoordinatesByCode = field(default_factory=lambda: LOCATION_COORDINATES)

    def __post_init__(self) -> None:
        if self.velocity_count < 2:
            raise ValueError("velocity takes at least two payments")

    @property
    def history(self) -> timedelta:
        """State retention period for payments. An idle card's state expires with its last payment."""
        return max(10 * MINUTE, self.velocity_span, self.travel_span)

    def distance_from(self, previous_payment: Column) -> Column:
        """Return the distance in km from the previous payment, if within `travel_span` and at another known location."""
        is_recent = F.col("event_time") <= add_duration(
            previous_payment["event_time"], self.travel_span
        )
        return F.when(
            is_recent, self.kilometres_from(previous_payment["location_code"])
        )

    def kilometres_from(self, origin: Column) -> Column:
        """Return the distance in km from location code `origin`, or null if the codes match or either is unknown."""
        coordinates = (
            lookup_coordinates(code, self.places)
            for code in (origin, F.col("location_code"))
        )
        return F.when(origin != F.col("location_code"), great_circle_km(*coordinates))

    def verdicts(self, is_high_velocity: Column) -> dict[str, Column]:
        """Return the violation predicate for each rule. Requires a `distance_km` column."""
        return {
            "HIGH_AMOUNT": F.col("amount") > self.high_amount,
            "VELOCITY": is_high_velocity,
            "IMPOSSIBLE_TRAVEL": F.col("distance_km") > self.travel_km,
        }

    def score(self, is_high_velocity: Column) -> Column:
        """Sum the scores of the rules that a payment violates, as determined by `verdicts`."""
        return sum(
            F.when(is_violated, RULE_SCORES[rule]).otherwise(0)
            for rule, is_violated in self.verdicts(is_high_velocity).items()
        )


def _time_location_struct() -> Column:
    return F.struct("event_time", "location_code")


def score_payments(payments: DataFrame, rules: CardRules) -> DataFrame:
    """Add `score`, `status` and `severity` to card payments from `select_holder_payments`.

    The velocity rule needs no count: it only checks that the payment at lag `velocity_count - 1`
    is within `velocity_span`.
    """
    lag_cols = [f"back_{offset}" for offset in range(1, rules.velocity_count)]
    with_lags = (
        Timeline.of(payments, _CARD_KEY, EVENT_ORDER)
        .lags(_time_location_struct(), lag_cols)
        .rows
    )
    previous_payment = F.col(lag_cols[0])
    earliest_payment = F.col(lag_cols[-1])
    is_high_velocity = F.col("event_time") <= add_duration(
        earliest_payment["event_time"], rules.velocity_span
    )
    scored = with_lags.withColumn(
        "distance_km", rules.distance_from(previous_payment)
    ).withColumn("score", rules.score(is_high_velocity))
    return scored.select(
        *payments.columns,
        "score",
        F.when(F.col("score") >= FRAUD_SCORE, "FRAUD")
        .otherwise("LEGIT")
        .alias("status"),
        F.when(F.col("score") >= SEVERE_SCORE, "HIGH")
        .otherwise("NONE")
        .alias("severity"),
    )


def explain_violations(
    payments: DataFrame, rules: CardRules, only: Column | bool = True
) -> DataFrame:
    """Return one alert with evidence per rule violation in card payments from `select_holder_payments`.

    Payments that do not match `only` provide history but raise no alerts.
    """
    timeline = with_trailing_count(
        payments, _CARD_KEY, "tx_count", F.col("event_time"), rules.velocity_span
    )
    with_previous = timeline.scan(before=previous(_time_location_struct())).rows.where(
        F.lit(only)
    )
    violations = violated_rules(
        rules.verdicts(F.col("tx_count") >= rules.velocity_count)
    )
    alerts = with_previous.withColumn(
        "distance_km", rules.distance_from(F.col("before"))
    )
    alerts = alerts.withColumn("alert_rule", F.explode(violations))

    def build_evidence_columns(rule: str, **values: Column) -> list[Column]:
        return [
            F.when(F.col("alert_rule") == rule, value).alias(name)
            for name, value in values.items()
        ]

    return alerts.select(
        "seq",
        "alert_rule",
        F.when(F.col("alert_rule") == "VELOCITY", "MEDIUM")
        .otherwise("HIGH")
        .alias("severity"),
        "card_id",
        "event_time",
        *build_evidence_columns("HIGH_AMOUNT", amount=F.col("amount")),
        *build_evidence_columns(
            "VELOCITY",
            tx_count=F.col("tx_count"),
            window_sec=F.lit(rules.velocity_span // SECOND),
        ),
        *build_evidence_columns(
            "IMPOSSIBLE_TRAVEL",
            from_location=F.col("before.location_code"),
            to_location=F.col("location_code"),
            distance_km=F.round("distance_km", 2),
        ),
    )


def rank_cards(scores: DataFrame, top: int) -> DataFrame:
    """Return the `top` cards by total score per UTC day, among those with a fraudulent payment."""
    daily_totals = scores.groupBy(
        utc_date("event_time").alias("txn_day"), "card_id"
    ).agg(
        *alias_columns(
            total_score=F.sum("score"),
            fraud_txns=F.count_if(F.col("status") == "FRAUD"),
        )
    )
    # Spark applies the rank limit within each task first, so no single task receives all of a day's cards.
    rank = F.row_number().over(
        Window.partitionBy("txn_day").orderBy(F.desc("total_score"), "card_id")
    )
    ranked = daily_totals.where(F.col("fraud_txns") > 0).withColumn("review_rank", rank)
    return ranked.where(F.col("review_rank") <= top).select(
        "txn_day", "review_rank", "card_id", "total_score", "fraud_txns"
    )


def card_fraud_scores(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    rules: CardRules = CardRules(),
    delay: timedelta = PAYMENT_WATERMARK_DELAY,
) -> DataFrame:
    """Score every card payment and publish fraudulent and legitimate payments to separate topics.

    State expires for idle cards. Payments adjacent to a late payment are reloaded from the published scores.
    """
    run = Run(spark, "card_fraud_scores", source, options)
    topics = {
        status: run.topic(f"{status.lower()}_payments", ["seq"], lookup="event_time")
        for status in ("FRAUD", "LEGIT")
    }

    def process_slice(time_slice: EventTimeSlice) -> BatchOutputs:
        scores = (
            score_payments(time_slice.rows, rules)
            .where("fresh")
            .select(*_SCORE_COLUMNS)
        )
        time_slice.batch.cache(scores)
        return {
            topic: scores.where(F.col("status") == status)
            for status, topic in topics.items()
        }

    payments = select_holder_payments(read_payment_stream(run, delay), "card_id")
    add_event_ordered_query(
        run,
        payments,
        process_slice,
        delay,
        key="card_id",
        memory=rules.history,
        recall_from=list(topics.values()),
    )
    run.execute()
    return topics["FRAUD"].read().union(topics["LEGIT"].read())


def card_rule_alerts(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    rules: CardRules = CardRules(),
    delay: timedelta = PAYMENT_WATERMARK_DELAY,
) -> DataFrame:
    """Emit one alert with supporting evidence for each card rule that a payment violates."""
    run = Run(spark, "card_rule_alerts", source, options)
    table = run.table(keys=["seq", "alert_rule"])

    def process_slice(time_slice: EventTimeSlice) -> BatchOutputs:
        return {table: explain_violations(time_slice.rows, rules, only=F.col("fresh"))}

    payments = select_holder_payments(read_payment_stream(run, delay), "card_id")
    add_event_ordered_query(
        run, payments, process_slice, delay, key="card_id", memory=rules.history
    )
    return run.result(table)


def card_daily_review_queue(
    spark: SparkSession, source: str, *, top: int = 20, rules: CardRules = CardRules()
) -> DataFrame:
    """Rank each day's most suspicious cards by fraud score for manual review.

    Payments with an out-of-range `timestamp_ms` are excluded.
    """
    scores = score_payments(
        select_holder_payments(read_table(spark, source, PAYMENTS), "card_id"), rules
    )
    return with_risk(
        rank_cards(scores, top), read_table(spark, source, CARD_RISK)
    ).drop("risk")
