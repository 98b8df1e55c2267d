"""Chargeback prediction model, trained on historical chargebacks.

Every feature is categorical or coarsely bucketed. Payments with identical features and labels are
therefore aggregated before training, and the logistic regression iterates over weighted examples
rather than individual payments.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.functions.times import utc_literal
from quayflow.operators.keyed import sum_per_key
from quayflow.operators.timeline import Timeline, previous, total
from quayflow.operators.windows import alias_columns
from quayflow.plans.payments.monitoring import with_risk
from quayflow.session import materialize
from quayflow.sources.feeds import CARD_RISK, PAYMENTS
from quayflow.sources.tables import inline_table, read_table
from quayflow.streaming.options import BACKLOG_OPTIONS, Options
from quayflow.streaming.run import Run

FEATURES = ("amount_band", "pause_band", "has_moved", "merchant_category", "risk_level")

_HASH_BUCKETS = 1 << 12
_REGULARIZATION = 1e-4
_TOLERANCE = 1e-4


def build_payment_features(payments: DataFrame, risks: DataFrame) -> DataFrame:
    """Build features for each timestamped payment without leaking data from later payments."""
    timeline = Timeline.of(
        payments.dropna(subset="timestamp_ms"), ["card_id"], ["timestamp_ms", "seq"]
    )
    time_and_location = F.when(
        F.col("card_id").isNotNull(), F.struct("timestamp_ms", "location_code")
    )
    enriched = with_risk(timeline.scan(before=previous(time_and_location)).rows, risks)

    def log_bucketize(value: Column, base: float, max_bucket: int) -> Column:
        return F.when(
            value.isNotNull(),
            F.least(
                F.floor(F.log(base, F.greatest(value, F.lit(1)))), F.lit(max_bucket)
            ),
        )

    gap_seconds = (
        F.col("timestamp_ms").cast("double") - F.col("before.timestamp_ms")
    ) / 1000
    features = {
        "amount_band": log_bucketize(F.col("amount"), base=2.0, max_bucket=13),
        "pause_band": log_bucketize(gap_seconds, base=5.0, max_bucket=5),
        "has_moved": F.col("before.location_code") != F.col("location_code"),
        "merchant_category": F.col("merchant_category"),
        "risk_level": F.col("risk_level"),
    }
    categorical_cols = (
        F.coalesce(value.cast("string"), F.lit("none")).alias(name)
        for name, value in features.items()
    )
    return enriched.select(
        "seq", "card_id", "timestamp_ms", "amount", "chargeback", *categorical_cols
    )


def _hash_features(features: DataFrame) -> DataFrame:
    """Hash the features into a vector. Hashing needs no vocabulary, so it handles any cardinality and unseen values."""
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=_HASH_BUCKETS
    )
    return hasher.transform(features)


def train_model(features: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression model to the labelled payments."""
    label = F.col("chargeback").cast("double")
    labelled = features.where(label.isNotNull()).select(
        *FEATURES, *alias_columns(label=label, weight=F.lit(1.0))
    )
    # A pseudocount of 0.5 per class keeps the model defined when the training data lacks one or both classes.
    prior = inline_table(
        features.sparkSession, [(0.0, 0.5), (1.0, 0.5)], "label double, weight double"
    )
    counts = sum_per_key(
        labelled.unionByName(prior, allowMissingColumns=True), [*FEATURES, "label"]
    )
    # Sort for a deterministic summation order, so the same training data produces an identical model.
    examples = materialize(counts.sortWithinPartitions(*FEATURES, "label"), "examples")
    estimator = LogisticRegression(
        weightCol="weight", regParam=_REGULARIZATION, tol=_TOLERANCE
    )
    return estimator.fit(_hash_features(examples))


def score(features: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add the model's predicted `chargeback_probability`."""
    probability = vector_to_array(F.col("probability"))[1].alias(
        "chargeback_probability"
    )
    return model.transform(_hash_features(features)).select(
        *features.columns, probability
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Evaluate the model and an amount baseline on labelled payments, returning one row per `predictor`.

    `auc` is the exact area under the ROC curve: the probability that a disputed payment ranks above
    an undisputed one. For the model, `mean_prediction` should be close to `chargeback_share`.
    """
    predictors = F.create_map(
        F.lit("model"),
        "chargeback_probability",
        F.lit("amount"),
        F.coalesce("amount", F.lit(0.0)),
    )
    disputed = F.col("disputed")
    undisputed = F.col("undisputed")
    counts_by_prediction = (
        predictions.where(F.col("chargeback").isNotNull())
        .select("chargeback", F.explode(predictors).alias("predictor", "prediction"))
        .groupBy("predictor", "prediction")
        .agg(
            *alias_columns(
                disputed=F.count_if("chargeback"),
                undisputed=F.count_if(~F.col("chargeback")),
            )
        )
    )
    ranked = (
        Timeline.of(counts_by_prediction, ["predictor"], ["prediction"])
        .scan(not_above=total(undisputed))
        .rows
    )
    mann_whitney_u = F.sum(disputed * (F.col("not_above") - undisputed / 2))
    payment_count = disputed + undisputed
    return ranked.groupBy("predictor").agg(
        *alias_columns(
            labelled=F.sum(payment_count),
            auc=F.try_divide(
                mann_whitney_u, F.sum(disputed).cast("double") * F.sum(undisputed)
            ),
            mean_prediction=F.sum(F.col("prediction") * payment_count)
            / F.sum(payment_count),
            chargeback_share=F.sum(disputed) / F.sum(payment_count),
        )
    )


def chargeback_model_scores(
    spark: SparkSession,
    source: str,
    options: Options = BACKLOG_OPTIONS,
    *,
    cutoff: datetime = datetime(2026, 1, 2, tzinfo=UTC),
) -> DataFrame:
    """Train on payments before `cutoff` and score payments at or after it.

    Each run saves a new version to `chargeback_model`, scores with the saved model, and writes
    evaluation metrics to `chargeback_model_quality`.
    """
    run = Run(spark, "chargeback_model_scores", source, options)
    features = build_payment_features(
        read_table(spark, source, PAYMENTS), run.lookup_table(CARD_RISK)
    )
    features = materialize(features, "features")
    is_before_cutoff = F.col("timestamp_ms") < F.unix_millis(utc_literal(cutoff))

    model_store = run.folder("chargeback_model")
    version = model_store.next_number()
    model_store.commit(version, train_model(features.where(is_before_cutoff)).save)
    predictions = score(
        features.where(~is_before_cutoff),
        LogisticRegressionModel.load(model_store.path_of(version)),
    )

    scores_table = run.table(whole=True)
    scores_table.deliver(
        predictions.select(
            "seq", "card_id", "chargeback_probability", "amount", "chargeback"
        )
    )
    run.table("chargeback_model_quality", whole=True).deliver(
        evaluate_predictions(scores_table.read())
    )
    return scores_table.read().select("seq", "card_id", "chargeback_probability")
