"""Predict the probability that a pending event is finalized on time, to support accruals at the close."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from tiepoint.functions.clock import moment
from tiepoint.ledger.staging import standardize_events
from tiepoint.operators.joins import lookup
from tiepoint.policy import DEFAULT_POLICY
from tiepoint.sources.scratch import checkpoint

# Target encoding smoothing: at this many events, a category's own rate has the same weight as the base rate.
_PRIOR_WEIGHT = 10
_TARGET_ENCODED_COLUMNS = ("merchant_id", "event_type")


def build_pending_examples(
    raw_events: DataFrame, within_days: int = DEFAULT_POLICY.late_arrival_days
) -> DataFrame:
    """Return the first version of each initially PENDING event. ``label`` is 1 if it became FINAL on time."""
    first_version = struct(
        col("source_updated_at").alias("first_seen_at"),
        col("status").eqNullSafe("PENDING").alias("is_pending"),
        *_TARGET_ENCODED_COLUMNS,
        "currency",
        log1p(F.abs("net_amount")).alias("log_amount"),
    )
    is_on_time = col("final_at") <= col("first.first_seen_at") + timedelta(
        days=within_days
    )
    return (
        standardize_events(raw_events)
        .filter(isnotnull("source_updated_at"))
        .groupBy("event_id")
        .agg(
            F.min(first_version).alias("first"),
            F.min(when(col("status") == "FINAL", col("source_updated_at"))).alias(
                "final_at"
            ),
        )
        .filter("first.is_pending")
        .select(
            "event_id",
            "first.*",
            is_on_time.eqNullSafe(True).cast("double").alias("label"),
        )
    )


def score_pending(
    raw_events: DataFrame,
    from_time: datetime,
    within_days: int = DEFAULT_POLICY.late_arrival_days,
) -> DataFrame:
    """Predict the finalization probability of each pending event first seen at or after ``from_time``.

    To avoid data leakage, the logistic regression is trained only on events whose ``within_days`` window
    ended before ``from_time``. The features are the target-encoded event type and merchant, and the log
    amount standardized per currency.
    """
    is_training = col("first_seen_at") < moment(from_time - timedelta(days=within_days))
    is_scoring = col("first_seen_at") >= moment(from_time)
    examples = checkpoint(
        build_pending_examples(raw_events, within_days)
        .filter(is_training | is_scoring)
        .withColumn("label", when(is_training, col("label")))
    )
    label_count, positive_count = examples.agg(
        count("label"), count_if(col("label") == 1)
    ).first()
    base_rate = (positive_count + 1) / (label_count + 2)
    if positive_count in (0, label_count):
        return examples.filter(is_scoring).select(
            "event_id", "first_seen_at", lit(base_rate).alias("probability")
        )

    features_df = checkpoint(
        _with_features(examples, examples.filter(is_training), base_rate)
    )
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(
        features_df.filter(is_training)
    )
    probability = F.round(vector_to_array(col("probability"))[1], 6)
    return model.transform(features_df.filter(is_scoring)).select(
        "event_id", "first_seen_at", probability.alias("probability")
    )


def _with_features(
    examples: DataFrame, training_df: DataFrame, base_rate: float
) -> DataFrame:
    for key in _TARGET_ENCODED_COLUMNS:
        label_stats = struct(
            F.sum("label").alias("positives"), count("*").alias("events")
        )
        examples = lookup(
            examples,
            training_df.groupBy(key).agg(label_stats.alias(f"{key}_record")),
            [key],
        )
    amount_stats = training_df.groupBy("currency").agg(
        avg("log_amount").alias("typical"), stddev_pop("log_amount").alias("spread")
    )

    def target_encode(key: str) -> Column:
        """Encode ``key`` as smoothed log-odds, using leave-one-out on training rows to avoid target leakage."""
        positive_count = zeroifnull(f"{key}_record.positives") - zeroifnull("label")
        event_count = zeroifnull(f"{key}_record.events") - isnotnull("label").cast(
            "int"
        )
        smoothed_rate = (positive_count + _PRIOR_WEIGHT * base_rate) / (
            event_count + _PRIOR_WEIGHT
        )
        rate = when(isnull(key), base_rate).otherwise(smoothed_rate)
        return log(rate / (1 - rate))

    amount_zscore = zeroifnull(
        (col("log_amount") - col("typical")) / greatest("spread", lit(0.1))
    )
    features = array_to_vector(
        array(*map(target_encode, _TARGET_ENCODED_COLUMNS), amount_zscore)
    )
    return lookup(examples, amount_stats, ["currency"]).select(
        "event_id", "first_seen_at", "label", features.alias("features")
    )
