"""Predict the root cause of new exceptions from the resolutions of earlier ones."""

from datetime import date

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    isnotnull,
    log1p,
    max_by,
    sign,
    try_divide,
    zeroifnull,
)

from tiepoint.analysis.symptoms import SYMPTOM_AMOUNTS, SYMPTOM_COUNTS
from tiepoint.audit.certification import standardize_tickets
from tiepoint.ledger.tieout import GRAIN, has_complete_grain
from tiepoint.operators.joins import lookup
from tiepoint.sources.scratch import checkpoint

# Random forests sample per partition, so fixed partitioning makes the model reproducible across clusters.
_TRAINING_PARTITIONS = 4


def get_latest_labels(resolutions: DataFrame) -> DataFrame:
    """Return the root cause from the latest labelled ticket for each grain."""
    labelled_tickets = standardize_tickets(resolutions).filter(isnotnull("root_cause"))
    return labelled_tickets.groupBy(*GRAIN).agg(
        max_by("root_cause", "resolution_id").alias("root_cause")
    )


def suggest_causes(
    symptoms: DataFrame, resolutions: DataFrame, from_date: date, seed: int = 7
) -> DataFrame:
    """Predict a root cause and its probability for each exception dated on or after ``from_date``.

    A random forest is trained on the symptoms and tickets of earlier exceptions; tickets for later exceptions
    are ignored. The prediction and confidence are null if there is no training data.
    """
    examples = checkpoint(
        symptoms.filter(has_complete_grain()).select(
            *GRAIN, _build_features().alias("features")
        )
    )
    scoring_df = examples.filter(col("posting_date") >= from_date)
    labels = get_latest_labels(resolutions.filter(col("posting_date") < from_date))
    labelled_df = lookup(examples, labels, GRAIN, "inner")
    training_df = checkpoint(
        labelled_df.repartition(_TRAINING_PARTITIONS, *GRAIN).sortWithinPartitions(
            *GRAIN
        )
    )
    if training_df.isEmpty():
        return scoring_df.selectExpr(
            *GRAIN, "STRING(NULL) AS predicted_cause", "DOUBLE(NULL) AS confidence"
        )

    label_indexer = StringIndexer(inputCol="root_cause", outputCol="label").fit(
        training_df
    )
    classifier = RandomForestClassifier(
        numTrees=60, maxDepth=7, minInstancesPerNode=2, seed=seed
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_cause", labels=label_indexer.labels
    )
    predictions = label_decoder.transform(
        classifier.fit(label_indexer.transform(training_df)).transform(scoring_df)
    )
    return predictions.select(
        *GRAIN,
        "predicted_cause",
        array_max(vector_to_array(col("probability"))).alias("confidence")
    )


def _build_features() -> Column:
    """Build the feature vector, mostly from ratios so that the model generalizes across currencies and entities."""
    variance = col("variance").cast("double")
    turnover = F.abs("settlement_net") + F.abs("gl_net")
    features = [
        sign(variance) * log1p(F.abs(variance)),
        try_divide(variance, turnover),
        try_divide(
            "settlement_event_count",
            col("settlement_event_count") + col("gl_entry_count"),
        ),
        *(F.abs(try_divide(name, variance)) for name in SYMPTOM_AMOUNTS),
        *map(col, SYMPTOM_COUNTS),
    ]
    return array_to_vector(
        array(*(zeroifnull(feature).cast("double") for feature in features))
    )
