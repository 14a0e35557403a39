"""Scoring jobs for a model with fixed weights.

``weights`` holds one coefficient per feature: the six numeric features, then the airport's
destinations ordered by frequency. It defaults to the heuristic in ``offblock.models.linear``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from offblock.models import evaluation, scenarios
from offblock.operators.cleaning import DEFAULT_AIRPORT
from offblock.plans.inputs import (
    build_fixed_model_and_examples,
    build_fixed_model_and_distances,
)


def fixed_model_outcomes(
    spark: SparkSession,
    data_dir: str,
    airport: str = DEFAULT_AIRPORT,
    weights: Sequence[float] | None = None,
) -> DataFrame:
    """Score one airport's flights and tag each as a true or false positive or negative.

    A delay is predicted when ``margin`` (the log-odds) is greater than zero.
    """
    model, examples = build_fixed_model_and_examples(spark, data_dir, airport, weights)
    return evaluation.tag_outcome(model.predict(examples)).select(
        "flight_id", "label", "margin", "probability", "prediction", "outcome"
    )


def fixed_model_accuracy(
    spark: SparkSession,
    data_dir: str,
    airport: str = DEFAULT_AIRPORT,
    weights: Sequence[float] | None = None,
) -> DataFrame:
    """Compute confusion counts and accuracy per carrier, plus a total row with a null carrier."""
    model, examples = build_fixed_model_and_examples(spark, data_dir, airport, weights)
    return evaluation.accuracy_by(model.predict(examples), "carrier")


def fixed_model_threshold_curve(
    spark: SparkSession,
    data_dir: str,
    airport: str = DEFAULT_AIRPORT,
    weights: Sequence[float] | None = None,
) -> DataFrame:
    """Compute precision, recall and false positive rate at every threshold, plus ROC AUC.

    Returns one row per distinct margin, for tuning the decision threshold.
    """
    model, examples = build_fixed_model_and_examples(spark, data_dir, airport, weights)
    return evaluation.threshold_curve(model.predict(examples))


def fixed_model_what_if_grid(
    spark: SparkSession,
    data_dir: str,
    airport: str = DEFAULT_AIRPORT,
    weights: Sequence[float] | None = None,
) -> DataFrame:
    """Precompute predictions for every input combination in the what-if form.

    Returns one row per destination, month, weekday and hour, so the form only needs a lookup.
    """
    model, distances = build_fixed_model_and_distances(
        spark, data_dir, airport, weights
    )
    return model.predict(scenarios.build_scenario_grid(distances)).select(
        "dest", *scenarios.FORM_CHOICES, "distance", "probability", "prediction"
    )
