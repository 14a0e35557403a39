"""End-to-end experiments that split, train and evaluate. All expect complete flights."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count_distinct,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    row_number,
    struct,
    when,
)

from offblock.concurrency import run_concurrently
from offblock.functions.scores import log_loss
from offblock.models import evaluation, scenarios
from offblock.models.evaluation import count_flights, mean_over_flights
from offblock.models.features import (
    NUMERIC_FEATURES,
    TRAIN,
    YEARLESS_FEATURES,
    FeatureSpace,
    assign_folds,
    labeled_examples,
    materialize_aggregated_examples,
    train_test_split,
)
from offblock.models.grouped import GroupedModels
from offblock.models.linear import LinearModel
from offblock.models.penalised import Trial, fit_trials
from offblock.models.training import (
    MAX_ITERATIONS,
    TrainingSet,
    train_base_rate,
    train_delay_model,
    train_forest,
)
from offblock.operators.cleaning import filter_by_origin
from offblock.workspace import broadcast_if_small, checkpoint

REG_PARAMS = (0.0, 0.001, 0.01, 0.1, 1.0)
CLASSIFIERS = {
    "base_rate": train_base_rate,
    "logistic": train_delay_model,
    "trees": train_forest,
}

# The log-odds of a probability of 1 - 1e-15.
_MAX_MARGIN = -math.log(1e-15)

_log = logging.getLogger(__name__)


def split_examples(flights: DataFrame, key: str = "flight_id") -> DataFrame:
    """Convert flights to labelled examples and assign each to the training or test split."""
    return train_test_split(labeled_examples(flights), key)


@dataclass(frozen=True)
class AirportStudy:
    """One airport's delay model with its training and test data."""

    airport: str
    training: TrainingSet
    model: LinearModel

    @classmethod
    def train(cls, airport: str, examples: DataFrame) -> "AirportStudy":
        """Fit the model on the training split of the airport's ``split_examples`` output."""
        training = TrainingSet.of(examples)
        return cls(airport, training, train_delay_model(training))

    @cached_property
    def _holdout(self) -> pa.Table:
        return evaluation.holdout_report(
            self.model.predict(self.training.examples)
        ).toArrow()

    @property
    def accuracy(self) -> float:
        """The model's accuracy on the test split."""
        return self._holdout["accuracy"][0].as_py()

    def evaluate(self) -> DataFrame:
        """Return one row of counts, training loss and test accuracy, and log the accuracy."""
        _log.info(
            "Delay model accuracy at %s: %.2f%%", self.airport, 100 * self.accuracy
        )
        report = self.training.examples.sparkSession.createDataFrame(self._holdout)
        return report.select(
            lit(self.airport).alias("origin"),
            *report.columns[:2],
            lit(self.model.space.size).alias("num_features"),
            *report.columns[2:],
        )

    def answer(self, scenarios_df: DataFrame, accuracy: float) -> DataFrame:
        """Score complete scenarios on this airport's known routes and attach ``accuracy``."""
        examples = self.training.examples.withColumn("origin", lit(self.airport))
        predictions = scenarios.predict_scenarios(
            filter_by_origin(scenarios_df, self.airport),
            self.model,
            scenarios.route_distances(examples),
        )
        return predictions.filter(col("answer_status") == "scored").select(
            "scenario_id",
            "dest",
            *scenarios.FORM_CHOICES,
            "distance",
            "probability",
            "prediction",
            lit(accuracy).alias("model_accuracy"),
        )


def network_report(flights: DataFrame) -> DataFrame:
    """Train one model for all airports, with origin as a feature, and evaluate it per origin."""
    training = TrainingSet.of(split_examples(flights), categories=("dest", "origin"))
    scored = train_delay_model(training).predict(training.examples)
    report = checkpoint(evaluation.holdout_report(scored, by=["origin"]))
    overall_loss = F.sum(col("train_log_loss") * col("train_rows")) / F.sum(
        "train_rows"
    )
    return report.withColumn("train_log_loss", report.agg(overall_loss).scalar())


def per_origin_report(flights: DataFrame) -> DataFrame:
    """Train and evaluate a separate model for each origin whose training data has both labels."""
    examples = materialize_aggregated_examples(
        split_examples(flights), ["origin", "dest", *NUMERIC_FEATURES, "split_name"]
    )
    is_train = col("split_name") == TRAIN
    train_label = when(is_train, col("label"))
    origins = broadcast_if_small(
        examples.groupBy("origin").agg(
            (len(NUMERIC_FEATURES) + count_distinct("dest"))
            .cast("int")
            .alias("num_features"),
            (F.min(train_label) < F.max(train_label)).eqNullSafe(True).alias("trained"),
        )
    )
    trainable = examples.filter(is_train).join(
        origins.filter("trained"), "origin", "semi"
    )
    scored = GroupedModels.fit(trainable, keys=["origin"]).predict(examples)
    return (
        evaluation.holdout_report(scored, by=["origin"])
        .join(origins, "origin")
        .select(
            "origin",
            "num_flights",
            "num_delayed",
            "num_features",
            "train_rows",
            "test_rows",
            "trained",
            "train_log_loss",
            when(col("trained"), col("tp") + col("tn")).alias("num_correct"),
            when(col("trained"), col("accuracy")).alias("accuracy"),
        )
    )


def _compute_trial_metrics(
    examples: DataFrame, trials: Sequence[Trial], models: Sequence[LinearModel]
) -> DataFrame:
    """Compute every trial's losses and accuracy in one pass, using a margin column per trial."""
    margins = {
        f"margin_{trial_id}": model.margin() for trial_id, model in enumerate(models)
    }

    def build_metrics(name: str, trial: Trial) -> Column:
        margin = col(name)
        label = col("label")
        held_out = col("fold") == trial.held_fold
        clipped = least(greatest(margin, lit(-_MAX_MARGIN)), lit(_MAX_MARGIN))
        loss = log_loss(clipped, label)
        is_correct = ((margin > 0).cast("int") == label).cast("int")
        return struct(
            lit(trial.reg_param).alias("reg_param"),
            count_flights().alias("num_flights"),
            mean_over_flights(loss, ~held_out).alias("train_log_loss"),
            mean_over_flights(loss, held_out).alias("validation_log_loss"),
            mean_over_flights(is_correct, held_out).alias("validation_accuracy"),
        )

    scored = models[0].space.with_indexes(examples).withColumns(margins)
    return scored.agg(array(*map(build_metrics, margins, trials)).alias("all")).select(
        inline("all")
    )


def cross_validate(
    flights: DataFrame, reg_params: Sequence[float] = REG_PARAMS, folds: int = 3
) -> DataFrame:
    """Return training and validation metrics for each L2 penalty, averaged over the same folds.

    Fits the same models as ``train_delay_model``, sharing each pass over the data. The penalty with
    the lowest validation loss is marked as best, with ties going to the strongest penalty.
    """
    with_folds = assign_folds(labeled_examples(flights), "flight_id", folds)
    examples = materialize_aggregated_examples(
        with_folds, ["dest", *NUMERIC_FEATURES, "fold"]
    )
    trials = [
        Trial(value, fold)
        for value in set(map(float, reg_params))
        for fold in range(folds)
    ]
    models = fit_trials(FeatureSpace.fit(examples), examples, trials, MAX_ITERATIONS)
    metrics = _compute_trial_metrics(examples, trials, models)
    means = (avg(name).alias(name) for name in metrics.columns[2:])
    # An unpartitioned window is safe here: there is only one row per candidate.
    rank_window = Window.orderBy(
        asc_nulls_last("validation_log_loss"), desc("reg_param")
    )
    candidates = metrics.groupBy("reg_param", "num_flights").agg(*means)
    return candidates.withColumn("is_best", row_number().over(rank_window) == 1)


def backtest(flights: DataFrame, train_year: int) -> DataFrame:
    """Fit on one year and evaluate on each month of the next; new destinations are not scored."""
    examples = labeled_examples(flights)
    year = col("flight_year")
    training = TrainingSet.of(
        examples.filter(year == train_year), numeric=YEARLESS_FEATURES
    )
    is_scored = isnotnull("prediction")
    counts = (
        train_delay_model(training)
        .predict(examples.filter(year == train_year + 1))
        .groupBy("flight_month")
        .agg(
            count_flights(~is_scored).alias("num_unseen"),
            count_flights(is_scored).alias("num_scored"),
            count_flights(is_scored & (col("label") == 1)).alias("num_delayed"),
            *evaluation.confusion_counts(),
            mean_over_flights(col("probability")).alias("avg_probability"),
        )
    )
    return evaluation.with_accuracy(counts)


def compare_classifiers(flights: DataFrame) -> DataFrame:
    """Evaluate the baseline, logistic regression and random forest on the same test split."""
    spark = flights.sparkSession
    training = TrainingSet.of(split_examples(flights))

    def fit_predict(name: str) -> DataFrame:
        scored = CLASSIFIERS[name](training).predict(training.held_out())
        return scored.select(
            lit(name).alias("model_name"),
            "label",
            "copies",
            "probability",
            "prediction",
        )

    model_names = list(CLASSIFIERS)
    scored = checkpoint(
        reduce(DataFrame.union, run_concurrently(spark, fit_predict, model_names))
    )
    models = training.examples.agg(count_flights().alias("num_flights")).select(
        explode(lit(model_names)).alias("model_name"), "num_flights"
    )
    counts = scored.groupBy("model_name").agg(
        count_flights().alias("test_rows"), *evaluation.confusion_counts()
    )
    return evaluation.with_accuracy(
        models.join(counts, "model_name", "left").fillna(0)
    ).join(evaluation.area_under_roc(scored, by=["model_name"]), "model_name", "left")
