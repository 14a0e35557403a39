"""Single-model training with Spark ML."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import PredictionModel, Predictor
from pyspark.ml.classification import (
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vector, Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from offblock.functions.scores import sigmoid
from offblock.models.evaluation import count_flights
from offblock.models.features import (
    DEFAULT_SEED,
    NUMERIC_FEATURES,
    TEST,
    TRAIN,
    FeatureSpace,
    materialize_aggregated_examples,
)
from offblock.models.linear import LinearModel
from offblock.models.penalised import Trial, fit_trials
from offblock.partitions import repartition_if_large
from offblock.workspace import broadcast_if_small, scratch

MAX_ITERATIONS = 100

# Smoothing for the forest's target encoding: a pseudo-count of flights at the overall delay rate.
_PRIOR_FLIGHTS = 20


def _require_flights(num_flights: int) -> None:
    if not num_flights:
        raise ValueError("Cannot train a delay model: the training set is empty")


def _require_both_labels(num_flights: int, num_delayed: int) -> None:
    _require_flights(num_flights)
    if num_delayed in (0, num_flights):
        label = "delayed" if num_delayed else "punctual"
        raise ValueError(
            "Cannot train a delay model: the training set has only one label "
            f"(all {num_flights} flights are {label})"
        )


@dataclass(frozen=True)
class TrainingSet:
    """Aggregated, materialised examples with indexed categories, ready for iterative training.

    Categories are indexed over all examples, so the test split contains no unknown values.
    """

    space: FeatureSpace
    examples: DataFrame
    train_rows: int
    train_delayed: int

    def __post_init__(self) -> None:
        _require_flights(self.train_rows)

    @classmethod
    def of(
        cls,
        examples: DataFrame,
        categories: Sequence[str] = ("dest",),
        numeric: Sequence[str] = NUMERIC_FEATURES,
    ) -> "TrainingSet":
        """Build from labelled examples in one scan. ``split_name`` defaults to ``TRAIN``."""
        if "split_name" not in examples.columns:
            examples = examples.withColumn("split_name", lit(TRAIN))
        agg_df = materialize_aggregated_examples(
            examples, [*numeric, *categories, "split_name"]
        )
        is_train = col("split_name") == TRAIN
        count_filters = {
            "train_rows": is_train,
            "train_delayed": is_train & (col("label") == 1),
        }
        space, counts = FeatureSpace.fit_and_count(
            agg_df, categories, numeric, count_filters
        )
        return cls(space, agg_df, **counts)

    def held_out(self) -> DataFrame:
        """Return the test split."""
        return self.examples.filter(col("split_name") == TEST)

    def for_fitting(self) -> DataFrame:
        """Return the training split."""
        return self.examples.filter(col("split_name") == TRAIN)

    def require_both_labels(self) -> None:
        """Raise ``ValueError`` unless the training split has both delayed and on-time flights."""
        _require_both_labels(self.train_rows, self.train_delayed)


def _fit(estimator: Predictor, features_df: DataFrame) -> PredictionModel:
    """Fit with ``copies`` as sample weights, caching the input to assemble vectors only once."""
    cached = features_df.select("features", estimator.getLabelCol(), "copies").persist()
    try:
        return estimator.setWeightCol("copies").fit(cached)
    finally:
        cached.unpersist()


def _absorb_intercept(
    space: FeatureSpace, coefficients: Vector, intercept: float
) -> LinearModel:
    """Absorb the intercept into the destination weights without changing predictions.

    Every flight has exactly one destination, so the model without an intercept is equivalent.
    However, Spark ML centres features only when fitting an intercept, and an uncentred year of
    about 2000 slows convergence. A destination with no training flights gets just the intercept.
    """
    weights = coefficients.toArray().tolist()
    for index in space.slots("dest"):
        weights[index] += intercept
    return LinearModel(space, tuple(weights))


def train_delay_model(training: TrainingSet, reg_param: float = 0.0) -> LinearModel:
    """Train a logistic departure delay classifier with an optional L2 penalty (see ``Trial``)."""
    training.require_both_labels()
    if reg_param:
        examples = training.for_fitting().withColumn("fold", lit(0))
        return fit_trials(training.space, examples, [Trial(reg_param)], MAX_ITERATIONS)[
            0
        ]
    estimator = LogisticRegression(family="binomial", maxIter=MAX_ITERATIONS)
    model = _fit(estimator, training.space.assemble(training.for_fitting()))
    return _absorb_intercept(training.space, model.coefficients, model.intercept)


def fit_probability(flights: DataFrame, numeric: Sequence[str]) -> Column:
    """Fit a logistic regression of ``label`` on numeric columns and return the delay probability.

    The model has an intercept and no penalty. Duplicate rows are aggregated before fitting.
    """
    grouped = repartition_if_large(flights, *numeric, "label").groupBy(
        *numeric, "label"
    )
    with scratch(flights.sparkSession) as materialize:
        agg_df = materialize(grouped.agg(count("*").alias("copies")))
        counts = agg_df.agg(count_flights(), count_flights(col("label") == 1)).first()
        _require_both_labels(*counts)
        vectors = VectorAssembler(
            inputCols=list(numeric), outputCol="features"
        ).transform(agg_df)
        model = _fit(
            LogisticRegression(family="binomial", maxIter=MAX_ITERATIONS), vectors
        )
    weights = zip(numeric, model.coefficients.toArray().tolist(), strict=True)
    return sigmoid(
        sum(col(name) * weight for name, weight in weights) + model.intercept
    )


def train_base_rate(training: TrainingSet) -> LinearModel:
    """Build a baseline model that predicts the training delay rate for every flight."""
    training.require_both_labels()
    log_odds = math.log(
        training.train_delayed / (training.train_rows - training.train_delayed)
    )
    return _absorb_intercept(
        training.space, Vectors.zeros(training.space.size), log_odds
    )


def train_minutes_model(training: TrainingSet) -> LinearModel:
    """Train a least-squares regression whose margin is the expected delay in minutes."""
    estimator = LinearRegression(
        labelCol="dep_delay", maxIter=MAX_ITERATIONS, tol=1e-10
    )
    model = _fit(estimator, training.space.assemble(training.for_fitting()))
    return _absorb_intercept(training.space, model.coefficients, model.intercept)


@dataclass(frozen=True)
class RandomForestModel:
    """A random forest over the same features as the logistic model."""

    encode: Callable[[DataFrame], DataFrame]
    forest: RandomForestClassificationModel

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the delay ``probability`` and ``prediction`` columns."""
        probability = vector_to_array(col("probability"))[1]
        return self.forest.transform(self.encode(df)).select(
            *df.columns,
            probability.alias("probability"),
            (probability > 0.5).cast("int").alias("prediction"),
        )


def train_forest(
    training: TrainingSet,
    num_trees: int = 20,
    max_depth: int = 6,
    seed: int = DEFAULT_SEED,
) -> RandomForestModel:
    """Train a random forest departure delay classifier with at least 0.5% of flights per leaf.

    Categorical features are target-encoded with their smoothed training delay rate. The optimal
    binary split of a categorical feature is a threshold on its delay rate, so trees need no one-hot
    encoding, regardless of cardinality.
    """
    training.require_both_labels()
    space = training.space
    examples = training.for_fitting()
    base_rate = training.train_delayed / training.train_rows
    smoothed_delayed = count_flights(col("label") == 1) + _PRIOR_FLIGHTS * base_rate
    smoothed_rate = smoothed_delayed / (count_flights() + _PRIOR_FLIGHTS)
    rate_cols = {category: f"{category}_share" for category in space.num_codes}
    encodings = {
        category: broadcast_if_small(
            examples.groupBy(category).agg(smoothed_rate.alias(name))
        )
        for category, name in rate_cols.items()
    }
    assembler = VectorAssembler(
        inputCols=[*space.numeric, *rate_cols.values()], outputCol="features"
    )

    def encode(df: DataFrame) -> DataFrame:
        for category, lookup_df in encodings.items():
            df = df.join(lookup_df, category, "left")
        return assembler.transform(df.fillna(base_rate, list(rate_cols.values())))

    estimator = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        minWeightFractionPerNode=0.005,
        seed=seed,
    )
    return RandomForestModel(encode, _fit(estimator, encode(examples)))
