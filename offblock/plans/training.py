"""Model training and evaluation jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from offblock.models import clustering, evaluation, forecast, studies
from offblock.models.features import labeled_examples
from offblock.models.linear import LinearModel
from offblock.models.training import TrainingSet, train_delay_model, train_minutes_model
from offblock.operators.cleaning import DEFAULT_AIRPORT
from offblock.operators.drift import compute_input_drift
from offblock.plans.inputs import read_archived_flights, read_raw_flights
from offblock.sources.tables import read_table
from offblock.workspace import new_scratch_path


def _train_study_from_raw_files(
    spark: SparkSession, data_dir: str, airport: str
) -> studies.AirportStudy:
    examples = studies.split_examples(
        read_raw_flights(spark, data_dir, airport), "line_id"
    )
    return studies.AirportStudy.train(airport, examples)


def train_and_evaluate_delay_model(
    spark: SparkSession, data_dir: str, airport: str = DEFAULT_AIRPORT
) -> DataFrame:
    """Train one airport's delay model from raw files and evaluate its holdout accuracy.

    Fits a logistic regression on about 70% of the flights and evaluates it on the rest. Returns
    one row and logs the accuracy as a percentage.
    """
    return _train_study_from_raw_files(spark, data_dir, airport).evaluate()


def what_if_predictions(
    spark: SparkSession, data_dir: str, airport: str = DEFAULT_AIRPORT
) -> DataFrame:
    """Train a delay model from raw files and score the what-if scenarios.

    Uses the same model as ``train_and_evaluate_delay_model``. Scenarios with missing fields or
    unseen routes are dropped.
    """
    study = _train_study_from_raw_files(spark, data_dir, airport)
    return study.answer(read_table(spark, data_dir, "scenarios"), study.accuracy)


def delay_model_weights(
    spark: SparkSession,
    data_dir: str,
    airport: str = DEFAULT_AIRPORT,
    reg_param: float = 0.0,
) -> DataFrame:
    """Fit a model on all of one airport's flights and return its weights by feature name.

    Weights apply to unscaled features. Distance and destination are nearly collinear, so their
    weights should be interpreted jointly.
    """
    training_set = TrainingSet.of(
        labeled_examples(read_archived_flights(spark, data_dir, airport))
    )
    model = train_delay_model(training_set, reg_param)
    loss = model.with_margin(training_set.examples).agg(evaluation.mean_log_loss())
    return model.table(spark).withColumn("log_loss", loss.scalar())


def holdout_predictions(
    spark: SparkSession, data_dir: str, airport: str = DEFAULT_AIRPORT
) -> DataFrame:
    """Return the probability, prediction and outcome for every training and holdout flight.

    The model is fitted only on rows whose ``split_name`` is 'train'.
    """
    examples = studies.split_examples(read_archived_flights(spark, data_dir, airport))
    predictions = train_delay_model(TrainingSet.of(examples)).predict(examples)
    return evaluation.tag_outcome(predictions).select(
        "flight_id", "label", "split_name", "probability", "prediction", "outcome"
    )


def delay_model_calibration(
    spark: SparkSession, data_dir: str, airport: str = DEFAULT_AIRPORT, bins: int = 10
) -> DataFrame:
    """Compare predicted probabilities with observed delay rates on the holdout set.

    Returns one row per non-empty probability bin.
    """
    training_set = TrainingSet.of(
        studies.split_examples(read_archived_flights(spark, data_dir, airport))
    )
    return evaluation.calibration(
        train_delay_model(training_set).predict(training_set.held_out()), bins
    )


def delay_minutes_regression(
    spark: SparkSession, data_dir: str, airport: str = DEFAULT_AIRPORT
) -> DataFrame:
    """Predict one airport's departure delays in minutes with least-squares regression.

    Returns one row per flight. The model is fitted only on rows whose ``split_name`` is 'train'.
    """
    examples = studies.split_examples(read_archived_flights(spark, data_dir, airport))
    predictions = train_minutes_model(TrainingSet.of(examples)).with_margin(examples)
    return predictions.select(
        "flight_id", "dep_delay", "split_name", col("margin").alias("predicted_delay")
    )


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    airport: str = DEFAULT_AIRPORT,
    folder: str | None = None,
) -> DataFrame:
    """Fit a model on the archive, save it, and score the raw files with the reloaded model.

    The probability from before saving is included as a round-trip check. Flights to unseen
    destinations are retained with a null prediction.
    """
    folder = folder or new_scratch_path(spark, "model")
    training_set = TrainingSet.of(
        labeled_examples(read_archived_flights(spark, data_dir, airport))
    )
    model = train_delay_model(training_set)
    model.save(spark, folder)
    predictions_before_save = model.predict(
        read_raw_flights(spark, data_dir, airport)
    ).withColumnRenamed("probability", "probability_before_save")
    predictions = LinearModel.load(spark, folder).predict(predictions_before_save)
    return predictions.select(
        "line_id",
        "dest",
        "dep_delayed",
        isnotnull("probability").alias("known_dest"),
        "probability",
        "probability_before_save",
        "prediction",
    )


def network_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a single delay model on all airports and evaluate it per airport.

    The origin is a feature, so small airports benefit from the hourly and seasonal effects learned
    from large ones.
    """
    return studies.network_report(read_archived_flights(spark, data_dir))


def per_origin_delay_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a separate delay model per airport and report each model's holdout accuracy.

    An airport whose training data has only one class (all delayed or all on time) is reported as
    not ``trained``.
    """
    return studies.per_origin_report(read_archived_flights(spark, data_dir))


def regularization_search(
    spark: SparkSession,
    data_dir: str,
    airport: str = DEFAULT_AIRPORT,
    reg_params: Sequence[float] = studies.REG_PARAMS,
) -> DataFrame:
    """Tune the delay model's regularization strength with three-fold cross-validation.

    Returns one row per candidate; ``is_best`` marks the one with the lowest validation loss.
    """
    return studies.cross_validate(
        read_archived_flights(spark, data_dir, airport), reg_params
    )


def next_year_backtest(
    spark: SparkSession,
    data_dir: str,
    airport: str = DEFAULT_AIRPORT,
    train_year: int = 2007,
) -> DataFrame:
    """Train a model on one year and backtest it on each month of the next.

    Unlike a random split, this shows how the model degrades over time. Flights to destinations
    that are new in the test year are counted but not scored.
    """
    return studies.backtest(read_archived_flights(spark, data_dir, airport), train_year)


def pre_departure_delay_forecast(
    spark: SparkSession,
    data_dir: str,
    train_year: int = 2007,
    lead_minutes: int = forecast.LEAD_MINUTES,
) -> DataFrame:
    """Forecast each flight's delay probability from point-in-time features.

    Features are computed as of ``lead_minutes`` (one hour by default) before scheduled departure:
    the scheduled hour, the airport's delay rate over the last three hours and the route's delay
    rate over the last 28 days. The model is fitted only on ``train_year``.
    """
    return forecast.forecast_delays(
        read_archived_flights(spark, data_dir), train_year, lead_minutes
    )


def model_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data drift per airport between archived flights and new flights in the raw files.

    Returns one row per origin and delay model feature or label. A ``drift`` near 1, or many unseen
    values, indicates that the new flights differ from the training distribution.
    """
    return compute_input_drift(
        read_archived_flights(spark, data_dir), read_raw_flights(spark, data_dir)
    )


def delay_classifier_comparison(
    spark: SparkSession, data_dir: str, airport: str = DEFAULT_AIRPORT
) -> DataFrame:
    """Compare logistic regression, a random forest and a base-rate baseline on the same test set.

    Returns one row per model with its confusion counts, accuracy and ROC AUC.
    """
    return studies.compare_classifiers(read_archived_flights(spark, data_dir, airport))


def airport_profile_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster airports by their morning, afternoon and evening delay rates.

    Returns one row per origin. Airports are weighted equally, and cluster ids are arbitrary.
    """
    profiles = clustering.daily_profiles(read_archived_flights(spark, data_dir))
    return clustering.cluster_profiles(profiles, clusters)
