"""Resumable end-to-end punctuality study pipeline, from raw lines to an output directory."""

import logging
from collections.abc import Callable
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from offblock.concurrency import run_concurrently
from offblock.folders import exists, write_parquet
from offblock.models.linear import LinearModel
from offblock.models.studies import AirportStudy, split_examples
from offblock.models.training import TrainingSet, train_delay_model
from offblock.operators import maps, parsing, records, summaries
from offblock.operators.cleaning import DEFAULT_AIRPORT, filter_by_origin
from offblock.sources.tables import create_literal_df

_log = logging.getLogger(__name__)


def run_study(
    flight_lines: DataFrame,
    airport_lines: DataFrame,
    scenarios: DataFrame,
    output_dir: str,
    airport: str = DEFAULT_AIRPORT,
) -> DataFrame:
    """Write nine tables under ``output_dir``, each named after its job, and return their shapes.

    Each table is committed atomically, so a rerun reuses the completed tables and builds the
    rest. Raw lines are parsed once; downstream steps read the stored flights.
    """
    spark = flight_lines.sparkSession
    _register_study_airport(spark, output_dir, airport)
    results = _load_or_build_results(
        spark,
        output_dir,
        profile_flight_files=lambda: records.profile_fields(flight_lines),
        ingest_flight_files=lambda: parsing.ingest_flights(flight_lines),
        load_airport_file=lambda: parsing.parse_airports(airport_lines),
    )
    flights = results["ingest_flight_files"]
    airports = results["load_airport_file"]
    departures = filter_by_origin(flights, airport)
    monthly_delays = summaries.aggregate_carrier_month_delay(departures)
    hourly_delays = summaries.aggregate_weekday_hour_delay(departures)
    get_study = cache(
        lambda: _load_or_train_study(departures, airport, f"{output_dir}/model")
    )
    results |= _load_or_build_results(
        spark,
        output_dir,
        airport_delay_map=lambda: maps.build_airport_map(flights, airports),
        route_delay_map=lambda: maps.build_route_map(flights, airports),
        carrier_month_report=lambda: summaries.pivot_carrier_month_delay(
            monthly_delays
        ),
        weekday_hour_heatmap=lambda: summaries.pivot_weekday_hour_delay(hourly_delays),
        train_and_evaluate_delay_model=lambda: get_study().evaluate(),
    )
    accuracy = results["train_and_evaluate_delay_model"].first().accuracy
    results |= _load_or_build_results(
        spark,
        output_dir,
        what_if_predictions=lambda: get_study().answer(scenarios, accuracy),
    )
    shapes = (
        summaries.get_table_shape(result).select(lit(name).alias("output_name"), "*")
        for name, result in results.items()
    )
    return reduce(DataFrame.unionByName, shapes)


def score_study_scenarios(study_dir: str, scenarios: DataFrame) -> DataFrame:
    """Score new what-if scenarios with the model from the completed study in ``study_dir``."""
    spark = scenarios.sparkSession
    metrics = spark.read.parquet(f"{study_dir}/train_and_evaluate_delay_model").first()
    departures = filter_by_origin(
        spark.read.parquet(f"{study_dir}/ingest_flight_files"), metrics.origin
    )
    return _load_or_train_study(
        departures, metrics.origin, f"{study_dir}/model"
    ).answer(scenarios, metrics.accuracy)


def _load_or_build_results(
    spark: SparkSession, output_dir: str, **builders: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Load the named results, building and writing any missing ones concurrently."""

    def load_or_build(name: str) -> DataFrame:
        path = f"{output_dir}/{name}"
        if exists(spark, path):
            _log.info("Keeping %s", path)
            return spark.read.parquet(path)
        _log.info("Writing %s", path)
        return write_parquet(builders[name](), path)

    return dict(
        zip(
            builders,
            run_concurrently(spark, load_or_build, list(builders)),
            strict=True,
        )
    )


def _register_study_airport(spark: SparkSession, output_dir: str, airport: str) -> None:
    """Record the study's airport, raising if ``output_dir`` belongs to a different airport."""
    settings = create_literal_df(spark, [(airport,)], "airport string")
    (stored_airport,) = _load_or_build_results(
        spark, output_dir, settings=lambda: settings
    )["settings"].first()
    if stored_airport != airport:
        raise ValueError(
            f"{output_dir} holds a study of {stored_airport}, not of {airport}"
        )


def _load_or_train_study(
    departures: DataFrame, airport: str, model_path: str
) -> AirportStudy:
    """Build the study from the saved model, training it first if it does not exist.

    The model is persisted so that a resumed study scores with the same model it evaluated.
    """
    spark = departures.sparkSession
    training_set = TrainingSet.of(split_examples(departures, "line_id"))
    if not exists(spark, model_path):
        train_delay_model(training_set).save(spark, model_path)
    return AirportStudy(airport, training_set, LinearModel.load(spark, model_path))
