"""Incremental streaming jobs.

Each job streams all available data from its input table and returns the stored output. Rerunning
with the same ``folder`` processes only the files that have arrived since the previous run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from offblock.operators.cleaning import DEFAULT_AIRPORT
from offblock.plans.inputs import (
    read_archived_flights,
    build_fixed_model_and_examples,
    build_fixed_model_and_distances,
)
from offblock.sources.tables import read_table, stream_table
from offblock.streaming.departures import (
    AirportScoresJob,
    DelayEpisodesJob,
    HourlyWindowsJob,
)
from offblock.streaming.records import LatestCorrectionsJob, LineIngestionJob
from offblock.streaming.retraining import ModelRetrainingJob
from offblock.streaming.scoring import ModelAccuracyJob, ScenarioScoringJob
from offblock.workspace import new_scratch_path


def stream_ingest_flight_lines(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Append valid flights to a table as lines arrive, and quarantine rejected lines.

    Produces the same rows as the batch job ``ingest_flight_files``.
    """
    job = LineIngestionJob(spark, folder or new_scratch_path(spark, "line-ingestion"))
    return job.catch_up(stream_table(spark, data_dir, "flight_lines"))


def stream_flight_corrections(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain the latest version of each corrected flight from out-of-order corrections.

    Returns one row per flight with its latest correction, which may be a withdrawal, and its
    correction count.
    """
    job = LatestCorrectionsJob(
        spark, folder or new_scratch_path(spark, "current-corrections")
    )
    return job.catch_up(stream_table(spark, data_dir, "flight_corrections")).select(
        "flight_id",
        "correction_id",
        "issued_at",
        "withdrawn",
        "carrier",
        "origin",
        "dest",
        "dep_delay",
        "num_corrections",
    )


def stream_airport_delay_scores(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute the airport map's traffic, mean delay and severity from the departure feed.

    Returns one row per directory entry whose code has reports. Each report is counted exactly once,
    however late it arrives.
    """
    airports = read_table(spark, data_dir, "airports")
    job = AirportScoresJob(
        spark, folder or new_scratch_path(spark, "airport-scores"), airports
    )
    return job.catch_up(stream_table(spark, data_dir, "departure_reports"))


def stream_hourly_delay_windows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Aggregate departures and delay per airport in hourly windows.

    Returns one row per origin and UTC hour of actual departure, including the current hour. Reports
    that arrive over six hours late are set aside as late data.
    """
    job = HourlyWindowsJob(spark, folder or new_scratch_path(spark, "hourly-windows"))
    return job.catch_up(stream_table(spark, data_dir, "departure_reports"))


def stream_delay_episodes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sessionize each airport's delayed departures with a maximum gap of 30 minutes.

    Returns one row per session, including single-report and open sessions. On-time flights do not
    close a session.
    """
    job = DelayEpisodesJob(spark, folder or new_scratch_path(spark, "delay-episodes"))
    return job.catch_up(stream_table(spark, data_dir, "departure_reports"))


def stream_scenario_scoring(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    airport: str = DEFAULT_AIRPORT,
    weights: Sequence[float] | None = None,
) -> DataFrame:
    """Score what-if scenarios with fixed weights, storing exactly one result for each.

    Each scenario is either 'scored' or rejected as 'incomplete' or 'unknown_route'.
    """
    model, distances = build_fixed_model_and_distances(
        spark, data_dir, airport, weights
    )
    job = ScenarioScoringJob(
        spark, folder or new_scratch_path(spark, "scenario-answers"), model, distances
    )
    return job.catch_up(stream_table(spark, data_dir, "scenarios"))


def stream_model_accuracy(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    airport: str = DEFAULT_AIRPORT,
    weights: Sequence[float] | None = None,
) -> DataFrame:
    """Compute a fixed-weight model's daily confusion matrix and accuracy on the departure feed.

    Returns one row per UTC date. ``num_unseen`` counts reports whose destination has no weight.
    """
    model, _ = build_fixed_model_and_examples(spark, data_dir, airport, weights)
    job = ModelAccuracyJob(
        spark, folder or new_scratch_path(spark, "model-accuracy"), model, airport
    )
    return job.catch_up(stream_table(spark, data_dir, "departure_reports"))


def stream_model_retraining(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    airport: str = DEFAULT_AIRPORT,
) -> DataFrame:
    """Score reports with a saved model, retrain on them, and return the predictions.

    The initial model is fitted on the archive. Returns one row per complete report from the
    airport. Each is scored before it is used for training, so the evaluation has no label leakage.
    """
    folder = folder or new_scratch_path(spark, "model-retraining")
    job = ModelRetrainingJob(
        spark, folder, read_archived_flights(spark, data_dir), airport
    )
    return job.catch_up(stream_table(spark, data_dir, "departure_reports"))
