"""Input readers and model builders shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from offblock.models.features import (
    FeatureSpace,
    labeled_examples,
    aggregate_duplicates,
)
from offblock.models.linear import LinearModel
from offblock.models.scenarios import route_distances
from offblock.operators.cleaning import complete_flights, filter_by_origin
from offblock.operators.parsing import ingest_flights, parse_airports
from offblock.sources.tables import read_table
from offblock.workspace import checkpoint


def read_archived_flights(
    spark: SparkSession, data_dir: str, airport: str | None = None
) -> DataFrame:
    """Read complete flights from the archive, optionally filtered by origin ``airport``."""
    flights = complete_flights(read_table(spark, data_dir, "flights"))
    return flights if airport is None else filter_by_origin(flights, airport)


def read_raw_flights(
    spark: SparkSession, data_dir: str, airport: str | None = None
) -> DataFrame:
    """Parse valid flights from the raw files, optionally filtered by origin ``airport``."""
    return ingest_flights(read_table(spark, data_dir, "flight_lines"), airport)


def read_raw_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse airports from the raw airport file."""
    return parse_airports(read_table(spark, data_dir, "airport_lines"))


def build_fixed_model_and_examples(
    spark: SparkSession, data_dir: str, airport: str, weights: Sequence[float] | None
) -> tuple[LinearModel, DataFrame]:
    """Return a fixed-weight model for an airport's features, and its labelled examples."""
    examples = labeled_examples(read_archived_flights(spark, data_dir, airport))
    return LinearModel.given(FeatureSpace.fit(examples), weights), examples


def build_fixed_model_and_distances(
    spark: SparkSession, data_dir: str, airport: str, weights: Sequence[float] | None
) -> tuple[LinearModel, DataFrame]:
    """Return an airport's fixed-weight model and route distances, scanning the archive once."""
    examples = labeled_examples(read_archived_flights(spark, data_dir, airport))
    routes = checkpoint(aggregate_duplicates(examples, ["origin", "dest", "distance"]))
    return LinearModel.given(FeatureSpace.fit(routes), weights), route_distances(routes)
