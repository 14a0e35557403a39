"""Feature engineering jobs for the delay model."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from offblock.models import features, scenarios
from offblock.models.features import FeatureSpace, labeled_examples
from offblock.operators.cleaning import (
    DEFAULT_AIRPORT,
    label_delayed,
    with_departure_hour,
)
from offblock.operators.statistics import compute_correlations
from offblock.plans.inputs import read_archived_flights
from offblock.sources.tables import read_table


def destination_index(
    spark: SparkSession, data_dir: str, airport: str = DEFAULT_AIRPORT
) -> DataFrame:
    """Index an airport's destinations by frequency, matching the model's feature encoding.

    The most frequent destination has index 0, and ties are broken by airport code.
    """
    return features.index_category(
        labeled_examples(read_archived_flights(spark, data_dir, airport))
    )


def flight_feature_vectors(
    spark: SparkSession, data_dir: str, airport: str = DEFAULT_AIRPORT
) -> DataFrame:
    """Build labelled, dense feature vectors for an airport's flights.

    Each vector holds year, month, day, weekday, hour and distance, then the one-hot destination.
    """
    examples = labeled_examples(read_archived_flights(spark, data_dir, airport))
    vectors = FeatureSpace.fit(examples).assemble(examples)
    return vectors.select(
        "flight_id",
        "dest_index",
        col("label").cast("double"),
        vector_to_array(col("features")).alias("features"),
    )


def network_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled, sparse feature vectors for all flights, also encoding the origin.

    The one-hot origin follows the one-hot destination. Only non-zero entries are listed.
    """
    examples = labeled_examples(read_archived_flights(spark, data_dir))
    feature_space = FeatureSpace.fit(examples, categories=("dest", "origin"))
    return feature_space.with_sparse_arrays(examples).select(
        "flight_id",
        col("label").cast("double"),
        lit(feature_space.size).alias("num_features"),
        "feature_slots",
        "feature_values",
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    airport: str = DEFAULT_AIRPORT,
    seed: int = features.DEFAULT_SEED,
) -> DataFrame:
    """Split an airport's flights deterministically into about 70% train and 30% test.

    The assignment depends only on the flight ID and the seed, and matches the training jobs.
    """
    flights = label_delayed(read_archived_flights(spark, data_dir, airport))
    split = features.train_test_split(flights, "flight_id", seed=seed)
    return split.select("flight_id", "dep_delayed", "split_name")


def feature_correlations(
    spark: SparkSession, data_dir: str, airport: str = DEFAULT_AIRPORT
) -> DataFrame:
    """Compute pairwise correlations among the numeric features and departure delay.

    Returns one row per pair of variables, to help identify uninformative or redundant features.
    """
    flights = with_departure_hour(read_archived_flights(spark, data_dir, airport))
    return compute_correlations(flights, [*features.NUMERIC_FEATURES, "dep_delay"])


def scenario_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich what-if scenarios on known routes with a distance, year and day.

    Covers all origins. Scenarios with a null month, weekday or hour are kept as they are.
    """
    distances = scenarios.route_distances(
        labeled_examples(read_archived_flights(spark, data_dir))
    )
    enriched = scenarios.lookup_distance(
        read_table(spark, data_dir, "scenarios"), distances
    )
    return enriched.select("scenario_id", "origin", "dest", *features.NUMERIC_FEATURES)
