"""Graph analysis jobs for the route network."""

from pyspark.sql import DataFrame, SparkSession

from offblock.operators import network
from offblock.operators.cleaning import DEFAULT_AIRPORT
from offblock.plans.inputs import read_archived_flights


def airport_delay_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by PageRank over inbound delayed traffic.

    Returns one row per airport with its PageRank after 20 iterations; the ranks sum to 1.
    """
    return network.compute_delay_centrality(read_archived_flights(spark, data_dir))


def fewest_legs_between_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum number of legs from each airport to every reachable airport.

    Returns one row per origin and reachable airport. Schedules are ignored, and ties for the first
    stop are broken by lowest airport code.
    """
    return network.find_fewest_legs(read_archived_flights(spark, data_dir))


def least_delay_paths(
    spark: SparkSession, data_dir: str, airport: str = DEFAULT_AIRPORT
) -> DataFrame:
    """Find the shortest paths from one airport to all others, weighted by expected delay.

    Returns one row per airport, with nulls if it is unreachable. Follow ``prev_airport`` back to
    the source to reconstruct a path.
    """
    return network.find_least_delay_paths(
        read_archived_flights(spark, data_dir), airport
    )


def delayed_route_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's connected components of airports linked by chronically delayed routes.

    Returns one row per month and airport on a route whose mean delay exceeds 15 minutes.
    """
    return network.find_delayed_route_clusters(read_archived_flights(spark, data_dir))
