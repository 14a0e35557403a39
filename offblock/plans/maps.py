"""Jobs that build the datasets for delay maps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from offblock.operators import directory, maps, summaries
from offblock.plans.inputs import (
    read_archived_flights,
    read_raw_airports,
    read_raw_flights,
)
from offblock.schemas import AIRPORT_FIELDS
from offblock.sources.tables import read_table

# The default flight count threshold for a map label, plus lower ones for smaller extracts.
LABEL_THRESHOLDS = (maps.LABEL_MIN_FLIGHTS, 6000, 600, 60)


def _get_origin_stats_with_airports(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ()
) -> DataFrame:
    origin_stats = summaries.compute_origin_stats(
        read_archived_flights(spark, data_dir), by
    )
    return directory.join_airports(
        origin_stats, read_table(spark, data_dir, "airports")
    )


def airport_delay_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's position, marker size, delay severity and label from raw files.

    Returns one row per line of the airport file whose code has departures. The score, from 0 to 1,
    measures mean delay relative to the other airports; it is not a probability.
    """
    return maps.build_airport_map(
        read_raw_flights(spark, data_dir), read_raw_airports(spark, data_dir)
    )


def route_delay_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's endpoints and delay severity from raw files.

    A route is dropped if an endpoint is missing from the airport file, and duplicated if an
    endpoint is listed twice. Positions are in metres from the map's lower left corner.
    """
    return maps.build_route_map(
        read_raw_flights(spark, data_dir), read_raw_airports(spark, data_dir)
    )


def airport_delay_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each origin's traffic and mean delay with all airport directory fields.

    Returns one row per directory entry whose code has departures.
    """
    return _get_origin_stats_with_airports(spark, data_dir).select(
        *AIRPORT_FIELDS, "num_flights", "avg_delay"
    )


def route_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each route's traffic and mean delay with its origin and destination coordinates.

    Returns one row per route and pair of matching directory entries.
    """
    route_stats = summaries.compute_route_stats(read_archived_flights(spark, data_dir))
    return directory.route_endpoints(
        route_stats, read_table(spark, data_dir, "airports")
    ).select(
        "origin_airport_id",
        "dest_airport_id",
        "origin",
        "origin_lat",
        "origin_lng",
        "dest",
        "dest_lat",
        "dest_lng",
        "traffic",
        "avg_delay",
    )


def busy_airports(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = LABEL_THRESHOLDS
) -> DataFrame:
    """Find the airports with enough departures for a map label at each threshold.

    The departure count must be strictly greater than the threshold. HNL is outside the map bounds
    and is always excluded.
    """
    return maps.find_busy_airports(
        _get_origin_stats_with_airports(spark, data_dir), thresholds
    ).select("min_flights", "airport_id", "iata", "lat", "lng", "num_flights")


def monthly_airport_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the airport map's severity and marker size for each month.

    Scores are normalized within each month, so they show shifts between airports, not seasonality.
    """
    month_cols = ("flight_year", "flight_month")
    return maps.with_airport_delay_scores(
        _get_origin_stats_with_airports(spark, data_dir, month_cols), by=month_cols
    ).select(
        *month_cols,
        "airport_id",
        "origin",
        "num_flights",
        "avg_delay",
        "score",
        "color_bucket",
        "marker_size",
    )


def map_cell_delay(
    spark: SparkSession, data_dir: str, cell_metres: int = maps.CELL_METRES
) -> DataFrame:
    """Aggregate traffic and delay per grid cell for a regional heatmap.

    Returns one row per cell with departures. A duplicate airport code uses the position of the
    entry with the lowest airport ID.
    """
    airports = read_table(spark, data_dir, "airports")
    return maps.aggregate_map_cells(
        read_archived_flights(spark, data_dir), airports, cell_metres
    )
