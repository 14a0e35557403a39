"""Tables for the delay maps: the position, size, colour and label of each map element.

Severity scores are relative to the other airports or routes on the same map and are not weighted
by traffic, so they are computed after joining to the airport directory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, explode, floor, lit, struct

from offblock.functions import delay
from offblock.functions.geo import mercator, is_within_map_bounds
from offblock.functions.scores import score_bucket, sigmoid, summary_stats, zscore
from offblock.operators import directory, summaries
from offblock.workspace import checkpoint

# Rendering settings: the number of buckets in each colour scale, the marker size for an airport
# whose traffic equals the traffic range (max - min), and the criteria for labelling an airport.
AIRPORT_COLOR_STEPS = 20
ROUTE_COLOR_STEPS = 30
MARKER_SCALE = 4000.0
LABEL_MIN_FLIGHTS = 60_000
LABEL_EXCLUDED_AIRPORTS = ("HNL",)

CELL_METRES = 250_000


def with_peer_stats(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``peers``, a struct with the ``summary_stats`` of each column within each ``by`` group.

    Without ``by``, the statistics come from a scalar subquery, since a window would move all rows
    to one partition. The checkpoint prevents the subquery from aggregating the flights again.
    """
    window = Window.partitionBy(*by) if by else None
    peer_stats = struct(
        [summary_stats(column, window).alias(column) for column in columns]
    )
    if by:
        return df.withColumn("peers", peer_stats)
    df = checkpoint(df)
    return df.withColumn("peers", df.agg(peer_stats).scalar())


def _severity_columns(num_buckets: int) -> dict[str, Column]:
    score = sigmoid(zscore(col("avg_delay"), col("peers.avg_delay")))
    return {"score": score, "color_bucket": score_bucket(score, num_buckets)}


def with_airport_delay_scores(
    airport_stats: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``score``, ``color_bucket`` and ``marker_size``; each is null if its input is constant."""
    marker_size = MARKER_SCALE * col("num_flights") / col("peers.num_flights.range")
    return (
        with_peer_stats(airport_stats, ("avg_delay", "num_flights"), by)
        .withColumns(
            {**_severity_columns(AIRPORT_COLOR_STEPS), "marker_size": marker_size}
        )
        .drop("peers")
    )


def with_route_delay_scores(routes: DataFrame) -> DataFrame:
    """Add ``score`` and ``color_bucket``, null if all routes have the same mean delay."""
    routes_with_stats = with_peer_stats(routes, ("avg_delay",))
    return routes_with_stats.withColumns(_severity_columns(ROUTE_COLOR_STEPS)).drop(
        "peers"
    )


def _is_busy(min_flights: Column | int, exclude: Sequence[str]) -> Column:
    return (col("num_flights") > min_flights) & ~col("iata").isin(list(exclude))


def find_busy_airports(
    airport_stats: DataFrame,
    thresholds: Sequence[int] = (LABEL_MIN_FLIGHTS,),
    exclude: Sequence[str] = LABEL_EXCLUDED_AIRPORTS,
) -> DataFrame:
    """Return the airports to label, with one row per ``min_flights`` threshold exceeded."""
    min_flights = explode(lit(list(thresholds)).cast("array<bigint>"))
    return airport_stats.withColumn("min_flights", min_flights).filter(
        _is_busy(col("min_flights"), exclude)
    )


def _projected_coordinates(prefix: str = "") -> list[Column]:
    x, y = mercator(col(f"{prefix}lng"), col(f"{prefix}lat"))
    return [x.alias(f"{prefix}x"), y.alias(f"{prefix}y")]


def build_airport_map(flights: DataFrame, parsed_airports: DataFrame) -> DataFrame:
    """Build one marker per parsed airport record whose code has departures."""
    located_airports = directory.join_airports(
        summaries.compute_origin_stats(flights),
        parsed_airports.select("line_id", "iata", "airport_name", "lat", "lng"),
    )
    return with_airport_delay_scores(located_airports).select(
        col("line_id").alias("airport_line_id"),
        "origin",
        "airport_name",
        "lat",
        "lng",
        "num_flights",
        "avg_delay",
        "score",
        "color_bucket",
        "marker_size",
        *_projected_coordinates(),
        _is_busy(LABEL_MIN_FLIGHTS, LABEL_EXCLUDED_AIRPORTS).alias("labelled"),
    )


def build_route_map(flights: DataFrame, parsed_airports: DataFrame) -> DataFrame:
    """Build one line segment per route and pair of airport records matching its endpoints."""
    routes = summaries.compute_route_stats(flights).drop("avg_distance")
    located_routes = directory.route_endpoints(
        routes, parsed_airports, ("line_id", "lat", "lng")
    )
    return with_route_delay_scores(located_routes).select(
        "origin_line_id",
        "dest_line_id",
        "origin",
        "dest",
        "traffic",
        "avg_delay",
        "score",
        "color_bucket",
        *_projected_coordinates("origin_"),
        *_projected_coordinates("dest_"),
    )


def aggregate_map_cells(
    flights: DataFrame, airports: DataFrame, cell_metres: int = CELL_METRES
) -> DataFrame:
    """Aggregate traffic and delay per grid cell, excluding origins outside the map bounds."""
    lng, lat = col("lng"), col("lat")
    x, y = mercator(lng, lat)
    origin_stats = flights.groupBy("origin").agg(*delay.partial_delay_aggregates())
    airports_in_bounds = directory.get_primary_coordinates(airports).filter(
        is_within_map_bounds(lng, lat)
    )
    return (
        directory.join_airports(origin_stats, airports_in_bounds)
        .groupBy(
            floor(x / cell_metres).cast("int").alias("cell_x"),
            floor(y / cell_metres).cast("int").alias("cell_y"),
        )
        .agg(count("*").alias("num_airports"), *delay.final_delay_aggregates())
    )
