"""Joins between flight metrics and the airport directory.

Flights are always aggregated to one row per airport or route first, which avoids join key skew.
Codes are matched exactly, and empty codes never match. Duplicate codes in the directory fan out
the join unless a function documents otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, min_by, struct, when, zeroifnull

from offblock.functions import delay
from offblock.functions.geo import great_circle_miles
from offblock.operators.cleaning import DEFAULT_AIRPORT, is_complete
from offblock.operators.summaries import sum_by_airport


def filter_airports_with_code(airports: DataFrame) -> DataFrame:
    """Return airports with a non-empty IATA code."""
    return airports.filter(col("iata") != "")


def get_primary_coordinates(airports: DataFrame) -> DataFrame:
    """Return ``lat`` and ``lng`` per ``iata`` code from the row with the lowest airport ID."""
    position = min_by(struct("lat", "lng"), "airport_id").alias("position")
    return (
        filter_airports_with_code(airports)
        .groupBy("iata")
        .agg(position)
        .select("iata", "position.*")
    )


def _count_directory_entries(
    airports: DataFrame, code_col: str, count_col: str
) -> DataFrame:
    """Count directory rows per IATA code, using the given output column names."""
    return (
        filter_airports_with_code(airports)
        .groupBy("iata")
        .count()
        .toDF(code_col, count_col)
    )


def join_airports(origin_stats: DataFrame, airports: DataFrame) -> DataFrame:
    """Join all directory columns to each origin, dropping unmatched origins."""
    return origin_stats.join(
        filter_airports_with_code(airports), col("origin") == col("iata")
    )


def join_route_endpoint(
    routes: DataFrame,
    airports: DataFrame,
    endpoint: str,
    columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join directory columns on ``endpoint`` ('origin' or 'dest'), prefixed with its name."""
    renamed = filter_airports_with_code(airports).select(
        col("iata").alias(endpoint),
        *(col(name).alias(f"{endpoint}_{name}") for name in columns),
    )
    return routes.join(renamed, endpoint, how)


def route_endpoints(
    routes: DataFrame,
    airports: DataFrame,
    columns: Sequence[str] = ("airport_id", "lat", "lng"),
    how: str = "inner",
) -> DataFrame:
    """Join directory columns for both endpoints of each route, such as ``origin_lat``."""
    with_origin = join_route_endpoint(routes, airports, "origin", columns, how)
    return join_route_endpoint(with_origin, airports, "dest", columns, how)


def check_code_coverage(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return traffic and directory match status (missing, matched or ambiguous) per code in use."""
    routes = flights.groupBy("origin", "dest").count()
    traffic = sum_by_airport(
        routes, "count", origin="num_departures", dest="num_arrivals"
    )
    matches = col("directory_rows")
    status = (
        when(matches == 0, "missing")
        .when(matches == 1, "matched")
        .otherwise("ambiguous")
    )
    return (
        traffic.join(
            _count_directory_entries(airports, "airport_code", "directory_rows"),
            "airport_code",
            "left",
        )
        .fillna({"directory_rows": 0})
        .withColumn("match_status", status)
    )


def check_route_distances(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return recorded distance statistics and the great-circle distance for each route."""
    routes = flights.groupBy("origin", "dest").agg(
        delay.num_flights("traffic"),
        F.min("distance").alias("min_distance"),
        F.max("distance").alias("max_distance"),
        avg("distance").alias("avg_distance"),
    )
    with_coords = route_endpoints(
        routes, get_primary_coordinates(airports), ("lng", "lat"), "left"
    )
    miles = great_circle_miles(
        *map(col, ("origin_lng", "origin_lat", "dest_lng", "dest_lat"))
    )
    return with_coords.select(*routes.columns, miles.alias("great_circle_miles"))


def count_rows_by_stage(
    raw_flights: DataFrame, airports: DataFrame, airport: str = DEFAULT_AIRPORT
) -> DataFrame:
    """Return one row of record counts for the raw archive, after cleaning and after both joins.

    The archive is scanned once: incomplete records are grouped under a null route, and each join's
    row count is derived from the number of directory entries per code.
    """
    complete = is_complete()
    routes = raw_flights.groupBy(
        [
            when(complete, col(endpoint)).alias(endpoint)
            for endpoint in ("origin", "dest")
        ]
    ).count()
    origins = (
        routes.join(
            _count_directory_entries(airports, "dest", "dest_rows"), "dest", "left"
        )
        .groupBy("origin")
        .agg(
            F.sum("count").alias("flights"),
            F.count("dest").alias("routes"),
            F.sum("dest_rows").alias("dest_rows"),
        )
        .join(
            _count_directory_entries(airports, "origin", "origin_rows"),
            "origin",
            "left",
        )
    )
    num_flights = col("flights")
    counts = {
        "stored_rows": num_flights,
        "complete_flights": when(isnotnull("origin"), num_flights),
        f"{airport.lower()}_flights": when(col("origin") == airport, num_flights),
        "num_origins": isnotnull("origin").cast("bigint"),
        "num_routes": col("routes"),
        "located_origins": col("origin_rows"),
        "located_routes": col("origin_rows") * col("dest_rows"),
    }
    matched_traffic = when(isnotnull("origin_rows"), num_flights)
    return origins.agg(
        *(zeroifnull(F.sum(count)).alias(name) for name, count in counts.items()),
        (F.max(matched_traffic) - F.min(matched_traffic)).alias("traffic_range"),
    )
