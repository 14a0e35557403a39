"""Delay map projection and great-circle distances. Angles are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    least,
    lit,
    log,
    radians,
    sin,
    sqrt,
    tan,
    when,
)

# The map uses a spherical Mercator projection, clipped to the contiguous United States.
EARTH_RADIUS_METRES = 6_370_997.0
MAP_WEST, MAP_EAST = -130.0, -60.0
MAP_SOUTH, MAP_NORTH = 22.0, 50.0

METRES_PER_MILE = 1609.344


def mercator(lng: Column, lat: Column) -> tuple[Column, Column]:
    """Project a point to metres east and north of the map's lower left corner.

    Both are null if either coordinate is null or the latitude is at or beyond a pole.
    """

    def project_latitude(latitude: Column) -> Column:
        return log(tan(math.pi / 4 + radians(latitude) / 2))

    is_projectable = lng.isNotNull() & (F.abs(lat) < 90)
    x = EARTH_RADIUS_METRES * radians(lng - MAP_WEST)
    y = EARTH_RADIUS_METRES * (project_latitude(lat) - project_latitude(lit(MAP_SOUTH)))
    return when(is_projectable, x), when(is_projectable, y)


def is_within_map_bounds(lng: Column, lat: Column) -> Column:
    """Return whether the point is within the map's bounding box, inclusive."""
    return lng.between(MAP_WEST, MAP_EAST) & lat.between(MAP_SOUTH, MAP_NORTH)


def is_valid_coordinate(lng: Column, lat: Column) -> Column:
    """Return whether the longitude and latitude are within their valid ranges."""
    return lng.between(-180, 180) & lat.between(-90, 90)


def great_circle_miles(
    lng_a: Column, lat_a: Column, lng_b: Column, lat_b: Column
) -> Column:
    """Return the haversine distance in miles, or null if either point is invalid."""

    def haversine(degrees: Column) -> Column:
        return sin(radians(degrees) / 2) ** 2

    cos_lat_product = cos(radians(lat_a)) * cos(radians(lat_b))
    hav_angle = haversine(lat_b - lat_a) + cos_lat_product * haversine(lng_b - lng_a)
    central_angle = 2 * asin(sqrt(least(hav_angle, lit(1.0))))
    return when(
        is_valid_coordinate(lng_a, lat_a) & is_valid_coordinate(lng_b, lat_b),
        central_angle * EARTH_RADIUS_METRES / METRES_PER_MILE,
    )
