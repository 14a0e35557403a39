"""Flight filters and derived columns shared across analyses."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from offblock.functions.clock import hour_of_day
from offblock.functions.delay import DELAY_THRESHOLD_MINUTES, is_delayed
from offblock.schemas import FLIGHT_FIELDS

DEFAULT_AIRPORT = "JFK"

# Columns included in an airport's departure listing.
DEPARTURE_DETAIL_COLUMNS = (
    "arr_time",
    "crs_arr_time",
    "crs_dep_time",
    "day_of_week",
    "day_of_month",
    "dep_delay",
    "dep_time",
    "dest",
)


def is_complete(columns: Iterable[str] = tuple(FLIGHT_FIELDS)) -> Column:
    """Check that no column is null. Unlike ``dropna``, this supports Parquet predicate pushdown."""
    return expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def complete_flights(flights: DataFrame) -> DataFrame:
    """Drop cancelled, diverted and otherwise incomplete flights; the aircraft may be unknown."""
    return flights.filter(is_complete())


def filter_by_origin(flights: DataFrame, origin: str = DEFAULT_AIRPORT) -> DataFrame:
    """Return flights departing from ``origin``. Matching is case- and whitespace-sensitive."""
    return flights.filter(col("origin") == origin)


def filter_delayed(
    flights: DataFrame, threshold: int = DELAY_THRESHOLD_MINUTES
) -> DataFrame:
    """Return flights that departed more than ``threshold`` minutes late."""
    return flights.filter(is_delayed(threshold))


def label_delayed(
    flights: DataFrame, threshold: int = DELAY_THRESHOLD_MINUTES
) -> DataFrame:
    """Add ``dep_delayed``; a delay of exactly ``threshold`` minutes still counts as on time."""
    return flights.withColumn("dep_delayed", is_delayed(threshold))


def with_departure_hour(flights: DataFrame) -> DataFrame:
    """Add ``dep_hour``, the hour of the scheduled departure."""
    return flights.withColumn("dep_hour", hour_of_day(col("crs_dep_time")))


def select_departure_details(flights: DataFrame, key: str = "flight_id") -> DataFrame:
    """Select each flight's key, times, delay and destination."""
    return flights.select(key, *DEPARTURE_DETAIL_COLUMNS)
