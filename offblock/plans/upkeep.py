"""Table maintenance and data quality jobs."""

from pyspark.sql import DataFrame, SparkSession

from offblock.operators import directory, quality
from offblock.operators.cleaning import DEFAULT_AIRPORT
from offblock.plans.inputs import read_archived_flights, read_raw_airports
from offblock.sources.tables import read_table
from offblock.stores.airports import AirportDirectory
from offblock.stores.archive import FlightArchive, RouteSummary
from offblock.workspace import new_scratch_path


def merge_flight_corrections(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge corrections, late-arriving flights and withdrawals into a stored copy of the archive.

    The latest correction overwrites the whole record, including nulls. Returns the merged archive.
    """
    archive = FlightArchive(
        read_table(spark, data_dir, "flights"),
        folder or new_scratch_path(spark, "archive"),
    )
    archive.merge(read_table(spark, data_dir, "flight_corrections"))
    return archive.flights()


def refresh_route_summary(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Apply corrections to a stored route summary and report flight counts before and after.

    A correction can move a flight to another route or make its record complete or incomplete. A
    route that loses all its flights is retained with null means.
    """
    summary = RouteSummary(
        read_table(spark, data_dir, "flights"),
        folder or new_scratch_path(spark, "route-summary"),
    )
    summary.refresh(read_table(spark, data_dir, "flight_corrections"))
    return summary.routes()


def refresh_airport_directory(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the airport file into a stored copy of the directory and report the changes.

    Returns one row per airport id in either source. Airports missing from the file are retained.
    """
    airport_directory = AirportDirectory(
        read_table(spark, data_dir, "airports"),
        folder or new_scratch_path(spark, "airports"),
    )
    airport_directory.upsert(read_raw_airports(spark, data_dir))
    return airport_directory.airports()


def flight_plausibility_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complete flights with invalid dates, times, codes or distances.

    Cleaning only checks for nulls, so these flights are included in every report. Returns one row
    per check, with the lowest failing id as an example.
    """
    return quality.run_plausibility_checks(read_archived_flights(spark, data_dir))


def duplicate_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate flights, which are counted more than once in every statistic.

    Returns one row per duplicate group, including incomplete records.
    """
    return quality.find_duplicate_groups(read_table(spark, data_dir, "flights"))


def cleaning_loss_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the records and delays dropped by cleaning, per carrier and month.

    Each record falls in one category: never departed, never arrived, otherwise incomplete, or kept.
    """
    return quality.summarize_dropped_records(read_table(spark, data_dir, "flights"))


def airport_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report airport codes that the map joins would drop or duplicate, and the affected flights.

    Returns one row per code in use, with its directory status: 'missing', 'matched' or 'ambiguous'.
    """
    airports = read_table(spark, data_dir, "airports")
    return directory.check_code_coverage(
        read_archived_flights(spark, data_dir), airports
    )


def route_distance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recorded and great-circle distances to detect incorrect distances or coordinates.

    Returns one row per route. The great-circle distance is null if either airport lacks valid
    coordinates.
    """
    airports = read_table(spark, data_dir, "airports")
    return directory.check_route_distances(
        read_archived_flights(spark, data_dir), airports
    )


def study_table_sizes(
    spark: SparkSession, data_dir: str, airport: str = DEFAULT_AIRPORT
) -> DataFrame:
    """Report row counts after cleaning, filtering and airport joins, and the map's traffic range.

    Returns a single row for reconciling the other results with the archive.
    """
    flights, airports = (
        read_table(spark, data_dir, name) for name in ("flights", "airports")
    )
    return directory.count_rows_by_stage(flights, airports, airport)
