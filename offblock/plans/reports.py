"""Summary and ranking report jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from offblock.functions.delay import DELAY_THRESHOLD_MINUTES
from offblock.operators import adhoc, rankings, summaries
from offblock.operators.cleaning import DEFAULT_AIRPORT, select_departure_details
from offblock.plans.inputs import read_archived_flights, read_raw_flights
from offblock.sources.tables import read_table

CARRIER_MONTH_SQL = f"""
    SELECT carrier, flight_month, count(*) AS num_delayed, avg(dep_delay) AS avg_delay
    FROM {adhoc.AIRPORT_VIEW}
    WHERE dep_delay > :threshold
    GROUP BY carrier, flight_month
"""


def origin_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flight count and mean delay per origin, including origins not in the directory.

    The mean is over all complete flights, so early departures lower it.
    """
    return summaries.compute_origin_stats(read_archived_flights(spark, data_dir))


def route_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flight count, mean distance and mean delay per route.

    Routes are directional: A to B and B to A are aggregated separately.
    """
    return summaries.compute_route_stats(read_archived_flights(spark, data_dir))


def origin_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the destinations served from each airport.

    Returns one row per origin, with a sorted list of destination codes.
    """
    return summaries.list_destinations(read_archived_flights(spark, data_dir))


def origin_departure_details(
    spark: SparkSession, data_dir: str, airport: str = DEFAULT_AIRPORT
) -> DataFrame:
    """Return one airport's departures with their times, delay and destination."""
    return select_departure_details(read_archived_flights(spark, data_dir, airport))


def carrier_month_report(
    spark: SparkSession,
    data_dir: str,
    airport: str = DEFAULT_AIRPORT,
    carriers: Sequence[str] = summaries.REPORTED_CARRIERS,
) -> DataFrame:
    """Compute one airport's mean departure delay by month and carrier from raw files.

    Pivots to one row per month with delays and one column per carrier, ready for a bar chart.
    Means exclude on-time flights, and cells with no delayed flights are null.
    """
    stats = summaries.aggregate_carrier_month_delay(
        read_raw_flights(spark, data_dir, airport)
    )
    return summaries.pivot_carrier_month_delay(stats, carriers)


def weekday_hour_heatmap(
    spark: SparkSession, data_dir: str, airport: str = DEFAULT_AIRPORT
) -> DataFrame:
    """Compute one airport's mean departure delay by weekday and hour from raw files.

    Pivots to one row per weekday with delays and the columns ``h00`` to ``h24``. Means exclude
    on-time flights, and cells with no delayed flights are null.
    """
    stats = summaries.aggregate_weekday_hour_delay(
        read_raw_flights(spark, data_dir, airport)
    )
    return summaries.pivot_weekday_hour_delay(stats)


def weekday_hour_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate every airport's delayed flights by weekday and hour, in long format.

    Returns one row per origin, weekday and hour that has delayed flights.
    """
    return summaries.aggregate_weekday_hour_delay(
        read_archived_flights(spark, data_dir), by=["origin"]
    )


def delay_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a delay cube over airport, carrier and month for drill-down analysis.

    Rolled-up dimensions are null, and ``total_level`` 7 marks the grand total.
    """
    return summaries.build_delay_cube(read_archived_flights(spark, data_dir))


def year_over_year_delay(
    spark: SparkSession, data_dir: str, first_year: int = 2007
) -> DataFrame:
    """Compare route traffic and delay year over year, flagging routes that opened or closed.

    Returns one row per route flown in either year. Column names include the year.
    """
    return summaries.compare_year_over_year(
        read_archived_flights(spark, data_dir), first_year, first_year + 1
    )


def carrier_month_delay_sql(
    spark: SparkSession, data_dir: str, airport: str = DEFAULT_AIRPORT
) -> DataFrame:
    """Register the flight views and query monthly delays per carrier with Spark SQL.

    The ``complete_flights`` and ``airport_flights`` views remain registered in the session.
    """
    adhoc.register_flight_views(read_archived_flights(spark, data_dir), airport)
    return spark.sql(CARRIER_MONTH_SQL, args={"threshold": DELAY_THRESHOLD_MINUTES})


def _scheduled_hour(hhmm: int | None) -> int | None:
    return None if hhmm is None else int(f"{hhmm:04d}"[:2])


def hour_by_user_function(
    spark: SparkSession,
    data_dir: str,
    function: Callable[[int | None], object] = _scheduled_hour,
    return_type: str = "int",
) -> DataFrame:
    """Apply ``function`` as a UDF to extract each stored flight's scheduled departure hour.

    The default function matches the built-in ``hour_of_day`` used by the other jobs.
    """
    scheduled_times = read_table(spark, data_dir, "flights").select(
        "flight_id", "crs_dep_time"
    )
    return adhoc.apply_udf(
        scheduled_times, function, return_type, "crs_dep_time", "dep_hour"
    )


def most_delayed_airports(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` airports by mean departure delay.

    No minimum flight count is applied, so interpret the mean alongside ``num_flights``.
    """
    return rankings.get_most_delayed_airports(
        read_archived_flights(spark, data_dir), count
    )


def most_delayed_routes(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the top ``count`` routes per origin by mean departure delay.

    Each row includes the origin's mean, to distinguish route-specific from airport-wide delays.
    """
    return rankings.most_delayed_routes(read_archived_flights(spark, data_dir), count)


def worst_departures(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the top ``count`` flights per origin by departure delay.

    Ties are broken by the lower flight id, so the result is deterministic.
    """
    return rankings.worst_departures(read_archived_flights(spark, data_dir), count)


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers by on-time performance, with the expected delay for where and when they fly.

    Returns one row per carrier. The lowest delay rate gets rank 1, and ties share a rank.
    """
    return rankings.carrier_scorecard(read_archived_flights(spark, data_dir))


def best_carrier_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most punctual carrier and the runner-up for each route with multiple carriers.

    Carriers are ordered by mean delay, then by descending flight count, then by code.
    """
    return rankings.get_best_carriers(read_archived_flights(spark, data_dir))
