"""Jobs that analyze delay distributions, trends and causes."""

from pyspark.sql import DataFrame, SparkSession

from offblock.folders import write_parquet
from offblock.operators import (
    connections,
    operations,
    rotations,
    sketches,
    statistics,
    trends,
)
from offblock.plans.inputs import read_archived_flights
from offblock.sources.tables import read_table
from offblock.workspace import new_scratch_path


def delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact delay percentiles per airport, which are robust to outliers.

    Returns one row per origin with the minimum, maximum, median, and 90th and 99th percentiles.
    """
    return statistics.delay_percentiles(read_archived_flights(spark, data_dir))


def route_delay_outliers(
    spark: SparkSession, data_dir: str, min_z: float = statistics.OUTLIER_Z
) -> DataFrame:
    """Find flights whose delay is an outlier for their route.

    An outlier is more than ``min_z`` standard deviations from the route's mean, late or early.
    """
    return statistics.find_route_outliers(read_archived_flights(spark, data_dir), min_z)


def monday_morning_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test per airport whether Monday mornings have more delay than other weekday mornings.

    A t-statistic above about 2 indicates that they do. It is null when there is insufficient data.
    """
    return statistics.monday_morning_effect(read_archived_flights(spark, data_dir))


def hourly_delay_buildup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how delay accumulates over the day at each airport.

    Returns one row per origin and scheduled hour, with the previous hour's mean and the cumulative
    mean for comparison.
    """
    return trends.compute_hourly_buildup(read_archived_flights(spark, data_dir))


def daily_delay_trend(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Compute each airport's daily delay with a moving average.

    Returns one row per origin and valid date with flights. The average is weighted by flight count.
    """
    return trends.compute_daily_trend(read_archived_flights(spark, data_dir), days)


def disruption_spells(
    spark: SparkSession, data_dir: str, min_z: float = trends.DISRUPTION_Z
) -> DataFrame:
    """Find periods in which an airport's delay was far above its baseline.

    A day is disrupted if its mean delay is more than ``min_z`` standard deviations above the
    airport's average daily mean. Returns one row per run of consecutive disrupted days.
    """
    return trends.disruption_spells(read_archived_flights(spark, data_dir), min_z)


def congestion_and_delay(
    spark: SparkSession, data_dir: str, reach_minutes: int = 30
) -> DataFrame:
    """Aggregate delay by the number of other departures scheduled around the same time.

    Returns one row per origin and number of other departures within ``reach_minutes``. The window
    can span midnight.
    """
    return trends.compute_delay_by_congestion(
        read_archived_flights(spark, data_dir), reach_minutes
    )


def aircraft_knock_on_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each delayed flight to the first leg in its aircraft's chain of delays.

    Returns one row per delayed flight with a known aircraft. ``root_origin`` identifies the airport
    that the delay propagated from.
    """
    return rotations.trace_knock_on_delays(read_archived_flights(spark, data_dir))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often delays cause missed same-carrier connections.

    Returns one row per airport, carrier and half-hour bucket of scheduled layover, from 30 to 179
    minutes. A connection is missed if the actual layover is under 30 minutes.
    """
    return connections.missed_connections(read_archived_flights(spark, data_dir))


def delay_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum delay minutes by airport and reported cause from raw files."""
    return operations.summarize_delay_causes(
        read_table(spark, data_dir, "flight_lines")
    )


def arrival_delay_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the departure delay recovered before arrival per route from raw files."""
    return operations.summarize_delay_recovery(
        read_table(spark, data_dir, "flight_lines")
    )


def carrier_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancellations and diversions per carrier from raw files; delay metrics omit these."""
    return operations.summarize_cancellations(
        read_table(spark, data_dir, "flight_lines")
    )


def approx_route_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each route's median and tail delay, with a relative rank error up to 0.2%.

    Each estimate is a delay value observed on the route.
    """
    return sketches.estimate_route_quantiles(read_archived_flights(spark, data_dir))


def approx_distinct_aircraft(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Estimate distinct delayed aircraft per origin, monthly and overall, from stored sketches.

    The overall row has a null year and month. It merges the monthly sketches in ``folder``, so an
    aircraft seen in several months is counted once without rescanning the flights.
    """
    monthly_sketches = sketches.build_late_aircraft_sketches(
        read_archived_flights(spark, data_dir)
    )
    return sketches.estimate_late_aircraft_counts(
        write_parquet(monthly_sketches, folder or new_scratch_path(spark, "aircraft"))
    )


def approx_frequent_delayed_services(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the carrier routes with the most delayed departures.

    Returns one row per carrier and route with at least ``min_share`` of all delayed flights.
    """
    return sketches.find_frequent_delayed_services(
        read_archived_flights(spark, data_dir), min_share
    )
