"""Traffic and delay aggregations by airport, route, carrier and time. All expect complete flights.

Each is a single pass with partial aggregation before the shuffle, so hub airports do not cause
skew and downstream steps process one row per group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    grouping_id,
    lit,
    size,
    sort_array,
    try_divide,
    when,
)

from offblock.functions import delay
from offblock.operators.cleaning import filter_delayed, with_departure_hour

REPORTED_CARRIERS = ("AA", "UA", "US")
REPORTED_HOURS = range(25)


def get_table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the ``num_rows`` and ``num_columns`` of any DataFrame."""
    return df.agg(
        count("*").alias("num_rows"), lit(len(df.columns)).alias("num_columns")
    )


def compute_origin_stats(flights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``num_flights`` and ``avg_delay`` per origin and ``by`` group."""
    return flights.groupBy(*by, "origin").agg(delay.num_flights(), delay.avg_delay())


def compute_route_stats(flights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``traffic``, ``avg_distance`` and ``avg_delay`` per route and ``by`` group."""
    return flights.groupBy(*by, "origin", "dest").agg(
        delay.num_flights("traffic"),
        avg("distance").alias("avg_distance"),
        delay.avg_delay(),
    )


def sum_by_airport(routes: DataFrame, column: str, **aliases: str) -> DataFrame:
    """Sum a route column per ``airport_code``, separately for outbound and inbound routes.

    The keyword arguments ``origin`` and ``dest`` name the outbound and inbound sum columns.
    """
    endpoints = routes.unpivot(column, ["origin", "dest"], "end", "airport_code")
    return endpoints.groupBy("airport_code").agg(
        *(
            F.sum(when(col("end") == endpoint, col(column)).otherwise(0)).alias(alias)
            for endpoint, alias in aliases.items()
        )
    )


def list_destinations(flights: DataFrame) -> DataFrame:
    """Collect a sorted list of destinations per origin, deduplicating routes first."""
    return (
        flights.select("origin", "dest")
        .distinct()
        .groupBy("origin")
        .agg(sort_array(collect_list("dest")).alias("destinations"))
        .withColumn("num_destinations", size("destinations"))
    )


def _aggregate_delayed_flights(flights: DataFrame, *keys: str) -> DataFrame:
    delayed = filter_delayed(flights)
    return delayed.groupBy(*keys).agg(
        delay.num_flights("num_delayed"), delay.avg_delay()
    )


def aggregate_carrier_month_delay(flights: DataFrame) -> DataFrame:
    """Compute the count and mean delay of delayed flights per carrier and month, across years."""
    return _aggregate_delayed_flights(flights, "carrier", "flight_month")


def aggregate_weekday_hour_delay(
    flights: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count and mean delay of delayed flights per weekday and scheduled hour."""
    return _aggregate_delayed_flights(
        with_departure_hour(flights), *by, "day_of_week", "dep_hour"
    )


def pivot_carrier_month_delay(
    stats: DataFrame, carriers: Sequence[str] = REPORTED_CARRIERS
) -> DataFrame:
    """Pivot ``aggregate_carrier_month_delay`` to one row per month and one column per carrier.

    Column names are the lowercased ``carriers``, and missing values are null. A month in which only
    other carriers were delayed still gets a row.
    """
    pivoted = (
        stats.groupBy("flight_month").pivot("carrier", list(carriers)).max("avg_delay")
    )
    return pivoted.toDF("flight_month", *(carrier.lower() for carrier in carriers))


def pivot_weekday_hour_delay(
    stats: DataFrame, hours: Sequence[int] = REPORTED_HOURS
) -> DataFrame:
    """Pivot ``aggregate_weekday_hour_delay`` to weekday rows and columns ``h00`` to ``h24``."""
    pivoted = (
        stats.groupBy("day_of_week").pivot("dep_hour", list(hours)).max("avg_delay")
    )
    return pivoted.toDF("day_of_week", *(f"h{hour:02d}" for hour in hours))


def build_delay_cube(flights: DataFrame) -> DataFrame:
    """Build a cube of delay metrics by origin, carrier and month, including all subtotals.

    ``total_level`` is the grouping ID: it adds 4, 2 and 1 when origin, carrier and month are rolled
    up, respectively. Flights are pre-aggregated, so the cube's eightfold row expansion applies to
    the groups rather than to individual flights.
    """
    dimensions = ("origin", "carrier", "flight_month")
    avg_delay_when_delayed = try_divide(F.sum("delayed_minutes"), F.sum("num_delayed"))
    cube = (
        flights.groupBy(*dimensions)
        .agg(*delay.partial_delay_aggregates(), delay.sum_delayed_flight_minutes())
        .cube(*dimensions)
        .agg(
            *delay.final_delay_aggregates(),
            avg_delay_when_delayed.alias("avg_delay_when_delayed"),
            grouping_id().cast("int").alias("total_level"),
        )
    )
    return cube.select("total_level", *cube.columns[:-1])


def compare_year_over_year(
    flights: DataFrame, earlier_year: int, later_year: int
) -> DataFrame:
    """Compare route traffic and delay between two years, flagging opened and dropped routes."""
    years = (earlier_year, later_year)
    delays = {
        year: when(col("flight_year") == year, col("dep_delay")) for year in years
    }
    status = (
        when(col(f"traffic_{earlier_year}") == 0, "opened")
        .when(col(f"traffic_{later_year}") == 0, "dropped")
        .otherwise("continued")
    )
    return (
        flights.filter(col("flight_year").isin(*years))
        .groupBy("origin", "dest")
        .agg(
            *(count(delays[year]).alias(f"traffic_{year}") for year in years),
            *(avg(delays[year]).alias(f"avg_delay_{year}") for year in years),
        )
        .withColumn(
            "delay_change",
            col(f"avg_delay_{later_year}") - col(f"avg_delay_{earlier_year}"),
        )
        .withColumn("route_status", status)
    )
