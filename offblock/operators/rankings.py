"""On-time performance rankings. All expect complete flights and handle ties deterministically."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lead, row_number, try_divide

from offblock.functions import delay


def get_top_n(
    df: DataFrame, n: int, sort_keys: Sequence[Column | str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows by ``sort_keys``, overall or per group, with a 1-based ``place``.

    For ``n`` up to 1000, Spark applies the limit within each task before the shuffle, so a group
    can be as large as the whole table.
    """
    rank = row_number().over(Window.partitionBy(*per).orderBy(*sort_keys))
    if per:
        return df.withColumn("place", rank).filter(col("place") <= n)
    return df.orderBy(*sort_keys).limit(n).withColumn("place", rank)


def get_most_delayed_airports(flights: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` origins with the highest mean delay."""
    origin_stats = flights.groupBy("origin").agg(
        delay.num_flights(), delay.num_delayed(), delay.avg_delay()
    )
    ranked = get_top_n(origin_stats, n, [desc("avg_delay"), "origin"])
    return ranked.select("place", *origin_stats.columns)


def most_delayed_routes(flights: DataFrame, n: int = 5) -> DataFrame:
    """Return each origin's top ``n`` routes by mean delay, along with the origin's overall mean."""
    origin_window = Window.partitionBy("origin")
    origin_mean = F.sum("delay_minutes").over(origin_window) / F.sum("traffic").over(
        origin_window
    )
    route_stats = (
        flights.groupBy("origin", "dest")
        .agg(delay.num_flights("traffic"), delay.sum_delay_minutes())
        .withColumn("avg_delay", col("delay_minutes") / col("traffic"))
        .withColumn("origin_avg_delay", origin_mean)
    )
    return get_top_n(
        route_stats, n, [desc("avg_delay"), "dest"], per=["origin"]
    ).select("origin", "place", "dest", "traffic", "avg_delay", "origin_avg_delay")


def worst_departures(flights: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` flights with the longest delay for each origin."""
    return get_top_n(
        flights, n, [desc("dep_delay"), "flight_id"], per=["origin"]
    ).select(
        "origin",
        "place",
        "flight_id",
        "flight_year",
        "flight_month",
        "day_of_month",
        "crs_dep_time",
        "carrier",
        "dest",
        "dep_delay",
    )


def carrier_scorecard(flights: DataFrame) -> DataFrame:
    """Rank carriers by their share of delayed flights.

    ``expected_delay`` is the mean delay a carrier would have if it matched the all-carrier average
    for the same airports and months. It separates poor performance from a delay-prone network.
    """
    baseline_keys = ("origin", "flight_year", "flight_month")
    baseline_window = Window.partitionBy(*baseline_keys)
    baseline_delay = F.sum("delay_minutes").over(baseline_window) / F.sum(
        "num_flights"
    ).over(baseline_window)
    total_flights = F.sum("num_flights")
    avg_delay_when_delayed = try_divide(F.sum("delayed_minutes"), F.sum("num_delayed"))
    carrier_stats = (
        flights.groupBy("carrier", *baseline_keys)
        .agg(*delay.partial_delay_aggregates(), delay.sum_delayed_flight_minutes())
        .withColumn("usual_minutes", baseline_delay * col("num_flights"))
        .groupBy("carrier")
        .agg(
            total_flights.alias("num_flights"),
            (F.sum("num_delayed") / total_flights).alias("delayed_share"),
            (F.sum("delay_minutes") / total_flights).alias("avg_delay"),
            avg_delay_when_delayed.alias("avg_delay_when_delayed"),
            (F.sum("usual_minutes") / total_flights).alias("expected_delay"),
        )
    )
    # This global window processes only one row per carrier, regardless of the number of flights.
    return carrier_stats.withColumn(
        "place", F.rank().over(Window.orderBy("delayed_share"))
    )


def get_best_carriers(flights: DataFrame) -> DataFrame:
    """Return the two carriers with the lowest mean delay on each route with multiple carriers."""
    route_window = Window.partitionBy("origin", "dest")
    rank_window = route_window.orderBy("avg_delay", desc("num_flights"), "carrier")
    return (
        flights.groupBy("origin", "dest", "carrier")
        .agg(delay.num_flights(), delay.avg_delay())
        .select(
            "origin",
            "dest",
            count("*").over(route_window).alias("num_carriers"),
            col("carrier").alias("best_carrier"),
            col("num_flights").alias("best_flights"),
            col("avg_delay").alias("best_avg_delay"),
            lead("carrier").over(rank_window).alias("next_carrier"),
            lead("avg_delay").over(rank_window).alias("next_avg_delay"),
            row_number().over(rank_window).alias("place"),
        )
        .filter((col("place") == 1) & (col("num_carriers") > 1))
        .drop("place")
    )
