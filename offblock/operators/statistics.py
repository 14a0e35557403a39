"""Exact delay percentiles, outliers, t-tests and correlations. All expect complete flights."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    floor,
    inline,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from offblock.functions.scores import summary_stats
from offblock.workspace import broadcast_if_small

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Slightly above 3, so that floating-point error never flags a z-score of exactly 3.
OUTLIER_Z = 3.000001

MORNING = (500, 1159)


def delay_percentiles(flights: DataFrame) -> DataFrame:
    """Compute exact, linearly interpolated delay percentiles per origin.

    Delays are whole minutes, so each origin's histogram stays small regardless of flight volume.
    Computing the percentiles from the histogram avoids sorting the flights.
    """
    origin_window = Window.partitionBy("origin")
    histogram = (
        flights.groupBy("origin", "dep_delay")
        .count()
        .withColumn("num_flights", F.sum("count").over(origin_window))
        .withColumn(
            "up_to_here", F.sum("count").over(origin_window.orderBy("dep_delay"))
        )
    )

    def value_at(position: Column) -> Column:
        return F.min(when(col("up_to_here") > position, col("dep_delay"))).cast(
            "double"
        )

    def percentile(fraction: float) -> Column:
        position = fraction * (col("num_flights") - 1)
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    return histogram.groupBy("origin", "num_flights").agg(
        F.min("dep_delay").alias("min_delay"),
        *(percentile(fraction).alias(name) for name, fraction in PERCENTILES.items()),
        F.max("dep_delay").alias("max_delay"),
    )


def find_route_outliers(flights: DataFrame, min_z: float = OUTLIER_Z) -> DataFrame:
    """Return flights whose delay is more than ``min_z`` standard deviations from the route mean."""
    route_stats = (
        flights.groupBy("origin", "dest")
        .agg(summary_stats("dep_delay").alias("peers"))
        .select(
            "origin",
            "dest",
            col("peers.mean").alias("route_avg_delay"),
            "peers.deviation",
        )
    )
    z_score = try_divide(col("dep_delay") - col("route_avg_delay"), "deviation")
    return (
        flights.join(broadcast_if_small(route_stats), ["origin", "dest"])
        .withColumn("z_score", z_score)
        .filter(F.abs("z_score") > min_z)
        .select(
            "flight_id", "origin", "dest", "dep_delay", "route_avg_delay", "z_score"
        )
    )


def monday_morning_effect(flights: DataFrame) -> DataFrame:
    """Compute Welch's t-statistic per origin for Monday mornings versus other weekday mornings."""
    is_monday = col("day_of_week") == 1
    monday_delay = when(is_monday, col("dep_delay"))
    other_delay = when(~is_monday, col("dep_delay"))

    def variance_of_mean(sample: Column) -> Column:
        variance = when(F.max(sample) > F.min(sample), var_samp(sample)).otherwise(0.0)
        return when(count(sample) > 1, variance / count(sample))

    standard_error = sqrt(
        variance_of_mean(monday_delay) + variance_of_mean(other_delay)
    )
    return (
        flights.filter(
            col("crs_dep_time").between(*MORNING) & col("day_of_week").between(1, 5)
        )
        .groupBy("origin")
        .agg(
            count(monday_delay).alias("monday_flights"),
            count(other_delay).alias("other_flights"),
            avg(monday_delay).alias("monday_avg_delay"),
            avg(other_delay).alias("other_avg_delay"),
            try_divide(avg(monday_delay) - avg(other_delay), standard_error).alias(
                "t_statistic"
            ),
        )
    )


def compute_correlations(flights: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each pair of variables, or null if either is constant.

    All coefficients share one set of sums; a separate ``corr`` per pair would be too wide for Spark
    to compile. Values are shifted by those of an arbitrary reference row, which keeps the sums
    small and makes a constant variable exactly zero.
    """
    reference_row = flights.select(*variables).first() or dict.fromkeys(variables, 0)
    shifted = flights.withColumns(
        {name: col(name) - float(reference_row[name]) for name in variables}
    )

    def co_moment(a: str, b: str) -> str:
        return f"(sum({a} * {b}) - sum({a}) * avg({b}))"

    coefficients = ", ".join(
        f"struct('{a}' AS variable_a, '{b}' AS variable_b, count(*) AS num_flights, try_divide("
        f"{co_moment(a, b)}, sqrt({co_moment(a, a)} * {co_moment(b, b)})) AS correlation)"
        for a, b in combinations(variables, 2)
    )
    return shifted.selectExpr(f"array({coefficients}) AS pairs").select(inline("pairs"))
