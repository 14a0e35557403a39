"""Approximate aggregations with known error bounds, using mergeable sketches of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nullif,
    percentile_approx,
)

from offblock.functions import delay
from offblock.operators.cleaning import filter_delayed
from offblock.operators.statistics import PERCENTILES
from offblock.workspace import checkpoint

# 2**14 registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14


def estimate_route_quantiles(
    flights: DataFrame, relative_error: float = 0.002
) -> DataFrame:
    """Estimate delay quantiles per route, with a relative rank error up to ``relative_error``."""
    estimates = percentile_approx(
        "dep_delay", list(PERCENTILES.values()), int(1 / relative_error)
    )
    return (
        flights.groupBy("origin", "dest")
        .agg(delay.num_flights("traffic"), estimates.alias("estimates"))
        .withColumns({name: get("estimates", i) for i, name in enumerate(PERCENTILES)})
        .drop("estimates")
    )


def build_late_aircraft_sketches(flights: DataFrame) -> DataFrame:
    """Count delayed flights per origin and month, with a HyperLogLog sketch of their aircraft."""
    tail_num = nullif(col("tail_num"), lit(""))
    return (
        filter_delayed(flights)
        .groupBy("origin", "flight_year", "flight_month")
        .agg(
            delay.num_flights("num_delayed"),
            hll_sketch_agg(tail_num, _REGISTER_BITS).alias("aircraft"),
        )
    )


def estimate_late_aircraft_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft counts from the output of ``build_late_aircraft_sketches``.

    Returns one row per origin and month, plus a total row per origin with a null year and month.
    """

    def estimate_distinct(sketch: Column) -> Column:
        return hll_sketch_estimate(sketch).alias("approx_aircraft")

    monthly = sketches.select(
        "origin",
        "flight_year",
        "flight_month",
        "num_delayed",
        estimate_distinct(col("aircraft")),
    )
    overall = sketches.groupBy("origin").agg(
        F.sum("num_delayed").alias("num_delayed"),
        estimate_distinct(hll_union_agg("aircraft")),
    )
    return monthly.unionByName(overall, allowMissingColumns=True)


def find_frequent_delayed_services(
    flights: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return the carrier routes that account for at least ``min_share`` of all delayed flights.

    The counts are exact. Service cardinality does not grow with flight volume, so one counter per
    service is no larger than a frequent-items sketch of useful precision, and is faster.
    """
    service_counts = checkpoint(
        filter_delayed(flights)
        .groupBy("carrier", "origin", "dest")
        .agg(delay.num_flights("approx_delayed"))
    )
    total_delayed = service_counts.agg(F.sum("approx_delayed")).scalar()
    return service_counts.withColumn("total_delayed", total_delayed).filter(
        col("approx_delayed") / col("total_delayed") >= min_share
    )
