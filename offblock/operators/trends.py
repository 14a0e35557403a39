"""Hourly and daily delay trends per airport. All functions expect complete flights.

Flights are pre-aggregated by hour, day or minute before window functions are applied, so window
partition size depends on the time range rather than on an airport's traffic.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    isnotnull,
    lag,
    row_number,
    sequence,
    unix_date,
)

from offblock.functions import clock, delay
from offblock.functions.scores import summary_stats, zscore
from offblock.operators.cleaning import with_departure_hour

# Slightly above 2, so that floating-point error never flags a z-score of exactly 2.
DISRUPTION_Z = 2.000001


def compute_hourly_buildup(flights: DataFrame) -> DataFrame:
    """Compute mean delay per origin and scheduled hour, with the previous and cumulative means."""
    hour_window = Window.partitionBy("origin").orderBy("dep_hour")
    running_mean = F.sum("delay_minutes").over(hour_window) / F.sum("num_flights").over(
        hour_window
    )
    return (
        with_departure_hour(flights)
        .groupBy("origin", "dep_hour")
        .agg(*delay.partial_delay_aggregates(), delay.avg_delay())
        .select(
            "origin",
            "dep_hour",
            "num_flights",
            (col("num_delayed") / col("num_flights")).alias("delayed_share"),
            "avg_delay",
            lag("avg_delay").over(hour_window).alias("prev_avg_delay"),
            running_mean.alias("running_avg_delay"),
        )
    )


def _days(flights: DataFrame) -> DataFrame:
    """Compute partial aggregates and mean delay per origin and valid ``flight_date``."""
    return (
        flights.groupBy("origin", "flight_year", "flight_month", "day_of_month")
        .agg(*delay.partial_delay_aggregates(), delay.avg_delay())
        .withColumn("flight_date", clock.flight_date())
        .filter(isnotnull("flight_date"))
    )


def compute_daily_trend(flights: DataFrame, days: int = 7) -> DataFrame:
    """Compute daily delay per origin, with a trailing average over ``days`` calendar days."""
    rolling_window = (
        Window.partitionBy("origin")
        .orderBy(unix_date("flight_date"))
        .rangeBetween(1 - days, 0)
    )
    rolling_count = F.sum("num_flights").over(rolling_window)
    return _days(flights).select(
        "origin",
        "flight_date",
        "num_flights",
        "num_delayed",
        "avg_delay",
        rolling_count.alias(f"flights_{days}d"),
        (F.sum("delay_minutes").over(rolling_window) / rolling_count).alias(
            f"avg_delay_{days}d"
        ),
    )


def disruption_spells(flights: DataFrame, min_z: float = DISRUPTION_Z) -> DataFrame:
    """Find runs of consecutive days whose mean delay has a per-origin z-score above ``min_z``."""
    origin_window = Window.partitionBy("origin")
    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    period_id = unix_date("flight_date") - row_number().over(
        origin_window.orderBy("flight_date")
    )
    return (
        _days(flights)
        .withColumn("peers", summary_stats("avg_delay", origin_window))
        .withColumn("z", zscore(col("avg_delay"), col("peers")))
        .filter(col("z") > min_z)
        .withColumn("spell", period_id)
        .groupBy("origin", "spell")
        .agg(
            F.min("flight_date").alias("first_date"),
            F.max("flight_date").alias("last_date"),
            count("*").cast("int").alias("num_days"),
            *delay.final_delay_aggregates(),
            F.max("z").alias("peak_z"),
        )
        .drop("spell", "num_delayed")
    )


def compute_delay_by_congestion(
    flights: DataFrame, radius_minutes: int = 30
) -> DataFrame:
    """Aggregate delay by origin and number of other departures scheduled within ``radius_minutes``.

    A sliding sum over per-minute counts avoids a self-join. The window is partitioned into blocks
    of about a day to limit skew from hubs; minutes near a boundary are replicated to the adjacent
    block.
    """
    block_minutes = clock.MINUTES_PER_DAY + 2 * radius_minutes
    minute = col("minute")
    overlapping_blocks = sequence(
        floor((minute - radius_minutes) / block_minutes),
        floor((minute + radius_minutes) / block_minutes),
    )
    sliding_window = (
        Window.partitionBy("origin", "block")
        .orderBy("minute")
        .rangeBetween(-radius_minutes, radius_minutes)
    )
    return (
        flights.withColumn("minute", clock.scheduled_minute())
        .groupBy("origin", "minute")
        .agg(*delay.partial_delay_aggregates())
        # Rows with an invalid date or time have a null minute, so explode drops them.
        .withColumn("block", explode(overlapping_blocks))
        .withColumn("nearby_departures", F.sum("num_flights").over(sliding_window) - 1)
        .filter(col("block") == floor(minute / block_minutes))
        .groupBy("origin", "nearby_departures")
        .agg(*delay.final_delay_aggregates())
    )
