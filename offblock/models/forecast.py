"""Forecast flight delays from point-in-time features, as of a cutoff before scheduled departure.

Cumulative sums over departures give airport and route statistics at any cutoff without a self-join.
A route's lookback covers part of the cutoff day, part of the day 28 days earlier, and the full days
in between, which can be pre-aggregated. Flights are therefore shuffled once, by airport and time
bucket (the ``lane`` column). Each bucket holds a few days spaced 28 days apart.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    stack,
    try_divide,
    when,
    zeroifnull,
)

from offblock.functions.clock import MINUTES_PER_DAY, scheduled_minute
from offblock.models.features import labeled_examples
from offblock.models.training import fit_probability
from offblock.partitions import repartition_by_keys
from offblock.workspace import materialize

LEAD_MINUTES = 60
FEATURES = ("dep_hour", "recent_share", "route_share")

# Delays are clamped to the calendar's range: anything larger is outside every lookback window.
_CALENDAR_MINUTES = 10_000 * 366 * MINUTES_PER_DAY
_ROUTE_LOOKBACK_DAYS = 28
# Larger buckets mean larger window partitions; smaller ones replicate more flights across buckets.
_TIME_BUCKET_DAYS = 4


@dataclass(frozen=True)
class LookbackWindow:
    """A window over departures with the same ``keys`` in the ``span`` minutes before a cutoff."""

    name: str
    keys: Sequence[str]
    span: int

    def _within_span(self, count_col: str) -> Column:
        """Sum ``count_col`` over the span before each row's ``minute``, within its time bucket.

        Subtracts two cumulative sums because Spark would recompute a sliding sum for every row.
        """
        window = Window.partitionBy("lane", *self.keys).orderBy("minute")
        sum_to_end, sum_to_start = (
            zeroifnull(
                F.sum(count_col).over(window.rangeBetween(Window.unboundedPreceding, i))
            )
            for i in (-1, -1 - self.span)
        )
        return sum_to_end - sum_to_start

    def counts(self, lead_minutes: int) -> dict[str, Column]:
        """Count departures and delays, excluding the flight itself if it falls in its own window."""
        min_delay = -lead_minutes - self.span
        max_delay = -lead_minutes - 1
        in_own_window = col("dep_delay").between(min_delay, max_delay).cast("int")
        return {
            f"num_{self.name}": self._within_span("left") - in_own_window,
            f"delayed_{self.name}": self._within_span("delayed")
            - in_own_window * col("label"),
        }

    def features(self) -> list[Column]:
        """Return the flight count and delay rate, derived from the ``counts`` columns."""
        num_flights = col(f"num_{self.name}")
        delay_rate = zeroifnull(try_divide(f"delayed_{self.name}", num_flights))
        return [num_flights, delay_rate.alias(f"{self.name}_share")]


AIRPORT_LOOKBACK = LookbackWindow("recent", ("origin",), 180)
ROUTE_LOOKBACK = LookbackWindow(
    "route", ("origin", "dest"), _ROUTE_LOOKBACK_DAYS * MINUTES_PER_DAY
)


def _epoch_day(minute: Column) -> Column:
    return floor(minute / MINUTES_PER_DAY)


def _time_bucket_start(day: Column) -> Column:
    """Return the first day of the time bucket containing ``day``."""
    return (
        day
        - pmod(day, _TIME_BUCKET_DAYS * _ROUTE_LOOKBACK_DAYS)
        + pmod(day, _ROUTE_LOOKBACK_DAYS)
    )


def _aggregate_full_day_history(examples: DataFrame) -> DataFrame:
    """Aggregate the full lookback days into one synthetic departure per route and cutoff day.

    The row is timestamped one day before the cutoff day starts, so it falls inside the route
    window but outside the airport window.
    """
    departure = (_epoch_day(col("departed")), lit(1), col("label"), lit(False))
    cutoff = (_epoch_day(col("cutoff")), lit(0), lit(0), lit(True))
    events = stack(lit(2), *departure, *cutoff).alias(
        "day", "left", "delayed", "is_cutoff"
    )
    route_window = Window.partitionBy(*ROUTE_LOOKBACK.keys).orderBy("day")
    full_days_window = route_window.rangeBetween(1 - _ROUTE_LOOKBACK_DAYS, -1)
    totals = (
        F.sum(F.sum(name)).over(full_days_window).alias(name)
        for name in ("left", "delayed")
    )
    return (
        examples.select(*ROUTE_LOOKBACK.keys, events)
        .groupBy(*ROUTE_LOOKBACK.keys, "day")
        .agg(*totals, F.max("is_cutoff").alias("is_cutoff"))
        .filter(col("is_cutoff") & (col("left") > 0))
        .select(
            *ROUTE_LOOKBACK.keys,
            _time_bucket_start(col("day")).alias("lane"),
            ((col("day") - 1) * MINUTES_PER_DAY).alias("departed"),
            "left",
            "delayed",
            lit(True).alias("on_route"),
        )
    )


def _assign_time_buckets(examples: DataFrame) -> DataFrame:
    """Assign flights to their cutoff bucket, with departure-only rows in others that count them."""
    departed = col("departed")
    bucket = col("lane")
    bucket_times = {
        "cutoff_lane": col("cutoff"),
        "own_lane": departed,
        "airport_lane": departed + AIRPORT_LOOKBACK.span,
        "route_lane": departed + ROUTE_LOOKBACK.span,
    }
    cutoff_cols = ("cutoff", "dep_delay", "flight_id", "flight_year", "dep_hour")
    return (
        examples.withColumns(
            {
                name: _time_bucket_start(_epoch_day(minute))
                for name, minute in bucket_times.items()
            }
        )
        .withColumn("lane", explode(array_distinct(array(*bucket_times))))
        .select(
            *ROUTE_LOOKBACK.keys,
            "lane",
            "departed",
            lit(1).alias("left"),
            col("label").alias("delayed"),
            ((bucket == col("own_lane")) | (bucket == col("route_lane"))).alias(
                "on_route"
            ),
            *(
                when(bucket == col("cutoff_lane"), col(name)).alias(name)
                for name in cutoff_cols
            ),
        )
    )


def _build_events(bucketed_df: DataFrame) -> DataFrame:
    """Emit a departure event for each row, plus a zero-count cutoff event if it has a cutoff."""
    is_cutoff = col("is_cutoff")
    has_cutoff = isnotnull("cutoff")
    cutoff_flags = when(has_cutoff, lit([False, True])).otherwise(lit([False]))
    counts = {
        name: when(is_cutoff, 0).otherwise(col(name)) for name in ("left", "delayed")
    }
    event_minute = when(is_cutoff, col("cutoff")).otherwise(col("departed"))
    return (
        bucketed_df.withColumn("is_cutoff", explode(cutoff_flags))
        .withColumn("label", when(is_cutoff, col("delayed")).cast("int"))
        .withColumns({"minute": event_minute, **counts})
    )


def known_before_departure(
    flights: DataFrame, lead_minutes: int = LEAD_MINUTES
) -> DataFrame:
    """Return each flight's ``label`` with its airport and route features as of its cutoff.

    The cutoff is ``lead_minutes`` before scheduled departure; departures at or after it are
    excluded. Expects complete flights and drops those with an invalid date or scheduled time. The
    delay rate of an empty window is 0.
    """
    delay = greatest(
        least("dep_delay", lit(_CALENDAR_MINUTES)), lit(-_CALENDAR_MINUTES)
    )
    examples = (
        labeled_examples(flights)
        .withColumn("due", scheduled_minute())
        .filter(isnotnull("due"))
        .withColumns(
            {"cutoff": col("due") - lead_minutes, "departed": col("due") + delay}
        )
    )
    bucketed_df = _assign_time_buckets(examples).unionByName(
        _aggregate_full_day_history(examples), allowMissingColumns=True
    )
    airport_counts = AIRPORT_LOOKBACK.counts(lead_minutes)
    route_counts = ROUTE_LOOKBACK.counts(lead_minutes)
    flight_cols = ["flight_id", "flight_year", "label", "dep_hour"]
    counts_df = materialize(
        _build_events(
            repartition_by_keys(bucketed_df, 2 * flights.count(), "lane", "origin")
        )
        .withColumns(airport_counts)
        .filter(col("is_cutoff") | col("on_route"))
        .withColumns(route_counts)
        .filter("is_cutoff")
        .select(*flight_cols, *airport_counts, *route_counts)
    )
    return counts_df.select(
        *flight_cols, *AIRPORT_LOOKBACK.features(), *ROUTE_LOOKBACK.features()
    )


def forecast_delays(
    flights: DataFrame, train_year: int, lead_minutes: int = LEAD_MINUTES
) -> DataFrame:
    """Return point-in-time features with a ``probability`` from a model fitted on ``train_year``."""
    features_df = known_before_departure(flights, lead_minutes)
    probability = fit_probability(
        features_df.filter(col("flight_year") == train_year), FEATURES
    )
    return features_df.drop("flight_year").withColumn("probability", probability)
