"""Delay propagation across the legs of an aircraft's daily rotation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    first,
    lag,
    lead,
    row_number,
    struct,
    when,
    zeroifnull,
)

from offblock.functions.delay import exact_sum, is_delayed, exact_sum_to_long
from offblock.operators.ordering import range_partition
from offblock.schemas import ARCHIVE_FIELDS
from offblock.workspace import JoinSide

MAX_LEGS_PER_WINDOW = 1_000_000

_AIRCRAFT_DAY_KEYS = ("tail_num", "flight_year", "flight_month", "day_of_month")
_SORT_KEYS = ("crs_dep_time", "flight_id")


def trace_knock_on_delays(
    flights: DataFrame, max_legs: int = MAX_LEGS_PER_WINDOW
) -> DataFrame:
    """Trace each delayed flight back to the first leg in its aircraft's run of consecutive delays.

    Expects complete flights. Flights without a tail number are excluded and the rest are
    deduplicated. A run's cumulative delay is null on 64-bit overflow.

    A real aircraft-day fits in one task, but a placeholder tail number can cover a large part of
    the archive. Aircraft-days with more than ``max_legs`` records are therefore traced in range
    partitions of about that size, then merged to give the same result.
    """
    legs = flights.filter(col("tail_num") != "")
    skewed_days = _find_skewed_days(legs, max_legs)
    if skewed_days is None:
        return _trace_by_day(legs)
    return _trace_by_day(
        legs.join(skewed_days, list(_AIRCRAFT_DAY_KEYS), "anti")
    ).unionByName(
        _trace_by_partition(
            legs.join(skewed_days, list(_AIRCRAFT_DAY_KEYS), "semi"), max_legs
        )
    )


def _find_skewed_days(legs: DataFrame, max_legs: int) -> DataFrame | None:
    """Return the aircraft-days with more than ``max_legs`` records, or None if there are none.

    Counting per aircraft first rules out most of them cheaply.
    """
    for keys in (["tail_num"], list(_AIRCRAFT_DAY_KEYS)):
        skewed_keys = JoinSide.of(
            legs.groupBy(keys).count().filter(col("count") > max_legs), keys
        )
        if skewed_keys.is_empty:
            return None
        legs = legs.join(skewed_keys.for_join(), keys, "semi")
    return skewed_keys.for_join()


def _deduplicate_legs(legs: DataFrame) -> DataFrame:
    return legs.groupBy(*ARCHIVE_FIELDS).agg(F.min("flight_id").alias("flight_id"))


def _number_legs(legs: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Number the legs within each partition. ``run`` starts at 0 and increments at each on-time leg."""
    leg_window = Window.partitionBy(*partition_keys).orderBy(*_SORT_KEYS)
    return legs.withColumns(
        {
            "leg_number": row_number().over(leg_window),
            "prev_delay": lag("dep_delay").over(leg_window),
            "is_last": lead("flight_id").over(leg_window).isNull(),
            "run": count_if(~is_delayed()).over(leg_window),
        }
    )


def _with_run_stats(
    numbered_legs: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    """Add the run's first delayed leg, cumulative length and cumulative delay to each leg."""
    run_window = Window.partitionBy(*partition_keys, "run").orderBy("leg_number")
    delayed = is_delayed()
    return numbered_legs.withColumns(
        {
            "root": first(when(delayed, struct("flight_id", "origin")), True).over(
                run_window
            ),
            "run_length": count_if(delayed).over(run_window),
            "run_delay": exact_sum(when(delayed, col("dep_delay")).otherwise(0)).over(
                run_window
            ),
        }
    )


def _select_output_columns(traced_legs: DataFrame) -> DataFrame:
    return traced_legs.select(
        "flight_id",
        "tail_num",
        "dep_delay",
        col("leg_number").cast("int"),
        "prev_delay",
        col("root.flight_id").alias("root_flight_id"),
        col("root.origin").alias("root_origin"),
        col("run_length").cast("int"),
        exact_sum_to_long(col("run_delay")).alias("run_delay"),
    )


def _trace_by_day(legs: DataFrame) -> DataFrame:
    """Trace delays per aircraft-day, reusing one shuffle for deduplication and both windows."""
    numbered_legs = _number_legs(
        _deduplicate_legs(legs.repartition(*_AIRCRAFT_DAY_KEYS)), _AIRCRAFT_DAY_KEYS
    )
    return _select_output_columns(
        _with_run_stats(numbered_legs.filter(is_delayed()), _AIRCRAFT_DAY_KEYS)
    )


def range_partition_legs(legs: DataFrame, max_legs: int) -> DataFrame:
    """Deduplicate and sort legs into balanced range partitions, regardless of id distribution."""
    num_partitions = 1 + legs.count() // max_legs
    return range_partition(
        _deduplicate_legs(legs), [*_AIRCRAFT_DAY_KEYS, *_SORT_KEYS], num_partitions
    )


def _trace_by_partition(legs: DataFrame, max_legs: int) -> DataFrame:
    partition_keys = [*_AIRCRAFT_DAY_KEYS, "part"]
    traced_legs = _with_run_stats(
        _number_legs(range_partition_legs(legs, max_legs), partition_keys),
        partition_keys,
    )
    open_run = when(col("run") == 0, col("open_run"))
    return _select_output_columns(
        traced_legs.filter(is_delayed())
        .join(
            _compute_partition_start_state(traced_legs.filter("is_last")),
            partition_keys,
        )
        .withColumns(
            {
                "leg_number": col("legs_before") + col("leg_number"),
                "prev_delay": coalesce("prev_delay", "delay_before"),
                "root": coalesce(open_run["root"], "root"),
                "run_length": zeroifnull(open_run["run_length"]) + col("run_length"),
                "run_delay": zeroifnull(open_run["run_delay"]) + col("run_delay"),
            }
        )
    )


def _compute_partition_start_state(last_legs: DataFrame) -> DataFrame:
    """Compute the aircraft-day's state at the start of each partition from the preceding last legs.

    A run extends back through fully delayed partitions to the nearest one with an on-time leg.
    """
    day_window = Window.partitionBy(*_AIRCRAFT_DAY_KEYS).orderBy("part")
    chain_window = Window.partitionBy(*_AIRCRAFT_DAY_KEYS, "chain").orderBy("part")
    run_at_end = struct(
        first("root", True).over(chain_window).alias("root"),
        F.sum("run_length").over(chain_window).alias("run_length"),
        F.sum("run_delay").over(chain_window).alias("run_delay"),
    )
    return (
        last_legs.withColumn("chain", count_if(col("run") > 0).over(day_window))
        .withColumn("run_at_end", run_at_end)
        .select(
            *_AIRCRAFT_DAY_KEYS,
            "part",
            (F.sum("leg_number").over(day_window) - col("leg_number")).alias(
                "legs_before"
            ),
            lag("dep_delay").over(day_window).alias("delay_before"),
            lag("run_at_end").over(day_window).alias("open_run"),
        )
    )
