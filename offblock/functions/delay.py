"""The delay threshold and the flight aggregates shared by most reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when, zeroifnull

DELAY_THRESHOLD_MINUTES = 15

# Wide enough to hold any sum of 64-bit integers without losing precision.
EXACT_SUM_TYPE = "decimal(38, 0)"


def is_delayed(threshold: int = DELAY_THRESHOLD_MINUTES) -> Column:
    """Return whether a flight departed more than ``threshold`` minutes late."""
    return col("dep_delay") > threshold


def num_flights(name: str = "num_flights") -> Column:
    """Count the flights in the group."""
    return count("*").alias(name)


def num_delayed() -> Column:
    """Count the delayed flights in the group."""
    return count_if(is_delayed()).alias("num_delayed")


def avg_delay() -> Column:
    """Return the group's mean departure delay, including early flights."""
    return avg("dep_delay").alias("avg_delay")


def sum_delay_minutes() -> Column:
    """Sum the group's departure delays, for computing means across groups.

    Uses a double so that extreme delays cannot overflow. Sums below 2**53 are exact.
    """
    return F.sum(col("dep_delay").cast("double")).alias("delay_minutes")


def sum_delayed_flight_minutes() -> Column:
    """Like ``sum_delay_minutes``, but for delayed flights only; null if there are none."""
    return F.sum(when(is_delayed(), col("dep_delay").cast("double"))).alias(
        "delayed_minutes"
    )


def exact_sum(minutes: Column) -> Column:
    """Sum as a decimal to avoid overflow and rounding. Convert with ``exact_sum_to_long``."""
    return F.sum(minutes.cast(EXACT_SUM_TYPE))


def exact_sum_to_long(total: Column) -> Column:
    """Cast an ``exact_sum`` to bigint, returning 0 for an empty sum and null on overflow."""
    return zeroifnull(total).try_cast("bigint")


def partial_delay_aggregates() -> list[Column]:
    """Return partial aggregates that ``final_delay_aggregates`` can roll up to a coarser grain."""
    return [num_flights(), num_delayed(), sum_delay_minutes()]


def final_delay_aggregates() -> list[Column]:
    """Roll up partial aggregates into ``num_flights``, ``num_delayed`` and ``avg_delay``."""
    return [
        F.sum("num_flights").alias("num_flights"),
        F.sum("num_delayed").alias("num_delayed"),
        (F.sum("delay_minutes") / F.sum("num_flights")).alias("avg_delay"),
    ]
