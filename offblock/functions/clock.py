"""Expressions for hhmm integer times and dates stored as year, month and day integers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    make_date,
    substring,
    unix_date,
    unix_seconds,
    weekday,
    when,
)

MINUTES_PER_DAY = 1440
SECONDS_PER_DAY = 86_400


def hour_of_day(hhmm: Column) -> Column:
    """Extract the hour as the first two characters of the time zero-padded to width four.

    5 gives 0, 930 gives 9 and 2400 gives 24. Invalid times follow the same rule, so 12345 gives
    12 and -930 gives -9. Only values longer than four characters need a cast to string.
    """
    return when(hhmm.between(-999, 9999), (hhmm / 100).cast("int")).otherwise(
        substring(hhmm.cast("string"), 1, 2).cast("int")
    )


def is_clock_time(hhmm: Column) -> Column:
    """Return whether ``hhmm`` is a valid time, accepting 2400 as end-of-day midnight."""
    return hhmm.between(0, 2400) & (hhmm % 100 < 60)


def minute_of_day(hhmm: Column) -> Column:
    """Return minutes since midnight (0 to 1440), or null for an invalid time."""
    return when(is_clock_time(hhmm), floor(hhmm / 100) * 60 + hhmm % 100)


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """Build a Gregorian date, returning null if it is invalid or outside the years 1 to 9999."""

    def null_if_out_of_range(part: Column, max_value: int) -> Column:
        return when(part.between(1, max_value), part).cast("int")

    first_of_month = make_date(
        null_if_out_of_range(year, 9999), null_if_out_of_range(month, 12), lit(1)
    )
    date = date_add(first_of_month, null_if_out_of_range(day, 31) - 1)
    return when(dayofmonth(date) == day, date)


def flight_date() -> Column:
    """Return the flight's scheduled local date, or null if it is invalid."""
    return calendar_date(col("flight_year"), col("flight_month"), col("day_of_month"))


def scheduled_minute() -> Column:
    """Return scheduled departure in local minutes since 1970; null for an invalid date or time."""
    midnight = unix_date(flight_date()).cast("bigint") * MINUTES_PER_DAY
    return midnight + minute_of_day(col("crs_dep_time"))


def iso_weekday(date: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date) + 1


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def scheduled_local_date(
    departed_at: Column, dep_delay: Column, crs_dep_time: Column
) -> Column:
    """Infer the scheduled local departure date without a time zone lookup table.

    Subtracting the delay and the scheduled time of day gives local midnight, which is within
    twelve hours of UTC midnight on the same date. Falls back to the UTC departure date if the
    delay or the scheduled time is null or invalid.
    """
    midnight = unix_seconds(departed_at) / 60 - dep_delay - minute_of_day(crs_dep_time)
    nearest_day = floor(midnight / MINUTES_PER_DAY + 0.5).try_cast("int")
    return coalesce(date_from_unix_date(nearest_day), utc_date(departed_at))


def year_month_key(year: Column, month: Column) -> Column:
    """Return a yyyymm partition key, or 0 if out of range, capping cardinality at 2,401."""
    in_range = year.between(1900, 2099) & month.between(1, 12)
    return when(in_range, 100 * year + month).otherwise(0).cast("int")
