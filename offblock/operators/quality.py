"""Data quality audits of the flight archive, covering records that cleaning drops and retains."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from offblock import partitions
from offblock.functions import clock
from offblock.functions.delay import is_delayed
from offblock.functions.text import matches
from offblock.operators.cleaning import is_complete
from offblock.schemas import ARCHIVE_FIELDS
from offblock.workspace import JoinSide, materialize

_CLOCK_FIELDS = ("dep_time", "crs_dep_time", "arr_time", "crs_arr_time")
_AIRPORT_CODE_PATTERN = "[A-Z]{3}"


def _failure_conditions() -> dict[str, Column]:
    """Return each check's failure condition, which is null where the check does not apply."""
    origin = col("origin")
    dest = col("dest")
    date = col("flight_date")
    computed_delay = clock.minute_of_day(col("dep_time")) - clock.minute_of_day(
        col("crs_dep_time")
    )
    minutes_per_day = lit(clock.MINUTES_PER_DAY)
    return {
        "bad_date": date.isNull(),
        "wrong_weekday": clock.iso_weekday(date) != col("day_of_week"),
        "bad_clock": ~reduce(
            and_, (clock.is_clock_time(col(name)) for name in _CLOCK_FIELDS)
        ),
        "delay_mismatch": pmod(computed_delay, minutes_per_day)
        != pmod("dep_delay", minutes_per_day),
        "bad_code": ~(
            matches(origin, _AIRPORT_CODE_PATTERN)
            & matches(dest, _AIRPORT_CODE_PATTERN)
        ),
        "same_airport": origin == dest,
        "bad_distance": col("distance") <= 0,
    }


def run_plausibility_checks(flights: DataFrame) -> DataFrame:
    """Validate complete flights, returning the failure count and first failing flight per check."""
    conditions = _failure_conditions()
    failing_ids = flights.withColumn("flight_date", clock.flight_date()).select(
        [
            when(condition, col("flight_id")).alias(name)
            for name, condition in conditions.items()
        ]
    )
    results = [
        struct(
            lit(name).alias("check_name"),
            count("*").alias("num_checked"),
            count(name).alias("num_failed"),
            F.min(name).alias("first_flight_id"),
        )
        for name in conditions
    ]
    return failing_ids.agg(array(results).alias("checks")).select(inline("checks"))


def _group_duplicates(records: DataFrame) -> DataFrame:
    return (
        records.groupBy("fingerprint", *ARCHIVE_FIELDS)
        .agg(
            F.min("flight_id").alias("first_flight_id"),
            F.max("flight_id").alias("last_flight_id"),
            count("*").alias("num_copies"),
        )
        .filter(col("num_copies") > 1)
        .select(
            "first_flight_id",
            "last_flight_id",
            "num_copies",
            "carrier",
            "origin",
            "dest",
        )
    )


def find_duplicate_groups(flights: DataFrame) -> DataFrame:
    """Return one row per group of records that are identical except for their id.

    Only records that share a fingerprint can be duplicates, and those are compared field by field.
    If there are too many groups to fit in a task, the records are repartitioned before aggregation.
    Skewed groups always use map-side partial aggregation, which keeps them cheap.
    """
    num_flights = flights.count()
    records = flights.withColumn("fingerprint", xxhash64(*ARCHIVE_FIELDS))
    fingerprints = partitions.repartition_by_keys(
        records.select("fingerprint"), num_flights, "fingerprint"
    )
    duplicate_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").count().filter(col("count") > 1)
    )
    if duplicate_fingerprints.count() <= partitions.MAX_TASK_ROWS:
        candidate_keys = JoinSide.of_stored(
            duplicate_fingerprints, ["fingerprint"]
        ).for_join()
        return _group_duplicates(records.join(candidate_keys, "fingerprint", "semi"))
    is_skewed = col("count") > partitions.MAX_TASK_ROWS
    skewed_keys = JoinSide.of_stored(
        duplicate_fingerprints, ["fingerprint"], is_skewed
    ).for_join()
    skewed_records, other_records = (
        records.join(skewed_keys, "fingerprint", how) for how in ("semi", "anti")
    )
    other_records = partitions.repartition_by_keys(
        other_records, num_flights, "fingerprint"
    )
    return _group_duplicates(skewed_records).union(_group_duplicates(other_records))


def summarize_dropped_records(flights: DataFrame) -> DataFrame:
    """Count records that cleaning drops, by reason, and known delays lost, per carrier and month."""
    outcomes = ("no_departure", "no_arrival", "other_incomplete", "num_kept")
    outcome = (
        when(isnull("dep_time") | isnull("dep_delay"), "no_departure")
        .when(isnull("arr_time"), "no_arrival")
        .when(~is_complete(), "other_incomplete")
        .otherwise("num_kept")
    )
    return (
        flights.withColumn("fate", outcome)
        .groupBy("carrier", "flight_year", "flight_month")
        .agg(
            count("*").alias("num_rows"),
            *(count_if(col("fate") == name).alias(name) for name in outcomes),
            count_if((col("fate") != "num_kept") & is_delayed()).alias("delays_lost"),
        )
        .withColumn("lost_share", (col("num_rows") - col("num_kept")) / col("num_rows"))
    )
