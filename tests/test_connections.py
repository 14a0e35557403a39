"""Tests for missed connections at high-volume hubs, using synthetic flights."""

import random

import pytest
from pyspark.sql.functions import explode, lit, sequence

from offblock import partitions
from offblock.operators import connections
from offblock.operators.connections import missed_connections
from offblock.plans import patterns
from offblock.plans.sql import load_sql
from tests import samples
from tests.compare import assert_matches_sql, assert_rows
from tests.work import max_operator_output_rows, stages_run


def test_dense_schedule_matches_reference_sql(spark, tmp_path):
    rng = random.Random(5)

    def generate_flight():
        time_columns = ("crs_dep_time", "crs_arr_time", "arr_time")
        minutes = (0, 1, 29, 30, 59)
        times = {
            name: 100 * rng.randrange(24) + rng.choice(minutes) for name in time_columns
        }
        route = {
            name: rng.choice(["JFK", "CLE", "HNL", ""]) for name in ("origin", "dest")
        }
        date = {
            "flight_year": rng.choice([1969, 2007]),
            "day_of_month": rng.randint(1, 2),
        }
        return (
            samples.DEFAULT_FLIGHT
            | times
            | route
            | date
            | {"dep_delay": rng.randint(-40, 200)}
        )

    data_dir = samples.write_tables(
        tmp_path, flights=[generate_flight() for _ in range(3000)]
    )
    result = patterns.missed_connections(spark, data_dir)
    assert_matches_sql(result, load_sql("missed_connections"), data_dir)


def test_counts_billions_of_connections_without_materializing_pairs(spark):
    outbound = {"origin": "CLE", "dest": "HNL", "crs_dep_time": 1130}
    flights = samples.flights(spark, {}, outbound, outbound | {"dep_delay": -1})
    replicated_df = flights.withColumn("copy", explode(sequence(lit(1), lit(100_000))))
    assert_rows(
        missed_connections(replicated_df), [("CLE", "AA", 30, 2 * 10**10, 10**10, 0.5)]
    )


def test_busy_hub_does_not_cause_row_explosion(spark, monkeypatch):
    # Checkpointing would truncate the plan and hide the operators whose rows are counted below.
    monkeypatch.setattr(connections, "checkpoint", lambda df: df)
    times = [100 * hour + minute for hour in range(24) for minute in range(60)]
    inbound = [
        dict.fromkeys(("crs_dep_time", "crs_arr_time", "arr_time"), hhmm)
        for hhmm in times
    ]
    outbound = [
        {"origin": "CLE", "dest": "HNL", "crs_dep_time": hhmm} for hhmm in times
    ]
    result = missed_connections(samples.flights(spark, *inbound, *outbound))
    assert max_operator_output_rows(result) <= 3 * len(inbound + outbound)
    pair_counts = {
        bucket: sum(1440 - bucket - i for i in range(30))
        for bucket in range(30, 180, 30)
    }
    assert_rows(
        result,
        [("CLE", "AA", bucket, count, 0, 0.0) for bucket, count in pair_counts.items()],
    )


def test_extreme_delays_are_compared_without_precision_loss(spark):
    max_delay = 2**63 - 1
    hour, minute = divmod((9 * 60 + 30 + max_delay + 89) % 1440, 60)
    inbound = {"dep_delay": max_delay, "arr_time": 100 * hour + minute}
    outbound = {"origin": "CLE", "dest": "HNL", "crs_dep_time": 1130}
    delays = (max_delay, max_delay - 1, max_delay - 2, -max_delay - 1)
    flights = samples.flights(
        spark, inbound, *(outbound | {"dep_delay": delay} for delay in delays)
    )
    assert_rows(missed_connections(flights), [("CLE", "AA", 30, 4, 2, 0.5)])


def test_preaggregating_skewed_day_preserves_counts(spark, monkeypatch):
    monkeypatch.setattr(partitions, "MAX_TASK_ROWS", 5000)
    outbound = {"origin": "CLE", "dest": "HNL", "crs_dep_time": 1130}
    return_flight = outbound | {"dest": "JFK"}
    flights = samples.flights(
        spark, {}, outbound, outbound | {"dep_delay": -1}, return_flight
    )
    replicated_df = flights.withColumn("copy", explode(sequence(lit(1), lit(10_000))))
    assert_rows(
        missed_connections(replicated_df), [("CLE", "AA", 30, 2 * 10**8, 10**8, 0.5)]
    )


def test_archive_scan_partitions_are_sized_by_row_count(
    spark, tmp_path, setting, monkeypatch
):
    monkeypatch.setattr(partitions, "MAX_TASK_ROWS", 1000)
    setting("spark.sql.files.minPartitionNum", "2")
    outbound = {"origin": "CLE", "dest": "HNL", "crs_dep_time": 1130}
    invalid_flights = [
        {"carrier": None},
        {"dest": None},
        {"dep_delay": None},
        {"arr_time": 1275},
    ]
    flights = samples.flights(
        spark, {}, outbound, outbound | {"dep_delay": -1}, *invalid_flights
    )
    replicated_df = flights.withColumn("copy", explode(sequence(lit(1), lit(2000))))
    replicated_df.repartition(32).write.parquet(f"{tmp_path}/flights.parquet")
    with stages_run(spark) as stages:
        result = patterns.missed_connections(spark, str(tmp_path))
        assert_rows(result, [("CLE", "AA", 30, 8 * 10**6, 4 * 10**6, 0.5)])
    scan_stage = max(stages, key=lambda stage: stage.rows_shuffled)
    assert scan_stage.rows_shuffled <= scan_stage.num_tasks * partitions.MAX_TASK_ROWS
    assert spark.conf.get("spark.sql.files.minPartitionNum") == "2"


def test_split_scans_preserves_session_config(spark, setting):
    with pytest.raises(InterruptedError), partitions.split_scans(spark, 1000):
        raise InterruptedError
    assert spark.conf.get(partitions.MIN_PARTITIONS_CONF, None) is None
    setting(partitions.MIN_PARTITIONS_CONF, "5000")
    with partitions.split_scans(spark, 1000):
        assert spark.conf.get(partitions.MIN_PARTITIONS_CONF) == "5000"
