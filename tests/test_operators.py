"""Test edge cases of the analysis operators on small flight datasets."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit, pmod, xxhash64

from offblock.operators import (
    adhoc,
    directory,
    maps,
    rankings,
    rotations,
    summaries,
    trends,
)
from offblock.plans import patterns, reports
from offblock.plans.inputs import read_archived_flights
from offblock.plans.sql import load_sql
from offblock.sources.tables import create_literal_df
from tests import brute_force, samples
from tests.compare import assert_matches_sql, assert_rows
from tests.samples import flights

AIRPORT_STATS_SCHEMA = "iata string, num_flights bigint, avg_delay double"


def test_pivot_keeps_months_with_only_unlisted_carriers(spark):
    df = flights(
        spark,
        {"dep_delay": 20},
        {"dep_delay": 30},
        {"dep_delay": 15, "carrier": "UA"},
        {"dep_delay": 40, "carrier": "aa", "flight_month": 2},
        {"flight_month": 3},
    )
    report = summaries.pivot_carrier_month_delay(
        summaries.aggregate_carrier_month_delay(df)
    )
    assert report.columns == ["flight_month", "aa", "ua", "us"]
    assert_rows(report, [(1, 25.0, None, None), (2, None, None, None)])


def test_duplicate_join_keys_fan_out_and_empty_keys_do_not_match(spark):
    airports = samples.table(
        spark, "airports", [{"iata": c} for c in ("JFK", "JFK", "", None)]
    )
    origins = summaries.compute_origin_stats(
        flights(spark, {}, {"origin": ""}, {"origin": "jfk"})
    )
    assert_rows(
        directory.join_airports(origins, airports).select("airport_id"), [(1,), (2,)]
    )


def test_marker_size_has_no_offset_and_zero_variance_gives_null_scores(spark):
    stats = create_literal_df(
        spark, [("A", 100, 0.1), ("B", 300, 0.1)], AIRPORT_STATS_SCHEMA
    )
    scored = maps.with_airport_delay_scores(stats).select(
        "score", "color_bucket", "marker_size"
    )
    assert_rows(scored, [(None, None, 2000.0), (None, None, 6000.0)])


def test_only_airports_above_the_threshold_are_labelled(spark):
    rows = [("AAA", 60_001, 0.0), ("JFK", 60_000, 0.0), ("HNL", 70_000, 0.0)]
    busy_airports = maps.find_busy_airports(
        create_literal_df(spark, rows, AIRPORT_STATS_SCHEMA)
    )
    assert_rows(busy_airports.select("min_flights", "iata"), [(60_000, "AAA")])


def test_carriers_with_equal_delay_rates_have_same_rank(spark):
    delays = [("A", 0), ("B", 0), ("B", 15), ("C", 16)]
    df = flights(
        spark, *({"carrier": c, "dep_delay": minutes} for c, minutes in delays)
    )
    ranks = rankings.carrier_scorecard(df).select("carrier", "place")
    assert_rows(ranks, [("A", 1), ("B", 1), ("C", 3)])


def test_congestion_window_spans_midnight(spark):
    times = [(1, 2330), (1, 2400), (2, 0), (2, 30), (2, 101), (2, 75), (32, 0)]
    df = flights(
        spark, *({"day_of_month": d, "crs_dep_time": time} for d, time in times)
    )
    counts = trends.compute_delay_by_congestion(df).select(
        "nearby_departures", "num_flights"
    )
    assert_rows(counts, [(0, 1), (2, 2), (3, 2)])


def test_congestion_window_spans_time_bucket_boundaries(spark):
    every_ten_minutes = [
        {"day_of_month": day, "crs_dep_time": 100 * hour + minute}
        for day in range(1, 5)
        for hour in range(24)
        for minute in range(0, 60, 10)
    ]
    counts = trends.compute_delay_by_congestion(flights(spark, *every_ten_minutes))
    expected = [(3, 2), (4, 2), (5, 2), (6, len(every_ten_minutes) - 6)]
    assert_rows(counts.select("nearby_departures", "num_flights"), expected)


def test_day_without_flights_ends_disruption_period(spark):
    days = [day for day in range(1, 32) if day != 12]
    df = flights(
        spark, *({"day_of_month": d, "dep_delay": 99 * (10 <= d <= 13)} for d in days)
    )
    assert_rows(
        trends.disruption_spells(df).select("first_date", "num_days"),
        [(date(2007, 1, 10), 2), (date(2007, 1, 13), 1)],
    )


@pytest.mark.parametrize("max_legs", [1, 100])
def test_on_time_leg_ends_delay_run(spark, max_legs):
    legs = [
        (600, 20),
        (600, 20),
        (800, 30),
        (1000, 15),
        (1200, 40),
        (1200, 50),
        (1400, 60),
    ]
    df = flights(spark, *({"crs_dep_time": time, "dep_delay": d} for time, d in legs))
    result = rotations.trace_knock_on_delays(df, max_legs).drop(
        "tail_num", "dep_delay", "root_origin"
    )
    assert_rows(
        result,
        [
            (1, 1, None, 1, 1, 20),
            (3, 2, 20, 1, 2, 50),
            (5, 4, 15, 5, 1, 40),
            (6, 5, 40, 5, 2, 90),
            (7, 6, 50, 5, 3, 150),
        ],
    )


@pytest.mark.parametrize("max_legs", [3, 15, 400])
def test_range_partitioning_skewed_tail_numbers_preserves_results(
    spark, odd_data, max_legs
):
    result = rotations.trace_knock_on_delays(
        read_archived_flights(spark, odd_data), max_legs
    )
    assert_matches_sql(result, load_sql("aircraft_knock_on_delay"), odd_data)


def test_skewed_day_is_partitioned_evenly_regardless_of_id_range(spark):
    legs = (
        {
            "flight_id": (n - 1000) * 10**15,
            "distance": n,
            "dep_delay": 20 * (n % 700 > 0),
        }
        for n in range(2000)
    )
    df = flights(spark, *legs)
    assert_rows(
        rotations.trace_knock_on_delays(df, 250),
        rotations.trace_knock_on_delays(df).collect(),
    )
    sizes = rotations.range_partition_legs(df, 250).groupBy("part").count().collect()
    assert len(sizes) <= 9 and max(size for _, size in sizes) < 2 * 250


@pytest.mark.parametrize("max_legs", [1, 100])
def test_delay_overflow_does_not_affect_other_runs(spark, max_legs):
    df = flights(spark, *({"dep_delay": delay} for delay in (2**63 - 1, 20, 0, 30, 40)))
    result = rotations.trace_knock_on_delays(df, max_legs).select(
        "flight_id", "run_delay"
    )
    assert_rows(result, [(1, 2**63 - 1), (2, None), (4, 30), (5, 70)])


def test_airport_code_is_safe_from_sql_injection(spark, tmp_path):
    # This code would select every flight if it were interpolated into the query.
    payload = "x' OR '1'='1"
    rows = [
        samples.DEFAULT_FLIGHT | {"origin": o, "dep_delay": 30}
        for o in ("JFK", payload)
    ]
    data_dir = samples.write_tables(tmp_path, flights=rows)
    assert_rows(
        reports.carrier_month_delay_sql(spark, data_dir, payload), [("AA", 1, 1, 30.0)]
    )
    assert spark.sql(f"SELECT * FROM {adhoc.FLIGHTS_VIEW}").count() == 2


@pytest.mark.parametrize(
    ("kind", "values", "function", "return_type"),
    [
        ("bigint", [2**63 - 1, None, 5, 5], str, "string"),
        ("string", ["a b", "", "a b"], str.split, "array<string>"),
        ("array<int>", [[1, 2], [], [1, 2]], sum, "bigint"),
        ("double", [0.5, None], lambda value: value is None, "boolean"),
    ],
)
def test_apply_udf_supports_arbitrary_types(spark, kind, values, function, return_type):
    df = create_literal_df(spark, [(value,) for value in values], f"value {kind}")
    result = adhoc.apply_udf(df, function, return_type, "value", "result")
    assert result.dtypes[-1] == ("result", return_type)
    assert_rows(result, [(value, function(value)) for value in values])


@pytest.fixture(scope="module")
def one_busy_route(spark, tmp_path_factory):
    """Write enough flights and aircraft on one route to force the sketches to approximate."""
    overrides = {
        "flight_id": col("id"),
        "flight_month": col("id") % 3 + 1,
        "dep_delay": pmod(xxhash64("id"), lit(5000)),
        "tail_num": concat(lit("X"), col("id") % 20_000),
    }
    default_columns = {
        name: lit(value) for name, value in samples.DEFAULT_FLIGHT.items()
    }
    df = spark.range(60_000, numPartitions=8).withColumns(default_columns | overrides)
    data_dir = tmp_path_factory.mktemp("busy")
    df.to(flights(spark).schema).write.parquet(str(data_dir / "flights.parquet"))
    return str(data_dir)


@pytest.mark.parametrize("data", ["odd_data", "one_busy_route"])
def test_approx_quantiles_are_within_rank_error_bound(spark, request, data):
    data_dir = request.getfixturevalue(data)
    routes = brute_force.read(data_dir).groupby(["origin", "dest"]).dep_delay
    estimates = patterns.approx_route_delay_quantiles(spark, data_dir).collect()
    assert len(estimates) == routes.ngroups
    for row in estimates:
        delays = np.sort(routes.get_group((row.origin, row.dest)))
        assert row.traffic == len(delays)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = np.flatnonzero(delays == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(delays)).min() <= 0.002 * len(delays) + 1
            )


@pytest.mark.parametrize("data", ["odd_data", "one_busy_route"])
def test_approx_distinct_aircraft_is_within_tolerance_per_month_and_overall(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    delayed = brute_force.read(data_dir).query("label == 1")
    groups = dict(iter(delayed.groupby(["origin", "flight_year", "flight_month"])))
    groups |= {
        (origin, None, None): group for origin, group in delayed.groupby("origin")
    }
    estimates = patterns.approx_distinct_aircraft(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        group = groups[row[:3]]
        exact_count = len(set(group.tail_num.dropna()) - {""})
        assert row.num_delayed == len(group)
        assert row.approx_aircraft == pytest.approx(exact_count, rel=0.03)
