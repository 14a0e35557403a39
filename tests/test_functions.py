"""Tests comparing column expressions with hand-computed values and Python reference implementations."""

import csv
import io
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from offblock.functions import clock, geo, scores, text
from offblock.sources.tables import create_literal_df

BIGINTS = st.integers(-(2**63), 2**63 - 1)
few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, column_fn, schema, rows):
    """Apply a column function to each row of arguments and collect the results."""
    arguments = [row if isinstance(row, tuple) else (row,) for row in rows]
    df = create_literal_df(spark, arguments, schema)
    return [value for (value,) in df.select(column_fn(*map(col, df.columns))).collect()]


def test_hour_of_day(spark):
    hours = {
        0: 0,
        5: 0,
        100: 1,
        930: 9,
        2359: 23,
        2400: 24,
        12345: 12,
        -5: 0,
        -930: -9,
        None: None,
    }
    assert evaluate(spark, clock.hour_of_day, "t bigint", hours) == list(hours.values())


@few_examples
@given(st.lists(BIGINTS | st.integers(-11_000, 11_000), min_size=200, max_size=200))
def test_hour_is_first_two_characters_of_zero_padded_time(spark, times):
    times += [-1000, -999, 9999, 10_000]
    expected = [int(f"{time:04d}"[:2]) for time in times]
    assert evaluate(spark, clock.hour_of_day, "t bigint", times) == expected


def test_minute_of_day_is_null_for_invalid_times(spark):
    minutes = {
        0: 0,
        959: 599,
        2400: 1440,
        960: None,
        2401: None,
        -1: None,
        2**63 - 1: None,
    }
    assert evaluate(spark, clock.minute_of_day, "t bigint", minutes) == list(
        minutes.values()
    )


def test_calendar_date_matches_python(spark):
    def to_date_or_none(parts):
        try:
            return date(*parts)
        except (ValueError, OverflowError):
            return None

    cases = [
        (year, month, day)
        for year in (0, 1, 1582, 1900, 2000, 2007, 2008, 9999, 10_000, 2**40)
        for month in (0, 2, 4, 10, 12, 13)
        for day in (0, 1, 10, 29, 30, 31, 32, -(2**40))
    ]
    dates = evaluate(spark, clock.calendar_date, "y bigint, m bigint, d bigint", cases)
    assert dates == [to_date_or_none(parts) for parts in cases]


def test_scheduled_local_date_adjusts_for_delay_and_time_zone(spark):
    departed_at = datetime(2009, 1, 6, 5, 30, tzinfo=UTC)
    cases = {
        (departed_at, 90, 2300): date(2009, 1, 5),
        (departed_at, 0, 30): date(2009, 1, 6),
        (departed_at, 0, 1430): date(2009, 1, 6),
        (departed_at, 2**62, 2300): date(2009, 1, 6),
        (departed_at, 0, 9999): date(2009, 1, 6),
    }
    schema = "at timestamp, delay bigint, time bigint"
    assert evaluate(spark, clock.scheduled_local_date, schema, cases) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("reader", "cases"),
    [
        (
            text.read_integer,
            {" +7\t": 7, "-007": -7, "7.0": None, "\x017": None, "1" * 20: None},
        ),
        (
            text.read_truncated,
            {"16.": 16, "-.5": 0, "-3.9": -3, "1.6e1": 16, "12d": None},
        ),
        (
            text.read_truncated,
            {"15." + "9" * 30: 15, f"{2**63 - 1}.5": 2**63 - 1, "1e19": None},
        ),
        (
            text.read_finite,
            {" 5.5 ": 5.5, "1e2": 100.0, "1e999": None, "NaN": None, "": None},
        ),
    ],
)
def test_parses_numeric_strings(spark, reader, cases):
    assert evaluate(spark, reader, "text string", cases) == list(cases.values())


DIGITS = st.text("0019", max_size=22)
MANTISSAS = st.tuples(DIGITS, st.sampled_from(["", "."]), DIGITS).map("".join)
DECIMALS = st.tuples(
    st.sampled_from(["", "+", "-", " -"]),
    MANTISSAS.filter(lambda mantissa: mantissa.strip(".")),
    st.just("")
    | st.integers(-45, 45).map("e{}".format)
    | st.integers(0, 9).map("E+0{}".format),
    st.sampled_from(["", "\t", "\n"]),
).map("".join)


@few_examples
@given(st.lists(DECIMALS, min_size=60, max_size=60))
def test_decimals_are_truncated_exactly(spark, texts):
    truncated = (int(Decimal(literal)) for literal in texts)
    expected = [value if -(2**63) <= value < 2**63 else None for value in truncated]
    assert evaluate(spark, text.read_truncated, "text string", texts) == expected


@few_examples
@given(st.lists(st.lists(st.text('ab, "\\é😀'), min_size=2), min_size=30, max_size=30))
def test_csv_fields_round_trips_csv_writer_output(spark, records):
    def to_csv_line(record):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(record)
        return buffer.getvalue()

    assert (
        evaluate(spark, text.csv_fields, "line string", map(to_csv_line, records))
        == records
    )


def test_csv_fields_rejects_malformed_quoting_and_handles_long_fields(spark):
    cases = {
        '"open': None,
        'a"b': None,
        '"a" b': None,
        '"' + '""' * 50_000 + '"': ['"' * 50_000],
    }
    assert evaluate(spark, text.csv_fields, "line string", cases) == list(
        cases.values()
    )


def test_mercator_has_origin_at_map_corner_and_is_null_at_poles(spark):
    points = [(-130.0, 22.0), (-73.78, 40.64), (0.0, 90.0), (None, 10.0), (10.0, None)]
    map_origin, new_york, *invalid_points = evaluate(
        spark,
        lambda lng, lat: array(*geo.mercator(lng, lat)),
        "lng double, lat double",
        points,
    )
    assert map_origin == [0.0, 0.0]
    assert new_york == pytest.approx([6251375.832, 2445120.396], abs=1e-3)
    assert invalid_points == [[None, None]] * 3


def test_great_circle(spark):
    pairs = [(10.1, 20.2, 10.1, 20.2), (0.0, 0.0, 180.0, 0.0), (0.0, 91.0, 0.0, 0.0)]
    miles = evaluate(
        spark, geo.great_circle_miles, "a double, b double, c double, d double", pairs
    )
    assert miles == [0.0, pytest.approx(12436.79, abs=0.01), None]


def test_zscore_uses_population_stddev(spark):
    df = create_literal_df(spark, [(0,), (10,), (20,)], "v bigint")
    z = scores.zscore(col("v"), df.agg(scores.summary_stats("v")).scalar())
    rows = df.select(z, scores.score_bucket(scores.sigmoid(z), 20)).collect()
    assert [z for z, _ in rows] == pytest.approx([-1.224745, 0, 1.224745], abs=1e-6)
    assert [bucket for _, bucket in rows] == [4, 10, 15]


def test_constant_column_has_null_stddev_and_range_across_partitions(spark):
    df = spark.range(1000, numPartitions=7).withColumn("v", lit(0.1))
    (stats,) = df.agg(scores.summary_stats("v")).first()
    assert stats.deviation is None and stats.range is None


def test_log_loss_stays_finite(spark):
    cases = [(0.0, 1), (5000.0, 1), (5000.0, 0), (-5000.0, 1)]
    losses = evaluate(spark, scores.log_loss, "margin double, label int", cases)
    assert losses == pytest.approx([0.693147, 0, 5000, 5000], abs=1e-6)
