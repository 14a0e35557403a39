"""Tests for reading and parsing raw lines. The malformed lines are synthetic."""

import bz2

import pytest

from offblock.operators import parsing, records
from offblock.plans.catalog import JOBS
from offblock.plans.sql import load_sql
from offblock.sources.tables import read_table
from offblock.sources.text import scan_lines
from tests import samples
from tests.compare import assert_matches_sql, assert_rows, collect_spark_rows
from tests.samples import make_flight_line

HEADER = "Year,Month"


def test_valid_lines_are_parsed_and_labeled(spark):
    lines = samples.lines(
        spark,
        HEADER,
        make_flight_line(dep_delay=15),
        make_flight_line(dep_delay=16),
        make_flight_line(dep_delay="15.9", crs_dep_time=" 2400 "),
        make_flight_line(dep_delay="-3.9", crs_dep_time=5, carrier="") + ",a remark",
        ",".join(make_flight_line().split(",")[:19]),
    )
    flights = parsing.ingest_flights(lines)
    assert_rows(
        flights.select("line_id", "carrier", "dep_delay", "dep_delayed", "dep_hour"),
        [
            (2, "AA", 15, False, 9),
            (3, "AA", 16, True, 9),
            (4, "AA", 15, False, 24),
            (5, "", -3, False, 0),
            (6, "AA", 0, False, 9),
        ],
    )


def test_rejected_lines_report_first_matching_reason(spark):
    lines = samples.lines(
        spark,
        HEADER,
        "",
        "NA,3,9",
        make_flight_line(arr_time=" NA ", dep_delay="x"),
        make_flight_line(crs_dep_time="700.0", dep_delay=None),
        make_flight_line(carrier='"A,A"'),
        make_flight_line(flight_year="9" * 22),
        HEADER,
        HEADER.lower(),
        make_flight_line(),
    )
    assert_rows(
        parsing.find_rejected_lines(lines).select("line_id", "reason", "bad_position"),
        [
            (1, "header", None),
            (2, "short", None),
            (3, "short", None),
            (4, "missing_value", 6),
            (5, "bad_number", 5),
            (6, "bad_number", 18),
            (7, "bad_number", 0),
            (8, "header", None),
            (9, "short", None),
        ],
    )


def test_scientific_notation_parses_exactly_in_batch_quarantine_and_stream(
    spark, tmp_path
):
    texts = [
        HEADER,
        *(
            make_flight_line(dep_delay=number)
            for number in samples.SCIENTIFIC_NOTATION_CASES
        ),
    ]
    rows = [{"file_name": "a.csv", "line_text": text} for text in texts]
    data_dir = samples.write_tables(tmp_path, flight_lines=rows)
    values = samples.SCIENTIFIC_NOTATION_CASES.values()
    valid = [
        (i, value, value > 15)
        for i, value in enumerate(values, start=2)
        if value is not None
    ]
    invalid = [
        (i, "bad_number", 15)
        for i, value in enumerate(values, start=2)
        if value is None
    ]
    for name in ("ingest_flight_files", "stream_ingest_flight_lines"):
        flights = JOBS[name](spark, data_dir)
        assert_rows(flights.select("line_id", "dep_delay", "dep_delayed"), valid)
        assert_matches_sql(flights, load_sql(name), data_dir)
    rejected = JOBS["quarantine_rejected_lines"](spark, data_dir).filter("line_id > 1")
    assert_rows(rejected.select("line_id", "reason", "bad_position"), invalid)


def test_every_line_is_either_ingested_or_rejected(spark, odd_data):
    lines = read_table(spark, odd_data, "flight_lines")
    ingested = parsing.ingest_flights(lines)
    rejected = parsing.find_rejected_lines(lines)
    line_ids = ingested.select("line_id").union(rejected.select("line_id"))
    assert_rows(line_ids, collect_spark_rows(lines.select("line_id")))


def test_origin_filter_matches_filtering_after_ingestion(spark, odd_data):
    lines = read_table(spark, odd_data, "flight_lines")
    all_flights = parsing.ingest_flights(lines).collect()
    for origin in ("JFK", "", "a=b'", "no,where"):
        expected = [flight for flight in all_flights if flight.origin == origin]
        assert_rows(parsing.ingest_flights(lines, origin), expected)


def test_headers_are_dropped_per_file(spark):
    texts = [("a", "x"), ("a", "y"), ("a", "x"), ("b", "y"), ("b", "x")]
    rows = [{"file_name": name, "line_text": text} for name, text in texts]
    lines = samples.table(spark, "flight_lines", rows)
    assert_rows(records.drop_header(lines), [(2, "a", "y"), (5, "b", "x")])


def test_airport_fields_are_parsed_by_position(spark):
    lines = samples.lines(spark, *samples.EDGE_CASE_AIRPORT_LINES)
    airports = {
        row.line_id: row
        for row in parsing.parse_airports(lines, header=False).collect()
    }
    assert sorted(airports) == [1, 2, 3, 4, 5, 6, 7]
    assert airports[1].airport_name == "Field, One"
    assert airports[2][2:7] == ('The "Two" Field\\', " B ", "X", "CLE", None)
    assert airports[2][7:] == (41.41, -81.85, 3, 5.5, None, None)
    assert (airports[3].lat, airports[3].alt, airports[3].tzone) == (41.41, None, None)
    assert airports[6].lat is None and airports[7].iata is None
    assert parsing.parse_airports(lines).count() == 6


def test_plain_and_compressed_files_yield_same_lines(spark, tmp_path):
    content = "Year,Month\r\n\nünïcode,谷\nlast".encode()
    (tmp_path / "a b%20+[1].csv").write_bytes(content)
    (tmp_path / "b.csv.bz2").write_bytes(bz2.compress(content))
    rows = sorted(scan_lines(spark, str(tmp_path)).collect())
    for name in ("a b%20+[1].csv", "b.csv.bz2"):
        texts = [row.line_text for row in rows if row.file_name == name]
        assert texts == ["Year,Month", "", "ünïcode,谷", "last"]


def test_files_with_same_name_are_distinguished_by_relative_path(spark, tmp_path):
    input_dir = tmp_path / "délivery 100%"
    for year in ("2007", "2008"):
        (input_dir / year).mkdir(parents=True)
        (input_dir / year / "flights.csv").write_text(year)
    glob_lines = scan_lines(spark, f"{input_dir}/*/*.csv").drop("line_id")
    assert_rows(
        glob_lines, [("2007/flights.csv", "2007"), ("2008/flights.csv", "2008")]
    )
    single_file_lines = scan_lines(spark, f"file://{input_dir}/2007/flights.csv").drop(
        "line_id"
    )
    assert_rows(single_file_lines, [("flights.csv", "2007")])


@pytest.mark.parametrize("split_bytes", ["1000", "128m"])
def test_line_ids_follow_file_order_for_any_split_size(
    spark, tmp_path, setting, split_bytes
):
    setting("spark.sql.files.maxPartitionBytes", split_bytes)
    line_counts = {"a.csv": 3000, "b.csv": 10, "c.csv": 1234}
    for name, count in line_counts.items():
        (tmp_path / name).write_text("".join(f"{i}\n" for i in range(count)))
    rows = sorted(scan_lines(spark, str(tmp_path)).collect())
    lines = [
        (name, str(i)) for name, count in line_counts.items() for i in range(count)
    ]
    assert rows == [(line_id, *line) for line_id, line in enumerate(lines)]
