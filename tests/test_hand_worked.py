"""Test jobs on small synthetic inputs against hand-calculated results rather than SQL."""

import math

import pytest

from offblock.plans.catalog import JOBS
from tests.compare import assert_rows
from tests.samples import DEFAULT_FLIGHT, make_flight_line, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Return a job runner that takes DEFAULT_FLIGHT overrides, raw lines and airports."""

    def run_job(name, *overrides, lines=(), airports=()):
        data_dir = write_tables(
            tmp_path,
            flights=[DEFAULT_FLIGHT | override for override in overrides],
            flight_lines=[{"file_name": "a.csv", "line_text": text} for text in lines],
            airports=airports,
        )
        return JOBS[name](spark, data_dir)

    return run_job


def make_delay_rows(*delays, **overrides):
    return [{"dep_delay": delay, **overrides} for delay in delays]


def make_line_with_fields(fields, **overrides):
    """Build the default flight line with fields overridden by position."""
    return make_flight_line(
        [str(fields.get(position, 0)) for position in range(29)], **overrides
    )


def test_delay_causes(run):
    lines = [
        make_line_with_fields({24: 30, 25: 10}),
        make_line_with_fields({24: "20.9", 26: "NA", 27: -5, 28: 40}),
        make_line_with_fields({27: 7}, origin="CLE"),
        make_line_with_fields({24: 99}, dep_delay=None),
    ]
    expected = [
        ("JFK", "carrier", 2, 50.0, 0.5),
        ("JFK", "weather", 1, 10.0, 0.1),
        ("JFK", "late_aircraft", 1, 40.0, 0.4),
        ("CLE", "security", 1, 7.0, 1.0),
    ]
    assert_rows(run("delay_cause_breakdown", lines=lines), expected)


def test_delay_recovery(run):
    delay_pairs = [(20, 15), (40, 16), (15, 0), (90, "NA")]
    lines = [
        make_line_with_fields({14: arr_delay}, dep_delay=dep_delay)
        for dep_delay, arr_delay in delay_pairs
    ]
    assert_rows(
        run("arrival_delay_recovery", lines=lines), [("JFK", "CLE", 2, 30.0, 14.5, 0.5)]
    )


def test_cancellations(run):
    flags = [{21: 1, 22: "B"}, {21: 1, 22: "?"}, {22: "A"}, {23: 1}, {}, {21: "NA"}]
    lines = [make_line_with_fields(fields, dep_delay=None) for fields in flags]
    assert_rows(
        run("carrier_cancellations", lines=lines), [("AA", 5, 1, 2, 0, 1, 0, 0, 0.4)]
    )


def test_monday_morning_effect(run):
    result = run(
        "monday_morning_effect",
        *make_delay_rows(10, 20, crs_dep_time=500),
        *make_delay_rows(0, 3, 6, day_of_week=5, crs_dep_time=1159),
        *make_delay_rows(99, day_of_week=6),
        *make_delay_rows(99, crs_dep_time=1200),
        *make_delay_rows(4, origin="CLE"),
    )
    welch_t = (15 - 3) / math.sqrt(50 / 2 + 9 / 3)
    assert_rows(
        result, [("JFK", 2, 3, 15.0, 3.0, welch_t), ("CLE", 1, 0, 4.0, None, None)]
    )


def test_plausibility_checks(run):
    result = run(
        "flight_plausibility_checks",
        {"crs_dep_time": 2350, "dep_time": 10, "dep_delay": 20},
        {"flight_month": 2, "day_of_month": 29},
        {"day_of_week": 2},
        {"dep_time": 960},
        {"dep_delay": 1, "dest": "cle"},
        {"dep_delay": -1, "dest": "JFK"},
    )
    expected = [
        ("bad_date", 6, 1, 2),
        ("wrong_weekday", 6, 1, 3),
        ("bad_clock", 6, 1, 4),
        ("delay_mismatch", 6, 2, 5),
        ("bad_code", 6, 1, 5),
        ("same_airport", 6, 1, 6),
        ("bad_distance", 6, 0, None),
    ]
    assert_rows(result, expected)


def test_year_over_year(run):
    result = run(
        "year_over_year_delay",
        *make_delay_rows(10, 20),
        *make_delay_rows(5, flight_year=2008),
        *make_delay_rows(1, dest="OLD"),
        *make_delay_rows(2, dest="NEW", flight_year=2008),
        *make_delay_rows(3, dest="FAR", flight_year=2009),
    )
    expected = [
        ("JFK", "CLE", 2, 1, 15.0, 5.0, -10.0, "continued"),
        ("JFK", "OLD", 1, 0, 1.0, None, None, "dropped"),
        ("JFK", "NEW", 0, 1, None, 2.0, None, "opened"),
    ]
    assert_rows(result, expected)


def test_rollup(run):
    result = run(
        "delay_rollup", *make_delay_rows(0, 30), *make_delay_rows(6, carrier="UA")
    )
    metrics_by_carrier = {
        "AA": (2, 1, 15.0, 30.0),
        "UA": (1, 0, 6.0, None),
        None: (3, 1, 12.0, 30.0),
    }
    grouping_ids = {("JFK", 1): 0, ("JFK", None): 1, (None, 1): 4, (None, None): 5}
    expected = [
        (grouping_id + (0 if carrier else 2), origin, carrier, month, *metrics)
        for (origin, month), grouping_id in grouping_ids.items()
        for carrier, metrics in metrics_by_carrier.items()
    ]
    assert_rows(result, expected)


def test_best_carrier_breaks_ties_by_flight_count_then_code(run):
    result = run(
        "best_carrier_per_route",
        *make_delay_rows(0, 10, carrier="US"),
        *make_delay_rows(5, carrier="UA"),
        *make_delay_rows(5, carrier="B6"),
        *make_delay_rows(6, carrier="AA"),
        *make_delay_rows(0, dest="HNL"),
    )
    assert_rows(result, [("JFK", "CLE", 4, "US", 2, 5.0, "B6", 5.0)])


def test_outliers_exceed_three_standard_deviations(run):
    result = run(
        "route_delay_outliers",
        *make_delay_rows(-17, *[0] * 16),
        *make_delay_rows(10, *[0] * 9, dest="HNL"),
    )
    assert_rows(result, [(1, "JFK", "CLE", -17, -1.0, -4.0)])


def test_map_cells(run):
    # A cell is 2.248 degrees wide, and about 2.07 high at the map's lower edge.
    locations = [
        ("JFK", 22, -130),
        ("JFK", 40, -74),
        ("CLE", 23, -128),
        ("AAA", 25, -125),
    ]
    airports = [{"iata": code, "lat": lat, "lng": lng} for code, lat, lng in locations]
    result = run(
        "map_cell_delay",
        *make_delay_rows(0, 30),
        *make_delay_rows(6, origin="CLE"),
        *make_delay_rows(1, origin="AAA"),
        *make_delay_rows(1, origin="HNL"),
        airports=[*airports, {"iata": "HNL", "lat": 21, "lng": -158}],
    )
    assert_rows(result, [(0, 0, 2, 3, 1, 12.0), (2, 1, 1, 1, 0, 1.0)])


def test_percentiles_interpolate(run):
    result = run(
        "delay_percentiles",
        *make_delay_rows(-10, 0, 0, 10, 20, 120),
        *make_delay_rows(7, origin="CLE"),
    )
    assert_rows(
        result,
        [("JFK", 6, -10, 5.0, 70.0, 115.0, 120), ("CLE", 1, 7, 7.0, 7.0, 7.0, 7)],
    )


def test_threshold_curve(run):
    result = run(
        "fixed_model_threshold_curve",
        *make_delay_rows(20, crs_dep_time=2000, distance=1024),
        *make_delay_rows(20, 0, crs_dep_time=1600, distance=1024),
        *make_delay_rows(0, crs_dep_time=1600, distance=1024, dest="HNL"),
    )
    expected = [
        (1.0, 1, 0, 1.0, 0.5, 0.0, 0.875),
        (0.0, 2, 1, 2 / 3, 1.0, 0.5, 0.875),
        (-1 / 16, 2, 2, 0.5, 1.0, 1.0, 0.875),
    ]
    assert_rows(result, expected)


def test_field_quality(run):
    result = run(
        "field_quality_profile", lines=["a,b", "+1,NA", "+1,", "a,b", "1.5,谷,", "na"]
    )
    assert_rows(
        result, [(0, 4, 0, 0, 2, 3, 3), (1, 3, 1, 1, 0, 3, 2), (2, 1, 1, 0, 0, 1, 0)]
    )


def test_cleaning_loss(run):
    result = run(
        "cleaning_loss_by_carrier",
        {"dep_time": None, "arr_time": None, "dep_delay": 40},
        {"arr_time": None, "dest": None, "dep_delay": 16},
        {"distance": None, "dep_delay": 15},
        {"tail_num": None, "dep_delay": 90},
        {"carrier": None},
    )
    expected = [
        ("AA", 2007, 1, 4, 1, 1, 1, 1, 2, 0.75),
        (None, 2007, 1, 1, 0, 0, 1, 0, 0, 1.0),
    ]
    assert_rows(result, expected)


def test_duplicates(run):
    null_dest = {"dest": None}
    result = run(
        "duplicate_flights", {}, null_dest, {"tail_num": "x1"}, {}, null_dest, {}
    )
    assert_rows(result, [(1, 6, 3, "AA", "JFK", "CLE"), (2, 5, 2, "AA", "JFK", None)])


def test_airport_code_coverage(run):
    airports = [{"iata": code} for code in ("JFK", "CLE", "CLE", "", None, "HNL")]
    result = run(
        "airport_code_coverage", {}, {"dest": "JFK"}, {"dest": ""}, airports=airports
    )
    expected = [("JFK", 3, 1, 1, "matched"), ("CLE", 0, 1, 2, "ambiguous")]
    assert_rows(result, [*expected, ("", 0, 1, 0, "missing")])


def make_onward_flight(crs_dep_time, dep_delay=0, **overrides):
    """Build overrides for a connecting flight from the default flight's destination."""
    leg = {
        "origin": "CLE",
        "dest": "HNL",
        "crs_dep_time": crs_dep_time,
        "dep_delay": dep_delay,
    }
    return leg | overrides


def test_missed_connections(run):
    inbound_due_1100 = [{"arr_time": 1100}, {"arr_time": 1101}, {"arr_time": 1101}]
    eligible = [
        make_onward_flight(1130),
        make_onward_flight(1159, -200),
        make_onward_flight(1200, 2**63 - 1),
        make_onward_flight(1359, -(2**63)),
    ]
    ineligible = [
        make_onward_flight(1129),
        make_onward_flight(1400),
        make_onward_flight(1230, dest="JFK"),
        make_onward_flight(1230, carrier="UA"),
    ]
    expected = [
        ("CLE", "AA", 30, 6, 5, 5 / 6),
        ("CLE", "AA", 60, 3, 0, 0.0),
        ("CLE", "AA", 150, 3, 3, 1.0),
    ]
    assert_rows(
        run("missed_connections", *inbound_due_1100, *eligible, *ineligible), expected
    )


def test_connections_across_midnight_and_time_zones(run):
    overnight = {"crs_dep_time": 2200, "crs_arr_time": 2400, "arr_time": 20}
    westbound = {
        "day_of_month": 2,
        "crs_dep_time": 230,
        "crs_arr_time": 2330,
        "arr_time": 2330,
    }
    arrives_day_later = westbound | {"crs_dep_time": 231}
    after_midnight = make_onward_flight(45, day_of_month=2)
    result = run(
        "missed_connections", overnight, westbound, arrives_day_later, after_midnight
    )
    assert_rows(result, [("CLE", "AA", 30, 1, 1, 1.0), ("CLE", "AA", 60, 1, 0, 0.0)])


def test_input_drift(run):
    archive = [{"distance": miles} for miles in (9, 100, 100, 2000)] + [
        {"origin": "HNL"}
    ]
    lines = [
        make_flight_line(distance=100),
        make_flight_line(distance=30, dest="HNL"),
        make_flight_line(dep_delay=None),
    ]
    result = run("model_input_drift", *archive, lines=lines)
    expected = [
        ("JFK", "distance", 4, 2, 1, 0.25),
        ("JFK", "dest", 4, 2, 1, 0.5),
        ("JFK", "dep_hour", 4, 2, 0, 0.0),
        *(("HNL", name, 1, 0, 0, None) for name in ("distance", "dest", "dep_hour")),
    ]
    assert_rows(
        result.filter("variable_name IN ('distance', 'dest', 'dep_hour')"), expected
    )
