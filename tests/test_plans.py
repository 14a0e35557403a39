"""Tests for the physical plan properties that determine whether a job scales on a large cluster."""

import re
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from offblock import workspace
from offblock.folders import exists
from offblock.plans.catalog import JOBS
from offblock.plans.inputs import read_raw_flights
from offblock.plans.sql import load_sql
from tests.compare import assert_matches_sql


@pytest.fixture
def plan_of(capsys, setting):
    setting("spark.sql.maxMetadataStringLength", "10000")

    def explain_plan(df):
        df.explain()
        return capsys.readouterr().out

    return explain_plan


def test_parsing_splits_once_without_python_udf_or_shuffle(spark, small_data, plan_of):
    plan = plan_of(read_raw_flights(spark, small_data))
    assert plan.count("split(") == 1
    assert "Python" not in plan and "Exchange" not in plan


def test_airport_filter_is_pushed_down(spark, small_data, plan_of):
    plan = plan_of(JOBS["origin_departure_details"](spark, small_data))
    assert "EqualTo(origin,JFK)" in plan and "tail_num" not in plan
    assert "StringContains(line_text,,JFK,)" in plan_of(
        read_raw_flights(spark, small_data, "JFK")
    )


def test_header_detection_does_not_sort_lines(spark, small_data, plan_of, monkeypatch):
    checkpoint_spy = Mock(wraps=workspace.checkpoint)
    monkeypatch.setattr(workspace, "checkpoint", checkpoint_spy)
    records, profile = (
        JOBS[name](spark, small_data)
        for name in ("split_flight_records", "profile_flight_files")
    )
    for df in [records, *(call.args[0] for call in checkpoint_spy.call_args_list)]:
        assert "Sort" not in plan_of(df)
    sort_input_plan = plan_of(profile).rsplit("Sort ", 1)[1]
    assert re.search(r"BroadcastHashJoin.*line_id#\w+ <=", sort_input_plan)


def test_sql_on_ingested_flights_prunes_month_partitions(spark, small_data, plan_of):
    JOBS["ingest_flight_files"](spark, small_data, view="by_month")
    plan = plan_of(spark.sql("SELECT * FROM by_month WHERE period = 200703"))
    assert re.search(r"PartitionFilters: \[[^]]*200703", plan)


def test_destination_index_uses_no_window_or_shuffle(spark, small_data, plan_of):
    assert not re.search(
        "Window|Exchange", plan_of(JOBS["destination_index"](spark, small_data))
    )


@pytest.mark.parametrize(
    "name",
    [
        "airport_code_coverage",
        "approx_route_delay_quantiles",
        "best_carrier_per_route",
        "carrier_scorecard",
        "congestion_and_delay",
        "daily_delay_trend",
        "delay_percentiles",
        "delay_rollup",
        "disruption_spells",
        "duplicate_flights",
        "map_cell_delay",
        "monthly_airport_scores",
        "most_delayed_routes",
        "origin_destinations",
        "route_endpoints",
        "study_table_sizes",
        "worst_departures",
    ],
)
def test_flights_are_scanned_once_and_reduced_before_shuffle(
    spark, small_data, plan_of, name
):
    plan_lines = plan_of(JOBS[name](spark, small_data)).splitlines()
    (scan_index,) = (
        i for i, line in enumerate(plan_lines) if "flights.parquet" in line
    )
    pre_shuffle_plan = "\n".join(plan_lines[:scan_index]).rsplit("Exchange", 1)[1]
    assert re.search(r"Aggregate|WindowGroupLimit.*Partial", pre_shuffle_plan)


@pytest.mark.parametrize(
    "name",
    [
        "delayed_route_clusters",
        "load_new_files",
        "merge_flight_corrections",
        "quarantine_rejected_lines",
        "refresh_route_summary",
        "route_delay_outliers",
        "scenario_distances",
        "split_flight_records",
        "stream_scenario_scoring",
    ],
)
def test_results_match_sql_with_broadcast_disabled(
    spark, odd_data, plan_of, setting, monkeypatch, name
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", 0)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    result = JOBS[name](spark, odd_data)
    assert not re.search("Broadcast|Cartesian", plan_of(result))
    assert_matches_sql(result, load_sql(name), odd_data)


def test_join_side_size_is_measured_in_bytes(spark):
    side = workspace.JoinSide.of(
        spark.range(3).selectExpr("id", "repeat('é', 1000) AS text")
    )
    assert 6000 < side.num_bytes < 6200
    assert workspace.JoinSide.of(side.rows, ["id"]).num_bytes < 100


def test_scratch_tables_are_cleaned_up_on_error(spark):
    materialized = workspace.materialize(spark.range(2))
    with pytest.raises(InterruptedError), workspace.scratch(spark) as write_scratch:
        file = write_scratch(spark.range(3)).inputFiles()[0]
        assert exists(spark, file)
        raise InterruptedError
    assert not exists(spark, file) and materialized.count() == 2


def make_stub_session(master, conf):
    """Just enough of a session, made up for the test, to choose a shared folder with."""
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert workspace.new_scratch_path(session, "job").startswith("hdfs:///shared/job-")
    assert workspace.ensure_checkpoint_dir(make_stub_session("local[2]", {}))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.ensure_checkpoint_dir(make_stub_session("yarn", {}))
