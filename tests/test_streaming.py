"""Tests for streaming jobs with out-of-order micro-batches, restarts and injected failures."""

import random
from datetime import timedelta
from pathlib import Path

import pytest

from offblock.models.features import YEARLESS_FEATURES, labeled_examples
from offblock.models.training import TrainingSet, train_delay_model
from offblock.plans import live
from offblock.plans.inputs import read_archived_flights
from offblock.plans.sql import load_sql
from offblock.sources.tables import read_table, stream_table
from offblock.streaming.departures import DelayEpisodesJob, HourlyWindowsJob
from offblock.streaming.records import LineIngestionJob
from offblock.streaming.retraining import ModelRetrainingJob
from offblock.streaming.scoring import build_report_examples
from offblock.workspace import ensure_checkpoint_dir
from tests import brute_force, samples
from tests.compare import assert_matches_sql, assert_rows, collect_spark_rows
from tests.samples import NOON, make_report, write_tables

STREAMED_TABLES = {
    "stream_ingest_flight_lines": "flight_lines",
    "stream_flight_corrections": "flight_corrections",
    "stream_airport_delay_scores": "departure_reports",
    "stream_hourly_delay_windows": "departure_reports",
    "stream_delay_episodes": "departure_reports",
    "stream_scenario_scoring": "scenarios",
    "stream_model_accuracy": "departure_reports",
}


def remove_batch_commit(job_dir, batch_id):
    """Delete a batch's checkpoint commit files to simulate a crash between write and commit."""
    commits = list(job_dir.glob(f"checkpoints/*/commits/{batch_id}"))
    assert commits
    for commit in commits:
        commit.unlink()
        commit.with_name(f".{batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(("name", "streamed"), STREAMED_TABLES.items())
def test_results_are_independent_of_order_batching_and_restarts(
    spark, tmp_path, name, streamed
):
    data_dir = tmp_path / "data"
    job_dir = tmp_path / "job"
    tables = samples.make_edge_case_tables()
    rows = samples.make_arrow_table(streamed, tables.pop(streamed)).to_pylist()
    random.Random(1).shuffle(rows)
    write_tables(data_dir, **tables)
    for batch_id in range(3):
        write_tables(data_dir, **{streamed: rows[batch_id::3]})
        result = getattr(live, name)(spark, str(data_dir), str(job_dir))
        assert_matches_sql(result, load_sql(name), str(data_dir))
        if batch_id == 1:
            remove_batch_commit(job_dir, batch_id)


def test_rejected_lines_are_quarantined(spark, tmp_path):
    texts = [
        "Year",
        samples.make_flight_line(),
        samples.make_flight_line(dep_delay=None),
    ]
    data_dir = write_tables(
        tmp_path, flight_lines=[{"file_name": "a", "line_text": t} for t in texts]
    )
    job = LineIngestionJob(spark, str(tmp_path / "job"))
    assert job.result().isEmpty()
    assert_rows(
        job.catch_up(stream_table(spark, data_dir, "flight_lines")).select("line_id"),
        [(2,)],
    )
    assert_rows(
        job.rejected().select("line_id", "reason"), [(1, "short"), (3, "missing_value")]
    )


def test_report_is_overdue_only_when_over_six_hours_late(spark, tmp_path):
    overdue = make_report(late_by=360.01, report_id=2)
    data_dir = write_tables(
        tmp_path, departure_reports=[make_report(59.9, 360), overdue, overdue]
    )
    job = HourlyWindowsJob(spark, str(tmp_path / "job"))
    windows = job.catch_up(stream_table(spark, data_dir, "departure_reports"))
    assert_rows(windows, [("JFK", NOON, NOON + timedelta(hours=1), 1, 1, 20.0, 20)])
    assert_rows(job.overdue().select("report_id"), [(2,)])


def test_late_report_merges_two_episodes_in_running_stream(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        departure_reports=[make_report(0), make_report(60), make_report(90.01)],
    )
    job = DelayEpisodesJob(spark, str(tmp_path / "job"))
    (query,) = job.start(
        stream_table(spark, data_dir, "departure_reports"), interval="1 second"
    )
    try:
        query.processAllAvailable()
        assert_rows(job.result().select("num_delayed"), [(1,), (1,), (1,)])
        late_report = samples.table(
            spark, "departure_reports", [make_report(30, 9000, report_id=4)]
        )
        late_report.write.parquet(
            f"{data_dir}/departure_reports.parquet", mode="append"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.result().select("num_delayed"), [(3,), (1,)])


def test_delay_overflow_nulls_only_affected_episode_total(spark, tmp_path):
    overflow_reports = [
        make_report(0, dep_delay=2**63 - 1),
        make_report(1),
        make_report(31),
    ]
    data_dir = write_tables(
        tmp_path,
        departure_reports=[
            *overflow_reports,
            make_report(200),
            make_report(0, origin="CLE"),
        ],
    )
    episodes = live.stream_delay_episodes(spark, data_dir).select(
        "num_delayed", "total_delay"
    )
    assert_rows(episodes, [(3, None), (1, 20), (1, 20)])


def test_watermark_bounds_deduplication_state(spark, tmp_path):
    job = DelayEpisodesJob(spark, str(tmp_path / "job"))
    first = make_report(0, report_id=1)
    for reports in (
        [first, make_report(1, report_id=2)],
        [make_report(10_000, report_id=3)],
        [first],
    ):
        data_dir = write_tables(tmp_path, departure_reports=reports)
        stream = stream_table(spark, data_dir, "departure_reports").withWatermark(
            "received_at", "1 day"
        )
        (query,) = job.start(stream)
        query.awaitTermination()
    state_rows = {
        op.operatorName: op.numRowsTotal for op in query.lastProgress.stateOperators
    }
    assert state_rows["dedupe"] == 1
    assert_rows(job.result().select("num_delayed"), [(2,), (1,)])


def test_files_per_batch_splits_backlog_into_micro_batches(spark, tmp_path):
    for i in range(3):
        data_dir = write_tables(
            tmp_path, departure_reports=[make_report(i, report_id=i)]
        )
    job = DelayEpisodesJob(spark, str(tmp_path / "job"))
    episodes = job.catch_up(
        stream_table(spark, data_dir, "departure_reports", files_per_batch=1)
    )
    assert_rows(episodes.select("num_delayed"), [(3,)])
    assert len(list(tmp_path.glob("job/slots/changes-from-0/batch=*"))) == 3


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_retraining_scores_each_valid_report_once(spark, request, data):
    data_dir = request.getfixturevalue(data)
    predictions = live.stream_model_retraining(spark, data_dir).toPandas()
    reports = spark.read.parquet(f"{data_dir}/departure_reports.parquet").drop(
        "carrier"
    )
    valid_reports = reports.where("origin = 'JFK'").dropna().distinct().toPandas()
    assert sorted(predictions.report_id) == sorted(valid_reports.report_id)
    assert predictions.probability.between(0, 1).all()
    # Skip the AUC check for the edge-case reports: their delays are random and carry no signal.
    if data == "medium_data":
        assert brute_force.auc(predictions.label, predictions.probability) > 0.6

    archive = labeled_examples(read_archived_flights(spark, data_dir, "JFK"))
    initial_model = train_delay_model(
        TrainingSet.of(archive, numeric=YEARLESS_FEATURES)
    )
    examples = build_report_examples(
        read_table(spark, data_dir, "departure_reports"), "JFK"
    ).toPandas()
    examples = examples.merge(predictions)
    expected = brute_force.simulate_daily_retraining(
        initial_model.table(spark).toPandas(), archive.toPandas(), examples
    )
    assert examples.probability.to_numpy() == pytest.approx(expected, abs=1e-4)


def make_concept_drift_data():
    """Return archived flights with evening delays and 12 days of reports with morning delays."""
    rng = random.Random(3)

    def make_departure(peak_delay_hours, destinations):
        hour = rng.randrange(6, 22)
        is_delayed = rng.random() < (0.8 if hour in peak_delay_hours else 0.1)
        return {
            "crs_dep_time": 100 * hour,
            "dep_delay": 30 * is_delayed,
            "dest": rng.choice(destinations),
        }

    date_limits = {"flight_month": 12, "day_of_month": 28, "day_of_week": 7}
    archive = [
        samples.DEFAULT_FLIGHT
        | {
            column: rng.randint(1, max_value)
            for column, max_value in date_limits.items()
        }
        | make_departure(range(14, 22), ["CLE", "HNL"])
        for _ in range(2000)
    ]
    daily_reports = [
        [
            make_report(
                1440 * day,
                report_id=1000 * day + n,
                **make_departure(range(6, 14), ["CLE", "NEW"]),
            )
            for n in range(300)
        ]
        for day in range(12)
    ]
    return archive, daily_reports


@pytest.mark.parametrize("days_per_run", [12, 4])
def test_model_adapts_to_concept_drift_only_after_scoring(
    spark, tmp_path, days_per_run
):
    archive, daily_reports = make_concept_drift_data()
    data_dir = write_tables(tmp_path, flights=archive)
    job_dir = str(tmp_path / "job")
    for start in range(0, len(daily_reports), days_per_run):
        write_tables(
            tmp_path,
            departure_reports=sum(daily_reports[start : start + days_per_run], []),
        )
        predictions = live.stream_model_retraining(spark, data_dir, job_dir).toPandas()
    is_correct = predictions.label == predictions.prediction
    accuracy = is_correct.groupby(predictions.received_date).mean()
    assert accuracy.iloc[0] < 0.3 and accuracy.iloc[-3:].min() > 0.7

    model = ModelRetrainingJob(
        spark, job_dir, read_archived_flights(spark, data_dir), "JFK"
    ).current_model()
    morning_example = labeled_examples(
        samples.flights(spark, {"dest": "NEW", "crs_dep_time": 700})
    )
    assert model.predict(morning_example).first().prediction == 1


def test_batch_boundaries_do_not_change_predictions_or_leak_checkpoints(
    spark, tmp_path
):
    archive, daily_reports = make_concept_drift_data()
    reports = daily_reports[0] + daily_reports[1] + daily_reports[3]
    job_dir = str(tmp_path / "job")
    data_dir = write_tables(tmp_path, flights=archive)
    checkpoints = []
    for start, end in ((0, 100), (100, 450), (450, 900)):
        write_tables(tmp_path, departure_reports=reports[start:end])
        incremental_result = live.stream_model_retraining(spark, data_dir, job_dir)
        checkpoints.append(
            set(Path(ensure_checkpoint_dir(spark).removeprefix("file:")).iterdir())
        )
    assert checkpoints[-1] <= checkpoints[0]
    assert_rows(
        live.stream_model_retraining(spark, data_dir),
        collect_spark_rows(incremental_result),
    )


def test_failure_before_writing_predictions_does_not_train_twice(
    spark, tmp_path, stopped_before
):
    archive, daily_reports = make_concept_drift_data()
    data_dir = write_tables(
        tmp_path, flights=archive, departure_reports=daily_reports[0] + daily_reports[1]
    )
    baseline_dir = str(tmp_path / "calm")
    interrupted_dir = str(tmp_path / "disturbed")
    live.stream_model_retraining(spark, data_dir, baseline_dir)
    with stopped_before("predictions/batch=0"):
        live.stream_model_retraining(spark, data_dir, interrupted_dir)
    write_tables(tmp_path, departure_reports=daily_reports[1] + daily_reports[2])
    expected = collect_spark_rows(
        live.stream_model_retraining(spark, data_dir, baseline_dir)
    )
    assert len(expected) == 900
    assert_rows(
        live.stream_model_retraining(spark, data_dir, interrupted_dir), expected
    )


def test_batch_without_valid_reports_leaves_model_unchanged(spark, tmp_path):
    archive, _ = make_concept_drift_data()
    data_dir = write_tables(
        tmp_path, flights=archive, departure_reports=[make_report(origin="CLE")]
    )
    job = ModelRetrainingJob(
        spark, str(tmp_path / "job"), read_archived_flights(spark, data_dir), "JFK"
    )
    before = sorted(job.current_model().table(spark).collect())
    assert job.catch_up(stream_table(spark, data_dir, "departure_reports")).isEmpty()
    assert sorted(job.current_model().table(spark).collect()) == before
