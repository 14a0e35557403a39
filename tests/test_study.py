"""End-to-end tests for the punctuality study and the CLI."""

import bz2
import re

import pyarrow.parquet as pq
import pytest

from offblock import cli
from offblock.models.studies import split_examples
from offblock.plans.catalog import JOBS
from offblock.plans.sql import has_sql, load_sql
from offblock.plans.study import run_punctuality_study
from tests.compare import assert_matches_sql, assert_rows, collect_spark_rows


def test_interrupted_study_resumes_and_matches_standalone_jobs(
    spark, small_data, tmp_path, stopped_before
):
    with stopped_before("what_if_predictions"):
        run_punctuality_study(spark, small_data, folder=str(tmp_path))
    mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("[a-z]*/*.parquet")
    }
    assert mtimes

    outputs = run_punctuality_study(spark, small_data, folder=str(tmp_path)).collect()
    assert len(outputs) == 9
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items())
    for name, num_rows, num_columns in outputs:
        actual = spark.read.parquet(str(tmp_path / name))
        assert (actual.count(), len(actual.columns)) == (num_rows, num_columns)
        if has_sql(name):
            assert_matches_sql(actual, load_sql(name), small_data)
        else:
            assert_rows(actual, collect_spark_rows(JOBS[name](spark, small_data)))

    assert_rows(run_punctuality_study(spark, small_data, folder=str(tmp_path)), outputs)
    with pytest.raises(ValueError, match="holds a study of JFK"):
        run_punctuality_study(spark, small_data, "CLE", str(tmp_path))


@pytest.fixture
def text_files(small_data, tmp_path):
    """Write the raw lines to a compressed flight file and an airport file, and return the paths."""

    def read_table_as_bytes(table):
        lines = pq.read_table(f"{small_data}/{table}.parquet").sort_by("line_id")[
            "line_text"
        ]
        return "\n".join(lines.to_pylist()).encode()

    flights = tmp_path / "f.csv.bz2"
    airports = tmp_path / "a.csv"
    flights.write_bytes(bz2.compress(read_table_as_bytes("flight_lines")))
    airports.write_bytes(read_table_as_bytes("airport_lines"))
    return flights, airports


def test_study_results_are_independent_of_input_split_size(
    spark, text_files, tmp_path, setting
):
    flights, results = tmp_path / "f.csv", []
    flights.write_bytes(bz2.decompress(text_files[0].read_bytes()))
    for split_bytes in ("9000", "128m"):
        setting("spark.sql.files.maxPartitionBytes", split_bytes)
        input_args = [f"--flights={flights}", f"--airports={text_files[1]}"]
        output = tmp_path / split_bytes
        cli.main(["study", *input_args, f"--output={output}"])
        split = split_examples(
            spark.read.parquet(f"{output}/ingest_flight_files"), "line_id"
        )
        report = spark.read.parquet(f"{output}/train_and_evaluate_delay_model")
        results.append(
            (sorted(split.collect()), report.drop("train_log_loss").collect())
        )
    assert results[0] == results[1]


def test_cli_runs_study_on_text_files(spark, small_data, text_files, tmp_path, capsys):
    (flights, airports), output = text_files, tmp_path / "out"
    cli.main(
        [
            "study",
            f"--flights={flights}",
            f"--airports={airports}",
            f"--output={output}",
        ]
    )

    assert "weekday_hour_heatmap" in capsys.readouterr().out
    assert spark.read.parquet(str(output / "what_if_predictions")).isEmpty()
    expected = JOBS["airport_delay_map"](spark, small_data).drop("airport_line_id")
    actual = spark.read.parquet(str(output / "airport_delay_map")).drop(
        "airport_line_id"
    )
    assert_rows(actual, collect_spark_rows(expected))

    time_args = ["--month=2", "--weekday=3", "--hour=18"]
    cli.main(["ask", str(output), "JFK", "CLE", *time_args])
    assert re.match(
        r"JFK to CLE, \d+ miles: .* accuracy \d+\.\d\d%", capsys.readouterr().out
    )
    with pytest.raises(SystemExit, match="no route from CLE to JFK"):
        cli.main(["ask", str(output), "CLE", "JFK", *time_args])


def test_cli_passes_options_and_writes_result(spark, small_data, tmp_path):
    output = str(tmp_path / "report")
    options = ["--set", "airport=CLE", "--set", 'carriers=["UA"]', "--output", output]
    cli.main(["run", "carrier_month_report", small_data, *options])
    expected = JOBS["carrier_month_report"](spark, small_data, "CLE", ["UA"])
    assert_rows(spark.read.parquet(output), collect_spark_rows(expected))


@pytest.mark.parametrize(
    ("option", "message"), [("size=3", "no option"), ("count=few", "JSON")]
)
def test_cli_reports_invalid_option(capsys, option, message):
    with pytest.raises(SystemExit):
        cli.main(["run", "worst_departures", "anywhere", "--set", option])
    assert message in capsys.readouterr().err


def test_cli_lists_all_jobs(capsys):
    cli.main(["list"])
    listing = capsys.readouterr().out
    assert all(f"  {name}" in listing for name in JOBS)
