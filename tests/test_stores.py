"""Tests for repeated, incremental and interrupted updates to stored tables."""

import bz2
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, regexp_extract

from offblock import partitions, workspace
from offblock.folders import atomic_folder, write_parquet
from offblock.operators.parsing import ingest_flights
from offblock.plans import ingestion, upkeep
from offblock.plans.sql import load_sql
from offblock.sources.tables import create_literal_df, read_table
from offblock.stores import files
from offblock.stores.archive import FlightArchive, RouteSummary
from offblock.stores.batches import UpsertTable
from offblock.stores.files import LineStaging, MonthlyFlights
from tests import samples
from tests.compare import assert_matches_sql, assert_rows, collect_spark_rows
from tests.samples import make_flight_line


def test_write_parquet_does_not_overwrite_existing_output(spark, tmp_path):
    path = str(tmp_path / "result")
    write_parquet(spark.range(3), path)
    with pytest.raises(FileExistsError):
        write_parquet(spark.range(5), path)
    assert spark.read.parquet(path).count() == 3


def test_concurrent_write_fails_on_second_commit(spark, tmp_path):
    path = str(tmp_path / "result")
    with pytest.raises(FileExistsError), atomic_folder(spark, path) as staging_path:
        spark.range(5).write.parquet(staging_path)
        write_parquet(spark.range(3), path)
    assert spark.read.parquet(path).count() == 3


def test_ingestion_writes_flights_and_registers_view(spark, small_data, tmp_path):
    path = str(tmp_path / "flights")
    expected = collect_spark_rows(
        ingestion.ingest_flight_files(spark, small_data, path, view="typed")
    )
    assert_rows(spark.sql("SELECT * EXCEPT (period) FROM typed"), expected)
    assert_rows(spark.read.parquet(path).drop("period"), expected)
    march = [flight for flight in expected if flight[1:3] == (2007, 3)]
    assert_rows(spark.read.parquet(f"{path}/period=200703"), march)


def test_upserts_keep_latest_row_across_snapshots(spark, tmp_path):
    schema = "key int, value int"
    table = UpsertTable(spark, str(tmp_path), schema, key=["key"], snapshot_every=3)
    expected = {}
    for batch_id in range(7):
        assert_rows(table.read(), expected.items())
        changes = {batch_id: batch_id, batch_id // 2: None, -1: batch_id}
        table.append(create_literal_df(spark, list(changes.items()), schema), batch_id)
        expected |= changes
    assert_rows(table.read(), expected.items())
    scanned_dirs = {path.rsplit("/", 1)[0] for path in table.read().inputFiles()}
    assert len(scanned_dirs) == 2


def write_bz2_file(directory, name, *lines):
    directory.mkdir(exist_ok=True)
    (directory / name).write_bytes(
        bz2.compress("".join(f"{line}\n" for line in lines).encode())
    )


def test_staging_loads_only_new_files(spark, tmp_path, stopped_before):
    input_dir = tmp_path / "delivery"
    staging = LineStaging(spark, str(tmp_path / "staging"))
    write_bz2_file(
        input_dir,
        "a [1]%+.bz2",
        "Year",
        make_flight_line(dep_delay=7),
        "",
        make_flight_line(dep_delay=-2),
    )
    assert staging.stage(str(input_dir)) == 1

    # Simulate corruption: truncate the staged file mid-block so that rereading it would fail.
    staged_file = input_dir / "a [1]%+.bz2"
    staged_file.write_bytes(staged_file.read_bytes()[:40])
    write_bz2_file(input_dir, "b.bz2")
    write_bz2_file(input_dir, "c.bz2", "谷", make_flight_line(dep_delay=30))
    with stopped_before("batch=3"):
        staging.stage(str(input_dir), files_per_batch=1)
    assert staging.stage(str(input_dir), files_per_batch=1) == 1
    assert staging.stage(str(input_dir)) == 0

    expected = [("a [1]%+.bz2", 4, 2, 5), ("b.bz2", 0, 0, 0), ("c.bz2", 2, 1, 30)]
    assert_rows(
        ingestion.stage_delivery(spark, str(input_dir), str(tmp_path / "staging")),
        expected,
    )
    assert staging.lines().select("line_id").distinct().count() == 6


def test_staging_lists_input_files_once(spark, tmp_path, monkeypatch):
    list_files_spy = Mock(wraps=files.list_files)
    monkeypatch.setattr(files, "list_files", list_files_spy)
    for name in ("a*", "ab", "{a,b}"):
        write_bz2_file(tmp_path / "delivery", f"{name}.bz2", name)
    staging = LineStaging(spark, str(tmp_path / "staging"))
    assert staging.stage(str(tmp_path / "delivery"), files_per_batch=1) == 3
    assert list_files_spy.call_count == 1
    assert [row.line_text for row in sorted(staging.lines().collect())] == [
        "a*",
        "ab",
        "{a,b}",
    ]


def test_delay_overflow_nulls_only_affected_file_total(spark, tmp_path):
    for name, delays in {
        "a": [2**63 - 1, 1],
        "b": [2**63 - 1, 9, -9],
        "c": [3, 4],
    }.items():
        write_bz2_file(
            tmp_path / "delivery",
            f"{name}.bz2",
            *(make_flight_line(dep_delay=delay) for delay in delays),
        )
    staging = LineStaging(spark, str(tmp_path / "staging"))
    staging.stage(str(tmp_path / "delivery"))
    monthly_flights = MonthlyFlights(spark, str(tmp_path / "flights"))
    monthly_flights.load(staging.lines())
    for table in (staging, monthly_flights):
        totals = table.contents().select("file_name", "num_flights", "total_delay")
        assert_rows(
            totals, [("a.bz2", 2, None), ("b.bz2", 3, 2**63 - 1), ("c.bz2", 2, 7)]
        )


def test_files_load_exactly_once_after_interruption(
    spark, odd_data, tmp_path, stopped_before
):
    lines = read_table(spark, odd_data, "flight_lines")
    table = MonthlyFlights(spark, str(tmp_path))
    assert (
        table.load(lines.filter(col("file_name").isin("", "flights_2007_01.csv"))) == 1
    )
    loaded_count = table.flights().count()
    with stopped_before("batch=2"):
        table.load(lines)
    assert spark.read.parquet(str(tmp_path)).count() == loaded_count
    assert table.load(lines) == 2
    assert table.load(lines) is None
    expected = ingest_flights(lines)
    assert_rows(table.flights().select(expected.columns), collect_spark_rows(expected))
    assert sorted(row.loaded_in_run for row in table.contents().collect()) == [
        1,
        1,
        2,
        2,
    ]


def test_late_arriving_record_is_partitioned_by_flight_month(spark, tmp_path):
    table = MonthlyFlights(spark, str(tmp_path))
    table.load(samples.lines(spark, make_flight_line(), file_name="january"))
    table.load(samples.lines(spark, "Year", file_name="nothing valid"))
    table.load(
        samples.lines(
            spark,
            make_flight_line(),
            make_flight_line(flight_month=2),
            file_name="february",
        )
    )
    january = table.flights().filter("flight_year = 2007 AND flight_month = 1")
    assert_rows(january.select("file_name"), [("january",), ("february",)])
    assert len(list(tmp_path.glob("batch=*/flight_year=2007/flight_month=1"))) == 2
    assert ("nothing valid", 2, 0, 0, 0) in table.contents().collect()


@pytest.fixture
def instalments(spark, odd_data):
    """Return three correction batches: the newer half, the older half and replayed withdrawals."""
    corrections = read_table(spark, odd_data, "flight_corrections")
    is_newer = col("issued_at") > samples.NOON
    return (
        corrections.filter(is_newer),
        corrections.filter(~is_newer),
        corrections.filter("withdrawn"),
    )


@pytest.mark.parametrize("changed_share", [0.0, 1.0])
def test_incremental_merges_match_single_merge(
    spark, odd_data, tmp_path, instalments, stopped_before, changed_share
):
    archive = FlightArchive(
        read_table(spark, odd_data, "flights"), str(tmp_path), changed_share
    )
    archive.merge(instalments[0])
    before = collect_spark_rows(archive.flights())
    with stopped_before("batch=2"):
        archive.merge(instalments[1])
    assert_rows(archive.flights(), before)
    for corrections in instalments[1:]:
        archive.merge(corrections)
        assert_matches_sql(
            archive.flights(), load_sql("merge_flight_corrections"), odd_data
        )


def test_merge_writes_only_changed_rows_between_snapshots(spark, tmp_path):
    def make_corrections(correction_id, flight_ids):
        defaults = samples.DEFAULT_FLIGHT | {
            "issued_at": samples.NOON,
            "withdrawn": False,
        }
        updates = (
            {"flight_id": i, "flight_month": 1 + (i + correction_id) % 12}
            for i in flight_ids
        )
        rows = [
            defaults | {"correction_id": correction_id} | update for update in updates
        ]
        return samples.table(spark, "flight_corrections", rows)

    def count_rows_per_batch():
        return [
            spark.read.parquet(str(path)).count()
            for path in sorted(tmp_path.glob("batch=*"))
        ]

    original = samples.flights(
        spark, *({"flight_month": 1 + i % 12} for i in range(1, 121))
    )
    archive = FlightArchive(original, str(tmp_path))
    archive.merge(make_corrections(1, [999]))
    for correction_id in (2, 2, 1):
        archive.merge(make_corrections(correction_id, range(1, 13)))
    assert count_rows_per_batch() == [121, 12]
    march = [(12, 2), *((flight_id, None) for flight_id in range(14, 121, 12))]
    assert_rows(archive.flights((2007, 3)).select("flight_id", "correction_id"), march)

    archive.merge(make_corrections(12, range(13, 33)))
    assert count_rows_per_batch() == [121, 12, 121]
    # Corrupt the files that a read of March should skip, to verify partition pruning.
    for file in tmp_path.glob("batch=*/period=*/*/*.parquet"):
        if "batch=3/period=200703" not in str(file):
            file.write_bytes(b"damaged")
    march[1:3] = [(14, 12), (26, 12)]
    assert_rows(archive.flights((2007, 3)).select("flight_id", "correction_id"), march)


@pytest.mark.parametrize("broadcast_bytes", [0, workspace.MAX_BROADCAST_BYTES])
def test_snapshot_write_bounds_rows_per_task(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(partitions, "MAX_TASK_ROWS", 100)
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", broadcast_bytes)
    original = samples.flights(
        spark, *({"flight_month": 1 + i % 2} for i in range(1000))
    )
    withdrawal = {"flight_id": 1, "issued_at": samples.NOON, "withdrawn": True}
    archive = FlightArchive(original.coalesce(1), str(tmp_path))
    archive.merge(samples.table(spark, "flight_corrections", [withdrawal]))
    assert_rows(archive.flights().select("flight_id"), [(i,) for i in range(2, 1001)])
    task_id = regexp_extract("_metadata.file_name", r"part-(\d+)", 1)
    counts = (
        spark.read.parquet(str(tmp_path))
        .select(task_id.alias("task"))
        .groupBy("task")
        .count()
    )
    assert max(num_rows for _, num_rows in counts.collect()) <= 150


def test_incremental_summary_refresh_matches_full_recompute(
    spark, odd_data, tmp_path, instalments, stopped_before
):
    summary = RouteSummary(read_table(spark, odd_data, "flights"), str(tmp_path))
    summary.refresh(instalments[0])
    before = collect_spark_rows(summary.routes())
    with stopped_before("routes/batch=3"):
        summary.refresh(instalments[1])
    assert_rows(summary.routes(), before)
    for corrections in instalments[1:]:
        summary.refresh(corrections)
        assert_matches_sql(
            summary.routes(), load_sql("refresh_route_summary"), odd_data
        )


def test_airport_directory_upsert_is_idempotent(spark, small_data, tmp_path):
    first, second = (
        upkeep.refresh_airport_directory(spark, small_data, str(tmp_path))
        for _ in range(2)
    )
    assert_rows(
        second.drop("change_kind"), collect_spark_rows(first.drop("change_kind"))
    )
    assert_rows(
        second.select("change_kind").distinct(), [("retained",), ("unchanged",)]
    )
