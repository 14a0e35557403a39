"""Raw file ingestion jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offblock.folders import write_parquet
from offblock.functions.clock import year_month_key
from offblock.operators import parsing, records
from offblock.operators.adhoc import register_temp_view
from offblock.plans.inputs import read_raw_airports, read_raw_flights
from offblock.sources.tables import read_table
from offblock.stores.files import LineStaging, MonthlyFlights
from offblock.workspace import new_scratch_path


def ingest_flight_files(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    view: str = "ingested_flights",
) -> DataFrame:
    """Write valid lines as typed, labelled flights and register the temp view ``view``.

    A line is valid if it has at least 19 fields and its ten numeric fields parse; ranges are not
    validated. Headers and cancelled flights are therefore dropped, while duplicates are kept.

    The table is partitioned by an additional ``period`` column (yyyymm), so SQL queries that
    filter on it benefit from partition pruning.
    """
    year_month = year_month_key(col("flight_year"), col("flight_month"))
    flights = read_raw_flights(spark, data_dir).withColumn("period", year_month)
    stored_flights = write_parquet(
        flights, folder or new_scratch_path(spark, "flights"), partition_by=["period"]
    )
    return register_temp_view(stored_flights, view).drop("period")


def quarantine_rejected_lines(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Quarantine every line that ingestion rejects, with the rejection reason.

    Writes one row per rejected line, unmodified, to prevent silent data loss. The reason is
    'header', 'short', 'missing_value' or 'bad_number'; the last two name the first invalid field.
    """
    rejected = parsing.find_rejected_lines(read_table(spark, data_dir, "flight_lines"))
    return write_parquet(rejected, folder or new_scratch_path(spark, "quarantine"))


def stage_delivery(
    spark: SparkSession, delivery_dir: str, folder: str | None = None
) -> DataFrame:
    """Decompress and stage new flight files, and summarize each file's contents.

    Returns one row per file staged so far. Unlike the other jobs, it reads text files, not tables.
    """
    staging = LineStaging(spark, folder or new_scratch_path(spark, "staging"))
    staging.stage(delivery_dir)
    return staging.contents()


def load_new_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Append new files to a table partitioned by month, and list all loaded files.

    Files are identified by name and loaded exactly once, even if they have no valid lines or the
    job is interrupted.
    """
    table = MonthlyFlights(spark, folder or new_scratch_path(spark, "monthly-flights"))
    table.load(read_table(spark, data_dir, "flight_lines"))
    return table.contents()


def load_airport_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the quoted CSV airport file into a typed airport directory.

    Returns one row per non-header line that is correctly quoted and has an airport ID.
    """
    return read_raw_airports(spark, data_dir)


def profile_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's field names, a sample record and its line count.

    Returns one row per file and header field, as a quick check for schema drift in a carrier's
    files.
    """
    return records.profile_fields(read_table(spark, data_dir, "flight_lines"))


def split_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each non-header line into an array of fields, including those that parsing discards.

    Fields are not trimmed or unquoted, so joining them with commas reproduces the original line.
    """
    return records.split_fields(
        records.drop_header(read_table(spark, data_dir, "flight_lines"))
    )


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile data quality by field position, to show which fields are safe to cast.

    Returns one row per position, computed over all non-header lines.
    """
    return records.profile_field_quality(
        records.drop_header(read_table(spark, data_dir, "flight_lines"))
    )
