"""End-to-end punctuality study job."""

from pyspark.sql import DataFrame, SparkSession

from offblock.operators.cleaning import DEFAULT_AIRPORT
from offblock.sources.tables import read_table
from offblock.study import run_study
from offblock.workspace import new_scratch_path


def run_punctuality_study(
    spark: SparkSession,
    data_dir: str,
    airport: str = DEFAULT_AIRPORT,
    folder: str | None = None,
) -> DataFrame:
    """Build maps, reports, a model and predictions in ``folder`` from raw files. Resumable."""
    return run_study(
        read_table(spark, data_dir, "flight_lines"),
        read_table(spark, data_dir, "airport_lines"),
        read_table(spark, data_dir, "scenarios"),
        folder or new_scratch_path(spark, "study"),
        airport,
    )
