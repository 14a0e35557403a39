"""Readers for input tables, each stored as a Parquet file or directory at ``<table>.parquet``."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offblock.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a streaming file source.

    ``files_per_batch`` limits the files per trigger, spreading a backlog over micro-batches.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a directory, so use a glob to also match single-file tables.
    return reader.parquet(f"{data_dir}/{{{table_name}}}.parquet")


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from literal rows, such as model weights.

    Passing the rows as Arrow embeds them in the query plan, so reading them needs no Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_scenarios_df(
    spark: SparkSession, scenarios: Sequence[Sequence]
) -> DataFrame:
    """Create a what-if scenarios DataFrame from (origin, dest, month, weekday, hour) tuples."""
    rows = [
        (scenario_id, *scenario)
        for scenario_id, scenario in enumerate(scenarios, start=1)
    ]
    return create_literal_df(spark, rows, TABLE_SCHEMAS["scenarios"])
