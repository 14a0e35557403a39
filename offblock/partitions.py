"""Size shuffle partitions by row count, so that more data means more tasks, not larger ones.

Spark sizes tasks by compressed bytes. Flight data compresses so well that a typical file split
takes gigabytes of memory once it is sorted or held in a hash table.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

MIN_TASK_ROWS, MAX_TASK_ROWS = 50_000, 500_000
MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def num_tasks(spark: SparkSession, num_rows: int) -> int:
    """Return the task count for ``MAX_TASK_ROWS`` rows per task, raised if cores would be idle."""
    parallelism = min(spark.sparkContext.defaultParallelism, num_rows // MIN_TASK_ROWS)
    return max(1, parallelism, math.ceil(num_rows / MAX_TASK_ROWS))


@contextmanager
def split_scans(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily raise the suggested minimum number of file scan partitions to ``tasks``.

    A task that writes to over 200 shuffle partitions buffers all its rows until it finishes.
    Parquet files split only at row group boundaries. The previous setting is restored on exit.
    """
    previous_value = spark.conf.get(MIN_PARTITIONS_CONF, None)
    spark.conf.set(
        MIN_PARTITIONS_CONF,
        max(tasks, int(previous_value or spark.sparkContext.defaultParallelism)),
    )
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(MIN_PARTITIONS_CONF)
        else:
            spark.conf.set(MIN_PARTITIONS_CONF, previous_value)


def repartition_by_keys(df: DataFrame, num_rows: int, *keys: str) -> DataFrame:
    """Repartition about ``num_rows`` rows so that grouping by ``keys`` needs no further shuffle."""
    return df.repartition(num_tasks(df.sparkSession, num_rows), *keys)


def repartition_if_large(df: DataFrame, *keys: str) -> DataFrame:
    """Count the rows and repartition by ``keys`` if the groups might not fit in one task."""
    num_rows = df.count()
    return repartition_by_keys(df, num_rows, *keys) if num_rows > MAX_TASK_ROWS else df
