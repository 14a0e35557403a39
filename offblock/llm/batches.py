"""Limit the size of the Arrow batches that Spark sends to Python tasks.

By default, Spark fills an Arrow batch up to 10,000 rows or 64 MiB. Each running task holds several
off-heap copies of that batch, in the executor and in its Python worker, which Spark neither tracks
nor spills.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from offblock.llm.arrays import CHUNK_BYTES

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# A batch includes the row that exceeds the limit, so leave headroom for it to fit in one chunk.
BATCH_BYTES = CHUNK_BYTES * 7 // 8


def set_default_batch_limit(spark: SparkSession) -> bool:
    """Set the session's batch limit to ``BATCH_BYTES`` if unset. Return whether it was unset."""
    if was_unset := spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    return was_unset


@contextmanager
def limited_batches(spark: SparkSession) -> Iterator[None]:
    """Apply ``set_default_batch_limit`` within the block and restore the session config on exit."""
    was_unset = set_default_batch_limit(spark)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(BATCH_SETTING)
