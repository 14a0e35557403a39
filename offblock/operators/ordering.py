"""Global ordering and prefix sums without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from offblock.workspace import checkpoint


def range_partition(
    df: DataFrame, sort_keys: Sequence[Column | str], num_partitions: int | None = None
) -> DataFrame:
    """Split ``df`` into sorted range partitions of roughly equal size, numbered in order by ``part``.

    ``row`` is consecutive within a partition. Range boundaries are sampled, so the result is
    checkpointed to ensure that every consumer sees the same boundaries.
    """
    partitioned = df.repartitionByRange(
        *([num_partitions] if num_partitions else []), *sort_keys
    )
    position_columns = {
        "part": spark_partition_id(),
        "row": monotonically_increasing_id(),
    }
    return checkpoint(
        partitioned.sortWithinPartitions(*sort_keys).withColumns(position_columns)
    )


def with_prefix_sum(
    df: DataFrame, sort_keys: Sequence[str], amount: Column
) -> DataFrame:
    """Add ``before``, the sum of ``amount`` over all preceding rows."""
    partitioned = range_partition(df.withColumn("amount", amount), sort_keys)
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    # This global window processes only one row per range partition.
    partition_offset = zeroifnull(
        F.sum(F.sum("amount")).over(preceding_rows.orderBy("part"))
    )
    local_sum = zeroifnull(
        F.sum("amount").over(preceding_rows.partitionBy("part").orderBy("row"))
    )
    with_offsets = partitioned.join(
        partitioned.groupBy("part").agg(partition_offset.alias("base")), "part"
    )
    return with_offsets.select(*df.columns, (col("base") + local_sum).alias("before"))
