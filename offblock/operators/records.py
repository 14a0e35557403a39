"""Header handling, field splitting and profiling for raw, untyped flight files.

Every function expects ``line_id``, ``file_name`` and ``line_text`` columns. These files do not use
quoting, so lines are split on every comma. The first line of each file is treated as its header.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    array_sort,
    coalesce,
    col,
    count,
    get,
    lead,
    length,
    lit,
    pmod,
    posexplode,
    row_number,
    size,
    split,
    when,
)

from offblock.functions.text import matches
from offblock.workspace import broadcast_if_small

MISSING_NUMBER = "NA"
_NUM_ID_BUCKETS = 4


def _fields(column: str = "line_text") -> Column:
    return split(column, ",")


def get_file_headers(lines: DataFrame) -> DataFrame:
    """Return the ``file_name`` and ``line_text`` of each file's first line, for joining to the lines.

    Using both columns as the join key avoids skew from large files, even if the headers cannot be
    broadcast.
    """
    first_line_ids = lines.groupBy("file_name").agg(F.min("line_id").alias("line_id"))
    headers = lines.join(
        broadcast_if_small(first_line_ids), first_line_ids.columns, "semi"
    )
    return broadcast_if_small(headers.select("file_name", "line_text").distinct())


def drop_header(lines: DataFrame) -> DataFrame:
    """Remove every exact copy of each file's header."""
    return lines.join(
        get_file_headers(lines), ["file_name", "line_text"], "anti"
    ).select(lines.columns)


def split_fields(lines: DataFrame) -> DataFrame:
    """Split each line into ``field_values``, including empty fields, and count them."""
    return lines.select(
        "line_id", "file_name", _fields().alias("field_values")
    ).withColumn("num_fields", size("field_values"))


def count_records(lines: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``num_records`` and ``aggregates`` per file, including header, blank and invalid lines."""
    return lines.groupBy("file_name").agg(count("*").alias("num_records"), *aggregates)


def profile_fields(lines: DataFrame) -> DataFrame:
    """Return each file's header fields, example values from its second line, and record count.

    Line ids are hashed into a few buckets. The second-smallest bucket minimum is an upper bound on
    the id of the file's second line, so only the few lines up to that bound need to be sorted.
    """
    bucket = pmod(F.hash("line_id"), lit(_NUM_ID_BUCKETS))
    bucket_min_ids = array(
        [F.min(when(bucket == i, col("line_id"))) for i in range(_NUM_ID_BUCKETS)]
    )
    file_stats = broadcast_if_small(
        count_records(lines, array_sort(bucket_min_ids)[1].alias("bound"))
    )
    file_window = Window.partitionBy("file_name").orderBy("line_id")
    return (
        lines.join(file_stats, "file_name")
        .filter(col("line_id") <= coalesce("bound", "line_id"))
        .select(
            "file_name",
            "num_records",
            row_number().over(file_window).alias("place"),
            col("line_text").alias("header"),
            lead("line_text").over(file_window).alias("example"),
        )
        .filter(col("place") == 1)
        .withColumn("example", _fields("example"))
        .select(
            "*", posexplode(_fields("header")).alias("field_position", "field_name")
        )
        .select(
            "file_name",
            "field_position",
            "field_name",
            get("example", "field_position").alias("example_value"),
            array_size("example").alias("num_fields"),
            "num_records",
        )
    )


def profile_field_quality(lines: DataFrame) -> DataFrame:
    """Count the present, empty, missing and plain integer values at each field position.

    Pre-aggregating by value gives an exact distinct count, checks each value only once, and
    distributes each position's values across the cluster.
    """
    value_counts = (
        lines.select(posexplode(_fields()).alias("field_position", "value"))
        .groupBy("field_position", "value")
        .count()
    )
    value = col("value")

    def count_matching(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return value_counts.groupBy("field_position").agg(
        F.sum("count").alias("num_present"),
        count_matching(value == "").alias("num_empty"),
        count_matching(value == MISSING_NUMBER).alias("num_na"),
        count_matching(matches(value, r"[+-]?\d+")).alias("num_integer"),
        count("*").alias("num_distinct"),
        F.max(length(value)).alias("max_length"),
    )
