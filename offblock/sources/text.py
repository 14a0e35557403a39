"""Readers that load raw text files as DataFrames with one row per line.

Compression is detected from the file extension. Large uncompressed or bzip2 files are split across
multiple tasks.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    substr,
    url_decode,
)

from offblock.folders import enclosing_folder_uri
from offblock.operators.ordering import with_prefix_sum
from offblock.workspace import broadcast_if_small, materialize


def _file_name(spark: SparkSession, path: str) -> Column:
    """Return each row's source file name, including any subdirectories matched by ``path``.

    Spark reports URI-encoded file paths in which ``+`` is a literal plus sign, not a space.
    """
    relative_path = substr(
        "_metadata.file_path", lit(len(enclosing_folder_uri(spark, path)) + 1)
    )
    return url_decode(replace(relative_path, lit("+"), lit("%2B"))).alias("file_name")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file_name`` and ``path`` of each ``scan_lines`` input file without opening it."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(_file_name(spark, path), "path")
    )


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob into ``line_id``, ``file_name`` and ``line_text`` columns.

    Lines are numbered from 0, ordered by file name and then by position in the file, so ids are
    deterministic on any cluster. The files are read once and materialized in the shared directory.
    Each file split's ids are then offset by the total line count of the preceding splits.
    """
    split_keys = ["file_name", "first_byte"]
    lines = materialize(
        spark.read.text(path).select(
            _file_name(spark, path),
            col("_metadata.file_block_start").alias("first_byte"),
            monotonically_increasing_id().alias("read_as"),
            col("value").alias("line_text"),
        )
    )
    split_stats = lines.groupBy(split_keys).agg(
        count("*").alias("lines"), F.min("read_as").alias("first")
    )
    split_offsets = broadcast_if_small(
        with_prefix_sum(split_stats, split_keys, col("lines"))
    )
    line_id = (col("read_as") - col("first") + col("before")).alias("line_id")
    return lines.join(split_offsets, split_keys).select(
        line_id, "file_name", "line_text"
    )


def scan_listed_files(
    spark: SparkSession, path: str, file_paths: Sequence[str], first_id: int
) -> DataFrame:
    """Read lines from a subset of the paths returned by ``list_files``, for the caller to store.

    Ids are unique, start at ``first_id`` and increase within a file, but depend on how it is split.
    """
    escaped_paths = [
        re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", file_path) for file_path in file_paths
    ]
    return spark.read.text(escaped_paths).select(
        (monotonically_increasing_id() + first_id).alias("line_id"),
        _file_name(spark, path),
        col("value").alias("line_text"),
    )
