"""Atomic directory writes on any Hadoop file system.

Output is written to a hidden staging directory and committed by renaming it. Existing output is
never overwritten or deleted, so an interrupted job leaves only a ``_draft-*`` directory that
readers ignore. Like Structured Streaming checkpoints, this requires atomic renames.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and authority Spark would use."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a qualified path, as Python tasks have no JVM."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


@contextmanager
def task_file(folder: str, name: str) -> Iterator[NativeFile]:
    """Yield a stream to a hidden file, renamed on success so task retries replace it atomically."""
    fs, path = resolve_arrow_path(folder)
    attempt_path = f"{path}/_attempt-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        attempt_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(attempt_path, f"{path}/{name}")


def enclosing_folder_uri(spark: SparkSession, path: str) -> str:
    """Return the URI of the deepest directory containing a path or glob, with a trailing slash."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    while not (hadoop_path.isRoot() or fs.isDirectory(hadoop_path)):
        hadoop_path = hadoop_path.getParent()
    _, normalized_path = _resolve_hadoop_path(spark, hadoop_path.toString())
    return normalized_path.toUri().toString().rstrip("/") + "/"


def children(spark: SparkSession, path: str) -> list[str]:
    """List the entry names in a directory, or return an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising ``FileExistsError`` if the target exists."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} has already been written")
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}")
    # Hadoop moves the source inside the target if a concurrent writer created it after the check.
    if exists(spark, f"{target}/{posixpath.basename(source)}"):
        raise FileExistsError(f"{target} was written by another job at the same time")


@contextmanager
def atomic_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path to write to, and rename it to ``path`` if the block succeeds."""
    path = path.rstrip("/")
    if exists(spark, path):
        raise FileExistsError(f"{path} has already been written")
    staging_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    yield staging_path
    rename(spark, staging_path, path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named temporary directory under ``parent`` and delete it on exit."""
    path = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Atomically write ``df`` to a new Parquet directory and read it back."""
    with atomic_folder(df.sparkSession, path) as staging_path:
        df.write.partitionBy(list(partition_by)).parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
