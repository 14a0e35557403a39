"""Helpers for persisting intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    lit,
    octet_length,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from offblock.folders import temporary_folder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_WORD_BYTES = 8

Store = Callable[[DataFrame], DataFrame]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    A local session without the setting gets a temporary folder. A cluster without it is refused,
    because its executors would each see a different one.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="offblock-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory, for jobs with no output path."""
    return f"{ensure_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage, truncating its lineage."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but for large tables: Parquet is smaller and allows column pruning."""
    return _store(frame, new_scratch_path(frame.sparkSession, "intermediate"))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Store]:
    """Yield a ``materialize`` function whose tables are deleted when the context exits."""
    with temporary_folder(spark, ensure_checkpoint_dir(spark)) as temp_dir:
        yield lambda frame: _store(frame, f"{temp_dir}/{uuid.uuid4().hex}")


def _store(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@dataclass(frozen=True)
class JoinSide:
    """The smaller side of a join with a fact table, materialized so that its size is known.

    If it fits the broadcast threshold it is broadcast, which avoids shuffling the fact table on a
    hot key. Otherwise the join shuffles, and adaptive query execution splits skewed partitions.
    """

    rows: DataFrame
    joined: DataFrame
    num_bytes: int

    @classmethod
    def of(
        cls,
        frame: DataFrame,
        columns: Sequence[str] = ("*",),
        where: Column | bool = True,
    ) -> "JoinSide":
        """Checkpoint ``frame`` as ``rows`` and estimate its size after filtering and projection."""
        return cls.of_stored(checkpoint(frame), columns, where)

    @classmethod
    def of_stored(
        cls,
        frame: DataFrame,
        columns: Sequence[str] = ("*",),
        where: Column | bool = True,
    ) -> "JoinSide":
        """Like ``of``, but without the checkpoint, for a DataFrame that is cheap to reread."""
        join_input = frame.filter(lit(where)).select(*columns)
        (num_bytes,) = join_input.agg(
            F.sum(estimate_row_bytes(join_input.schema))
        ).first()
        return cls(frame, join_input, num_bytes or 0)

    @property
    def is_empty(self) -> bool:
        return self.num_bytes == 0

    @property
    def is_small(self) -> bool:
        return self.num_bytes <= MAX_BROADCAST_BYTES

    def for_join(self) -> DataFrame:
        """Return the join input, with a broadcast hint if it fits the broadcast threshold."""
        return broadcast(self.joined) if self.is_small else self.joined

    def select_from(self, table: DataFrame) -> DataFrame:
        """Semi-join ``table`` with this side, using this side's only column as the join key.

        A min/max filter on the key is applied first because, unlike the join, it can be pushed
        down to the Parquet reader to skip whole files.
        """
        (key,) = self.joined.columns
        min_key, max_key = self.joined.agg(F.min(key), F.max(key)).first()
        return table.filter(col(key).between(min_key, max_key)).join(
            self.for_join(), key, "semi"
        )


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate row size in bytes. Supports scalars and arrays of numbers or numeric structs."""
    row_bytes = lit(_WORD_BYTES * (len(schema) + 1)).cast("bigint")
    for field in schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += zeroifnull(octet_length(field.name)) + _WORD_BYTES
        elif isinstance(field.dataType, ArrayType):
            element_type = field.dataType.elementType
            element_words = (
                len(element_type) + 2 if isinstance(element_type, StructType) else 1
            )
            row_bytes += (
                zeroifnull(array_size(field.name)) * element_words + 2
            ) * _WORD_BYTES
    return row_bytes


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` and add a broadcast hint if it fits the broadcast threshold.

    Shorthand for ``JoinSide`` when the DataFrame is only needed for the join.
    """
    return JoinSide.of(frame).for_join()
