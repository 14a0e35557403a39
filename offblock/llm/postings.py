"""Find the small fraction of hashed keys that occur in more than one document."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from offblock.llm.arrays import (
    run_start_mask,
    chunks,
    list_column,
    sizes_to_offsets,
    find_runs,
    mix64,
    stable_argsort,
)

POSTINGS_PER_BUCKET = 1_000_000


def bucket_count(spark: SparkSession, rows: int, rows_per_bucket: int) -> int:
    """Return a bucket count targeting ``rows_per_bucket``, at least four per shuffle partition."""
    return max(
        4 * int(spark.conf.get("spark.sql.shuffle.partitions")), rows // rows_per_bucket
    )


def _flag_shared_keys(postings: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for postings whose key is in another document and for each key's first posting."""
    keys = postings["key"].to_numpy()
    order = np.argsort(keys)
    keys = keys[order]
    doc_ids = postings["doc_id"].to_numpy()[order]
    starts, sizes = find_runs(keys)
    has_multiple_docs = (
        np.add.reduceat(run_start_mask(keys, doc_ids), starts, dtype=np.int64) > 1
    )
    is_shared = np.zeros(len(keys), bool)
    is_first = np.zeros(len(keys), bool)
    is_shared[order[np.repeat(has_multiple_docs, sizes)]] = True
    is_first[np.minimum.reduceat(order, starts)] = True
    return is_shared, is_first


def _pack_postings(postings: pa.Table, num_buckets: int) -> pa.RecordBatch:
    """Pack postings into list columns by ``home`` bucket, truncating their keys to 32 bits.

    For a key already known to be shared, only the first posting goes to the home bucket. The rest
    are salted by chunk to limit skew, so a hot key adds at most one posting per chunk of text to
    its home bucket.
    """
    is_shared, is_first = _flag_shared_keys(postings)
    keys = postings["key"].to_numpy()
    routing_keys = (keys >> 32) % num_buckets * 2 + (is_shared & ~is_first)
    order = stable_argsort(routing_keys)
    starts, sizes = find_runs(routing_keys[order])
    home_bucket, is_salted = np.divmod(routing_keys[order[starts]], 2)
    salt = (
        int(mix64(postings["doc_id"][:1].to_numpy().view(np.uint64))[0]) % num_buckets
    )
    bucket = (home_bucket + is_salted * salt) % num_buckets

    truncated = postings.set_column(0, "key", pa.array(keys.astype(np.int32)))
    ordered = truncated.append_column("is_shared", pa.array(is_shared)).take(order)
    list_columns = [
        list_column(column.combine_chunks(), sizes_to_offsets(sizes))
        for column in ordered.columns
    ]
    return pa.record_batch(
        [*list_columns, home_bucket, bucket], [*ordered.column_names, "home", "bucket"]
    )


def _filter_shared_postings(packed: pa.Table) -> pa.Table:
    list_table = packed.drop_columns(["home", "bucket"])
    postings = pa.table(
        list(map(pc.list_flatten, list_table.columns)), list_table.column_names
    )
    home_bucket = (
        packed["home"].to_numpy().repeat(pc.list_value_length(packed["key"]).to_numpy())
    )
    keys = home_bucket << 32 | postings["key"].to_numpy().view(np.uint32)
    postings = postings.set_column(0, "key", pa.array(keys))
    is_shared = _flag_shared_keys(postings)[0] | postings["is_shared"].to_numpy()
    return (
        postings.rename_columns({"is_shared": "is_split"})
        .filter(is_shared)
        .combine_chunks()
    )


def find_shared_postings(
    texts: DataFrame,
    build_postings: Callable[[pa.RecordBatch], pa.Table],
    schema: str,
    expected: int,
    finish: Callable[[pa.Table], pa.Table] = lambda postings: postings.drop_columns(
        "is_split"
    ),
    finished_schema: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Return the postings whose ``key`` occurs under more than one ``doc_id``.

    ``build_postings`` maps a batch of ``texts`` to postings matching ``schema``, with the key as
    the first column. ``expected`` is the estimated total number of postings. Postings are shuffled
    once, packed into lists with truncated keys, which is much cheaper than shuffling rows.
    Truncation causes no false negatives, but about one in 4,000 unshared keys collides with
    another and is returned as a false positive.

    ``finish`` optionally maps each bucket's shared postings to rows of ``finished_schema``. It
    receives all postings for a key together, unless one of those it receives is marked
    ``is_split``. If ``tasks`` is set, the buckets are repartitioned into that many partitions;
    otherwise Spark chooses the number.
    """
    num_buckets = bucket_count(texts.sparkSession, expected, POSTINGS_PER_BUCKET)

    def iter_packed_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in chunks(batch["text"]):
                if len(postings := build_postings(batch[chunk_slice])):
                    yield _pack_postings(postings, num_buckets)

    fields = StructType.fromDDL(f"{schema}, is_shared boolean")
    array_fields_ddl = ", ".join(
        f"{field.name} array<{field.dataType.simpleString()}>" for field in fields[1:]
    )
    # Sort so that a retried task produces the same chunks, or its postings would change buckets.
    sorted_df = texts.sortWithinPartitions("doc_id", "text")
    packed_df = sorted_df.mapInArrow(
        iter_packed_postings,
        f"key array<int>, {array_fields_ddl}, home bigint, bucket bigint",
    )
    partitioned_df = packed_df.repartition(tasks, "bucket") if tasks else packed_df
    return partitioned_df.groupBy("bucket").applyInArrow(
        lambda rows: finish(_filter_shared_postings(rows)), finished_schema or schema
    )
