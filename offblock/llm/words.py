"""Split text into words within a task and cache expensive computations per distinct word."""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from offblock.llm.arrays import binary_column, to_byte_buffers, sizes_to_offsets

_MAX_CHUNKS = 1000


def build_normalization_table(separators: str = "") -> bytes:
    """Build a ``split_words`` table that lowercases A-Z and maps ASCII ``separators`` to spaces."""
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


def split_words(
    texts: pa.Array, table: bytes | None = None
) -> tuple[pa.Array, np.ndarray]:
    """Translate with ``table``, split on ASCII whitespace, and return the words and row offsets."""
    data, offsets = to_byte_buffers(texts)
    translated = binary_column(data.tobytes().translate(table), offsets).view(
        pa.string()
    )
    tokens = pc.ascii_split_whitespace(translated)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_word),
        sizes_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


class WordCache:
    """Memoize a per-word function, clearing the cache when it exceeds ``max_bytes``."""

    def __init__(
        self,
        compute: Callable[[list[str]], list],
        kind: pa.DataType,
        max_bytes: int = 64 << 20,
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._known = pa.schema({"word": pa.string(), "result": kind}).empty_table()

    def __call__(self, words: pa.Array) -> pa.Array:
        cached = self._known
        if cached.nbytes > self._max_bytes or cached["word"].num_chunks > _MAX_CHUNKS:
            cached = cached.schema.empty_table()
        encoded = pc.dictionary_encode(words)
        dict_indices = pc.index_in(cached["word"], encoded.dictionary)
        is_new = np.ones(len(encoded.dictionary), bool)
        is_new[hit_indices := dict_indices.drop_null().to_numpy()] = False

        new_words = encoded.dictionary.filter(is_new)
        new_results = self._compute(new_words.to_numpy(zero_copy_only=False).tolist())
        new_entries = pa.table([new_words, new_results], schema=cached.schema)
        self._known = pa.concat_tables([cached, new_entries])
        results = pa.concat_tables(
            [cached.filter(dict_indices.is_valid()), new_entries]
        )["result"]
        result_indices = np.argsort(
            np.concatenate((hit_indices, np.flatnonzero(is_new)))
        )
        return results.combine_chunks().take(result_indices[encoded.indices.to_numpy()])


def make_worker_cache(
    spark: SparkSession, factory: Callable[[], WordCache]
) -> Callable[[], WordCache]:
    """Return a getter for a cache shared by the tasks of one Python worker.

    Sharing only affects performance, not results. It relies on each worker keeping its own copy
    of a broadcast value for as long as its tasks use it.
    """
    holder = spark.sparkContext.broadcast([])

    def get_or_create_cache() -> WordCache:
        if not holder.value:
            holder.value.append(factory())
        return holder.value[0]

    return get_or_create_cache
