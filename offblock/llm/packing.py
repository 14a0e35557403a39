"""Best-fit packing of documents into training sequences, planned from a length histogram.

Best-fit decreasing treats pieces of equal length identically, so it can run on their counts. The
plan is as good as packing the whole corpus piece by piece, and its size depends only on capacity.
"""

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from offblock.llm.arrays import (
    binary_column,
    chunks,
    to_byte_buffers,
    sizes_to_offsets,
    offsets_to_row_indices,
)
from offblock.llm.batches import limited_batches
from offblock.llm.expressions import null_to_empty
from offblock.llm.words import WordCache, make_worker_cache, split_words
from offblock.sources.tables import create_literal_df
from offblock.workspace import broadcast_if_small, materialize

SEQUENCE_TOKENS = 4096
# Rank equal-length pieces in salted groups of about this size to spread each length across tasks.
PIECES_PER_GROUP = 200
_TOKEN_ID_DTYPE = np.dtype("<u4")
_MARK, _WORDS_PER_TEXT = "~", 64


class SlotRange(NamedTuple):
    """Slots for the pieces of one length with ranks in ``[first_rank, end_rank)``.

    Each sequence from ``first_sequence`` on gets ``per_sequence`` pieces at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Plan a best-fit decreasing packing of ``histogram[length]`` pieces of each length.

    The best-fit sequence for a piece remains the best fit while another piece of that length fits,
    so each step fills a whole run of sequences with the same free capacity.
    """
    plan, total_pieces = [], sum(histogram.values())
    # Runs of sequences as (free tokens, first sequence, sequence count), fullest first.
    runs = [(capacity, 0, total_pieces)]
    for length, count in sorted(histogram.items(), reverse=True):
        placed = 0
        while placed < count:
            free_tokens, first_sequence, available = runs.pop(
                bisect_left(runs, (length,))
            )
            per_sequence = min(free_tokens // length, count - placed)
            filled = min(available, (count - placed) // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    placed,
                    placed + per_sequence * filled,
                    first_sequence,
                    per_sequence,
                    capacity - free_tokens,
                )
            )
            placed += per_sequence * filled
            if free_tokens > per_sequence * length:
                insort(
                    runs, (free_tokens - per_sequence * length, first_sequence, filled)
                )
            if filled < available:
                insort(runs, (free_tokens, first_sequence + filled, available - filled))
    return plan


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, _TOKEN_ID_DTYPE).tobytes()


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    """Return each word's token ids, encoding groups of words as a single delimited string.

    This halves the run time. If a word also produces the delimiter's ids, its group falls back to
    encoding one word at a time.
    """
    delimiter, encoded = _encode(tokenizer, _MARK), []
    for start in range(0, len(words), _WORDS_PER_TEXT):
        group = words[start : start + _WORDS_PER_TEXT]
        parts = (
            _encode(tokenizer, f" {_MARK} ".join(group)).split(delimiter)
            if delimiter
            else []
        )
        if len(parts) != len(group) or any(
            len(part) % _TOKEN_ID_DTYPE.itemsize for part in parts
        ):
            parts = [_encode(tokenizer, word) for word in group]
        encoded += parts
    return encoded


def _build_encoder(definition: str, by_word: bool) -> WordCache:
    """Build a caching token encoder for words if ``by_word`` is set, otherwise for whole texts."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if by_word:
        return WordCache(partial(_encode_words, tokenizer), pa.binary())
    return WordCache(
        lambda texts: [_encode(tokenizer, text) for text in texts], pa.binary()
    )


def _encode_pieces(
    encoder: Callable[[], WordCache],
    end_id: int,
    capacity: int,
    by_word: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in chunks(batch["text"]):
            texts = batch["text"][rows]
            segments, segment_offsets = (
                split_words(texts) if by_word else (texts, np.arange(len(texts) + 1))
            )
            data, offsets = to_byte_buffers(encoder()(segments))
            offsets = offsets[segment_offsets] // _TOKEN_ID_DTYPE.itemsize
            ids = np.insert(data.view(_TOKEN_ID_DTYPE), offsets[1:], end_id)
            sizes = np.diff(offsets) + 1
            piece_offsets = sizes_to_offsets(-(-sizes // capacity))
            row = offsets_to_row_indices(piece_offsets)
            piece = np.arange(len(row)) - piece_offsets[row]
            lengths = np.minimum(capacity, sizes[row] - piece * capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows].take(row),
                    "piece": piece.astype(np.int32),
                    "start": piece * capacity,
                    "length": lengths,
                    "ids": binary_column(
                        ids, sizes_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize
                    ),
                }
            )


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the ids only if they exceed ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids`` (little-endian uint32) and their
    checksum ``ids_crc32``. ``tokenizer_path`` is a local ``tokenizers`` file whose contents are
    shipped with the tasks. If the tokenizer drops whitespace, so that words are encoded
    independently, ``by_word`` gives the same ids much faster by encoding each distinct word once.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = make_worker_cache(
        docs.sparkSession, partial(_build_encoder, definition, by_word)
    )
    texts = docs.select(col("doc_id").cast("bigint"), null_to_empty().alias("text"))
    pieces = texts.mapInArrow(
        partial(_encode_pieces, encoder, end_id, capacity, by_word),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` within each length that is deterministic across task retries."""
    # One task sums all group sizes for a length, so cap the group count at about the group size.
    group_counts = [
        (length, 1 + min(count // PIECES_PER_GROUP, int(count**0.5)))
        for length, count in histogram.items()
    ]
    group_counts_df = create_literal_df(
        pieces.sparkSession, group_counts, "length bigint, n_groups bigint"
    )
    salted = pieces.join(broadcast(group_counts_df), "length").withColumn(
        "group", pmod(xxhash64("doc_id", "piece", "ids_crc32"), col("n_groups"))
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("group"))
    group_sizes = salted.groupBy("length", "group").count()
    group_offsets = group_sizes.select(
        "length", "group", (running_total - col("count")).alias("before")
    )
    group_window = Window.partitionBy("length", "group").orderBy(
        "doc_id", "piece", "ids_crc32"
    )
    numbered = salted.withColumn("number", row_number().over(group_window))
    return numbered.join(broadcast_if_small(group_offsets), ["length", "group"]).select(
        *pieces.columns, (col("before") + col("number") - 1).alias("rank")
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    by_word: bool = False,
) -> DataFrame:
    """Assign each piece from ``tokenize_pieces`` a ``sequence_id`` and an ``offset`` within it.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Pieces of
    equal length are assigned slots in a deterministic order based on their ids and content.

    A null or empty text produces only ``end_id``, and a long text is split into as many pieces as
    needed. Duplicate rows and rows with a null id are packed like any other. Other columns are
    ignored, and empty input produces an empty result.
    """
    with limited_batches(docs.sparkSession):
        pieces = materialize(
            tokenize_pieces(docs, tokenizer_path, end_id, capacity, by_word)
        )
    histogram = dict(pieces.groupBy("length").count().collect())
    schema = ", ".join(f"{name} bigint" for name in SlotRange._fields)
    plan = create_literal_df(docs.sparkSession, plan_slots(histogram, capacity), schema)
    ranked = _rank_within_length(pieces, histogram).join(
        broadcast_if_small(plan), "length"
    )
    return ranked.filter("first_rank <= rank AND rank < end_rank").selectExpr(
        *pieces.columns,
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, with the pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
