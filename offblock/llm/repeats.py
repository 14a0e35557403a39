"""Suffix-array deduplication: remove substrings that already occur in an earlier document.

A window is a substring of ``min_bytes`` bytes. Its anchor is a shorter substring selected by
content alone, so equal windows have equal anchors regardless of position. This allows the work to
be partitioned without missing any match:

1. Only excerpts around anchors shared by two documents can contain a repeat. They are sorted to
   colocate similar excerpts, then split into shards.
2. Repeats within each shard are found with its suffix array and LCP array.
3. The remaining windows are partitioned by anchor and merged across shards using binary search,
   which avoids an all-pairs comparison of shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    greatest,
    inline,
    least,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
    zeroifnull,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from offblock.llm.arrays import (
    binary_column,
    run_start_mask,
    chunks,
    to_byte_buffers,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    find_runs,
    mix64,
)
from offblock.llm.expressions import (
    SPANS_TYPE,
    slice_bytes,
    let,
    merge_spans,
    null_to_empty,
    span,
)
from offblock.llm.postings import bucket_count, find_shared_postings
from offblock.llm.suffixes import lcp_array, sliding_uint64, suffix_array
from offblock.workspace import JoinSide, Store, broadcast_if_small, scratch

MIN_REPEAT_BYTES = 50
SHARD_BYTES = 1 << 19
EXCERPT_WINDOWS = 1 << 14
# Target number of windows per merge. Anchors with over a tenth of this are hot keys and are split.
WINDOWS_PER_MERGE = 300_000
_WINDOWS_PER_RUN = 1 << 16
_GROUPS_PER_WINDOW = 1024
_TEXT_KEYS = ["doc_id", "text_key"]
_SPAN_SCHEMA = "doc_id bigint, text_key bigint, start bigint, end bigint"


@dataclass(frozen=True)
class WindowConfig:
    """Configuration for sliding windows of ``width`` bytes, with anchors chosen as mod-minimizers.

    An anchor can start at any of a window's first ``choices`` bytes. Adjacent windows usually share
    an anchor, so 50-byte windows yield one anchor per 15 windows (Groot Koerkamp and Pibiri, 2024).
    """

    width: int

    def __post_init__(self) -> None:
        if self.width < 8:
            raise ValueError("Repeats must be at least 8 bytes long")

    @property
    def choices(self) -> int:
        return (self.width - 6) // 2

    @property
    def anchor_bytes(self) -> int:
        return self.width - self.choices + 1

    def anchor_starts(self, words: np.ndarray) -> np.ndarray:
        """Return the start offset of each window's anchor, given ``sliding_uint64`` of the data."""
        starts = np.empty(max(len(words) - self.width + 1, 0), np.int32)
        num_seeds = 2 * self.choices
        for block_start in range(0, len(starts), _WINDOWS_PER_RUN):
            block = starts[block_start : block_start + _WINDOWS_PER_RUN]
            positions = np.arange(len(block) + num_seeds - 1, dtype=np.uint32)
            # The multiplier's low byte is zero, so the hash depends on only seven input bytes.
            min_hashes = words[block_start : block_start + len(positions)] * np.uint64(
                0x9E3779B97F4A7D00
            )
            min_hashes = min_hashes >> 32 << 32 | positions
            covered = 1
            while step := min(covered, num_seeds - covered):
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
                covered = covered + step
            min_positions = min_hashes.astype(np.int32)
            needs_wrap = (
                min_positions >= positions[: len(block)].view(np.int32) + self.choices
            )
            block[:] = block_start + min_positions - needs_wrap * np.int32(self.choices)
        return starts

    def anchor_keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hash the anchors at ``starts``. A collision only adds candidate windows to compare."""
        keys = mix64(words[starts + self.anchor_bytes - 8])
        for offset in range(0, self.anchor_bytes - 8, 8):
            keys = mix64(keys + words[starts + offset])
        return keys.view(np.int64)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and row index of every window within the given row bounds."""
        counts = np.maximum(ends - starts - self.width + 1, 0)
        return concat_ranges(starts, counts), offsets_to_row_indices(
            sizes_to_offsets(counts)
        )


def _build_anchor_postings(windows: WindowConfig, docs: pa.RecordBatch) -> pa.Table:
    data, offsets = to_byte_buffers(docs["text"])
    words = sliding_uint64(data)
    starts = windows.anchor_starts(words)
    starts = starts[run_start_mask(starts)]
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    postings = {
        "key": windows.anchor_keys(words, starts),
        "doc_id": docs["doc_id"].take(row_indices),
        "start": (starts - offsets[row_indices]).astype(np.int32),
    }
    return pa.table(postings).filter(
        starts + windows.anchor_bytes <= offsets[row_indices + 1]
    )


def _extract_candidate_excerpts(texts: DataFrame, windows: WindowConfig) -> DataFrame:
    """Extract size-limited excerpts covering every window whose anchor is in another document."""
    (total_bytes,) = texts.agg(zeroifnull(F.sum(octet_length("text")))).first()
    anchors_df = find_shared_postings(
        texts.select("doc_id", "text"),
        partial(_build_anchor_postings, windows),
        "key bigint, doc_id bigint, start int",
        expected=3 * total_bytes // (2 * windows.choices),
    )
    anchor_spans = transform(
        collect_list("start"), lambda start: span(start, start + windows.width)
    )
    regions_df = anchors_df.groupBy("doc_id").agg(
        merge_spans(anchor_spans).alias("regions")
    )

    def extract_excerpts(data: Column) -> Column:
        def build_excerpt(anchor: Column, region: Column) -> Column:
            start = greatest(anchor - windows.choices + 1, lit(0))
            end = least(anchor + EXCERPT_WINDOWS + windows.width, region["end"])
            sort_key = xxhash64(
                slice_bytes(data, span(anchor, anchor + windows.anchor_bytes))
            )
            text = slice_bytes(data, span(start, end))
            return struct(
                sort_key.alias("topic"), start.alias("start"), text.alias("text")
            )

        def split_region(region: Column) -> Column:
            last_start = region["end"] - windows.width
            starts = sequence(region["start"], last_start, lit(EXCERPT_WINDOWS))
            return transform(starts, lambda anchor: build_excerpt(anchor, region))

        return flatten(transform("regions", split_region))

    candidates_df = texts.join(broadcast_if_small(regions_df), "doc_id")
    return candidates_df.select(*_TEXT_KEYS, inline(let(col("text"), extract_excerpts)))


def _build_span_columns(
    batch: pa.RecordBatch | pa.Table,
    row: np.ndarray,
    relative_starts: np.ndarray,
    sizes: np.ndarray,
) -> dict:
    """Build ``_SPAN_SCHEMA`` columns for spans starting ``relative_starts`` bytes into the given rows."""
    start = batch["start"].to_numpy()[row] + relative_starts
    return {name: batch[name].take(row) for name in _TEXT_KEYS} | {
        "start": start,
        "end": start + sizes,
    }


def _search_shard(windows: WindowConfig, shard: pa.RecordBatch) -> pa.RecordBatch:
    """Split a shard into repeats, whose ``anchor`` is null, and fragments with one anchor each."""
    data, offsets = to_byte_buffers(shard["text"])
    order = suffix_array(data, windows.width)
    window_ids = np.empty(len(data), np.int64)
    window_ids[order] = np.cumsum(lcp_array(data, order, windows.width) < windows.width)

    starts, row_indices = windows.of(offsets[:-1], offsets[1:])
    doc_ids = shard["doc_id"].to_numpy()
    is_repeat = _occurs_in_earlier_doc(doc_ids[row_indices], window_ids[starts])
    words = sliding_uint64(data)
    anchors = windows.anchor_starts(words)
    run_starts, run_lengths = find_runs(anchors)
    keys = (
        windows.anchor_keys(words, anchors[run_starts]).repeat(run_lengths)[starts]
        * ~is_repeat
    )
    run_starts, run_lengths = find_runs(row_indices, is_repeat, keys)
    starts = starts[run_starts]
    row_indices = row_indices[run_starts]
    is_repeat = is_repeat[run_starts]
    sizes = run_lengths + windows.width - 1
    payload_sizes = np.where(is_repeat, 0, sizes)
    shard_hash = xxh3_64_intdigest(
        b"".join(part.tobytes() for part in (doc_ids, offsets, data))
    )
    columns = {
        "shard": np.full(len(row_indices), shard_hash >> 1),
        "anchor": pa.array(keys[run_starts], mask=is_repeat),
        "text": binary_column(
            data[concat_ranges(starts, payload_sizes)], sizes_to_offsets(payload_sizes)
        ),
    }
    return pa.record_batch(
        _build_span_columns(shard, row_indices, starts - offsets[row_indices], sizes)
        | columns
    )


def _occurs_in_earlier_doc(doc_ids: np.ndarray, window_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the windows that also occur in a document with a smaller ID."""
    min_doc_ids = np.full(window_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, window_ids, doc_ids)
    return doc_ids > min_doc_ids[window_ids]


def _merge_shards(windows: WindowConfig, fragments: pa.Table) -> pa.Table:
    """Find repeats across shards by merging their fragments' windows into one sorted array."""
    encoded = fragments["text"].combine_chunks().dictionary_encode()
    data, offsets = to_byte_buffers(encoded.dictionary)
    starts, _ = windows.of(offsets[:-1], offsets[1:])
    sliding_view = np.ndarray(
        len(data) - windows.width + 1, f"S{windows.width}", data, strides=(1,)
    )
    substrings = sliding_view[starts]
    merged = sliding_view[:0]
    for block_start in range(0, len(substrings), _WINDOWS_PER_RUN):
        sorted_run = np.sort(substrings[block_start : block_start + _WINDOWS_PER_RUN])
        insert_positions = np.searchsorted(merged, sorted_run)
        is_new = run_start_mask(sorted_run) & (
            insert_positions == np.searchsorted(merged, sorted_run, "right")
        )
        merged = np.insert(merged, insert_positions[is_new], sorted_run[is_new])
    window_ids = np.empty(len(data), np.int64)
    window_ids[starts] = np.searchsorted(merged, substrings)

    text_indices = encoded.indices.to_numpy()
    starts, row_indices = windows.of(offsets[text_indices], offsets[text_indices + 1])
    is_repeat = _occurs_in_earlier_doc(
        fragments["doc_id"].to_numpy()[row_indices], window_ids[starts]
    )
    run_starts, run_lengths = find_runs(row_indices, is_repeat)
    relative_starts = (
        starts[run_starts] - offsets[text_indices[row_indices[run_starts]]]
    )
    span_columns = _build_span_columns(
        fragments,
        row_indices[run_starts],
        relative_starts,
        run_lengths + windows.width - 1,
    )
    return pa.table(span_columns).filter(is_repeat[run_starts])


def _merge_by_window(fragments: DataFrame, width: int) -> DataFrame:
    """Find repeats like ``_merge_shards``, for hot anchors with too many windows for one task.

    Each window's occurrences are first compared within salted groups. Only the earliest in each
    group are then compared globally, so a frequent window does not overload a single task either.
    """

    def flag_later_occurrences(df: DataFrame, *partition_keys: str) -> DataFrame:
        min_doc_id = F.min("doc_id").over(Window.partitionBy(*partition_keys))
        return df.withColumn("is_later", col("doc_id") > min_doc_id)

    window_offsets = explode(sequence(lit(0), length("text") - width)).alias("shift")
    windows_df = fragments.select("*", window_offsets).select(
        *_TEXT_KEYS,
        (col("start") + col("shift")).alias("start"),
        slice_bytes(col("text"), span(col("shift"), col("shift") + width)).alias(
            "window"
        ),
    )
    salt = pmod(F.hash("doc_id", "start"), lit(_GROUPS_PER_WINDOW))
    salted_df = flag_later_occurrences(
        windows_df.withColumn("group", salt), "window", "group"
    )
    global_df = flag_later_occurrences(salted_df.filter("NOT is_later"), "window")
    repeats_df = salted_df.union(global_df).filter("is_later")
    return repeats_df.select(*_TEXT_KEYS, "start", (col("start") + width).alias("end"))


def _search_shards(
    excerpts: DataFrame, windows: WindowConfig, shard_bytes: int
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in chunks(batch["text"], shard_bytes):
                yield _search_shard(windows, batch[chunk_slice])

    # Unlike hash partitioning, range partitioning spreads a passage's copies over tasks as needed.
    sorted_df = excerpts.repartitionByRange("topic", "doc_id").sortWithinPartitions(
        "topic", "doc_id"
    )
    return sorted_df.mapInArrow(
        search_partition, f"{_SPAN_SCHEMA}, shard bigint, anchor bigint, text binary"
    )


def _find_cross_shard_repeats(fragments: DataFrame, windows: WindowConfig) -> DataFrame:
    """Return the repeated spans among fragments whose anchor occurs in more than one shard."""
    anchor_stats_df = fragments.groupBy("anchor").agg(
        (F.min("shard") < F.max("shard")).alias("crosses"),
        F.sum(col("end") - col("start") - windows.width + 1).alias("n_windows"),
    )
    is_hot = col("n_windows") > WINDOWS_PER_MERGE // 10
    regular_anchors = JoinSide.of(
        anchor_stats_df.filter("crosses"), ["anchor"], where=~is_hot
    )
    hot_anchors = JoinSide.of_stored(regular_anchors.rows, ["anchor"], where=is_hot)
    (num_windows,) = regular_anchors.rows.agg(zeroifnull(F.sum("n_windows"))).first()
    num_buckets = bucket_count(fragments.sparkSession, num_windows, WINDOWS_PER_MERGE)
    merged_df = (
        fragments.drop("shard")
        .join(regular_anchors.for_join(), "anchor", "semi")
        .withColumn("anchor", pmod("anchor", lit(num_buckets)))
        .groupBy("anchor")
        .applyInArrow(lambda table: _merge_shards(windows, table), _SPAN_SCHEMA)
    )
    if hot_anchors.is_empty:
        return merged_df
    hot_fragments_df = fragments.join(hot_anchors.for_join(), "anchor", "semi")
    return merged_df.union(_merge_by_window(hot_fragments_df, windows.width))


def _find_repeated_spans(
    texts: DataFrame, windows: WindowConfig, shard_bytes: int, store: Store
) -> DataFrame:
    """Return possibly overlapping spans that together cover all repeated windows."""
    with scratch(texts.sparkSession) as temp_store:
        excerpts_df = temp_store(
            _extract_candidate_excerpts(texts, windows).filter(
                length("text") >= windows.width
            )
        )
        shard_results_df = store(_search_shards(excerpts_df, windows, shard_bytes))
    cross_shard_df = _find_cross_shard_repeats(
        shard_results_df.filter("anchor IS NOT NULL"), windows
    )
    return (
        shard_results_df.filter("anchor IS NULL")
        .select(cross_shard_df.columns)
        .union(cross_shard_df)
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Remove sorted byte spans. The rest is concatenated as strings, which Spark does not validate."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length(data)))
    segments = zip_with(
        starts,
        ends,
        lambda start, end: slice_bytes(data, span(start, end)).cast("string"),
    )
    return concat_ws("", segments).cast("binary")


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal ``removed`` byte spans and ``kept`` bytes.

    A byte of UTF-8 text is removed if it is part of a substring of ``min_bytes`` bytes that also
    occurs in a document with a smaller ID. Substrings are matched against the original input and
    never cross document boundaries. A span may end inside a multi-byte character; use
    ``make_valid_utf8`` to convert ``kept`` back to text.

    Null text is treated as empty, and long texts are not truncated. Repeats within a document are
    retained, and rows with the same ID are not deduplicated against each other. Rows with a null ID
    are kept intact and excluded from matching. Other columns are ignored, and empty input produces
    an empty result.
    """
    texts_df = docs.select(
        col("doc_id").cast("bigint"),
        xxhash64("text").alias("text_key"),
        null_to_empty().cast("binary").alias("text"),
    )
    with scratch(docs.sparkSession) as store:
        spans_df = _find_repeated_spans(
            texts_df.filter("doc_id IS NOT NULL"),
            WindowConfig(min_bytes),
            shard_bytes,
            store,
        )
        merged_spans = merge_spans(collect_list(struct("start", "end"))).alias(
            "removed"
        )
        spans_by_text_df = broadcast_if_small(
            spans_df.groupBy(_TEXT_KEYS).agg(merged_spans)
        )
    removed_spans = coalesce("removed", array().cast(SPANS_TYPE))
    return texts_df.join(spans_by_text_df, _TEXT_KEYS, "left").select(
        "doc_id",
        length("text").cast("bigint").alias("n_bytes"),
        removed_spans.alias("removed"),
        let(col("text"), lambda data: _remove_spans(data, removed_spans)).alias("kept"),
    )
