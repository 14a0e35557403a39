"""Benchmark decontamination with suffix arrays of the training text.

Each task cuts its documents into shards and sorts their word suffixes. Every suffix of every
benchmark item is then searched in every shard, which gives all places where its first words occur,
and each item's longest verbatim match. The corpus is never shuffled.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    arrow_udf,
    col,
    collect_set,
    concat_ws,
    flatten,
    inline,
    lit,
    min_by,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from offblock.llm.arrays import chunks, offsets_to_row_indices
from offblock.llm.expressions import SPANS_TYPE, total_span_length, merge_spans
from offblock.llm.suffixes import suffix_array
from offblock.llm.words import build_normalization_table, split_words
from offblock.workspace import materialize, scratch

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
# A benchmark is sent to the tasks in blocks of about this size, with one pass over the corpus each.
BLOCK_BYTES = 16 << 20
SHARD_BYTES = 4 << 20

_NORMALIZATION_TABLE = build_normalization_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)
_FINDINGS_SCHEMA = f"""
    n_words bigint, hits {SPANS_TYPE}, item_ids array<string>,
    matches array<struct<item_id: string, length: bigint, item_start: bigint, doc_start: bigint>>
"""


@dataclass(frozen=True)
class _Items:
    """Benchmark items as a ragged column of word numbers, which start at 1."""

    ids: list[str | None]
    vocabulary: pa.Array
    symbols: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, items: pa.Table) -> "_Items":
        words, offsets = split_words(
            items["text"].combine_chunks(), _NORMALIZATION_TABLE
        )
        encoded = pc.dictionary_encode(words)
        symbols = encoded.indices.to_numpy() + 1
        return cls(items["item_id"].to_pylist(), encoded.dictionary, symbols, offsets)


class _ShardIndex:
    """The suffix array of some documents, in which 0 ends each and stands for words of no item."""

    def __init__(self, texts: pa.Array, items: _Items) -> None:
        words, offsets = split_words(texts, _NORMALIZATION_TABLE)
        numbers = pc.index_in(words, items.vocabulary).fill_null(-1).to_numpy() + 1
        self.items, self.n_words = items, np.diff(offsets)
        self.offsets = offsets + np.arange(len(offsets))
        self.symbols = np.insert(numbers, offsets[1:], 0)
        self.order = suffix_array(self.symbols, np.diff(items.offsets).max(initial=1))
        # Big-endian bytes compare like the numbers that they spell.
        self.spelt = self.symbols.astype(">u4").tobytes()

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, symbols: np.ndarray
    ) -> np.ndarray:
        """In each range of suffixes, the first whose word at ``depth`` is not below the symbol."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_below = self.symbols[self.order[middle] + depth] < symbols[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
        return low

    def find_windows(self, window: int) -> Iterator[tuple[int, int, int, int, int]]:
        """The item, start, length and range of suffixes of every window that occurs.

        All item suffixes narrow their ranges together, word by word, and most are empty after few.
        """
        items = self.items
        item = offsets_to_row_indices(self.items.offsets)
        length = np.minimum(np.diff(items.offsets), window)[item]
        start = np.flatnonzero(np.arange(len(item)) + length <= items.offsets[item + 1])
        by_word = np.searchsorted(
            self.symbols[self.order], np.arange(len(items.vocabulary) + 2)
        )
        low = by_word[items.symbols[start]]
        high = by_word[items.symbols[start] + 1]
        for depth in range(1, window + 1):
            found = np.column_stack((item[start], start, length[start], low, high))
            yield from map(
                tuple, found[(low < high) & (length[start] == depth)].tolist()
            )
            going_on = (low < high) & (length[start] > depth)
            start = start[going_on]
            low = low[going_on]
            high = high[going_on]
            low = self._bisect(low, high, depth, items.symbols[start + depth])
            high = self._bisect(low, high, depth, items.symbols[start + depth] + 1)

    def _occurrences(self, start: int, length: int) -> np.ndarray:
        """Where the ``length`` item words from ``start`` stand in the shard."""
        wanted = self.items.symbols[start : start + length].astype(">u4").tobytes()

        def head(position: int) -> bytes:
            return self.spelt[4 * position : 4 * position + len(wanted)]

        low = bisect_left(self.order, wanted, key=head)
        return self.order[low : bisect_right(self.order, wanted, low, key=head)]

    def longest_match(
        self, item: int, starts: list[int]
    ) -> tuple[int, int, np.ndarray]:
        """Length, start and places of the first longest match among these suffixes of an item."""

        def is_absent(start: int, length: int) -> bool:
            return len(self._occurrences(start, length)) == 0

        length, best = 0, starts[0]
        for start in starts:
            longer = range(length + 1, self.items.offsets[item + 1] - start + 1)
            if longer and not is_absent(start, longer[0]):
                length += bisect_left(longer, True, key=partial(is_absent, start))
                best = start
        return length, best - self.items.offsets[item], self._occurrences(best, length)

    def first_in_each_document(
        self, positions: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """The documents with any of the positions, and the first such word of each."""
        positions = np.sort(positions)
        all_rows = np.searchsorted(self.offsets, positions, "right") - 1
        rows, firsts = np.unique(all_rows, return_index=True)
        return zip(
            rows.tolist(),
            (positions[firsts] - self.offsets[rows]).tolist(),
            strict=True,
        )


def _search_texts(texts: pa.Array, items: _Items, window: int) -> list[dict]:
    """The ``_FINDINGS`` of each text. Its ``matches`` are those that are longest in this shard."""
    shard = _ShardIndex(texts, items)
    findings = [
        {"n_words": n_words, "hits": [], "item_ids": set(), "matches": []}
        for n_words in shard.n_words.tolist()
    ]
    starts_by_item = defaultdict(list)
    ids_by_window = defaultdict(set)
    for item, start, length, low, high in shard.find_windows(window):
        starts_by_item[item].append(start)
        ids_by_window[length, low, high].add(items.ids[item])

    opened = np.zeros(len(shard.symbols), np.int32)
    for (length, low, high), ids in ids_by_window.items():
        opened[shard.order[low:high]] += 1
        opened[shard.order[low:high] + length] -= 1
        for row, _ in shard.first_in_each_document(shard.order[low:high]):
            findings[row]["item_ids"] |= ids
    hits = np.flatnonzero(np.diff(np.cumsum(opened) > 0, prepend=False)).reshape(-1, 2)
    rows = np.searchsorted(shard.offsets, hits[:, 0], "right") - 1
    for row, hit in zip(rows, (hits - shard.offsets[rows, None]).tolist(), strict=True):
        findings[row]["hits"].append(tuple(hit))

    for item, starts in starts_by_item.items():
        length, item_start, positions = shard.longest_match(item, starts)
        for row, doc_start in shard.first_in_each_document(positions):
            findings[row]["matches"].append(
                (items.ids[item], length, item_start, doc_start)
            )
    return findings


def _build_findings_column(items: DataFrame, window: int) -> Column:
    """The findings of a row's ``text`` for one block of items."""
    block = _Items.of(items.toArrow())
    schema = StructType.fromDDL(_FINDINGS_SCHEMA)

    @arrow_udf(schema)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            shards = (
                _search_texts(texts[rows], block, window)
                for rows in chunks(texts, SHARD_BYTES)
            )
            yield pa.array(
                [row for shard in shards for row in shard], to_arrow_type(schema)
            )

    # The matches depend on how rows fall into shards, and no use of them may repeat the search.
    return search.asNondeterministic()("text")


def _search_benchmark(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Every row of ``docs`` as the struct ``doc``, and the columns of its findings."""
    items = benchmark.select(col("item_id").cast("string"), "text")
    weight = octet_length(concat_ws(" ", "item_id", "text")) + 16
    blocks = 1 + items.agg(zeroifnull(F.sum(weight))).first()[0] // BLOCK_BYTES
    rows = docs.select(struct("*").alias("doc"), "text")
    if blocks == 1:
        return rows.withColumn("found", _build_findings_column(items, window)).select(
            "doc", "found.*"
        )

    digest = unhex(sha2(concat_ws("", "text"), 256)).alias("digest")
    with scratch(docs.sparkSession) as store:
        parts = []
        for number in range(blocks):
            block = items.where(
                pmod(xxhash64("item_id", "text"), lit(blocks)) == number
            )
            found = rows.select(
                digest, _build_findings_column(block.distinct(), window).alias("found")
            )
            parts.append(store(found.select("digest", "found.*")))
        lists = (
            flatten(collect_set(n)).alias(n) for n in ("hits", "item_ids", "matches")
        )
        by_text = reduce(DataFrame.union, parts).groupBy("digest")
        together = by_text.agg(F.max("n_words").alias("n_words"), *lists)
        return rows.select("doc", digest).join(materialize(together), "digest")


def _is_contaminated(percent: int) -> Column:
    n_hit = total_span_length(merge_spans(col("hits")))
    return (n_hit > 0) & (100 * n_hit >= percent * col("n_words"))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, ``n_hit``, ``contaminated``, ``item_ids`` and ``hits``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window
    is ``window`` consecutive words of a ``benchmark`` row (``item_id``, ``text``), or all of a
    shorter one. ``hits`` are the spans of document words inside an occurring window, and a document
    is contaminated if they are at least ``percent`` of its words. Item ids are sorted as strings.

    A null or empty text has no words, on either side, and long texts count whole. Every row is
    judged alone, so repeated rows and null ids come out as they went in. Benchmark rows that share
    an id are listed once; one with a null id hits words but is not listed. Other columns are
    ignored. An empty benchmark hits nothing, and no documents give an empty result.
    """
    hits = merge_spans(col("hits"))
    return _search_benchmark(docs.select("doc_id", "text"), benchmark, window).select(
        "doc.doc_id",
        "n_words",
        total_span_length(hits).alias("n_hit"),
        _is_contaminated(percent).alias("contaminated"),
        sort_array(array_distinct(array_compact("item_ids"))).alias("item_ids"),
        hits.alias("hits"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """The rows that ``find_contamination`` does not call contaminated, with all their columns."""
    return (
        _search_benchmark(docs, benchmark, window)
        .where(~_is_contaminated(percent))
        .select("doc.*")
    )


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """The longest verbatim match in the corpus of every item with an occurring window.

    Returns ``item_id``, ``length``, ``item_start``, ``doc_id`` and ``doc_start``, counted in words.
    Ties go to the least of the last three in turn.
    """
    searched = _search_benchmark(docs.select("doc_id", "text"), benchmark, window)
    matches = searched.select("doc.doc_id", inline("matches"))
    place = ("item_start", "doc_id", "doc_start")
    best = min_by(struct("length", *place), struct(-col("length"), *place)).alias(
        "best"
    )
    item_id = col("item_id").cast(benchmark.schema["item_id"].dataType)
    return matches.groupBy("item_id").agg(best).select(item_id, "best.*")
