"""Exact Jaccard self-join on word shingles for clustering near-duplicate documents.

Sets are compared in tiles of bounded size. Within a tile, bitmap signatures give an upper bound on
each pair's overlap, and texts are fetched only for the remaining candidates, which are verified by
intersecting their sorted arrays. A tile holds sets from one size band that share a prefix shingle
with a centre set. Prefix filtering has no false negatives: under a global shingle order, rare ones
first, two sets that meet the threshold must share a prefix shingle. Chance matches between
unrelated texts grow with the corpus, so shared prefix shingles are counted first, and texts with
too few are pruned before tiling.

Identical sets are deduplicated before comparison. Each group of near duplicates is compared with
its centre first, then only unconnected pairs are compared, which avoids quadratic cost.
Aggregates are materialized before being joined back, since only then can Spark split a hot key.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from offblock.llm.arrays import (
    run_start_mask,
    chunks,
    list_column,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    find_runs,
    slice_by_size,
    stable_argsort,
)
from offblock.llm.batches import limited_batches
from offblock.llm.components import connected_components, relabel
from offblock.llm.postings import bucket_count, find_shared_postings
from offblock.llm.shingles import (
    fold,
    intersection_size,
    overlap_upper_bound,
    shingle_sets,
    signatures,
)
from offblock.partitions import num_tasks
from offblock.sources.tables import create_literal_df
from offblock.workspace import JoinSide, Store, checkpoint, materialize, scratch

# Number of most frequent shingles to sort last. The order does not affect which links are found.
COMMON_SHINGLES = 250_000
# A shingle in more prefixes than this is a hot key: its pairs would take more rows than its groups.
MAX_PAIRED = 8
# Prefixes are extended by this margin, so linked sets must overlap by as much in their prefixes.
# The margin does not affect which links are found.
MARGIN_PERCENT, MARGIN_SHINGLES = 1, 2
# Approximate number of shingles per tile side, including an overhead of _SET_WEIGHT per set.
TILE_SIDE = 200_000
_SET_WEIGHT = 200
_SIDES_PER_TASK = 100
_WORDS_AT_ONCE = 1 << 18

_TEXT = ["doc_id", "text_key"]
_GROUP = ["band", "centre"]
_TILE_KEYS = [*_GROUP, "tile"]
_SETS_SCHEMA = """
    doc_id bigint, text_key bigint, n_shingles bigint, digest binary, signature array<bigint>,
    recurring array<bigint>
"""
_POSTINGS_SCHEMA = (
    "key bigint, doc_id bigint, low_band short, high_band short, n_rare short"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle width in ``words`` and the minimum Jaccard ``percent`` for linking two texts."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity must be from 1 to 100"
            )

    def links(
        self, overlap: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        return 100 * overlap >= self.percent * (size_sum - overlap)

    def band_edges(self) -> list[int]:
        """Return each size band's lower bound. A band spans the max size ratio of linked sets."""
        edges = [1]
        while edges[-1] < 2**31:
            edges.append(edges[-1] * 101 // self.percent + 1)
        return edges


def _summarize_shingle_sets(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``_SETS_SCHEMA`` batches. Each chunk's first row lists its recurring shingles."""
    for batch in batches:
        for rows in chunks(batch["text"]):
            values, offsets = shingle_sets(batch["text"][rows], width)
            sets = np.split(values, offsets[1:-1])
            digests = list(map(xxh3_128_digest, sets))
            all_shingles = np.sort(
                np.concatenate(list(dict(zip(digests, sets, strict=True)).values()))
            )
            recurring = all_shingles[1:][all_shingles[1:] == all_shingles[:-1]]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "text_key": batch["text_key"][rows],
                    "n_shingles": np.diff(offsets),
                    "digest": digests,
                    "signature": list_column(*signatures(values, offsets)),
                    "recurring": list_column(
                        recurring, np.r_[0, [len(recurring)] * len(sets)]
                    ),
                }
            )


def _build_prefix_postings(
    similarity: SimilarityConfig, common: pa.Array, docs: pa.RecordBatch
) -> pa.Table:
    """Build postings for each set's prefix, sorting ``common`` shingles last, in the given order.

    A pair is compared in the band of its smaller set. The position of the first shared shingle
    bounds the other set's size, which determines the bands to probe. A set can be the smaller of a
    pair only if it could link with one of equal size; otherwise ``n_rare`` is -1. Shingles in the
    margin cannot be the first shared shingle, so their ``high_band`` is -1.

    With more buckets, fewer of a text's postings stay adjacent in the shuffle. Sorting by the
    metadata columns lets those columns still compress as runs.
    """
    values, offsets = shingle_sets(docs["text"], similarity.words)
    sizes = np.diff(offsets)
    frequency_rank = pc.index_in(values, common).fill_null(-1).to_numpy() + 1
    order = stable_argsort(
        offsets_to_row_indices(offsets) * (len(common) + 1) + frequency_rank
    )
    n_rare = np.minimum(
        np.diff(sizes_to_offsets(frequency_rank == 0)[offsets]), np.iinfo(np.int16).max
    )
    percent = similarity.percent
    edges = similarity.band_edges()
    min_match_size = -(-sizes * percent // 100)
    low_band = np.digitize(min_match_size, edges) - 1
    # Only low counts matter when choosing a centre, so cap the counts within each band.
    n_rare = np.minimum(n_rare, np.take(edges, low_band))
    prefix_lengths = sizes - np.maximum(
        sizes * (percent - MARGIN_PERCENT) // 100 - MARGIN_SHINGLES, 0
    )
    prefix_indices = concat_ranges(offsets[:-1], prefix_lengths)
    row = offsets_to_row_indices(sizes_to_offsets(prefix_lengths))
    max_match_size = (offsets[row + 1] - prefix_indices) * (
        100 + percent
    ) // percent - sizes[row]
    max_match_size[max_match_size < min_match_size[row]] = 0
    metadata = {
        "low_band": low_band[row],
        "high_band": np.digitize(np.minimum(sizes[row], max_match_size), edges) - 1,
        "n_rare": np.where(max_match_size >= sizes[row], n_rare[row], -1),
    }
    postings = {
        "key": values[order[prefix_indices]],
        "doc_id": docs["doc_id"].take(row),
    }
    metadata = {name: column.astype(np.int16) for name, column in metadata.items()}
    return pa.table(postings | metadata).take(
        np.lexsort(list(reversed(metadata.values())))
    )


def _generate_candidate_pairs(postings: pa.Table) -> pa.Table:
    """Pass hot-key postings through and expand the rest into pairs of similarly sized texts.

    Pair rows have a null ``key`` and use the smaller id as ``centre``. ``is_early`` is true if the
    shingle occurs early enough in both sets to be their first shared shingle.
    """
    postings = postings.sort_by([("key", "ascending"), ("doc_id", "ascending")])
    starts, sizes = find_runs(postings["key"].to_numpy())
    is_split = np.logical_or.reduceat(postings["is_split"].to_numpy(), starts)
    is_hot_key = np.repeat(is_split | (sizes > MAX_PAIRED), sizes)
    postings = postings.drop_columns("is_split")
    keys, ids, low, high, n_rare = (
        column.to_numpy()[~is_hot_key] for column in postings.columns
    )

    parts = [postings.filter(is_hot_key)]
    for step in range(1, MAX_PAIRED):
        left = np.flatnonzero(keys[:-step] == keys[step:])
        right = left + step
        band = np.maximum(low[left], low[right])
        is_early = band <= np.minimum(high[left], high[right])
        is_early &= (n_rare[left] >= 0) | (n_rare[right] >= 0)
        pairs = {
            "doc_id": ids[right],
            "centre": ids[left],
            "band": band,
            "is_early": is_early,
        }
        is_candidate = (ids[left] != ids[right]) & (abs(low[left] - low[right]) <= 1)
        parts.append(pa.table(pairs).filter(is_candidate))
    return pa.concat_tables(parts, promote_options="default")


def _bitmap_candidate_mask(similarity: SimilarityConfig, tiles: pa.Table) -> np.ndarray:
    """Flag members of one band's sorted tiles that are in a pair passing the bitmap filter."""
    signature_lists = tiles["signature"].combine_chunks()
    bitmaps = fold(
        signature_lists.flatten().to_numpy(),
        sizes_to_offsets(signature_lists.value_lengths().to_numpy()),
    )
    sizes = tiles["n_shingles"].to_numpy()
    labels = tiles["component"].to_numpy()
    tile = np.cumsum(run_start_mask(*(tiles[name].to_numpy() for name in _TILE_KEYS)))
    rows, columns = (
        np.flatnonzero(tiles[name].to_numpy()) for name in ("is_row", "is_column")
    )
    starts = np.searchsorted(tile[columns], tile[rows])
    counts = np.searchsorted(tile[columns], tile[rows], "right") - starts

    is_candidate = np.zeros(len(tiles), bool)
    for chunk in slice_by_size(counts * bitmaps.shape[1], _WORDS_AT_ONCE):
        paired_columns = columns[concat_ranges(starts[chunk], counts[chunk])]
        pairs = np.stack((rows[chunk].repeat(counts[chunk]), paired_columns))
        left, right = pairs[:, labels[pairs[0]] != labels[pairs[1]]]
        size_sums = sizes[left] + sizes[right]
        passes_filter = similarity.links(
            overlap_upper_bound(bitmaps[left], bitmaps[right], size_sums), size_sums
        )
        is_candidate[left[passes_filter]] = is_candidate[right[passes_filter]] = True
    return is_candidate


def _prefilter_tiles(similarity: SimilarityConfig, tiles: pa.Table) -> pa.Table:
    tiles = tiles.sort_by([(name, "ascending") for name in _TILE_KEYS])
    bands = map(tiles.slice, *find_runs(tiles["band"].to_numpy()))
    is_candidate = np.concatenate(
        [_bitmap_candidate_mask(similarity, band) for band in bands]
    )
    return tiles.drop_columns(["n_shingles", "signature"]).filter(is_candidate)


def _iter_verified_links(
    similarity: SimilarityConfig,
    tile: pa.Table,
    should_compare: Callable[[int, np.ndarray | int], np.ndarray],
) -> Iterator[tuple[int, int, float]]:
    """Yield (row, column, similarity) per link, rechecking ``should_compare`` before each pair."""
    values, offsets = shingle_sets(tile["text"].combine_chunks(), similarity.words)
    sets = np.split(values, offsets[1:-1])
    sizes = np.diff(offsets)
    bitmaps = fold(*signatures(values, offsets))
    rows, columns = (
        np.flatnonzero(tile[name].to_numpy()) for name in ("is_row", "is_column")
    )
    for row in rows:
        eligible = columns[should_compare(row, columns)]
        size_sums = sizes + sizes[row]
        bounds = overlap_upper_bound(
            bitmaps[row], bitmaps[eligible], size_sums[eligible]
        )
        candidates = eligible[similarity.links(bounds, size_sums[eligible])]
        for column in filter(partial(should_compare, row), candidates):
            if similarity.links(
                overlap := intersection_size(sets[row], sets[column]), size_sums[column]
            ):
                yield row, column, overlap / (size_sums[column] - overlap)


def _merge_tile_components(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return the component merges implied by a tile's links, skipping already connected pairs."""
    old_labels = tile["component"].to_numpy()
    labels = old_labels.copy()
    for row, column, _ in _iter_verified_links(
        similarity, tile, lambda a, b: labels[a] != labels[b]
    ):
        low, high = sorted((labels[row], labels[column]))
        labels[labels == high] = low
    return pa.table(
        {
            "node": old_labels[labels != old_labels],
            "label": labels[labels != old_labels],
        }
    )


def _list_links(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    ids = tile["doc_id"].to_numpy()
    verified = _iter_verified_links(similarity, tile, lambda a, b: ids[a] > ids[b])
    links = np.array(
        [(ids[a], ids[b], jaccard) for a, b, jaccard in verified], "i8, i8, f8"
    )
    return pa.table(
        [links[name] for name in links.dtype.names], ["doc_id", "other_id", "jaccard"]
    )


def _map_tiles(
    finish: Callable[[pa.Table], pa.Table], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [
            finish(pa.Table.from_struct_array(tile.values)) for tile in batch["members"]
        ]
        yield from pa.concat_tables(results).combine_chunks().to_batches()


def _assign_tiles(members: DataFrame, store: Store) -> DataFrame:
    """Split each group's comparison matrix (probes as rows, all members as columns) into tiles."""

    def count_blocks(condition: Column) -> Column:
        weight = F.sum(when(condition, col("size") + _SET_WEIGHT))
        return least(ceil(weight / TILE_SIDE), count_if(condition))

    def tile_range(count_col: str, start: Column, step: Column | int) -> Column:
        return transform(
            sequence(lit(0), col(count_col) - 1), lambda i: start + i * step
        )

    is_probe = col("is_probe")
    columns = col("columns")
    grids = members.groupBy(_GROUP).agg(
        count_blocks(is_probe).alias("rows"), count_blocks(lit(True)).alias("columns")
    )
    row, column = (pmod(xxhash64("doc_id"), col(name)) for name in ("rows", "columns"))
    row_tiles = when(is_probe, tile_range("columns", row * columns, 1)).otherwise(
        array()
    )
    tile = explode(array_union(tile_range("rows", column, columns), row_tiles))
    tiled = members.join(store(grids), _GROUP).withColumn("tile", tile)
    return tiled.select(
        *_TILE_KEYS,
        "doc_id",
        "size",
        "component",
        (is_probe & (expr("tile div columns") == row)).alias("is_row"),
        (col("tile") % columns == column).alias("is_column"),
    )


def _find_shared_prefixes(
    texts: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find prefix shingles shared by multiple texts, as ``_generate_candidate_pairs`` rows."""
    counts = sets.select(explode("recurring").alias("key")).groupBy("key").count()
    most_frequent = (
        counts.orderBy(desc("count"), "key").limit(COMMON_SHINGLES).toArrow()
    )
    common = pa.array(most_frequent["key"].to_numpy()[::-1])
    (n_shingles,) = sets.agg(zeroifnull(F.sum("n_shingles"))).first()
    estimated_postings = n_shingles * (101 + MARGIN_PERCENT - similarity.percent) // 100
    # Spark coalesces partitions by bytes, so better compression would mean more postings per task.
    spark = texts.sparkSession
    tasks = min(
        num_tasks(spark, estimated_postings),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return find_shared_postings(
        texts,
        partial(_build_prefix_postings, similarity, common),
        _POSTINGS_SCHEMA,
        estimated_postings,
        finish=_generate_candidate_pairs,
        finished_schema=f"{_POSTINGS_SCHEMA}, centre bigint, band short, is_early boolean",
        tasks=tasks,
    )


def _compute_hot_key_stats(
    hot_postings: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute each id's min and max set size (``least``, ``most``) and hot-key posting count.

    ``in_crowd`` is true if that count, ``n_crowded``, could fill the prefix margin. Otherwise the
    candidate pairs cover all of the id's links.
    """
    combined = sets.select("doc_id", "n_shingles").unionByName(
        hot_postings, allowMissingColumns=True
    )
    stats = combined.groupBy("doc_id").agg(
        F.min("n_shingles").alias("least"),
        F.max("n_shingles").alias("most"),
        count("key").alias("n_crowded"),
    )
    margin = col("least") * MARGIN_PERCENT / 100 + MARGIN_SHINGLES
    min_overlap = least(margin, col("least") * similarity.percent / 100)
    return stats.withColumn("in_crowd", col("n_crowded") >= min_overlap)


def _filter_candidate_pairs(
    candidates: DataFrame, hot_key_stats: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep pairs that could meet the threshold, unless a hot-key group is sure to cover them.

    The overlap bound treats all hot-key shingles as shared. Any remaining overlap lies after the
    prefix that ends first, so it is bounded by the suffix length of the larger set.
    """
    pair_counts = candidates.groupBy("centre", "doc_id").agg(
        count("*").alias("n_listed"),
        *(F.max(name).alias(name) for name in ("band", "is_early")),
    )
    centre_stats = hot_key_stats.toDF(
        "centre", *(f"centre_{name}" for name in hot_key_stats.columns[1:])
    )
    pairs = pair_counts.join(centre_stats, "centre").join(hot_key_stats, "doc_id")

    n_hot_keys = least("n_crowded", "centre_n_crowded")
    scaled_size = (
        greatest("most", "centre_most") * (similarity.percent - MARGIN_PERCENT) / 100
    )
    suffix_length = greatest(floor(scaled_size) - MARGIN_SHINGLES, lit(0))
    max_overlap = least(
        col("n_listed") + n_hot_keys + suffix_length, "most", "centre_most"
    )
    is_candidate = similarity.links(max_overlap, col("least") + col("centre_least"))
    may_miss_hot_group = (n_hot_keys > 0) & ~(col("in_crowd") & col("centre_in_crowd"))
    return pairs.filter(is_candidate & (col("is_early") | may_miss_hot_group)).select(
        *_GROUP, "doc_id"
    )


def _pairs_to_group_members(pairs: DataFrame, store: Store) -> DataFrame:
    """Add both documents of each pair to the group of the pair's centre.

    A text always joins the group of its ``first`` centre, so pairs sharing that centre are skipped.
    """
    first_centre = F.min("centre").over(Window.partitionBy("band", "doc_id"))
    pairs = store(pairs.withColumn("first", first_centre))
    first_centres = pairs.filter("centre = first").select(
        "band", col("doc_id").alias("centre"), "first"
    )
    required_pairs = pairs.join(first_centres, first_centres.columns, "anti")
    return required_pairs.select(
        *_GROUP, explode(array("centre", "doc_id")).alias("doc_id")
    )


def _build_candidate_groups(
    prefixes: DataFrame, sets: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Build groups keyed by ``band`` and ``centre`` so that every linked pair shares a group.

    For each hot key and band, the centre is the set with the fewest rare shingles among those that
    can be the smaller of a pair. ``size`` approximates the maximum set size in the band.
    """
    hot_postings = prefixes.filter("key IS NOT NULL").drop(*_GROUP)
    hot_key_stats = store(_compute_hot_key_stats(hot_postings, sets, similarity))
    candidate_pairs = _filter_candidate_pairs(
        prefixes.filter("key IS NULL"), hot_key_stats, similarity
    )

    early_postings = hot_postings.filter("high_band >= 0").join(
        hot_key_stats.filter("in_crowd"), "doc_id", "semi"
    )
    members = store(early_postings).withColumn(
        "band", explode(sequence("low_band", "high_band"))
    )
    may_be_smaller = expr("n_rare >= 0 AND band = high_band")
    centre_rank = when(may_be_smaller, col("n_rare") * 2**32 + F.hash("doc_id"))
    centres = members.groupBy("key", "band").agg(
        count("*").alias("count"), min_by("doc_id", centre_rank).alias("centre")
    )
    valid_centres = store(
        centres.filter("count > 1 AND centre IS NOT NULL").drop("count")
    )
    hot_key_members = members.join(valid_centres, ["key", "band"]).select(
        *_GROUP, "doc_id"
    )
    grouped = hot_key_members.union(
        _pairs_to_group_members(candidate_pairs, store)
    ).distinct()
    size = lit(similarity.band_edges())[col("band") + 1]
    return grouped.withColumns({"size": size, "component": col("doc_id")})


def _find_unresolved_groups(members: DataFrame, store: Store) -> DataFrame:
    """Find groups spanning multiple components and mark members outside the largest as probes."""
    component_sizes = members.groupBy(*_GROUP, "component").count()
    largest = max_by("component", "count").alias("largest")
    groups = (
        component_sizes.groupBy(_GROUP)
        .agg(largest, count("*").alias("parts"))
        .filter("parts > 1")
    )
    is_probe = col("component") != col("largest")
    return members.join(store(groups), _GROUP).select(
        *members.columns, is_probe.alias("is_probe")
    )


class _SimilaritySelfJoin:
    """Materialized stages of one self-join: all ``sets``, exact ``copies``, group ``members``."""

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, store: Store
    ) -> None:
        self._similarity, self._store = similarity, store
        text_key = xxhash64("text").alias("text_key")
        self._texts = docs.select(col("doc_id").cast("bigint"), text_key, "text")
        self.sets = store(
            self._texts.mapInArrow(
                partial(_summarize_shingle_sets, similarity.words), _SETS_SCHEMA
            )
        )

        valid_sets = self.sets.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        id_ranges = valid_sets.groupBy("digest").agg(
            F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
        )
        duplicate_digests = store(id_ranges.filter("first < last").drop("last"))
        duplicate_sets = valid_sets.join(duplicate_digests, "digest").filter(
            "doc_id > first"
        )
        duplicates = store(duplicate_sets.select(*_TEXT, "first"))
        self.copies = duplicates.select("doc_id", "first")

        texts_with_id = self._texts.filter("doc_id IS NOT NULL")
        deduplicated = texts_with_id.join(
            JoinSide.of_stored(duplicates, _TEXT).for_join(), _TEXT, "anti"
        )
        prefixes = store(_find_shared_prefixes(deduplicated, self.sets, similarity))
        self.members = store(
            _build_candidate_groups(prefixes, valid_sets, similarity, store)
        )
        ids = JoinSide.of_stored(self.members, ["doc_id"]).for_join()
        member_signatures = valid_sets.join(ids, "doc_id", "semi").select(
            *_TEXT, "n_shingles", "signature"
        )
        self._signatures = member_signatures.repartition("doc_id").distinct()

    def compare(
        self,
        members: DataFrame,
        finish: Callable[[SimilarityConfig, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Prefilter each group's probes against its members, then apply ``finish`` to each tile."""
        similarity = self._similarity
        tiles = self._store(_assign_tiles(members, self._store))
        (weight,) = tiles.agg(zeroifnull(F.sum(col("size") + _SET_WEIGHT))).first()
        n_buckets = bucket_count(
            members.sparkSession, weight, _SIDES_PER_TASK * TILE_SIDE
        )
        with_signatures = tiles.drop("size").join(self._signatures, "doc_id")
        bucketed = with_signatures.withColumn(
            "bucket", pmod(xxhash64(*_TILE_KEYS), lit(n_buckets))
        )
        prefiltered = bucketed.groupBy("bucket").applyInArrow(
            lambda rows: _prefilter_tiles(similarity, rows),
            bucketed.drop("n_shingles", "signature").schema,
        )
        candidates = JoinSide.of_stored(self._store(prefiltered))
        if candidates.is_empty:
            return create_literal_df(members.sparkSession, [], schema)
        member = struct("doc_id", "component", "is_row", "is_column", "text")
        with_text = self._texts.join(candidates.for_join(), _TEXT)
        candidate_tiles = with_text.groupBy(_TILE_KEYS).agg(
            collect_set(member).alias("members")
        )
        return candidate_tiles.mapInArrow(
            partial(_map_tiles, partial(finish, similarity)), schema
        )


def jaccard_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest connected id) per row.

    Components include transitive links, and the threshold is inclusive. Words are split on ASCII
    whitespace with A-Z lowercased, and shingles are compared by 64-bit hash. A text shorter than
    the shingle width forms a single shingle; long texts are not truncated.

    Null or blank texts have no shingles and no links. Rows with the same id keep their own sizes
    and belong to one component. Rows with a null id have a null component and no links. Other
    columns are ignored, and empty input produces an empty result.
    """
    with limited_batches(docs.sparkSession), scratch(docs.sparkSession) as store:
        join = _SimilaritySelfJoin(docs, similarity, store)
        find_links = partial(
            join.compare,
            finish=_merge_tile_components,
            schema="node bigint, label bigint",
        )
        centre_links = find_links(
            join.members.withColumn("is_probe", expr("doc_id = centre"))
        )
        partial_labels = connected_components(centre_links.union(join.copies), store)
        non_centres = relabel(
            join.members.filter("doc_id != centre"), "component", partial_labels
        )
        unresolved = store(_find_unresolved_groups(non_centres, store))
        result = join.sets.select(
            "doc_id", "n_shingles", col("doc_id").alias("component_id")
        )
        for labels in (
            partial_labels,
            connected_components(find_links(unresolved), store),
        ):
            result = relabel(result, "component_id", labels)
        return checkpoint(result)


def jaccard_links(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the similarity graph's edges as ``doc_id``, a smaller ``other_id`` and ``jaccard``.

    Documents with identical sets are represented by the smallest id, and the rest link only to it.
    Every link between distinct sets is returned, so large near-duplicate clusters produce very many
    rows. ``jaccard_components`` avoids that cost and handles edge cases the same way.
    """
    with limited_batches(docs.sparkSession), scratch(docs.sparkSession) as store:
        join = _SimilaritySelfJoin(docs, similarity, store)
        probes = join.members.withColumn("is_probe", lit(True))
        links = join.compare(
            probes, _list_links, "doc_id long, other_id long, jaccard double"
        )
        return materialize(links.union(join.copies.select("*", lit(1.0))).distinct())


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each of the ``jaccard_components``, with all columns.

    Ties on id are broken by the text that sorts first. All rows with a null id are kept.
    """
    components = jaccard_components(docs, similarity).filter("doc_id IS NOT NULL")
    id_counts = components.groupBy("doc_id", "component_id").count()
    duplicates = checkpoint(id_counts.filter("doc_id != component_id OR count > 1"))
    tied_ids = JoinSide.of_stored(duplicates, ["doc_id"], expr("doc_id = component_id"))

    def filter_docs(side: JoinSide, how: str) -> DataFrame:
        ids = side.for_join()
        return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)

    unique_docs = filter_docs(JoinSide.of_stored(duplicates, ["doc_id"]), "anti")
    if tied_ids.is_empty:
        return unique_docs
    chosen = min_by(struct("*"), struct("text")).alias("chosen")
    return unique_docs.union(
        filter_docs(tied_ids, "semi").groupBy("doc_id").agg(chosen).select("chosen.*")
    )
