"""Sets of word shingles as sorted arrays of 64-bit hashes, and their bitmap signatures."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from offblock.llm.arrays import (
    run_start_mask,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    mix64,
)
from offblock.llm.words import build_normalization_table, split_words

SIGNATURE_BITS_PER_SHINGLE = 2
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle sets as values and offsets. Fewer than ``width`` words form a single shingle."""
    words, word_offsets = split_words(texts, build_normalization_table())
    encoded = pc.dictionary_encode(words.view(pa.binary()))
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Pad each text with zeros so that a short text still fills one shingle.
    padded = np.insert(
        word_hashes[encoded.indices.to_numpy()], np.repeat(word_offsets[1:], width), 0
    )
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for i in range(width):
        window_hashes *= _ODD_MULTIPLIER
        window_hashes += padded[i : i + len(window_hashes)]
    word_counts = np.diff(word_offsets)
    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = word_offsets[:-1] + width * np.arange(len(texts))
    values = mix64(window_hashes[concat_ranges(starts, sizes)]).view(np.int64)
    offsets = sizes_to_offsets(sizes)

    for shingles in np.split(values, offsets[1:-1]):
        shingles.sort()
    is_first = run_start_mask(values, offsets_to_row_indices(offsets))
    return values[is_first], sizes_to_offsets(is_first)[offsets]


def signatures(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's bitmap signature as 64-bit words and offsets. Each shingle flips one bit.

    Bitmap lengths are powers of two, so ``fold`` can reduce a bitmap to the length of a shorter one.
    """
    min_words = np.maximum(np.diff(offsets) * SIGNATURE_BITS_PER_SHINGLE / 64, 1)
    lengths = 1 << np.ceil(np.log2(min_words)).astype(np.int64)
    word_offsets = sizes_to_offsets(lengths)
    row_indices = offsets_to_row_indices(offsets)
    words = np.zeros(word_offsets[-1], np.int64)
    word_indices = word_offsets[row_indices] + (
        (values >> 6) & (lengths - 1)[row_indices]
    )
    np.bitwise_xor.at(words, word_indices, 1 << (values & 63))
    return words, word_offsets


def fold(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """XOR-fold all bitmaps to the length of the shortest and return them as rows of a matrix."""
    min_length = np.diff(offsets).min()
    blocks = words.view(np.uint64).reshape(-1, min_length)
    return np.bitwise_xor.reduceat(blocks, offsets[:-1] // min_length)


def overlap_upper_bound(
    left: np.ndarray, right: np.ndarray, size_sums: np.ndarray
) -> np.ndarray:
    """Return an upper bound on intersection size: each differing bit implies an unshared shingle."""
    return (
        size_sums - np.bitwise_count(left ^ right).sum(axis=-1, dtype=np.int64)
    ) // 2


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the intersection of two sorted, non-empty sets."""
    return np.count_nonzero(
        left.take(np.searchsorted(left, right), mode="clip") == right
    )
