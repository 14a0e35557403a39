"""NumPy construction of the suffix array and longest common prefix (LCP) array for one shard."""

import numpy as np

from offblock.llm.arrays import run_start_mask, stable_argsort


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of non-negative ``symbols``, sorted by at least ``depth`` symbols.

    Uses Larsson-Sadakane prefix doubling. Suffixes that share their first h symbols form a group
    and are sorted by the rank of the suffix h positions later, which doubles h. Singleton groups
    are fully sorted and skipped in later passes.
    """
    size = len(symbols)
    index_bits = size.bit_length()
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_length = max(1, (63 - index_bits) // symbol_bits)
    padded = np.concatenate(
        (symbols.astype(np.int64) + 1, np.zeros(prefix_length, np.int64))
    )
    keys = np.zeros(size, np.int64)
    for i in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[i : i + size]

    order = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    slots = suffixes = np.arange(size)
    while True:
        sort_indices = stable_argsort(keys)
        order[slots] = suffixes = suffixes[sort_indices]
        if prefix_length >= depth or len(slots) == 0:
            return order
        is_group_start = run_start_mask(keys[sort_indices])
        ranks[suffixes] = new_ranks = np.maximum.accumulate(
            (slots + 1) * is_group_start
        )
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = new_ranks[tied] << index_bits | ranks.take(
            suffixes + prefix_length, mode="clip"
        )
        prefix_length *= 2


def sliding_uint64(data: np.ndarray, extra_positions: int = 0) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, padding with zeros past the end."""
    padded = np.concatenate((data, np.zeros(extra_positions + 8, np.uint8)))
    return np.ndarray(len(data) + extra_positions, "<u8", padded, strides=(1,))


def lcp_array(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each suffix in ``order`` and its predecessor, up to ``limit`` bytes.

    As in Kasai's algorithm, suffixes are visited in text order and lengths are reused: if two
    adjacent suffixes share their first byte and are still adjacent after dropping it, their LCP is
    one more than that of the shorter pair. Only the last suffix of each such chain is compared
    byte by byte.
    """
    size = len(data)
    predecessors = np.full(size, size)
    predecessors[order[1:]] = order[:-1]
    is_chained = predecessors + 1 == np.append(predecessors[1:], -1)
    chain_ends = np.flatnonzero(
        ~(is_chained & (data == data.take(predecessors, mode="clip")))
    )

    words = sliding_uint64(data, limit + 1)
    predecessor_starts = predecessors[chain_ends]
    lcp_lengths = np.zeros(len(chain_ends), np.int64)
    active = np.arange(len(chain_ends))
    for offset in range(0, limit, 8):
        diff_bits = (
            words[chain_ends[active] + offset]
            ^ words[predecessor_starts[active] + offset]
        )
        lcp_lengths[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        active = active[diff_bits == 0]
    match_ends = chain_ends + np.minimum(
        lcp_lengths, size - np.maximum(chain_ends, predecessor_starts)
    )
    return np.minimum(
        np.repeat(match_ends, np.diff(chain_ends, prepend=-1))[order] - order, limit
    )
