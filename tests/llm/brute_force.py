"""Brute-force reference implementations of the text operators."""

import re
from collections import Counter
from itertools import combinations, groupby

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def _windows(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def _spans(positions: set[int]) -> list[dict]:
    groups = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    runs = ([position for _, position in run] for _, run in groups)
    return [{"start": run[0], "end": run[-1] + 1} for run in runs]


def base_quality(text: str | None) -> tuple:
    words = _WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if _WORD.search(line)]
    ngrams = _windows(words, 5)
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated),
        failed,
    )


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = _WORD.findall(_ascii_lower(text))
    return frozenset(_windows(words, min(width, len(words))) if words else ())


def components(rows: list[tuple], width: int = 5, percent: int = 75) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    labels = {doc_id: doc_id for doc_id, _ in rows}
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingle_sets
        if shingle_set and doc_id is not None
    ]
    for (left_id, left), (right_id, right) in combinations(candidates, 2):
        overlap = len(left & right)
        is_similar = 100 * overlap >= percent * (len(left) + len(right) - overlap)
        if is_similar and labels[left_id] != labels[right_id]:
            low, high = sorted((labels[left_id], labels[right_id]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingle_set), labels[doc_id])
        for doc_id, shingle_set in shingle_sets
    ]


def benchmark_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _ascii_lower(text))


def contamination(
    rows: list[tuple], items: list[tuple], width: int = 13
) -> list[tuple]:
    ngram_index = {}
    for item_id, text in items:
        if words := benchmark_words(text):
            for ngram in _windows(words, min(width, len(words))):
                ngram_index.setdefault(ngram, set()).add(item_id)
    results = []
    for doc_id, text in rows:
        words = benchmark_words(text)
        hit_positions = set()
        item_ids = set()
        for length in set(map(len, ngram_index)):
            for start, ngram in enumerate(_windows(words, length)):
                if ngram in ngram_index:
                    hit_positions.update(range(start, start + length))
                    item_ids |= ngram_index[ngram] - {None}
        is_contaminated = len(hit_positions) > 0 and 20 * len(hit_positions) >= len(
            words
        )
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                is_contaminated,
                sorted(map(str, item_ids)),
                _spans(hit_positions),
            )
        )
    return results


def find_repeated_spans(rows: list[tuple], width: int = 50) -> list[tuple]:
    docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(doc for doc in docs if doc[0] is not None):
        for start in range(len(data) - width + 1):
            first_doc_ids.setdefault(data[start : start + width], doc_id)
    results = []
    for doc_id, data in docs:
        removed_positions = set()
        for start in range(0 if doc_id is None else len(data) - width + 1):
            if first_doc_ids[data[start : start + width]] < doc_id:
                removed_positions.update(range(start, start + width))
        deduplicated = bytes(
            byte for i, byte in enumerate(data) if i not in removed_positions
        )
        results.append((doc_id, len(data), _spans(removed_positions), deduplicated))
    return results


def best_fit_loads(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, load in enumerate(loads) if load + length <= capacity
        ]
        if candidate_bins:
            loads[max(candidate_bins, key=loads.__getitem__)] += length
        else:
            loads.append(length)
    return sorted(loads)
