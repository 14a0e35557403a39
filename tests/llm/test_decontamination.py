import random
from hashlib import sha256

import pytest

from offblock.llm import decontamination
from offblock.llm.decontamination import (
    decontaminate,
    find_contamination,
    find_longest_matches,
)
from offblock.llm.jobs import benchmark_contamination
from offblock.sources.tables import create_literal_df
from tests.compare import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

# Synthetic benchmark items.
BENCHMARK_TEXT = generate_text(1, 40)
EDGE_CASE_ITEMS = [
    *[
        (100, BENCHMARK_TEXT),
        (100, BENCHMARK_TEXT),
        (99, generate_text(1, 13)),
        (None, "Nameless item"),
        (101, "Two, WORDS!"),
    ],
    *[
        (102, None),
        (103, "?!"),
        (104, "again " * 20_000),
        (105, generate_text(904, 30_000)),
    ],
]


def make_benchmark_df(spark, items: list[tuple]):
    return with_conflicting_columns(
        create_literal_df(spark, items, "item_id bigint, text string")
    )


def test_contamination_matches_brute_force(spark, small_data, rows):
    items = read_rows(small_data, "benchmark", "item_id", "text") + EDGE_CASE_ITEMS
    if rows:
        rows += [
            (1000, generate_text(1, 12)),
            (1001, generate_text(1, 13).replace(" ", "_\n")),
            (1002, "two"),
        ]
        rows += [
            (1003, "words"),
            (1004, "TWO words nameless item"),
            (1005, f"{BENCHMARK_TEXT} x {BENCHMARK_TEXT}"),
        ]
        rows += [
            (1000 + n_filler, f"{generate_text(1, 13)} {generate_text(2, n_filler)}")
            for n_filler in (247, 248)
        ]
    docs = make_documents_df(spark, rows)
    expected = brute_force.contamination(rows, items)
    assert_rows(find_contamination(docs, make_benchmark_df(spark, items)), expected)

    clean_df = decontaminate(docs, make_benchmark_df(spark, items))
    assert clean_df.columns == docs.columns
    expected_clean = [
        row for row, result in zip(rows, expected, strict=True) if not result[3]
    ]
    assert_rows(clean_df.select("doc_id", "text"), expected_clean)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_results_are_independent_of_shard_and_block_size(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 200)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices("abcd", k=rng.randrange(40)))) for i in range(60)]
    items = [
        (i, " ".join(rng.choices("abc", k=rng.randrange(3, 15)))) for i in range(20)
    ]
    docs = make_documents_df(spark, rows)
    benchmark = make_benchmark_df(spark, items)
    assert_rows(
        find_contamination(docs, benchmark, 5),
        brute_force.contamination(rows, items, 5),
    )

    longest_matches = []
    for item_id, item in items:
        words = item.replace(" ", "")
        matches = [
            (start - end, start, doc_id, doc_offset)
            for start in range(len(words))
            for end in range(start + min(5, len(words)), len(words) + 1)
            for doc_id, text in rows
            if (doc_offset := text.replace(" ", "").find(words[start:end])) >= 0
        ]
        longest_matches += [
            (item_id, -neg_length, *location)
            for neg_length, *location in sorted(matches)[:1]
        ]
    assert_rows(find_longest_matches(docs, benchmark, 5), longest_matches)


def test_empty_benchmark_produces_no_matches(spark):
    result = find_contamination(
        make_documents_df(spark, [(1, BENCHMARK_TEXT), (2, None)]),
        make_benchmark_df(spark, []),
    )
    assert_rows(result, [(1, 40, 0, False, [], []), (2, 0, 0, False, [], [])])


def test_job_reports_digest_of_matched_item_ids(spark, medium_data):
    rows = read_rows(medium_data, "documents", "doc_id", "text")
    items = read_rows(medium_data, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, n_words, n_hit, is_contaminated, ids, _ in brute_force.contamination(
            rows, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows(benchmark_contamination(spark, medium_data), expected)
