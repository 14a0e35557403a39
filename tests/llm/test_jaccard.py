import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from offblock import workspace
from offblock.llm import components, jaccard, postings, shingles
from offblock.llm.arrays import run_start_mask, sizes_to_offsets
from offblock.llm.components import connected_components
from offblock.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_components,
)
from offblock.sources.tables import create_literal_df
from tests.compare import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_text,
)

MAX_BATCH_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
SETS = st.sets(st.integers(-300, 300), min_size=1).map(sorted).map(np.array)


@given(SETS, SETS, st.integers(0, 150))
def test_signature_bound_never_underestimates_overlap(left, right, n_shared):
    left, right = (
        np.union1d(hashes, 7 * np.arange(n_shared)) for hashes in (left, right)
    )
    signatures = shingles.signatures(
        np.r_[left, right], sizes_to_offsets([len(left), len(right)])
    )
    bound = shingles.overlap_upper_bound(
        *shingles.fold(*signatures), len(left) + len(right)
    )
    assert (
        bound >= shingles.intersection_size(left, right) == len(set(left) & set(right))
    )


def test_components_match_brute_force(spark, rows):
    if rows:
        at_threshold = [(1000, generate_text(1, 104)), (1001, generate_text(1, 79))]
        below_threshold = [(1002, generate_text(2, 104)), (1003, generate_text(2, 78))]
        short = [
            (1004, "Two Words"),
            (1005, " two\twords\n"),
            (1006, "É b"),
            (1007, "é b"),
        ]
        chain = [
            (1020 - step, generate_text(3, int(30 * 1.25**step))) for step in range(10)
        ]
        large = [
            (1030, replace_words(generate_text(904, 60_000), 1, 900)),
            (1031, "again " * 5),
        ]
        rows += (
            at_threshold
            + below_threshold
            + short
            + chain
            + large
            + [(1032, generate_text(9080, 34))]
        )
    assert_rows(
        jaccard_components(make_documents_df(spark, rows)), brute_force.components(rows)
    )


@pytest.mark.parametrize(("words", "percent", "common"), [(5, 75, 1000), (2, 60, 3)])
def test_skewed_groups_are_tiled_without_losing_links(
    spark, monkeypatch, words, percent, common
):
    monkeypatch.setattr(jaccard, "TILE_SIDE", 8000)
    monkeypatch.setattr(jaccard, "COMMON_SHINGLES", common)
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", -1)
    rng = random.Random(words)
    texts = [generate_text(1, 40)] * 30
    for seed in range(200):
        texts.append(replace_words(rng.choice(texts), seed, rng.choice([1, 1, 2, 6])))
    texts += [
        f"{generate_text(2, 20)} {generate_text(seed, seed % 12)}"
        for seed in range(10, 80)
    ]
    rows = list(zip(rng.sample(range(-999, 999), len(texts)), texts, strict=True))
    expected = brute_force.components(rows, words, percent)
    assert 10 < len({component for _, _, component in expected}) < 250
    assert_rows(
        jaccard_components(
            make_documents_df(spark, rows), SimilarityConfig(words, percent)
        ),
        expected,
    )


def test_returns_all_links_between_distinct_shingle_sets(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_SIDE", 3000)
    rows = [
        (i, replace_words(generate_text(i % 2, 90), i % 50, i % 50 % 4))
        for i in range(60)
    ]
    first_doc_ids, expected = {}, []
    for doc_id, text in rows:
        shingle_set = brute_force.shingles(text)
        for other in [shingle_set] if shingle_set in first_doc_ids else first_doc_ids:
            if (
                similarity := len(shingle_set & other) / len(shingle_set | other)
            ) >= 0.75:
                expected.append((doc_id, first_doc_ids[other], similarity))
        first_doc_ids.setdefault(shingle_set, doc_id)
    edge_cases = [(60, None), (61, None), (None, rows[0][1]), rows[1]]
    assert_rows(
        jaccard.jaccard_links(make_documents_df(spark, rows + edge_cases)), expected
    )


def groups_by_id(spark, rows, config):
    """Map each document ID to the candidate groups it is compared in."""
    groups = defaultdict(set)
    with workspace.scratch(spark) as store:
        for row in jaccard._SimilaritySelfJoin(
            make_documents_df(spark, rows), config, store
        ).members.collect():
            groups[row.doc_id].add((row.band, row.centre))
    return groups


def test_documents_sharing_only_a_phrase_are_not_candidates(spark, setting):
    # One document per batch simulates a large corpus, where similar documents rarely share a batch.
    setting(MAX_BATCH_ROWS_CONF, "1")
    phrases = [
        (generate_text(1000 + i // 2, 5), generate_text(2000 + i % 10, 5))
        for i in range(120)
    ]
    rows = [
        (i, f"{rare} {generate_text(i, 200)} {frequent}")
        for i, (rare, frequent) in enumerate(phrases)
    ]
    near_duplicates = [
        (i, replace_words(generate_text(500, 200), i, 1)) for i in range(500, 504)
    ]
    groups = groups_by_id(spark, rows + near_duplicates, SimilarityConfig())
    assert {
        doc_id: len(doc_groups) for doc_id, doc_groups in groups.items()
    } == dict.fromkeys(range(500, 504), 1)


@pytest.mark.parametrize(("percent", "batch_rows"), [(75, "1"), (40, "4"), (97, "2")])
def test_pairs_at_threshold_share_a_candidate_group(
    spark, setting, percent, batch_rows
):
    setting(MAX_BATCH_ROWS_CONF, batch_rows)
    rng, word_sets = random.Random(percent), []
    for cluster in range(120):
        base_words = [
            f"{cluster}-{word}" for word in range(rng.choice([2, 4, 9, 40, 100, 333]))
        ]
        min_overlap = -(-len(base_words) * percent // 100)
        word_sets.append(base_words)
        for _ in range(rng.choice([1, 2, 7, 10, 14])):
            subset = rng.sample(
                base_words,
                rng.choice([min_overlap, rng.randint(min_overlap, len(base_words))]),
            )
            word_sets.append(subset + [f"any-{rng.randrange(40)}"] * rng.randrange(2))
    word_sets = list(dict.fromkeys(map(frozenset, word_sets)))
    docs = list(
        zip(rng.choices(range(-2000, 2000), k=len(word_sets)), word_sets, strict=True)
    )
    config = SimilarityConfig(1, percent)
    groups = groups_by_id(
        spark, [(i, " ".join(sorted(words))) for i, words in docs], config
    )
    links = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(docs, 2)
        if left_id != right_id
        and 100 * len(left & right) >= percent * len(left | right)
    ]
    assert len(links) > 200
    assert [
        (left_id, right_id)
        for left_id, right_id in links
        if not groups[left_id] & groups[right_id]
    ] == []


def test_edge_cases_in_separate_batches_match_brute_force(spark, setting):
    setting(MAX_BATCH_ROWS_CONF, "1")
    at_threshold = [
        (1, generate_text(1, 104)),
        (2, generate_text(1, 79)),
        (3, generate_text(1, 60)),
    ]
    mixed_sizes = [
        (1, generate_text(2, 9)),
        (2, generate_text(3, 900)),
        (4, generate_text(2, 8)),
        (5, generate_text(3, 700)),
    ]
    rows = (
        make_edge_case_rows()
        + at_threshold
        + mixed_sizes
        + [(6, generate_text(907, 29))]
    )
    assert_rows(
        jaccard_components(make_documents_df(spark, rows)), brute_force.components(rows)
    )


def test_packed_postings_have_long_runs_of_equal_metadata():
    texts = [generate_text(i, 100 + i * 37 % 200) for i in range(1000)] + [
        None,
        "",
        "two words",
    ]
    docs = pa.record_batch({"doc_id": np.arange(len(texts)), "text": texts})
    prefix_postings = jaccard._build_prefix_postings(
        SimilarityConfig(), pa.array([], pa.int64()), docs
    )
    assert set(prefix_postings["doc_id"].to_pylist()) == {*range(1000), 1002}
    packed = postings._pack_postings(prefix_postings, 200)
    metadata = (
        packed[name].flatten().to_numpy()
        for name in ("low_band", "high_band", "n_rare")
    )
    assert run_start_mask(*metadata).sum() < len(prefix_postings) / 10


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text(1, 80)
    other_text = generate_text(2, 80)
    expected = [
        (1, text),
        (4, "a"),
        (5, None),
        (6, None),
        (7, other_text),
        (None, text),
    ]
    duplicates = [
        (1, text),
        (2, text.replace("a", "A")),
        (3, replace_words(text, 1, 1)),
        (4, "b"),
        (8, other_text),
    ]
    docs = make_documents_df(spark, expected + duplicates)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


@pytest.mark.parametrize("max_links_per_task", [0, 1000])
def test_long_path_forms_one_component(spark, monkeypatch, max_links_per_task):
    monkeypatch.setattr(components, "MAX_LINKS_PER_TASK", max_links_per_task)
    nodes = random.Random(5).sample(range(100), 100)
    links = [*zip(nodes, nodes[1:]), (200, 200), (301, 300), (300, 301)]
    with workspace.scratch(spark) as store:
        labels = connected_components(
            create_literal_df(spark, links, "a bigint, b bigint"), store
        )
        assert_rows(labels, [(node, 0) for node in range(1, 100)] + [(301, 300)])
