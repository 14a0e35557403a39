import random
from hashlib import sha256

import pytest

from offblock import workspace
from offblock.llm import repeats
from offblock.llm.jobs import repeated_passages
from tests.compare import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df, replace_words, generate_text, read_rows


def test_removed_bytes_match_brute_force(spark, rows):
    if rows:
        passage = "".join(random.Random(0).choices("rstuvwz", k=50))
        rows += [
            (1001, passage),
            (1002, f"<{passage}>"),
            (1003, passage[:49]),
            (1004, passage[1:]),
        ]
        rows += [(1005, passage[:25]), (1006, passage[25:]), (1007, passage * 2)]
        rows += [(1008, "é" * 25 + "ä"), (1009, "é" * 25 + "ö"), (1010, "x" * 40_000)]
        rows += [
            (1011, replace_words(generate_text(904, 60_000), 1, 9)),
            (1012, "again " * 9),
        ]
    assert_rows(
        repeats.remove_repeats(make_documents_df(spark, rows)),
        brute_force.find_repeated_spans(rows),
    )


@pytest.mark.parametrize(
    ("min_bytes", "windows_per_merge"), [(50, 10**6), (50, 900), (11, 300)]
)
def test_repeats_are_found_across_many_shards(
    spark, monkeypatch, min_bytes, windows_per_merge
):
    monkeypatch.setattr(repeats, "WINDOWS_PER_MERGE", windows_per_merge)
    monkeypatch.setattr(repeats, "EXCERPT_WINDOWS", 100)
    monkeypatch.setattr(repeats, "_WINDOWS_PER_RUN", 64)
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", -1)
    rng = random.Random(min_bytes)
    source = generate_text(1, 300)

    def concat_random_substrings() -> str:
        starts = rng.choices(range(len(source)), k=3)
        return "".join(source[start : start + rng.randrange(200)] for start in starts)

    rows = [
        (doc_id, concat_random_substrings())
        for doc_id in rng.sample(range(-500, 500), 60)
    ]
    rows += [
        (doc_id, f"{doc_id} {generate_text(2, 20)} {doc_id}")
        for doc_id in range(500, 560)
    ]
    result = repeats.remove_repeats(
        make_documents_df(spark, rows), min_bytes, shard_bytes=400
    )
    assert_rows(result, brute_force.find_repeated_spans(rows, min_bytes))


def test_job_reports_digests_of_deduplicated_text(spark, small_data):
    results = brute_force.find_repeated_spans(
        read_rows(small_data, "documents", "doc_id", "text")
    )
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in results
    ]
    assert_rows(repeated_passages(spark, small_data), expected)
