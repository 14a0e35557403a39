import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from offblock.llm import packing
from offblock.llm.jobs import (
    PACKING_TOKENIZER,
    pack_for_training,
    resolve_tokenizer_path,
)
from tests.compare import assert_rows, assert_same_rows
from tests.llm.brute_force import best_fit_loads
from tests.llm.corpus import make_documents_df, generate_text


def expected_pieces(
    rows: list[tuple], tokenizer_name: str, eos_id: int, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    pieces = []
    for doc_id, text in rows:
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            eos_id,
        ]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            data = np.array(token_ids[start : start + capacity], "<u4").tobytes()
            pieces.append(
                (doc_id, piece_index, start, len(data) // 4, data, zlib.crc32(data))
            )
    return pieces


def assert_best_fit(placements: list[tuple[int, int, int]], capacity: int) -> None:
    """Assert (sequence, offset, length) placements are gapless with best-fit decreasing loads."""
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert sorted(loads) == list(range(len(loads)))
    assert sorted(loads.values()) == best_fit_loads(
        [placement[2] for placement in placements], capacity
    )


@given(st.lists(st.integers(1, 24), max_size=120))
def test_histogram_plan_matches_best_fit_decreasing(lengths):
    placements = [
        (sequence_id + i // per_sequence, offset + i % per_sequence * length, length)
        for length, start, end, sequence_id, per_sequence, offset in packing.plan_slots(
            Counter(lengths), 24
        )
        for i in range(end - start)
    ]
    assert sorted(placement[2] for placement in placements) == sorted(lengths)
    assert_best_fit(placements, 24)


def test_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**12 // length for length in range(1, 4097)}
    assert len(packing.plan_slots(histogram, 4096)) < 10 * 4096


def test_pieces_match_tokenizer_output_and_best_fit_packing(spark, rows):
    if rows:
        rows += [(1000, "~ a~ ~~ \xa0 b"), (1001, "a " * 4095), (1002, "a " * 4096)]
    packed = pack_for_training(make_documents_df(spark, rows)).collect()
    assert_same_rows(
        [row[:6] for row in packed], expected_pieces(rows, PACKING_TOKENIZER, 1, 4096)
    )
    assert_best_fit([(row.sequence_id, row.offset, row.length) for row in packed], 4096)


def test_grouped_ranking_of_skewed_lengths_is_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 5)
    rows = [
        (i * 1000, "the same text" if i % 2 else generate_text(i, i % 30))
        for i in range(200)
    ]
    docs = make_documents_df(spark, rows)
    tokenizer_name = "byte_bpe_50k.json"
    packed = packing.pack_documents(
        docs, resolve_tokenizer_path(tokenizer_name), 50256, capacity=16
    )
    pieces = packed.collect()
    assert_same_rows(
        [row[:6] for row in pieces], expected_pieces(rows, tokenizer_name, 50256, 16)
    )
    assert_best_fit([(row.sequence_id, row.offset, row.length) for row in pieces], 16)
    assert_rows(
        packing.pack_documents(
            docs.coalesce(1), resolve_tokenizer_path(tokenizer_name), 50256, 16
        ),
        pieces,
    )

    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed).collect()
    }
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id
