import random
from itertools import product

import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.models import Unigram
from tokenizers.pre_tokenizers import Metaspace

from offblock.llm.jobs import (
    COUNTING_VOCABULARY,
    PACKING_TOKENIZER,
    resolve_tokenizer_path,
)
from offblock.llm.token_counts import Vocabulary, count_tokens
from offblock.llm.words import WordCache
from tests.compare import assert_rows
from tests.llm.corpus import make_documents_df


def build_reference_tokenizer(vocabulary: Vocabulary) -> Tokenizer:
    byte_pieces = [
        (f"<0x{byte:02X}>", 0.0) for byte in range(256 * vocabulary.byte_fallback)
    ]
    pieces = [("<unk>", 0.0), *byte_pieces, *vocabulary.scores.items()]
    tokenizer = Tokenizer(Unigram(pieces, 0, vocabulary.byte_fallback))
    tokenizer.pre_tokenizer = Metaspace()
    return tokenizer


def assert_counts_match_reference(
    spark, rows: list[tuple], vocabulary: Vocabulary
) -> None:
    tokenizer = build_reference_tokenizer(vocabulary)
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (i, len(t), len(t.encode()), len(tokenizer.encode(t))) for i, t in texts
    ]
    assert_rows(count_tokens(make_documents_df(spark, rows), vocabulary), expected)


def test_counts_match_reference_tokenizer(spark, rows):
    vocabulary = Vocabulary.from_sentencepiece(
        resolve_tokenizer_path(COUNTING_VOCABULARY)
    )
    assert_counts_match_reference(spark, rows, vocabulary)


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_ties_and_unknown_characters(spark, byte_fallback):
    # Length-based scores make nearly all segmentations tie. The vocabulary has é only within longer pieces.
    rng = random.Random(3)
    pieces = [
        "".join(letters) for n in (2, 3, 4) for letters in product("abé▁", repeat=n)
    ]
    scores = {
        piece: -float(len(piece)) for piece in ["a", "b", "▁", *rng.sample(pieces, 70)]
    }
    texts = (
        "".join(rng.choices("aaabbbéé ▁谷", k=rng.randrange(25))) for _ in range(4000)
    )
    assert_counts_match_reference(
        spark, list(enumerate(texts)), Vocabulary(scores, byte_fallback)
    )


def test_from_tokenizer_json_accepts_only_unigram_models(tmp_path):
    vocabulary = Vocabulary({"a": -1.0, "▁a": -1.5})
    build_reference_tokenizer(vocabulary).save(path := str(tmp_path / "tokenizer.json"))
    assert Vocabulary.from_tokenizer_json(path) == vocabulary
    with pytest.raises(ValueError, match="BPE"):
        Vocabulary.from_tokenizer_json(resolve_tokenizer_path(PACKING_TOKENIZER))


@pytest.mark.parametrize(("max_bytes", "computed"), [(10_000, "abc"), (0, "abbc")])
def test_word_cache_avoids_recomputation_until_full(max_bytes, computed):
    seen = []

    def to_upper(words: list[str]) -> list[str]:
        seen.extend(words)
        return [word.upper() for word in words]

    cache = WordCache(to_upper, pa.string(), max_bytes)
    assert cache(pa.array(list("aba"))).to_pylist() == list("ABA")
    assert cache(pa.array(list("bc"))).to_pylist() == list("BC")
    assert seen == list(computed)
