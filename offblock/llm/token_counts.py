"""Count tokens for a unigram tokenizer without materializing the tokens.

An Aho-Corasick automaton finds the vocabulary matches in a word, and a Viterbi pass tracks only
the best score and its token count at each position. The counts match the ``tokenizers`` library's
Unigram model with the Metaspace pre-tokenizer.
"""

import json
import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    replace,
)
from sentencepiece import SentencePieceProcessor

from offblock.llm.arrays import chunks, sizes_to_offsets
from offblock.llm.expressions import null_to_empty
from offblock.llm.words import WordCache, make_worker_cache

WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
# Subtracted from the lowest piece score to get the score of an unknown character.
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """Unigram piece scores, and whether unknown characters fall back to byte tokens.

    Without ``byte_fallback``, consecutive unknown characters count as one token.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> "Vocabulary":
        """Load non-special pieces and scores from a SentencePiece model, ignoring normalization."""
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = (
            i for i in ids if not any(is_special(i) for is_special in special_checks)
        )
        scores = {model.id_to_piece(i): model.get_score(i) for i in regular_ids}
        return cls(scores, any(map(model.is_byte, ids)))

    @classmethod
    def from_tokenizer_json(cls, tokenizer_file: str) -> "Vocabulary":
        """Load pieces and scores from a ``tokenizers`` Unigram model, ignoring normalization."""
        model = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))["model"]
        if model["type"] != "Unigram":
            raise ValueError(
                f"{tokenizer_file} holds a {model['type']} model, not a unigram one"
            )
        pieces = (
            entry for i, entry in enumerate(model["vocab"]) if i != model["unk_id"]
        )
        return cls(dict(pieces), model.get("byte_fallback", False))


class _Viterbi:
    """Viterbi token counter. Ties at a position go to the path with the longest last piece.

    This matches the tokenizer's tie-breaking and relies on the automaton yielding matches in order
    of end position, longest first.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.byte_fallback = vocabulary.byte_fallback
        self.unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        self.alphabet = frozenset(
            piece for piece in vocabulary.scores if len(piece) == 1
        )
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self.automaton.add_word(piece, (len(piece), score, True))
        self.automaton.make_automaton()

    def __call__(self, words: list[str]) -> list[int]:
        return [self.count(WORD_START + word) for word in words]

    def count(self, word: str) -> int:
        matches = self.automaton.iter(word)
        if not self.alphabet.issuperset(word):
            unknown = (1, self.unknown_score, False)
            oov_matches = [
                (i, unknown) for i, char in enumerate(word) if char not in self.alphabet
            ]
            matches = sorted([*matches, *oov_matches], key=lambda match: match[0])
        # Index i covers the prefix ending at character i; index -1 is the empty prefix.
        best_scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * (len(word) + 1)
        last_unknown_pos = None
        for end, (length, score, is_known) in matches:
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end] = score
                if is_known:
                    counts[end] = counts[end - length] + 1
                elif self.byte_fallback:
                    counts[end] = counts[end - 1] + len(word[end].encode())
                else:
                    counts[end] = counts[end - 1] + (last_unknown_pos != end - 1)
                    last_unknown_pos = end
        return counts[-2]


def _count_batch_tokens(
    counter: Callable[[], WordCache], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch["text"]):
            words = pc.split_pattern(batch["text"][chunk], " ")
            cumulative_counts = sizes_to_offsets(counter()(words.values).to_numpy())
            n_tokens = pa.array(np.diff(cumulative_counts[words.offsets.to_numpy()]))
            yield batch[chunk].drop_columns("text").append_column("n_tokens", n_tokens)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_chars``, ``n_bytes`` and ``n_tokens`` for each document.

    A new word begins at the start of the text and at every space. No other normalization is
    applied, and special token strings are treated as plain text.

    Rows are counted independently and never truncated, so duplicate rows and null ids are
    preserved. Null or empty text has zero tokens. Other columns are ignored, and empty input
    produces an empty result.
    """
    normalized_text = replace(nullif("text", lit("")), lit(WORD_START), lit(" "))
    texts = docs.select(
        col("doc_id").cast("bigint"),
        F.length(null_to_empty()).cast("bigint").alias("n_chars"),
        octet_length(null_to_empty()).cast("bigint").alias("n_bytes"),
        regexp_replace(normalized_text, "^ ", "").alias("text"),
    )
    schema = "doc_id bigint, n_chars bigint, n_bytes bigint, n_tokens bigint"
    counter = make_worker_cache(
        docs.sparkSession, lambda: WordCache(_Viterbi(vocabulary), pa.int64())
    )
    return texts.mapInArrow(partial(_count_batch_tokens, counter), schema)
