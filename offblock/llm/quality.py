"""Threshold-based text quality rules, compiled into a single projection of built-in functions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    concat_ws,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from offblock.llm.expressions import (
    total_span_length,
    let,
    merge_spans,
    null_to_empty,
    span,
)

REPEAT_WINDOW = 5
_WHITESPACE_CHARS = r"\x20\x09-\x0D"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it for was on with as be by are this at from have".split(),
    *"der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    *"de la le et les des en un du une que est pour qui dans par sur pas au avec".split(),
    *"de la que el en y los del se las por un para con no una su al es lo".split(),
)


@dataclass(frozen=True)
class QualityRule:
    """Inclusive thresholds on a text statistic, either as a count or as a percentage of another.

    Texts with fewer than ``from_words`` words pass, as they are too short for a meaningful ratio.
    """

    name: str
    count: str
    percent_of: str | None = None
    least: int | None = None
    most: int | None = None
    from_words: int = 0

    def is_broken(self, counts: Column) -> Column:
        value, denominator = counts[self.count], lit(1)
        if self.percent_of is not None:
            value = 100 * value
            denominator = counts[self.percent_of]
        too_low = lit(False) if self.least is None else value < self.least * denominator
        too_high = lit(False) if self.most is None else value > self.most * denominator
        return (counts["n_words"] >= self.from_words) & (too_low | too_high)


# Always applied, regardless of which other rules are selected.
BASE_RULES = (
    QualityRule("too_short", "n_words", least=10),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", most=20),
)
RULES = (
    QualityRule("word_length", "word_chars", "n_words", least=200, most=1500),
    QualityRule("symbols", "n_symbols", "n_words", most=25),
    QualityRule("shouting", "n_capital_runs", "n_words", most=50),
    QualityRule("no_stop_words", "n_stop_words", "n_words", least=2, from_words=50),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", most=50),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", most=90, from_words=50),
    QualityRule(
        "trailing_lines", "n_ellipsis_lines", "n_lines", most=50, from_words=50
    ),
)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once."""

    def build_ngram(start: Column) -> Column:
        return concat_ws(" ", *(words[start + i] for i in range(REPEAT_WINDOW)))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                get(sorted_ngrams, i - 1)["words"], get(sorted_ngrams, i + 1)["words"]
            )

        starts = F.filter(sorted_ngrams, is_duplicate)["start"]
        return total_span_length(
            merge_spans(transform(starts, lambda i: span(i, i + REPEAT_WINDOW)))
        )

    def count_if_duplicated(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("words"), i.alias("start"))
        )
        has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_duplicates, let(sort_array(indexed_ngrams), count_covered_words)
        )

    last_start = size(words) - REPEAT_WINDOW
    all_ngrams = transform(sequence(lit(0), last_start), build_ngram)
    return coalesce(when(last_start > 0, let(all_ngrams, count_if_duplicated)), lit(0))


def _compute_text_stats(text: Column, stop_words: Sequence[str]) -> Column:
    """Return a struct of all the text statistics available to quality rules."""

    def compute_counts(words: Column, lines: Column) -> Column:
        def count_matching_lines(pattern: str) -> Column:
            return size(F.filter(lines, lambda line: line.rlike(pattern)))

        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(*stop_words))
            ),
            "n_capital_runs": regexp_count(text, lit(r"\p{Lu}\p{Lu}+")),
            "n_lines": size(lines),
            "n_bullet_lines": count_matching_lines(r"^\s*+[-*•‣◦]\s"),
            "n_ellipsis_lines": count_matching_lines(r"[.…](?<=\.\.\.|…)\s*+$"),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    words = regexp_extract_all(text, lit(f"[^{_WHITESPACE_CHARS}]+"), 0)
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    return let(array(words, lines), lambda pair: compute_counts(pair[0], pair[1]))


def _evaluate_rules(rules: Sequence[QualityRule], stop_words: Sequence[str]) -> Column:
    """Return a struct of the ``counts`` for a row's text and the names of the rules it fails."""

    def apply_rules(counts: Column) -> Column:
        names = array(
            *(when(rule.is_broken(counts), rule.name) for rule in (*BASE_RULES, *rules))
        )
        broken_rules = F.filter(names, lambda name: name.isNotNull())
        return struct(counts.alias("counts"), broken_rules.alias("broken_rules"))

    return let(_compute_text_stats(null_to_empty(), stop_words), apply_rules)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, text statistics, ``base_failed``, ``kept`` and ``broken_rules``.

    Words are split on ASCII whitespace, and blank lines are ignored. A text is kept if it passes
    both ``BASE_RULES`` and ``rules``; thresholds are inclusive. Corpora in languages not covered by
    ``STOP_WORDS`` need their own ``stop_words``.

    Each row is evaluated independently and without truncation, so duplicate rows and null IDs are
    preserved. A null or empty text has all counts 0 and fails as too short. Other columns are
    ignored, and empty input produces an empty result.
    """
    # Use a generator so that downstream filters and projections do not recompute the assessment.
    assessed_df = docs.select(
        "doc_id", inline(array(_evaluate_rules(rules, stop_words)))
    )
    base_rule_names = lit([rule.name for rule in BASE_RULES])
    return assessed_df.select(
        "doc_id",
        "counts.*",
        arrays_overlap("broken_rules", base_rule_names).alias("base_failed"),
        (size("broken_rules") == 0).alias("kept"),
        "broken_rules",
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Filter to the rows ``assess_quality`` marks as kept, with all columns and no shuffle."""
    return docs.filter(size(_evaluate_rules(rules, stop_words)["broken_rules"]) == 0)
