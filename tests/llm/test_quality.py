import pytest

from offblock.llm.jobs import document_quality
from offblock.llm.quality import QualityRule, assess_quality, drop_low_quality
from tests.compare import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df, generate_text, read_rows

BASE_QUALITY_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_base_counts_match_brute_force(spark, rows):
    if rows:
        rows += [
            (1000, "a b\n\n \na b\na b\r\n \n \n "),
            (1001, "a a a a a"),
            (1002, "a " * 6),
        ]
    expected = [(doc_id, *brute_force.base_quality(text)) for doc_id, text in rows]
    assert_rows(
        assess_quality(make_documents_df(spark, rows)).select(
            "doc_id", *BASE_QUALITY_COLUMNS
        ),
        expected,
    )


def test_each_rule_flags_only_its_own_violation(spark):
    # Synthetic texts that each violate exactly one rule.
    clean_text = generate_text(1, 200)
    lines = [generate_text(seed, 12) for seed in range(8)]
    failing_texts = {
        "too_short": generate_text(2, 9),
        "repeated_phrases": f"{generate_text(3, 5)} {generate_text(4, 39)} {generate_text(3, 5)}",
        "word_length": " ".join(word * 6 for word in generate_text(5, 40).split()),
        "symbols": clean_text.replace(" ", " | "),
        "shouting": clean_text.upper(),
        "no_stop_words": clean_text.replace(" the", ""),
        "repeated_lines": "\n".join([clean_text, *["menu"] * 4]),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "trailing_lines": "\n".join(f"{line}..." for line in lines),
    }
    passing_texts = [
        clean_text,
        generate_text(2, 10),
        f"{generate_text(3, 5)} {generate_text(4, 40)} {generate_text(3, 5)}",
    ]
    docs = make_documents_df(
        spark, list(enumerate([*failing_texts.values(), *passing_texts]))
    )
    actual = [
        (row.kept, row.broken_rules) for row in sorted(assess_quality(docs).collect())
    ]
    assert actual == [(False, [rule]) for rule in failing_texts] + [(True, [])] * len(
        passing_texts
    )


def test_custom_rules_replace_defaults_but_keep_base_rules(spark):
    docs = make_documents_df(
        spark,
        [(1, generate_text(1, 30).upper()), (2, generate_text(2, 31)), (3, "short")],
    )
    quality_df = assess_quality(docs, [QualityRule("too_long", "n_words", most=30)])
    expected = [(1, []), (2, ["too_long"]), (3, ["too_short"])]
    assert_rows(quality_df.select("doc_id", "broken_rules"), expected)


def test_drop_low_quality_returns_passing_rows_with_input_columns(spark, rows):
    docs = make_documents_df(spark, rows)
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    expected = assess_quality(docs).filter("kept").select("doc_id").collect()
    assert_rows(filtered_df.select("doc_id"), expected)


@pytest.mark.parametrize(("label", "least", "most"), [(1, 0.97, 1.0), (0, 0.0, 0.1)])
def test_pass_rate_per_label_is_within_bounds(spark, medium_data, label, least, most):
    labels = dict(read_rows(medium_data, "labels", "doc_id", "quality"))
    quality_rows = (
        document_quality(spark, medium_data).filter("NOT base_failed").collect()
    )
    pass_flags = [row.kept for row in quality_rows if labels.get(row.doc_id) == label]
    assert least <= sum(pass_flags) / len(pass_flags) <= most
