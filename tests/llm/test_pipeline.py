import re

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from offblock.llm import jobs
from offblock.sources.tables import create_literal_df
from tests.compare import assert_rows
from tests.llm.corpus import make_documents_df, replace_words, generate_text

# Synthetic email address.
EMAIL_ADDRESS = "pat.42@mail.example.com"


@pytest.fixture(autouse=True)
def own_key(setting):
    setting(jobs.PSEUDONYM_KEY_SETTING, "made up for the test")


def test_pipeline_applies_all_stages_and_resumes_after_interruption(
    spark, tmp_path, stopped_before
):
    clean_text = generate_text(1, 100)
    benchmark_text = generate_text(2, 30)
    pii_text = f"{generate_text(3, 50)} {EMAIL_ADDRESS}"
    rows = [
        (1, clean_text.upper()),
        (2, clean_text),
        (3, replace_words(clean_text, 1, 1)),
        (4, f"{benchmark_text} {generate_text(4, 60)}"),
    ]
    docs = make_documents_df(spark, [*rows, (5, pii_text)])
    data_dir = str(tmp_path)
    output_dir = f"{tmp_path}/out"
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark = create_literal_df(
        spark, [(1, benchmark_text)], "item_id bigint, text string"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")

    with stopped_before("/decontamination"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    packed = corpus_pipeline.run(spark, data_dir, output_dir).collect()

    stage_dfs = [
        spark.read.parquet(f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == docs.columns for df in stage_dfs)
    texts = [dict(df.select("doc_id", "text").collect()) for df in stage_dfs]
    assert [sorted(text_by_id) for text_by_id in texts] == [
        [2, 3, 4, 5],
        [2, 4, 5],
        [2, 5],
        [2, 5],
    ]
    assert texts[-1][2] == clean_text and EMAIL_ADDRESS not in texts[-1][5]
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path(jobs.PACKING_TOKENIZER))
    assert {row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in packed} == {
        doc_id: [*tokenizer.encode(text).ids, 1] for doc_id, text in texts[-1].items()
    }
    assert_rows(corpus_pipeline.run(spark, data_dir), packed)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_schema_and_long_clean_document(
    spark, small_data, rows, name, stage
):
    docs = make_documents_df(spark, rows)
    result = stage(spark, docs, small_data)
    assert result.dtypes == docs.dtypes
    assert_rows(result.where("doc_id = 904"), docs.where("doc_id = 904").collect())


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [jobs.document_quality, jobs.pseudonymized_documents, jobs.formatted_conversations],
)
def test_native_operators_use_no_python_udfs(spark, small_data, job):
    assert not re.search(
        "Python|Pandas|Arrow", get_executed_plan(job(spark, small_data))
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.document_quality,
        jobs.pseudonymized_documents,
        jobs.unigram_token_counts,
        jobs.benchmark_contamination,
    ],
)
def test_row_wise_operators_scan_once_without_shuffle(spark, small_data, job):
    plan = get_executed_plan(job(spark, small_data))
    assert "Exchange" not in plan and plan.count("FileScan") == 1
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
