import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from offblock.llm import decontamination, jaccard, packing, postings
from offblock.llm.arrays import CHUNK_BYTES, chunks
from offblock.workspace import materialize
from tests.llm.corpus import make_documents_df, generate_text

MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(autouse=True)
def session_without_a_limit(spark):
    spark.conf.unset(MAX_BATCH_BYTES_CONF)
    yield
    spark.conf.unset(MAX_BATCH_BYTES_CONF)


@pytest.mark.parametrize(
    ("name", "n_kept"),
    [("near_duplicates", 1), ("decontamination", 600), ("packing", 600)],
)
def test_arrow_batches_do_not_exceed_chunk_size(
    spark, small_data, monkeypatch, name, n_kept
):
    n_batches, n_oversized = (spark.sparkContext.accumulator(0) for _ in range(2))

    def spy_chunk_slices(texts, *args):
        n_batches.add(1)
        n_oversized.add(int(texts.nbytes > CHUNK_BYTES))
        return chunks(texts, *args)

    for module in (decontamination, jaccard, packing, postings):
        monkeypatch.setattr(module, "chunks", spy_chunk_slices)
    ids = spark.range(600, numPartitions=1).toDF("doc_id")
    docs = materialize(ids.withColumn("text", lit(generate_text(1, 2500))))

    result = dict(corpus_pipeline.STAGES)[name](spark, docs, small_data)
    assert result.select("doc_id").distinct().count() == n_kept
    assert n_oversized.value == 0 and n_batches.value >= 3


@pytest.mark.parametrize("own_limit", [None, "1000"])
def test_restores_session_batch_size_config(spark, small_data, monkeypatch, own_limit):
    if own_limit:
        spark.conf.set(MAX_BATCH_BYTES_CONF, own_limit)
    corpus_pipeline.pack_sequences(
        spark, make_documents_df(spark, [(1, generate_text(1, 20))]), small_data
    )
    assert spark.conf.get(MAX_BATCH_BYTES_CONF, None) == own_limit

    def run_stage_then_fail(*args):
        corpus_pipeline.remove_contaminated(*args)
        raise InterruptedError

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("decontamination", run_stage_then_fail)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, small_data)
    assert spark.conf.get(MAX_BATCH_BYTES_CONF, None) == own_limit
