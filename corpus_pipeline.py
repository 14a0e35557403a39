"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --py-files offblock.zip corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the output of the previous one. All but the last preserve the input columns,
whatever their names, and empty input produces empty output. Long texts are never truncated.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from offblock.folders import exists, write_parquet
from offblock.llm.batches import set_default_batch_limit, limited_batches
from offblock.llm.decontamination import decontaminate
from offblock.llm.jaccard import drop_near_duplicates
from offblock.llm.jobs import pack_for_training, get_pseudonym_key, read_corpus
from offblock.llm.pseudonyms import pseudonymize
from offblock.llm.quality import drop_low_quality
from offblock.workspace import materialize, scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule, including null and empty texts. IDs are ignored."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate cluster, plus all rows with a null ID."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where at least 5% of the words overlap the benchmark. Rows with no words are kept.

    Matching is lazy and only runs when the result is written, so the Arrow batch limit is left set
    on the session. ``run`` resets it at the end.
    """
    set_default_batch_limit(spark)
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms of the same length, preserving all rows and null texts."""
    return pseudonymize(docs, get_pseudonym_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs in chunks with sequence positions. Null text counts as empty."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pseudonyms", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet for the next to read.

    If ``folder`` is given, each result is saved there under its stage name, and an interrupted run
    resumes after the last completed stage. Otherwise, only the final result is kept.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    with limited_batches(spark):
        if folder is None:
            *cleaning_stages, (_, last_stage) = STAGES
            with scratch(spark) as store:
                for _, stage in cleaning_stages:
                    docs = store(stage(spark, docs, sf_dir))
                return materialize(last_stage(spark, docs, sf_dir))
        for name, stage in STAGES:
            if not exists(spark, f"{folder}/{name}"):
                write_parquet(stage(spark, docs, sf_dir), f"{folder}/{name}")
            docs = spark.read.parquet(f"{folder}/{name}")
        return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(SparkSession.builder.appName("corpus pipeline").getOrCreate(), *sys.argv[1:])
