"""Jobs that run the text operators on the tables in a data directory with production settings."""

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, sha2, size

from offblock.llm.chat import format_conversations
from offblock.llm.decontamination import find_contamination
from offblock.llm.expressions import total_span_length
from offblock.llm.extraction import extract_main_text
from offblock.llm.jaccard import jaccard_components
from offblock.llm.packing import pack_documents
from offblock.llm.pseudonyms import pseudonym_report
from offblock.llm.quality import assess_quality
from offblock.llm.repeats import remove_repeats
from offblock.llm.token_counts import Vocabulary, count_tokens
from offblock.llm.warc import index_captures, read_warc, write_warc
from offblock.workspace import new_scratch_path

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
COUNTING_VOCABULARY = "piece_bpe_32k.model"

PSEUDONYM_KEY_SETTING = "spark.offblock.pseudonyms.secret"
# For demo runs only: anyone can reverse pseudonyms generated with this key.
DEMO_PSEUDONYM_KEY = "offblock trial key"


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of ``documents``, ``benchmark``, ``pages`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(directory, filename)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonym key, or warn and fall back to ``DEMO_PSEUDONYM_KEY``."""
    if key := spark.conf.get(PSEUDONYM_KEY_SETTING, None):
        return key
    warnings.warn(
        f"Set {PSEUDONYM_KEY_SETTING}, or anyone can undo the pseudonyms", stacklevel=2
    )
    return DEMO_PSEUDONYM_KEY


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4096-token sequences using the production tokenizer."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(docs, tokenizer_path, END_OF_DOCUMENT, by_word=True)


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its checksum."""
    return pack_for_training(
        read_corpus(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files in a new directory, then read them back and index them."""
    output_dir = output_dir or new_scratch_path(spark, "archives")
    write_warc(read_corpus(spark, data_dir, "pages"), output_dir)
    return index_captures(read_warc(spark, output_dir))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document, treating a scored SentencePiece vocabulary as a unigram model."""
    vocabulary = Vocabulary.from_sentencepiece(
        resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    return count_tokens(read_corpus(spark, data_dir, "documents"), vocabulary)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, with a count and hash of the matching item ids."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return jaccard_components(read_corpus(spark, data_dir, "documents"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document and report what was replaced."""
    return pseudonym_report(
        read_corpus(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, and hash the remaining text."""
    return remove_repeats(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        total_span_length(col("removed")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality metrics and rule violations for each document."""
    return assess_quality(read_corpus(spark, data_dir, "documents"))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as one training text, with the spans of the assistant's turns."""
    return format_conversations(read_corpus(spark, data_dir, "conversations"))
