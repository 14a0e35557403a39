"""Synthetic documents for testing the text operators."""

import random
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from offblock.sources.tables import create_literal_df

# Column names the operators use internally, plus one that looks like a nested field path.
CONFLICTING_COLUMNS = """
    anchor bucket chosen component_id content count digest doc first found group hits host ids kept
    key kinds label length message_id n_words offset parent_id payload position rank removed score
    start text_key wrapper with.dot
""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words, every fourth a stop word. Different seeds share no passages."""
    rng = random.Random(seed)
    sizes = (rng.randint(3, 8) for _ in range(n_words))
    words = ("".join(rng.choices("abcdefghijklmnopqé", k=size)) for size in sizes)
    return " ".join("the" if i % 4 == 3 else word for i, word in enumerate(words))


def replace_words(text: str, seed: int, n_edits: int) -> str:
    """Apply ``n_edits`` random word replacements to ``text``."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.getrandbits(40):x}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty, huge and repetitive texts, and duplicate rows and IDs."""
    return [
        (-(2**63), generate_text(900, 40)),
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c "),
        (904, generate_text(904, 60_000)),
        (905, "again " * 30_000),
        (906, "x" * 70_000),
        (907, generate_text(907, 30)),
        (907, generate_text(907, 30)),
        (908, generate_text(908, 30)),
        (908, generate_text(9080, 35)),
        (
            909,
            "Ünï\x00cödé\xa0谷歌 😀 İSTANBUL ΟΔΟΣ é ́x y \x1c <|endoftext|> it's " * 3,
        ),
        (None, generate_text(900, 40)),
        (None, None),
        (2**63 - 1, generate_text(900, 40)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("?") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to catch name collisions."""
    df = create_literal_df(spark, rows, "doc_id bigint, text string")
    return with_conflicting_columns(df.repartition(3))


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns), strict=True))
