"""Small synthetic corpora for testing the text operators."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.tables import make_df

SYLLABLES = ["ba", "ke", "lin", "mu", "nor", "pe", "qui", "ra", "sol", "tu", "ve", "zé"]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "anchor",
    "bytes",
    "copies",
    "count",
    "end",
    "fingerprint",
    "id_key",
    "item_id",
    "label",
    "part",
    "score",
    "secrets",
    "sections",
    "seed",
    "start",
    "statistics",
    "text_key",
    "token_ids",
    "tokens",
    "window",
    "words",
]


def generate_text(num_words: int, seed: int) -> str:
    """Generate random words of one to four syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n "),
    (4, "one"),
    (5, "ÀB Straße İ 漢字 🙂\x00 ▁ é   </s>"),
    (6, generate_text(30_000, seed=6)),
    (7, "a" * 3000),
    (8, generate_text(90, seed=8)),
    (8, generate_text(90, seed=8)),
    (9, generate_text(90, seed=9)),
    (9, generate_text(90, seed=10)),
    (None, generate_text(90, seed=11)),
    (None, generate_text(90, seed=12)),
    (None, None),
    (-(2**63), generate_text(5, seed=13)),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return make_df(spark, "doc_id long, text string", list(rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with null, empty and long texts, null and duplicate ids, a duplicate row and conflicting columns."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
