"""Builders for small test corpora. All texts in these tests are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starload.operators.frames import create_local_df

Document = tuple[int | None, str | None]

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeioué"]


def random_text(seed: int | str, num_words: int) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_docs_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a DataFrame of documents with at most three partitions."""
    return create_local_df(spark, rows, "doc_id bigint, text string").coalesce(3)


def edge_case_documents() -> list[Document]:
    """Return null, empty, blank, tiny, huge and non-ASCII texts, plus null ids and duplicates."""
    return [
        (-(2**63), None),
        (-2, ""),
        (-1, " \t\r\n\x0b\x0c"),
        (9001, "One"),
        (9002, "Ünï çödé 世界 🙂\x00 İß end\n"),
        (9003, random_text("long", 120_000)),
        (9004, random_text("repeated", 50)),
        (9004, random_text("repeated", 50)),
        (9005, random_text("tied", 40)),
        (9005, random_text("tied too", 40)),
        (None, random_text("unnamed", 30)),
        (None, None),
        (2**63 - 1, "a" * 5000),
    ]


def with_placeholder_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add a column with the literal value "mine" for each whitespace-separated name."""
    return df.withColumns({name: lit("mine") for name in column_names.split()})
