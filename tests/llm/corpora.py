"""Helpers for building small test corpora. All text is synthetic."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 34",
    "\x00\x00 é 😀",
    "line\r\n\x0bbreaks\x0c",
]


def generate_text(
    rng: Random, num_words: int, syllables: str = "ka lo mi nu pé ri so tu"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: Random, text: str, num_replacements: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from texts (indexed by position) or tuples (padded with nulls)."""
    partial_rows = [
        row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)
    ]
    padded_rows = [(*row, *[None] * (5 - len(row))) for row in partial_rows]
    return spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA).coalesce(num_partitions)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns with the literal value ``mine`` to test column name collisions."""
    return df.withColumns({name: lit("mine") for name in names})


def labels(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, label int").coalesce(1)
