"""Helpers for building small document DataFrames. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "count",
    "kept",
    "label",
    "score",
    "size",
    "block",
    "content",
    "weight",
    "place",
    "spread",
    "tokens",
    "_salt",
    "a.b",
)

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"]


def generate_text(seed: object, num_words: int = 60) -> str:
    """Generate deterministic text from a few common stop words and many rare synthetic words."""
    rng = random.Random(str(seed))
    return " ".join(
        (
            rng.choice(["the", "of", "and", "in"])
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=2))
        )
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, edits: int) -> str:
    """Return ``text`` with ``edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), edits):
        words[index] = f"new{rng.randrange(3)}"
    return " ".join(words)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns that expose name collisions with an operator's internal columns."""
    return df.select(
        "*",
        *(
            lit("other").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def make_documents_df(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    return add_conflicting_columns(make_df(spark, rows, schema))
