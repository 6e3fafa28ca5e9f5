"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

Doc = tuple[int | None, str | None]

# Column names that collide with those the operators use internally.
CLASHING_COLUMNS = (
    *(
        "row",
        "key",
        "size",
        "digest",
        "node",
        "component",
        "block",
        "start",
        "end",
        "length",
        "rank",
        "count",
    ),
    *(
        "words",
        "lines",
        "kept",
        "removed",
        "spans",
        "blob",
        "findings",
        "shard",
        "slot",
        "range",
        "epoch",
        "a.b",
    ),
)


def generate_text(n_words: int, seed: int, vocabulary: int = 5000) -> str:
    """Generate text of random synthetic words with occasional line breaks."""
    rng = random.Random(seed)
    syllables = ["ta", "ri", "mo", "né", "lu", "sa", "ko", "vi", "ße", "un"]
    words = (
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(n_words)
    )
    return "".join(
        word + ("\n" if rng.random() < 0.08 else " ") for word in words
    ).rstrip()


def replace_words(text: str, n_edits: int, seed: int) -> str:
    """Return ``text`` with up to ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(40)}"
    return " ".join(words)


EDGE_CASE_DOCS: list[Doc] = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "one"),
    (903, "one"),
    (903, "another text, same id"),
    (None, "a text without an id"),
    (None, None),
    (-(1 << 62), "😀 astral and wide spaces \x00 İK"),
    ((1 << 62) + 1, "x" * 5000),
    (904, generate_text(30_000, seed=904)),
]


def create_docs_df(
    spark: SparkSession, docs: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return spark.createDataFrame(list(docs), schema)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    unhashable_col = create_map(lit(1), lit(2)).alias("tags")
    return df.select(
        "*", *(lit("theirs").alias(name) for name in CLASHING_COLUMNS), unhashable_col
    )
