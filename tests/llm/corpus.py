"""Synthetic documents for testing the corpus operators."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "ÄÖ ü ß 😀 \x00",
    "a" * 200_000,
    "la " * 30_000,
]

# Names that collide with the operators' own columns.
CONFLICTING_COLUMNS = (
    "score",
    "predicted",
    "kept",
    "component_id",
    "n_words",
    "spans",
    "key",
    "size",
    "draw",
    "slot",
    "label",
    "part",
    "row",
    "value",
    "count",
    "start",
    "redacted",
    "lang_pred",
    "_0",
    "odd.name",
)


def make_documents_df(
    spark: SparkSession, texts: list[str | None] | list[tuple]
) -> DataFrame:
    """Build a DataFrame from texts (ids start at 0) or (doc_id, text) pairs, and add `CONFLICTING_COLUMNS`."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def words(rng: Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(rng: Random, original: list[str], n_edits: int) -> list[str]:
    """Return a copy with random word substitutions, deletions and insertions."""
    edited = list(original)
    for _ in range(n_edits):
        position = rng.randrange(len(edited))
        edited[position : position + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return edited
