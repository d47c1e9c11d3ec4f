"""Small test corpora and helpers. All text is synthetic."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ne",
    "su",
    "ra",
    "té",
    "vo",
    "ßa",
    "pi",
    "du",
    "ze",
    "fa",
    "go",
    "hu",
    "wi",
]

#: Rows with null ids and texts, empty and blank texts, an id with two texts, and a duplicate row.
EDGE_CASE_ROWS = [
    (9000, None),
    (9001, ""),
    (9002, " \t\r\n\n "),
    (None, None),
    (None, "a text without an id"),
    (9003, "one text of this id"),
    (9003, "another text of this id"),
    (9004, "a row\nthat is\nhere twice"),
    (9004, "a row\nthat is\nhere twice"),
    (9005, "naïve 東京 🙂\x00 end"),
]

#: Column names that could collide with the operators' internal columns.
CLASHING_NAMES = [
    "fields",
    "finding",
    "Finding_",
    "row",
    "packed",
    "unwanted",
    "text_hash",
    "salt",
    "size",
    "a.b",
]


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate text of ``n_words`` random words, in which repeated bigrams are unlikely."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply up to ``n_edits`` random word substitutions, insertions or deletions."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def make_documents_df(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` rows, with extra columns to test for name collisions."""
    documents_df = spark.createDataFrame(rows, "doc_id long, text string")
    return documents_df.select(
        "*", *(F.lit("mine").alias(name) for name in CLASHING_NAMES)
    )


def assert_rows(result_df, expected_rows):
    """Assert that ``result_df`` matches ``expected_rows``, ignoring order but counting duplicates."""
    assert Counter(map(_to_hashable, result_df.collect())) == Counter(
        map(_to_hashable, expected_rows)
    )


def assert_extra_columns_kept(result_df):
    """Assert that the extra columns added by :func:`make_documents_df` and their values are preserved."""
    assert set(result_df.select(*(f"`{name}`" for name in CLASHING_NAMES)).first()) == {
        "mine"
    }


def read_table_rows(folder, table_name, *columns):
    """Read the given columns from a table in a data folder as a list of row tuples."""
    return list(
        zip(
            *pq.read_table(
                Path(folder.path, f"{table_name}.parquet"), columns=list(columns)
            )
            .to_pydict()
            .values()
        )
    )


def _to_hashable(value):
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )
