"""Helpers for building small document DataFrames. All text is synthetic test data."""

import random

from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally or that need special handling in Spark.
CONFLICTING_COLUMN_NAMES = [
    *(
        "key",
        "others",
        "digest",
        "standing",
        "winner",
        "score",
        "attention",
        "matches",
        "found",
    ),
    *(
        "n_words",
        "fingerprint",
        "column_0",
        "_key_hash",
        "_place",
        "TEXT",
        "text",
        "a.b",
        "`",
    ),
]


def create_documents_df(spark, rows, partitions=3):
    """Create a DataFrame of ``(doc_id, text)`` rows with the given number of partitions."""
    return spark.createDataFrame(list(rows), DOCUMENTS_SCHEMA).repartition(partitions)


def with_conflicting_columns(df):
    """Append a column for each of ``CONFLICTING_COLUMN_NAMES``, with its name as the value."""
    return df.select(
        "*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` random words, with duplicates being unlikely."""
    return [
        "".join(rng.choices("abcdefghiéßя", k=rng.randint(4, 11))) for _ in range(count)
    ]


def lower_ascii(text):
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").encode().lower().decode()


def collect_by_doc_id(df):
    """Collect the rows into a dict keyed by ``doc_id``, which must be unique."""
    return {row.doc_id: row for row in df.collect()}
