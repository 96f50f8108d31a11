"""Shared helpers for reading and projecting document tables.

A document table has an integer ``doc_id`` column and a ``text`` column. Both may contain nulls or
duplicates, and the table may have extra columns with arbitrary names.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_TYPE = "struct<rank: long, version: long>"
_NULL_ID_RANK = 2**63 - 1
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_exact(df: DataFrame, *names: str) -> DataFrame:
    """Select the first column that exactly matches each name, even if names are ambiguous."""
    return (
        _with_positional_names(df)
        .select([_get_positional_name(df, name) for name in names])
        .toDF(*names)
    )


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only the ``doc_id`` and ``text`` columns."""
    return nest_extra_columns(documents).drop("others")


def nest_extra_columns(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and an ``others`` struct holding all non-text columns.

    Nesting prevents name collisions between input columns and intermediate columns.
    """
    positional_df = _with_positional_names(documents)
    doc_id_col = _get_positional_name(documents, "doc_id")
    text_col = _get_positional_name(documents, "text")
    return positional_df.select(
        F.col(doc_id_col).cast("long").alias("doc_id"),
        F.col(text_col).cast("string").alias("text"),
        F.struct(*[name for name in positional_df.columns if name != text_col]).alias(
            "others"
        ),
    )


def restore_columns(nested_df: DataFrame, documents: DataFrame) -> DataFrame:
    """Undo ``nest_extra_columns``, restoring the column names and order of ``documents``."""
    text_col = _get_positional_name(documents, "text")
    names = [
        "text" if name == text_col else f"others.{name}"
        for name in _with_positional_names(documents).columns
    ]
    return nested_df.select(names).toDF(*documents.columns)


def id_to_rank(name: str = "doc_id") -> Column:
    """Convert an ID column to a non-null sort and join key that orders null IDs last."""
    return F.coalesce(F.col(name), F.lit(_NULL_ID_RANK))


def rank_to_id(rank: Column) -> Column:
    """Convert a rank back to its nullable ID."""
    return F.when(rank != _NULL_ID_RANK, rank)


def document_key() -> Column:
    """Build a sortable composite key of ID and text hash that handles null or duplicate IDs.

    Rows with the same key are treated as the same document.
    """
    return F.struct(
        id_to_rank().alias("rank"), F.xxhash64("text", "doc_id").alias("version")
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda reads it per element."""
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark clean up shuffle files as soon as each write in the context completes.

    Otherwise they use disk space until garbage collection triggers their cleanup.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _with_positional_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[f"column_{index}" for index in range(len(df.columns))])


def _get_positional_name(df: DataFrame, name: str) -> str:
    if name not in df.columns:
        raise ValueError(f"The table has no column named {name}")
    return f"column_{df.columns.index(name)}"
