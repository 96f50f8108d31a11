"""Intermediate tables materialized to shared storage so that they survive executor loss."""

import functools
import tempfile
import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lectern.sources import folders
from lectern.sources.formats import PARQUET

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Only directories that ``materialize`` created and registered here are ever deleted.
_folder_by_table: weakref.WeakKeyDictionary[DataFrame, str] = (
    weakref.WeakKeyDictionary()
)
_scoped_tables: ContextVar[list[DataFrame]] = ContextVar("tables_of_block")


@functools.cache
def _get_process_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="lectern-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    It must be configured except in local mode, which falls back to a temporary directory that
    lasts for the lifetime of the process.
    """
    directory = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if directory:
        return directory.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return f"file://{_get_process_temp_folder().name}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, read_session: SparkSession | None = None, compact: bool = False
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, in ``read_session`` or its own session.

    This truncates the lineage, and later joins are planned from file sizes instead of estimates.
    ``compact`` uses the same compression as stored collections, which pays off for long text.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.options(**(PARQUET.write_options if compact else {})).parquet(path)
    table = (read_session or df.sparkSession).read.schema(df.schema).parquet(path)
    _folder_by_table[table] = path
    _scoped_tables.get([]).append(table)
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of materialized tables that will not be read again.

    DataFrames that were not returned by ``materialize`` are ignored.
    """
    for table in tables:
        if path := _folder_by_table.pop(table, None):
            folders.remove(table.sparkSession, path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, discard every table that the current thread materialized inside the block."""
    tables: list[DataFrame] = []
    token = _scoped_tables.set(tables)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        discard(*tables)


def materialize_and_measure(df: DataFrame, *metrics: Column) -> tuple[Any, ...]:
    """Return the materialized DataFrame followed by aggregate metrics observed in the same pass."""
    observation = Observation()
    names = [f"measure_{index}" for index in range(len(metrics))]
    aliased_metrics = [metric.alias(name) for metric, name in zip(metrics, names)]
    table = materialize(df.observe(observation, *aliased_metrics))
    return table, *(observation.get[name] for name in names)


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows in the same pass."""
    return materialize_and_measure(df, F.count("*"))
