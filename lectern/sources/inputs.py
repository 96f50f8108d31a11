"""Read input tables from a data directory.

A table is a file or a directory of files, either in its raw format (``talk_list.csv``,
``video_matches.json``) or as a Parquet snapshot (``talk_list.parquet``). The raw format takes
precedence. Collections may also be JSON Lines or JSON arrays. A job's output directory can be used
as a data directory too, in which case the current version of each stored collection is read.

If raw inputs and collections are stored separately, ``data_dir`` can be a comma-separated list of
directories; a table is read from the first one that contains it. An entry such as
``video_stats=OUT/video_records`` aliases a table to one stored under a different name.
"""

import codecs
import dataclasses
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.sources import folders
from lectern.sources.formats import JSON_ARRAYS, JSON_LINES, PARQUET, FileFormat
from lectern.sources.store import MANIFEST, Store
from lectern.sources.tables import FLAG, WITHHELD, Table, build_struct


class InputError(ValueError):
    """An input table is missing or does not have the declared columns."""


def locate_input(
    spark: SparkSession, data_dir: str, table: Table
) -> tuple[str, FileFormat]:
    """Return the path and file format of an input table."""
    for directory, name in _iter_candidate_locations(data_dir, table.name):
        store = Store(spark, directory)
        stored_table = dataclasses.replace(table, name=name)
        if path := store.current_path(stored_table):
            return path, (
                JSON_LINES
                if store.manifest(stored_table).get("format") == "json"
                else PARQUET
            )
        for file_format in dict.fromkeys((table.format, PARQUET, JSON_LINES)):
            path = f"{directory}/{name}.{file_format.source}"
            if folders.exists(spark, path):
                if file_format.source == "json":
                    return path, (
                        JSON_ARRAYS if _is_json_array(spark, path) else JSON_LINES
                    )
                return path, file_format
    raise InputError(f"{data_dir} holds no table named {table.name}")


def read_input(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, excluding rows that a merge flagged as withheld."""
    path, file_format = locate_input(spark, data_dir, table)
    if table.may_be_wider and file_format.source == "csv":
        # Spark maps CSV fields by position, so the schema must match the header order.
        header_schema = build_struct(*require_columns(spark, data_dir, table))
        return file_format.read(spark, path, header_schema).select(table.columns)
    if table.may_withhold and folders.exists(spark, f"{path}/{MANIFEST}"):
        df = file_format.read(
            spark, path, build_struct(*table.schema, **{WITHHELD: FLAG})
        )
        return df.filter(F.col(WITHHELD).isNull()).drop(WITHHELD)
    return file_format.read(spark, path, table.schema)


def read_inputs(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [read_input(spark, data_dir, table) for table in tables]


def read_checked_inputs(
    spark: SparkSession, data_dir: str, *tables: Table
) -> list[DataFrame]:
    """Like ``read_inputs``, but raise ``InputError`` if a table is missing a declared column."""
    for table in tables:
        require_columns(spark, data_dir, table)
    return read_inputs(spark, data_dir, *tables)


def overlay_store(store: Store, data_dir: str) -> str:
    """Return a ``data_dir`` in which the store's collections override tables of the same name."""
    return f"{store.root},{data_dir}"


def require_columns(spark: SparkSession, data_dir: str, table: Table) -> list[str]:
    """Return the files' columns; raise on missing ones, which Spark would silently read as null."""
    path, file_format = locate_input(spark, data_dir, table)
    inferred_df = file_format.read(spark, path, schema=None)
    missing = [name for name in table.columns if name not in inferred_df.columns]
    # Empty files have no columns to validate.
    if missing and (inferred_df.columns or not inferred_df.isEmpty()):
        raise InputError(f"{path} lacks the columns {', '.join(missing)}")
    return inferred_df.columns or table.columns


def compute_input_fingerprint(spark: SparkSession, data_dir: str, table: Table) -> str:
    """Return a hash that changes whenever a file of the table is added, removed or rewritten."""
    path, _ = locate_input(spark, data_dir, table)
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return str(
        files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[
            0
        ]
    )


def _iter_candidate_locations(
    data_dir: str, table_name: str
) -> Iterator[tuple[str, str]]:
    """Yield the (directory, table name) pairs to search for a table, resolving aliases."""
    for entry in data_dir.split(","):
        if not (alias_match := re.fullmatch(r"(\w+)=(.*)/(\w+)", entry)):
            yield entry, table_name
        elif alias_match[1] == table_name:
            yield alias_match[2], alias_match[3]


def _is_json_array(spark: SparkSession, path: str) -> bool:
    return (
        folders.read_leading_bytes(spark, path)
        .lstrip(codecs.BOM_UTF8)
        .lstrip()
        .startswith(b"[")
    )
