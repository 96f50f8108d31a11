import random
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lectern.sources.formats import BACKSLASH_CSV, CSV, JSON_LINES
from lectern.sources.inputs import (
    InputError,
    compute_input_fingerprint,
    read_input,
    require_columns,
)
from lectern.sources.keyed import KeyedTable
from lectern.sources.scratch import (
    SHARED_FOLDER_SETTING,
    discard,
    materialize,
    get_shared_folder,
)
from lectern.sources.store import Store
from lectern.sources.tables import (
    STATS_RESPONSES,
    TALK_DETAILS,
    TALK_TAGS,
    VIDEO_MATCHES,
    Table,
    build_struct,
)
from tests.comparing import collect_sorted_rows
from tests.odd_tables import write_tables

KEY_VALUE_TABLE = Table("pairs", build_struct("key", "value"))


@pytest.mark.parametrize("dialect", [CSV, BACKSLASH_CSV])
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, dialect):
    rng = random.Random(1)
    texts = [None] * 50 + [
        "".join(rng.choices('a ",\\\n\r\t#\0é😀', k=n % 6)) for n in range(500)
    ]
    df = spark.createDataFrame(
        [rng.choices(texts, k=2) for _ in range(3000)], KEY_VALUE_TABLE.schema
    )
    dialect.write(df, str(tmp_path / "csv"))
    assert collect_sorted_rows(
        dialect.read(spark, str(tmp_path / "csv"), KEY_VALUE_TABLE.schema)
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize("dialect", [CSV, BACKSLASH_CSV])
def test_csv_reads_only_unquoted_empty_field_as_null(spark, tmp_path, dialect):
    (tmp_path / "pairs.csv").write_text(
        "key,value\n\uffff,\nnull,NULL\n", encoding="utf-8"
    )
    df = dialect.read(spark, str(tmp_path / "pairs.csv"), KEY_VALUE_TABLE.schema)
    assert collect_sorted_rows(df) == [("null", "NULL"), ("\uffff", None)]


def test_csv_reads_external_file_with_crlf_and_escaped_quotes(spark, tmp_path):
    (tmp_path / "pairs.csv").write_bytes(b'key,value\r\n"a ""b"", c",\r\n"", x \r\n')
    df = CSV.read(spark, str(tmp_path / "pairs.csv"), KEY_VALUE_TABLE.schema)
    assert collect_sorted_rows(df) == [("", " x "), ('a "b", c', None)]


def test_talk_details_ignores_extra_columns(spark, tmp_path):
    header = "id,slug,duration,description,publishedAt"
    (tmp_path / "talk_details.csv").write_text(f"{header}\n1,a,9,b,\n")
    assert collect_sorted_rows(read_input(spark, str(tmp_path), TALK_DETAILS)) == [
        ("1", "b", "9", None)
    ]


def test_json_round_trip_preserves_microseconds_nulls_and_empty_values(spark, tmp_path):
    timestamp = datetime(2025, 3, 3, 1, 2, 3, 456789, UTC)
    rows = [
        (1, timestamp, "", None, None),
        (2, timestamp, "a", [], (None, None)),
        (3, timestamp, "a", [None, (None, (None, None, None), None)], (403, "\n")),
    ]
    df = spark.createDataFrame(rows, STATS_RESPONSES.schema)
    JSON_LINES.write(df, str(tmp_path / "stats_responses.json"))
    assert collect_sorted_rows(
        read_input(spark, str(tmp_path), STATS_RESPONSES)
    ) == collect_sorted_rows(df)


def test_json_array_takes_precedence_over_snapshot(spark, tmp_path):
    write_tables(tmp_path, video_matches=[{"_id": "old"}])
    (tmp_path / "video_matches.json").write_text(
        '[\n{"_id": "1", "yt_id": "v"},\n{"_id": "2"}\n]'
    )
    matches_df = read_input(spark, f"{tmp_path}/elsewhere,{tmp_path}", VIDEO_MATCHES)
    assert collect_sorted_rows(matches_df.select("_id", "yt_id")) == [
        ("1", "v"),
        ("2", None),
    ]


def test_missing_tables_and_columns_raise_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="no table named talk_tags"):
        read_input(spark, str(tmp_path), TALK_TAGS)
    (tmp_path / "talk_tags.csv").write_text("id,label\n1,art\n")
    with pytest.raises(InputError, match="lacks the columns tag"):
        require_columns(spark, str(tmp_path), TALK_TAGS)


def test_empty_json_array_passes_column_validation(spark, tmp_path):
    (tmp_path / "video_matches.json").write_text("[]")
    require_columns(spark, str(tmp_path), VIDEO_MATCHES)


def test_input_fingerprint_changes_when_files_change(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    original_fingerprint = compute_input_fingerprint(spark, data_dir, TALK_TAGS)
    assert compute_input_fingerprint(spark, data_dir, TALK_TAGS) == original_fingerprint
    write_tables(tmp_path, talk_tags=[{"id": "1"}])
    assert compute_input_fingerprint(spark, data_dir, TALK_TAGS) != original_fingerprint


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get(SHARED_FOLDER_SETTING) in path for path in files
    )


def test_discard_deletes_only_materialized_tables(spark, tmp_path):
    input_df = read_input(
        spark, write_tables(tmp_path, talk_tags=[{"id": "1"}]), TALK_TAGS
    )
    materialized_df = materialize(input_df)
    files = [
        Path(df.inputFiles()[0].removeprefix("file:"))
        for df in (input_df, materialized_df)
    ]
    discard(input_df, materialized_df)
    assert [file.exists() for file in files] == [True, False]


def test_cluster_requires_shared_folder_setting():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_failed_write_preserves_previous_version(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    original_df = store.replace(
        KEY_VALUE_TABLE, spark.createDataFrame([("a", "old")], KEY_VALUE_TABLE.schema)
    )
    with pytest.raises(PySparkException):
        store.replace(
            KEY_VALUE_TABLE,
            original_df.withColumn("value", F.raise_error("key").cast("string")),
        )
    assert collect_sorted_rows(store.read(KEY_VALUE_TABLE)) == [("a", "old")]

    store.replace(KEY_VALUE_TABLE, original_df.withColumn("value", F.lit("new")))
    assert collect_sorted_rows(store.read(KEY_VALUE_TABLE)) == [("a", "new")]
    assert collect_sorted_rows(original_df) == [("a", "old")]


def test_store_ignores_files_without_manifest(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    spark.createDataFrame([("a", "half")], KEY_VALUE_TABLE.schema).write.parquet(
        f"{tmp_path}/pairs/v000001"
    )
    with pytest.raises(FileNotFoundError):
        store.read(KEY_VALUE_TABLE)
    store.replace(
        KEY_VALUE_TABLE, spark.createDataFrame([("a", "whole")], KEY_VALUE_TABLE.schema)
    )
    assert Path(store.current_path(KEY_VALUE_TABLE)).name == "v000002"


def test_keyed_table_upsert_handles_replays_and_compaction(spark, tmp_path):
    table = KeyedTable(
        Store(spark, str(tmp_path)), KEY_VALUE_TABLE, ["key"], max_layers=2
    )
    assert collect_sorted_rows(table.read()) == []
    rng, expected = random.Random(4), {}
    for batch_id in range(6):
        changes = [
            (key, str(batch_id), rng.random() < 0.3) for key in rng.sample("abcdef", 3)
        ]
        changes_df = spark.createDataFrame(
            changes, "key string, value string, withdrawn boolean"
        )
        table.upsert(changes_df, batch_id)
        table.upsert(changes_df.withColumn("value", F.lit("replayed")), batch_id)
        expected |= {
            key: None if is_deleted else value for key, value, is_deleted in changes
        }
        assert collect_sorted_rows(table.read()) == sorted(
            row for row in expected.items() if row[1]
        )
    with pytest.raises(ValueError, match="ahead of the checkpoint"):
        table.upsert(changes_df, 0)
