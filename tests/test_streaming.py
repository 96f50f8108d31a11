"""Test streaming jobs with out-of-order rows across multiple micro-batches and runs."""

import os
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lectern import jobs
from lectern.session import STREAMING_SETTINGS
from lectern.sources.inputs import read_input
from lectern.sources.keyed import KeyedTable
from lectern.sources.scratch import get_shared_folder
from lectern.sources.tables import LOOKUP_REQUESTS, PLAYLIST_PAGES, STATS_RESPONSES
from lectern.streaming.runner import StreamOptions
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.odd_tables import (
    START_TIME,
    EdgeCaseTableGenerator,
    write_table,
    write_tables,
)

STREAMS = {
    "stream_talk_statistics": STATS_RESPONSES,
    "stream_speaker_views": STATS_RESPONSES,
    "stream_fetch_health": STATS_RESPONSES,
    "stream_view_drops": STATS_RESPONSES,
    "stream_new_uploads": PLAYLIST_PAGES,
    "stream_popular_talks": LOOKUP_REQUESTS,
    "stream_client_visits": LOOKUP_REQUESTS,
    "stream_search_follow_ups": LOOKUP_REQUESTS,
}


class StreamingJobHarness:
    """Run a streaming job against a landing directory, with one file per micro-batch."""

    def __init__(self, spark, folder, name, static_dir, max_lateness=None):
        self.spark = spark
        self.folder = folder
        self.name = name
        self.static_dir = static_dir
        self.options = StreamOptions(files_per_batch=1, max_lateness=max_lateness)
        self.files = 0

    def land(self, *batches):
        table = STREAMS[self.name]
        for rows in batches:
            self.files += 1
            path = self.folder / f"{table.name}.parquet" / f"{self.files}.parquet"
            write_table(path, table, rows)
            os.utime(path, (self.files, self.files))
        return self

    def run(self):
        data_dir = f"{self.folder},{self.static_dir}"
        output_dir = str(self.folder / "out")
        return getattr(jobs, self.name)(self.spark, data_dir, output_dir, self.options)


def make_request(minute):
    requested_at = START_TIME + timedelta(minutes=minute)
    return {
        "request_id": minute,
        "requested_at": requested_at,
        "client_id": 1,
        "tool": "get_talk",
    }


def make_stats_response(hour, views):
    return {
        "response_id": hour,
        "fetched_at": START_TIME + timedelta(hours=hour),
        "requested_ids": "v",
        "items": [{"id": "v", "statistics": {"viewCount": str(views)}}],
    }


@pytest.mark.parametrize("name", STREAMS)
def test_handles_late_and_duplicate_rows_across_runs(spark, tmp_path, name):
    tables = EdgeCaseTableGenerator(seed=3).tables()
    full_data_dir = write_tables(tmp_path / "whole", **tables)
    rows = tables[STREAMS[name].name]
    harness = StreamingJobHarness(spark, tmp_path, name, full_data_dir)
    harness.land(rows[0::3]).run()
    assert_matches_sql(
        harness.land(rows[1::3], rows[2::3] + rows[:20]).run(), name, full_data_dir
    )


@pytest.mark.parametrize(
    "name", ["stream_speaker_views", "stream_view_drops", "stream_client_visits"]
)
def test_recovers_from_crash_between_upserts_in_batch(
    spark, tmp_path, monkeypatch, name
):
    tables = EdgeCaseTableGenerator(seed=4).tables()
    full_data_dir = write_tables(tmp_path / "whole", **tables)
    rows = tables[STREAMS[name].name]
    harness = StreamingJobHarness(spark, tmp_path, name, full_data_dir).land(
        rows[0::2], rows[1::2]
    )
    original_upsert = KeyedTable.upsert

    def crash_after_writing(self, changes, batch_id):
        original_upsert(self, changes, batch_id)
        if batch_id == 1:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", crash_after_writing)
        harness.run()
    assert_matches_sql(harness.run(), name, full_data_dir)


def test_late_request_merges_two_visits(spark, tmp_path, empty_dir):
    harness = StreamingJobHarness(spark, tmp_path, "stream_client_visits", empty_dir)
    assert collect_sorted_rows(
        harness.land([make_request(0), make_request(60)]).run().select("requests")
    ) == [(1,), (1,)]
    assert collect_sorted_rows(
        harness.land([make_request(30)]).run().select("requests")
    ) == [(3,)]


def test_late_response_retracts_view_drop(spark, tmp_path, empty_dir):
    harness = StreamingJobHarness(spark, tmp_path, "stream_view_drops", empty_dir)
    columns = ("response_id", "previous_views", "views")
    drops_df = harness.land(
        [make_stats_response(1, 50), make_stats_response(3, 40)]
    ).run()
    assert collect_sorted_rows(drops_df.select(*columns)) == [(3, 50, 40)]
    assert collect_sorted_rows(
        harness.land([make_stats_response(2, 30)]).run().select(*columns)
    ) == [(2, 50, 30)]


def rows_scanned(frame):
    """Return the number of rows output by a DataFrame's file scan. The plan must have no shuffle."""
    frame.collect()
    scan = frame._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize(
    "name", ["stream_speaker_views", "stream_view_drops", "stream_client_visits"]
)
def test_single_row_batch_avoids_full_scan_and_cleans_up_temp_files(
    spark, tmp_path, monkeypatch, name
):
    history_size = 60_000
    if STREAMS[name] is LOOKUP_REQUESTS:
        history = [make_request(n) | {"client_id": n} for n in range(history_size)]
        new_row = make_request(-1)
    else:
        videos = [
            {"id": f"v{n or ''}", "statistics": {"viewCount": "9"}}
            for n in range(history_size)
        ]
        history = [make_stats_response(1, 9) | {"items": videos}]
        new_row = make_stats_response(2, 8)
    harness = StreamingJobHarness(
        spark, tmp_path, name, write_tables(tmp_path / "static")
    )
    harness.land(history).run()

    scanned_dfs, original_near = [], KeyedTable.near
    monkeypatch.setattr(
        KeyedTable,
        "near",
        lambda *args: scanned_dfs.append(original_near(*args)) or scanned_dfs[-1],
    )
    temp_paths_before = set(Path(get_shared_folder(spark)).glob("*/*"))
    harness.land([new_row]).run()
    assert 0 < sum(map(rows_scanned, scanned_dfs)) <= history_size / 10
    assert set(Path(get_shared_folder(spark)).glob("*/*")) == temp_paths_before


def test_drops_rows_older_than_watermark(spark, tmp_path, empty_dir):
    harness = StreamingJobHarness(
        spark, tmp_path, "stream_fetch_health", empty_dir, max_lateness="1 day"
    )
    hourly_df = harness.land(
        [make_stats_response(100, 1)],
        [make_stats_response(101, 1)],
        [make_stats_response(0, 1), make_stats_response(90, 1)],
    ).run()
    assert hourly_df.count() == 3


@pytest.mark.parametrize("name", STREAMS)
def test_json_source_with_disk_state_store_and_watermark(
    spark, configured, odd_dir, tmp_path, name
):
    table = STREAMS[name]
    table.format.write(
        read_input(spark, odd_dir, table), f"{tmp_path}/{table.name}.json"
    )
    with configured(STREAMING_SETTINGS):
        options = StreamOptions(max_lateness="30 days")
        result_df = getattr(jobs, name)(spark, f"{tmp_path},{odd_dir}", options=options)
    assert_matches_sql(result_df, name, odd_dir)
