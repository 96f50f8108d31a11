"""End-to-end tests from synthetic deliveries and API responses to the serving tables."""

from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lectern import jobs
from lectern.documents.collections import SPEAKER_FULL_DOCUMENTS, WATCH_NEXT
from lectern.publishing.delivery import REASONS, REJECTED_TALKS
from lectern.sources.inputs import InputError
from lectern.sources.store import Store
from lectern.videos.responses import VIDEO_RECORDS
from tests.comparing import collect_sorted_rows
from tests.odd_tables import START_TIME, write_tables


def test_deliveries_are_applied_incrementally_and_visible_to_lookups(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    first_dir = write_tables(
        tmp_path / "first",
        talks=[
            {"_id": "1", "slug": "a", "title": "Old"},
            {"_id": "2", "slug": "b", "speakers": "Zuvoli", "tags": ["sea"]},
        ],
        speaker_names=[{"_id": "1", "speakers": "Zuvo"}],
        talk_list=[
            {"id": "1", "slug": "moved"},
            {"id": "2", "title": "No slug"},
            {"id": "3", "slug": "a"},
            {"id": "10", "slug": "new", "title": "New", "speakers": "Kiv and Orvath"},
            {"id": "9", "slug": "new", "speakers": "Kiv and"},
            {"slug": "stray"},
        ],
        talk_tags=[{"id": "10", "tag": "sea"}, {"id": "3", "tag": "sea"}],
    )
    assert collect_sorted_rows(jobs.publish_delivery(spark, first_dir, output_dir)) == [
        ("1", "moved", None, "replaced", None, []),
        ("10", "new", "New", "inserted", "b", ["Kiv", "Orvath"]),
        ("2", "b", None, "kept", "new", ["Zuvo", "Zuvoli"]),
    ]
    store = Store(spark, output_dir)
    assert collect_sorted_rows(
        store.read(REJECTED_TALKS).select("_id", "slug", "reason")
    ) == [
        (None, "stray", "missing_id"),
        ("2", None, "missing_slug"),
        ("3", "a", "slug_of_stored_talk"),
        ("9", "new", "slug_delivered_twice"),
    ]
    assert store.manifest(REJECTED_TALKS)["report"] == dict.fromkeys(REASONS, 1)
    assert collect_sorted_rows(
        jobs.get_talk(spark, output_dir, "new").select("title")
    ) == [("New",)]

    second_dir = write_tables(tmp_path / "second", talk_list=[{"id": "3", "slug": "a"}])
    published_df = jobs.publish_delivery(spark, second_dir, output_dir)
    assert collect_sorted_rows(published_df.select("slug", "action")) == [
        ("a", "inserted"),
        ("b", "kept"),
        ("moved", "kept"),
        ("new", "kept"),
    ]


@pytest.mark.parametrize("job", [jobs.publish_delivery, jobs.upsert_talks])
def test_delivery_with_missing_column_fails_before_writing(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path / "data", talks=[{"_id": "1", "slug": "a", "title": "Old"}]
    )
    pq.write_table(
        pa.table({"id": ["1"], "slug": ["a"]}), f"{data_dir}/talk_list.parquet"
    )
    with pytest.raises(InputError, match="title"):
        job(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_fetched_stats_are_published_and_not_overwritten_by_stale_data(spark, tmp_path):
    store = Store(spark, str(tmp_path / "out"))
    catalogue_dir = write_tables(
        tmp_path / "catalogue",
        talk_list=[{"id": "1", "slug": "a"}, {"id": "2", "slug": "b"}, {"id": "3"}],
        talks=[{"_id": "1", "slug": "a", "speakers": "Zuvoli"}],
        speaker_names=[{"_id": name, "speakers": name} for name in ("Zuvo", "Zuvoli")],
        video_matches=[
            {"_id": slug, "slug": slug, "yt_id": slug.upper()} for slug in "ab"
        ],
        video_stats=[
            {"id": video_id, "statistics": {"viewCount": "90"}} for video_id in "AABB"
        ],
    )

    def publish_response(response_id, views):
        response = {
            "response_id": response_id,
            "fetched_at": START_TIME + timedelta(microseconds=response_id),
            "items": [
                {"id": "A", "statistics": {"viewCount": views}},
                {"id": "B"},
                None,
            ],
        }
        landing_dir = write_tables(
            tmp_path / str(response_id), stats_responses=[response, response]
        )
        data_dir = f"stats_responses={landing_dir}/stats_responses,{catalogue_dir}"
        published_df = jobs.publish_fetched_statistics(spark, data_dir, store.root)
        fetched_micros_expr = "unix_micros(fetched_at) % 1000"
        return published_df.selectExpr(
            "slug", "statistics.viewCount_yt", fetched_micros_expr, "speaker_documents"
        )

    expected = [
        (None, None, None, 0),
        ("a", 7, 2, 2),
        ("b", 90, None, 0),
        ("b", 90, None, 0),
    ]
    assert collect_sorted_rows(publish_response(2, "7")) == expected
    assert store.manifest(VIDEO_RECORDS)["format"] == "json"
    watch_next_path = store.current_path(WATCH_NEXT)

    assert collect_sorted_rows(publish_response(1, "500")) == expected
    assert store.current_path(WATCH_NEXT) == watch_next_path
    speaker_views_df = store.read(SPEAKER_FULL_DOCUMENTS).select(
        "speaker", "talks.statistics.viewCount_yt"
    )
    assert collect_sorted_rows(speaker_views_df) == [("Zuvo", [7]), ("Zuvoli", [7])]
