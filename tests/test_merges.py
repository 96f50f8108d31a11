import json
from datetime import timedelta

import pytest

from lectern import jobs
from lectern.merges.choices import (
    BASE_RECOMMENDATIONS,
    CURRENT_RECOMMENDATIONS,
    find_new_talks,
)
from lectern.merges.talks import TALKS_WITHOUT_ID
from lectern.recommend.tags import recommend_by_tags
from lectern.sources.inputs import read_input, read_inputs
from lectern.sources.store import Store
from lectern.sources.tables import SPEAKER_NAMES, TALK_LIST, TALK_TAGS, TALKS
from tests.comparing import assert_same_rows, query, collect_sorted_rows
from tests.odd_tables import START_TIME, write_tables


def test_upsert_talks_is_idempotent(spark, odd_dir, tmp_path):
    first_run_df = jobs.upsert_talks(spark, odd_dir, str(tmp_path))
    second_run_df = jobs.upsert_talks(spark, odd_dir, str(tmp_path))
    store = Store(spark, str(tmp_path))
    assert collect_sorted_rows(store.read(TALKS)) == collect_sorted_rows(
        first_run_df.drop("action")
    )
    assert {row.action for row in second_run_df.collect()} == {"replaced", "kept"}
    null_id_df = read_input(spark, odd_dir, TALK_LIST).filter("id IS NULL")
    assert (
        collect_sorted_rows(store.read(TALKS_WITHOUT_ID))
        == collect_sorted_rows(null_id_df)
        != []
    )


def test_late_arriving_response_does_not_overwrite_newer_stats(spark, tmp_path):
    def merge_response(response_id, views):
        response = {
            "response_id": response_id,
            "fetched_at": START_TIME + timedelta(hours=response_id),
            "items": [{"id": "v", "statistics": {"viewCount": views}}],
        }
        data_dir = write_tables(tmp_path / str(response_id), stats_responses=[response])
        merged_df = jobs.refresh_video_stats(spark, data_dir, str(tmp_path / "out"))
        return collect_sorted_rows(
            merged_df.selectExpr("statistics.viewCount", "action", "isnull(fetched_at)")
        )

    assert merge_response(2, "20") == [("20", "inserted", False)]
    assert merge_response(1, "10") == [("20", "kept", True)]
    assert merge_response(3, "5") == [("5", "updated", False)]


def test_downstream_jobs_read_upserted_talks_except_null_or_duplicate_slugs(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        talks=[{"_id": "1", "slug": "old", "tags": ["sea"]}],
        talk_list=[
            {"id": "2", "slug": "new", "title": "New"},
            {"id": "3", "slug": "new"},
            {"id": "4"},
        ],
        talk_tags=[{"id": talk_id, "tag": "sea"} for talk_id in "234"],
    )
    output_dir = str(tmp_path / "out")
    assert jobs.upsert_talks(spark, data_dir, output_dir).count() == 4
    assert Store(spark, output_dir).manifest(TALKS)["report"] == {"withheld_talks": 2}
    assert collect_sorted_rows(
        jobs.get_talk(spark, output_dir, "new").select("title")
    ) == [("New",)]
    recommendations_df = jobs.watch_next(spark, f"{output_dir},{data_dir}").select(
        "slug", "watch_next.slug"
    )
    assert collect_sorted_rows(recommendations_df) == [("new", "old"), ("old", "new")]


@pytest.mark.parametrize("source", ["merged", "collected", "lines", "array"])
def test_talks_are_enriched_with_merged_or_json_stats(spark, tmp_path, source):
    video = {"id": "v", "snippet": None, "statistics": {"viewCount": "2"}}
    data_dir = write_tables(
        tmp_path / "data",
        talk_list=[{"id": "1", "slug": "a"}],
        video_matches=[{"_id": "1", "slug": "a", "yt_id": "v"}],
        video_stats=[{"id": "v", "statistics": {"viewCount": "1"}}],
        stats_responses=[
            {"response_id": 1, "fetched_at": START_TIME, "items": [video]}
        ],
    )
    stats_location = str(tmp_path)
    if source == "merged":
        jobs.refresh_video_stats(spark, data_dir, stats_location)
    elif source == "collected":
        jobs.collect_video_stats(spark, data_dir, stats_location)
        stats_location = f"video_stats={stats_location}/video_records"
    else:
        json_text = (
            json.dumps(video) if source == "lines" else json.dumps([video], indent=2)
        )
        (tmp_path / "video_stats.json").write_text(json_text)
    talks_df = jobs.attach_platform_data(spark, f"{stats_location},{data_dir}")
    assert collect_sorted_rows(talks_df.select("yt_statistics.viewCount")) == [("2",)]


def test_sync_speaker_names_inserts_each_missing_name_once(spark, odd_dir, tmp_path):
    inserted_df = jobs.sync_speaker_names(spark, odd_dir, str(tmp_path))
    missing_names_sql = """
        SELECT name AS speakers, count(*) AS talk_count
        FROM credit_names ANTI JOIN speaker_names ON speaker_names.speakers = name GROUP BY name
    """
    assert_same_rows(
        inserted_df.drop("_id").toArrow(), query(odd_dir, missing_names_sql)
    )
    assert jobs.sync_speaker_names(spark, odd_dir, str(tmp_path)).isEmpty()

    stored_rows = collect_sorted_rows(Store(spark, str(tmp_path)).read(SPEAKER_NAMES))
    original_df = read_input(spark, odd_dir, SPEAKER_NAMES)
    assert stored_rows == collect_sorted_rows(
        original_df.union(inserted_df.drop("talk_count"))
    )
    assert len(dict(stored_rows)) == len(stored_rows) > original_df.count()


def test_incremental_recommendations_match_full_rebuild(spark, sample_dir, tmp_path):
    jobs.refresh_watch_next(spark, sample_dir, str(tmp_path))
    store = Store(spark, str(tmp_path))
    base_path = store.current_path(BASE_RECOMMENDATIONS)
    jobs.refresh_watch_next(spark, sample_dir, str(tmp_path))
    assert store.current_path(BASE_RECOMMENDATIONS) == base_path

    talks_df, talk_list_df, tags_df = read_inputs(
        spark, sample_dir, TALKS, TALK_LIST, TALK_TAGS
    )
    all_talks_df = talks_df.select("slug", "tags").union(
        find_new_talks(talks_df, talk_list_df, tags_df)
    )
    assert collect_sorted_rows(
        store.read(CURRENT_RECOMMENDATIONS)
    ) == collect_sorted_rows(recommend_by_tags(all_talks_df))
