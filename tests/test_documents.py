import pytest

from lectern import jobs
from lectern.documents import collections
from lectern.documents.jobs import DOCUMENT_JOBS
from lectern.documents.speakers import talk_lists, talk_pages
from lectern.recommend.tags import recommend_by_tags
from lectern.sources.inputs import InputError, read_input, read_inputs
from lectern.sources.store import Store
from lectern.sources.tables import DELIVERED_FILES, SPEAKER_NAMES, TALKS
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.odd_tables import EdgeCaseTableGenerator, write_table, write_tables


def make_talks_with_field(field, values):
    return [
        {"_id": str(n), "slug": f"t{n}", field: value}
        for n, value in enumerate(values, 1)
    ]


def get_collection_paths(store):
    return {job.name: store.current_path(job.collection) for job in DOCUMENT_JOBS}


def test_duplicate_tags_increase_score_unless_deduplicated(spark, tmp_path):
    rows = make_talks_with_field(
        "tags", [["x", "y", "y"], ["x", "y"], ["x"], [], None, [None]]
    )
    talks = read_input(spark, write_tables(tmp_path, talks=rows), TALKS)
    assert collect_sorted_rows(recommend_by_tags(talks)) == [
        ("t1", "t2", 3),
        ("t2", "t1", 3),
        ("t3", "t1", 1),
    ]
    assert [
        row[2]
        for row in collect_sorted_rows(recommend_by_tags(talks, distinct_tags=True))
    ] == [2, 2, 1]


def test_speaker_substring_matching_whole_word_matching_and_pagination(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        talks=make_talks_with_field(
            "speakers", ["Zuvoli", "Zuvoli and Zuvo", "Zuvo", "zuvo", None]
        ),
        speaker_names=make_talks_with_field(
            "speakers", ["Zuvo", "Zuvo", " ", "Nobody"]
        ),
    )
    inputs = read_inputs(spark, data_dir, SPEAKER_NAMES, TALKS)
    assert collect_sorted_rows(talk_lists(*inputs).select("talks.slug")) == [
        (["t1", "t2", "t3"],)
    ]
    assert collect_sorted_rows(
        talk_lists(*inputs, whole_word=True).select("talks.slug")
    ) == [(["t2", "t3"],)]
    pages = talk_pages(*inputs, page_size=2).select("page_no", "talks.slug")
    assert collect_sorted_rows(pages) == [(0, ["t1", "t2"]), (1, ["t3"])]


def test_concatenated_enriched_pages_match_full_document(spark, tmp_path):
    talks = make_talks_with_field("speakers", ["Zuvo"] * 120)
    data_dir = write_tables(
        tmp_path,
        talks=talks,
        talk_list=[{"id": talk["_id"], "slug": talk["slug"]} for talk in talks],
        speaker_names=talks[:1],
        video_matches=[
            {"_id": video_id, "slug": "t7", "yt_id": video_id} for video_id in "uv"
        ],
        video_stats=[{"id": "v", "statistics": {"viewCount": "3"}}],
    )
    output_dir = str(tmp_path / "out")
    ((_, all_talks),) = collect_sorted_rows(
        jobs.speaker_full_documents(spark, data_dir, output_dir)
    )
    pages = [
        page
        for *_, page in collect_sorted_rows(
            jobs.speaker_full_pages(spark, data_dir, output_dir)
        )
    ]
    assert list(map(len, pages)) == [50, 51, 20] and sum(pages, []) == all_talks


def test_builds_catalogue_from_delivered_csv_files(spark, odd_dir, tmp_path):
    for table in DELIVERED_FILES:
        table.format.write(
            read_input(spark, odd_dir, table), f"{tmp_path}/{table.name}.csv"
        )
    assert_matches_sql(
        jobs.build_catalogue(spark, str(tmp_path)), "build_catalogue", odd_dir
    )


def test_reports_are_stored_in_collection_manifests(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        talk_list=[{"id": "1", "slug": "t1"}, {"id": None}],
        related_videos=[{"viewedCount": "1.2M"}, {"viewedCount": "12"}, {}],
        video_matches=[{"_id": "1", "slug": "t1", "yt_id": "v"}],
        video_stats=[{"id": "v", "statistics": {"viewCount": "x", "likeCount": ""}}],
        speaker_names=make_talks_with_field("speakers", ["Zuvo", "", " ", None]),
    )
    store = Store(spark, str(tmp_path / "out"))
    jobs.rebuild_all_collections(spark, data_dir, store.root)
    expected = {
        collections.CATALOGUE: {"total_rows": 2, "rows_with_id": 1},
        collections.SPEAKER_TALKS: {"rejected_names": 3},
        collections.TALK_FULL_DOCUMENTS: {
            "unreadable_video_counts": 2,
            "unreadable_site_counts": 1,
        },
    }
    assert {table: store.manifest(table)["report"] for table in expected} == expected


def test_interrupted_rebuild_resumes_and_changed_input_reruns_only_dependents(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path / "in", **EdgeCaseTableGenerator(seed=2).tables())
    store = Store(spark, str(tmp_path / "out"))
    original_replace = Store.replace

    def fail_on_platform_catalogue(self, table, *args):
        if table is collections.PLATFORM_CATALOGUE:
            raise InterruptedError
        return original_replace(self, table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "replace", fail_on_platform_catalogue)
        jobs.rebuild_all_collections(spark, data_dir, store.root)
    completed_paths = {
        name: path for name, path in get_collection_paths(store).items() if path
    }
    assert set(completed_paths) == {
        "build_catalogue",
        "watch_next",
        "solo_speakers",
        "speaker_talks",
    }

    summary = jobs.rebuild_all_collections(spark, data_dir, store.root)
    assert_matches_sql(summary, "rebuild_all_collections", data_dir)
    resumed_paths = get_collection_paths(store)
    assert completed_paths.items() <= resumed_paths.items()

    write_table(
        tmp_path / "in" / "speaker_names.parquet", SPEAKER_NAMES, [{"_id": "1"}]
    )
    jobs.rebuild_all_collections(spark, data_dir, store.root)
    rerun_jobs = {
        name
        for name, path in get_collection_paths(store).items()
        if path != resumed_paths[name]
    }
    assert rerun_jobs == {name for name in resumed_paths if "speaker" in name}


def test_rerunning_job_replaces_its_collection(spark, odd_dir, tmp_path):
    first = jobs.solo_speakers(spark, odd_dir, str(tmp_path))
    second = jobs.solo_speakers(spark, odd_dir, str(tmp_path))
    assert first.inputFiles() != second.inputFiles()
    assert collect_sorted_rows(first) == collect_sorted_rows(second)


def test_missing_column_fails_rebuild_before_writing(spark, odd_dir, tmp_path):
    read_input(spark, odd_dir, TALKS).drop("tags").write.parquet(
        f"{tmp_path}/talks.parquet"
    )
    with pytest.raises(InputError, match="lacks the columns tags"):
        jobs.rebuild_all_collections(
            spark, f"{tmp_path},{odd_dir}", str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_rebuild_accepts_single_job_name(spark, odd_dir):
    summary = jobs.rebuild_all_collections(spark, odd_dir, job="solo_speakers")
    assert [row.job for row in summary.collect()] == ["solo_speakers"]
    with pytest.raises(ValueError, match="Unknown job"):
        jobs.rebuild_all_collections(spark, odd_dir, job="solo")
