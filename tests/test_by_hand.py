"""Check jobs against hand-computed results on small tables with ties, nulls and duplicates."""

import math
from datetime import UTC, date, datetime, timedelta

import pytest

from lectern import jobs
from tests.comparing import collect_sorted_rows
from tests.odd_tables import write_tables

MONDAY = datetime(2025, 3, 3, tzinfo=UTC)


@pytest.fixture
def answer(spark, tmp_path):
    return lambda job, **tables: collect_sorted_rows(
        job(spark, write_tables(tmp_path, **tables))
    )


def make_talk(slug, **fields):
    return {"_id": slug, "slug": slug, **fields}


def matches(*rows):
    fields = ("slug", "yt_id", "score", "yt_title")
    return [{"_id": str(i), **dict(zip(fields, row))} for i, row in enumerate(rows)]


def response(response_id, offset_hours, *view_counts, asked="", error=None):
    return {
        "response_id": response_id,
        "fetched_at": MONDAY + timedelta(hours=offset_hours),
        "requested_ids": asked,
        "items": [
            {"id": video_id, "statistics": {"viewCount": views}}
            for video_id, views in view_counts
        ],
        "error": error,
    }


def test_match_conflicts(answer):
    rows = [
        ("a", "v", 0.5),
        ("a", "v", math.nan),
        ("b", "v", 0.5),
        ("b", "w", None),
        ("c", "x"),
    ]
    assert answer(
        jobs.resolve_match_conflicts, video_matches=matches(*rows, ("d", None))
    ) == [
        ("a", "v", 0.5, 1, 2, True),
        ("b", "v", 0.5, 2, 2, False),
        ("b", "w", None, 2, 1, False),
        ("c", "x", None, 1, 1, True),
    ]


def test_retry_list_uses_latest_response(answer):
    responses = [
        response(1, 0, ("a", "1"), asked="a,b,c"),
        response(2, 0, asked="a", error={"code": 403}),
        response(3, 1, ("c", "1"), asked="c,dd"),
    ]
    matched = matches(
        *[("talk", video_id) for video_id in ["a", "a", "b", "c", "d", None]]
    )
    actual = answer(
        jobs.stats_retry_list, video_matches=matched, stats_responses=responses * 2
    )
    assert [row[:3] for row in actual] == [
        ("a", "failed", 2),
        ("b", "not_returned", 1),
        ("d", "never_asked", 0),
    ]


def test_resume_points(answer):
    page_specs = [
        *[(1, None, "x", 2), (1, "x", "", None), (1, "x", "", 1)],
        *[(2, None, "x", 1), (2, "x", "y", 0), (2, "y", "x", 1)],
        *[(3, None, "x", 1), (4, None, "x", None), (5, "x", None, 1)],
    ]
    pages = [
        {
            **dict(zip(("crawl_id", "pageToken", "nextPageToken"), pagination_values)),
            **{"page_id": page_id, "playlistId": "p", "fetched_at": MONDAY},
            "items": None if item_count is None else [None] * item_count,
        }
        for page_id, (*pagination_values, item_count) in enumerate(page_specs)
    ]
    assert answer(jobs.playlist_resume_points, playlist_pages=pages * 2) == [
        (1, "p", "complete", 2, 3, None),
        (2, "p", "loop", 3, 2, "x"),
        (3, "p", "missing", 1, 1, "x"),
        (4, "p", "failed", 0, 0, None),
        (5, "p", "missing", 0, 0, None),
    ]


def test_catalogue_changes(answer):
    talk_list = [
        {"id": slug, "slug": slug} for slug in ["same", "same", "edited", "new", None]
    ]
    assert answer(
        jobs.catalogue_changes,
        talks=[
            make_talk("same", duration="9", tags=["b", None, "a"]),
            make_talk("edited"),
            make_talk("gone"),
        ],
        talk_list=[*talk_list, {"id": "edited", "slug": "edited", "title": ""}],
        talk_details=[{"id": "edited"}],
        talk_tags=[{"id": "same", "tag": tag} for tag in "aab"]
        + [{"id": "edited", "tag": "a"}],
    ) == [
        ("edited", "changed", ["tags", "title"]),
        ("gone", "withdrawn", []),
        ("new", "added", []),
    ]


def test_trending_talks_sum_weekly_view_gains_across_videos(answer):
    responses = [
        response(1, 0, ("u", "10"), ("v", "10"), ("w", "10")),
        response(
            2, 167, ("u", "99"), ("u", "18"), ("v", "7"), ("w", "15"), ("w", "many")
        ),
        response(3, 168, ("u", "500")),
    ]
    assert answer(
        jobs.trending_talks,
        talks=[make_talk("a"), make_talk("b", title="B"), make_talk("falling")],
        video_matches=matches(
            ("b", "u"), ("b", "u"), ("b", "v"), ("a", "w"), ("falling", "v")
        ),
        stats_responses=responses * 2,
    ) == [(MONDAY.date(), 1, "a", None, 5), (MONDAY.date(), 2, "b", "B", 5)]


def test_forecasts_use_latest_view_count_per_day(answer):
    responses = [
        response(1, 0, ("v", "999"), ("short", "1")),
        response(2, 23, ("v", "40")),
        response(3, 24, ("v", "30"), ("short", "2")),
        response(4, 72, ("v", "10"), ("short", "x")),
    ]
    assert answer(jobs.video_view_forecast, stats_responses=responses * 2) == [
        ("v", 3, date(2025, 3, 6), pytest.approx(-10), pytest.approx(-60))
    ]


def test_tag_trends_distinguish_empty_year_from_year_without_tag(answer):
    talks = [
        make_talk("1", publishedAt="2020-01-01", tags=["Sea", " sea", None, ""]),
        make_talk("2", publishedAt="2020-12-31"),
        make_talk("3", publishedAt="2021-01-01", tags=["sea", "law"]),
        make_talk("4", publishedAt="2021-02-30", tags=["law"]),
        make_talk("5", publishedAt="2023-01-01", tags=["law"]),
    ]
    assert answer(jobs.tag_trends, talks=talks) == [
        ("law", 2021, 1, 1.0, 0.0),
        ("law", 2023, 1, 1.0, None),
        ("sea", 2020, 1, 0.5, None),
        ("sea", 2021, 1, 1.0, 0.5),
    ]


def test_pagerank_with_single_edge(answer):
    """The score of node a converges to the fixed point of a = 0.075 + 0.425 * (1 - a)."""
    edges = [("a", "b"), ("a", "b"), ("b", "b"), ("b", "unknown"), (None, "a")]
    links = [{"id": source, "related_id": target} for source, target in edges]
    actual = answer(
        jobs.related_pagerank,
        talks=[make_talk("a"), make_talk("b")],
        related_videos=links,
    )
    assert dict(actual) == pytest.approx({"a": 20 / 57, "b": 37 / 57})


def test_speaker_talk_appears_once_per_platform_row(answer):
    ((speaker, speaker_talks),) = answer(
        jobs.speaker_platform_stats,
        speaker_names=[
            {"_id": str(n), "speakers": name} for n, name in enumerate(["Kiv"] * 2)
        ],
        talks=[
            make_talk("b", speakers="Kivra"),
            make_talk("a", speakers="Kiv"),
            make_talk("c", speakers="KIV"),
        ],
        talk_list=[{"id": "b", "slug": "b"}],
        video_matches=matches(("b", "v"), ("b", None)),
        video_stats=[
            {"id": "v", "statistics": {"viewCount": views}} for views in ("9", "10")
        ],
    )
    actual = [
        (talk.slug, talk.yt_statistics and talk.yt_statistics.viewCount)
        for talk in speaker_talks
    ]
    assert (speaker, actual) == (
        "Kiv",
        [("a", None), ("b", None), ("b", "10"), ("b", "9")],
    )


def test_doubtful_matches(answer):
    titles = {
        "right": "TIDAL clock | Kiv",
        "wrong": "a b c d e f g clock",
        "untitled": None,
    }
    assert answer(
        jobs.doubtful_matches,
        talks=[make_talk("a", title="Tidal clock", speakers="Kiv")],
        video_matches=matches(
            *[("a", video_id, 1.0, title) for video_id, title in titles.items()] * 2
        ),
    ) == [("a", "wrong", "Tidal clock", titles["wrong"], 0.1)]


def test_unanswered_topics(answer):
    searches = [
        (" Kelp", 1),
        ("kelp", 1),
        ("kelp", None),
        ("SEA", 1),
        ("idal", 1),
        (" ", 1),
    ]
    base_request = {"requested_at": MONDAY, "tool": "search_by_tag"}
    requests = [
        {
            **base_request,
            "request_id": request_id,
            "argument": topic,
            "client_id": client_id,
        }
        for request_id, (topic, client_id) in enumerate(searches)
    ]
    talks = [make_talk("a", title="Tidal", tags=["sea", "kelp forest"])]
    actual = answer(jobs.unanswered_topics, talks=talks, lookup_requests=requests * 2)
    assert [row[:3] for row in actual] == [("kelp", 3, 1)]


def test_unsearchable_tags(answer):
    talks = [
        make_talk("a", tags=["Sea", "Sea", None]),
        make_talk("b", tags=["Sea", "sea", "law "]),
    ]
    assert answer(jobs.unsearchable_tags, talks=talks) == [
        ("Sea", "sea", 2, 1),
        ("law ", "law", 1, 1),
    ]
