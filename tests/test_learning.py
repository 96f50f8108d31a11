"""Tests that evaluate models on held-out data and against simple baselines."""

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from lectern import jobs
from lectern.audience.views import read_audience
from lectern.learning.clients import personal_suggestions
from lectern.learning.matcher import predict_matches
from lectern.learning.tagging import predict_tags
from lectern.learning.topics import assign_topics
from lectern.learning.views import predict_views
from lectern.sources.inputs import read_input, read_inputs
from lectern.sources.tables import LOOKUP_REQUESTS, PLAYLIST_PAGES, TALKS, VIDEO_MATCHES
from tests.comparing import query_rows, collect_sorted_rows
from tests.odd_tables import START_TIME, write_tables
from tests.planted_tables import generate_themed_tables

TALK_OPENS_SQL = """
    SELECT DISTINCT client_id, slug, requested_at < TIMESTAMPTZ '2025-03-24 00:00:00+00'
    FROM calls JOIN talks ON slug = argument WHERE tool = 'get_talk' AND client_id IS NOT NULL
"""


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("planted"), **generate_themed_tables())


@pytest.fixture(params=["planted_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_values_by_key(pairs):
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def get_later_slugs(data_dir):
    rows = query_rows(
        data_dir, "SELECT slug FROM dated_talks WHERE year >= 2023 ORDER BY slug"
    )
    return [slug for (slug,) in rows]


def test_view_predictions_beat_mean_baseline_without_leakage(spark, data_dir):
    train_mean_sql = (
        "SELECT avg(ln(nullif(platform_views, 0))) FROM audience WHERE year < 2023"
    )
    [(train_mean,)] = query_rows(data_dir, train_mean_sql)
    rows = collect_sorted_rows(jobs.predict_platform_views(spark, data_dir))
    assert [row[0] for row in rows] == get_later_slugs(data_dir)
    actual, predicted = zip(*[row[1:] for row in rows if row[1] is not None])
    assert math.dist(actual, predicted) <= 0.8 * math.dist(
        actual, [train_mean] * len(actual)
    )

    masked_views = F.when(F.col("year") < 2023, F.col("platform_views"))
    masked_result_df = predict_views(
        read_audience(spark, data_dir).withColumn("platform_views", masked_views)
    )
    assert [row[2] for row in collect_sorted_rows(masked_result_df)] == pytest.approx(
        [row[2] for row in rows]
    )


def test_tag_predictions_beat_frequency_baseline_without_leakage(spark, data_dir):
    holdout_slugs = get_later_slugs(data_dir)
    masked_tags = F.when(~F.col("slug").isin(holdout_slugs), F.col("tags"))
    rows = collect_sorted_rows(
        predict_tags(read_input(spark, data_dir, TALKS).withColumn("tags", masked_tags))
    )
    assert [row[:2] for row in rows] == list(
        itertools.product(holdout_slugs, [1, 2, 3])
    )

    tags = group_values_by_key(query_rows(data_dir, "FROM tag_sets"))
    top_tags = Counter(
        tag for slug in tags.keys() - holdout_slugs for tag in tags[slug]
    ).most_common(3)
    baseline_hits = sum(
        tag in tags[slug] for slug in holdout_slugs for tag, _ in top_tags
    )
    assert (
        len({(slug, tag) for slug, _, tag in rows if tag in tags[slug]})
        >= 1.3 * baseline_hits
    )


def test_talks_in_same_topic_share_tags(spark, data_dir):
    rows = collect_sorted_rows(jobs.talk_topics(spark, data_dir))
    slugs_by_topic = group_values_by_key(
        ((topic, *terms), slug) for slug, topic, terms in rows
    )
    assert sorted(topic for topic, *_ in slugs_by_topic) == list(range(12))
    text_sql = "SELECT slug, concat_ws(' ', title, description) FROM talks"
    texts = dict(query_rows(data_dir, text_sql))
    for (_, *terms), slugs in slugs_by_topic.items():
        tokens = regex.findall(
            r"[\p{L}\p{Nd}]+", " ".join(map(texts.get, slugs)).lower()
        )
        assert 1 <= len(set(terms) & set(tokens)) == len(terms) <= 5
        assert len(slugs) <= len(rows) / 2

    tags = group_values_by_key(query_rows(data_dir, "FROM tag_sets"))

    def get_tag_overlap_rate(groups):
        pairs = (pair for group in groups for pair in itertools.combinations(group, 2))
        return statistics.fmean(bool(tags[a] & tags[b]) for a, b in pairs)

    assert get_tag_overlap_rate(slugs_by_topic.values()) >= 2 * get_tag_overlap_rate(
        [[row[0] for row in rows]]
    )


def test_topics_do_not_depend_on_tags(spark, sample_dir):
    talks_df = read_input(spark, sample_dir, TALKS)
    assert collect_sorted_rows(
        assign_topics(talks_df.drop("tags"))
    ) == collect_sorted_rows(assign_topics(talks_df))


def test_topics_are_recovered_from_rare_terms_despite_noise(spark):
    """Each of 5,000 noise terms occurs in 12 talks, and each term of the two themes in about 10."""
    rng = random.Random(1)
    theme_terms = [[f"{theme}{n}" for n in range(300)] for theme in "ab"]
    documents = [rng.sample(theme_terms[n % 2], 30) * 5 for n in range(200)]
    for term_id in range(5000):
        for tokens in rng.sample(documents, 12):
            tokens.append(f"filler{term_id}")
    rows = [(str(n), None, " ".join(tokens)) for n, tokens in enumerate(documents)]
    talks_df = spark.createDataFrame(
        rows, "slug string, title string, description string"
    )
    assignments = assign_topics(talks_df, 2).collect()
    assert (
        max(Counter((int(row.slug) + row.topic) % 2 for row in assignments).values())
        >= 190
    )


def test_matcher_selects_correct_video_among_duplicate_titles(spark, tmp_path):
    tables = generate_themed_tables()
    talk = {
        "_id": "x",
        "slug": "x",
        "title": "A tidal clock",
        "publishedAt": "2024-06-15",
    }
    distractors = [
        {
            "title": other["title"],
            "publishedAt": "2001-01-01",
            "resourceId": {"videoId": f"r{n}"},
        }
        for n, other in enumerate(tables["talks"][:200] + [talk] * 50)
    ]
    true_match = {
        "title": "A tidal clock",
        "publishedAt": "2024-06-15",
        "resourceId": {"videoId": "z"},
    }
    items = [{"snippet": snippet} for snippet in [*distractors, true_match]]
    tables["talks"].append(talk)
    tables["playlist_pages"].append(
        {**tables["playlist_pages"][0], "page_id": 2, "items": items}
    )
    result_df = jobs.learn_video_matcher(spark, write_tables(tmp_path, **tables))
    assert result_df.filter("slug = 'x'").first().video_id == "z"


def test_matcher_recovers_held_out_matches(spark, data_dir):
    talks_df, matches_df, pages_df = read_inputs(
        spark, data_dir, TALKS, VIDEO_MATCHES, PLAYLIST_PAGES
    )
    holdout_slugs = get_later_slugs(data_dir)
    rows = collect_sorted_rows(
        predict_matches(
            talks_df, matches_df.filter(~F.col("slug").isin(holdout_slugs)), pages_df
        )
    )
    assert [row[0] for row in rows] == holdout_slugs
    assert all(
        0 <= confidence <= 1 if video_id else confidence is None
        for _, video_id, confidence in rows
    )

    expected_sql = (
        "SELECT slug, yt_id FROM video_matches SEMI JOIN sightings ON video_id = yt_id"
    )
    expected = group_values_by_key(query_rows(data_dir, expected_sql))
    assert (
        statistics.fmean(
            row[1] in expected[row[0]] for row in rows if row[0] in expected
        )
        >= 0.85
    )


@pytest.mark.parametrize(
    "folder, least_lift",
    [("planted_dir", 3), ("large_sample_dir", 1.5), ("odd_dir", 0)],
)
def test_recommendations_are_unseen_and_beat_popularity_baseline(
    spark, request, folder, least_lift
):
    data_dir = request.getfixturevalue(folder)
    open_events = query_rows(data_dir, TALK_OPENS_SQL)
    train_opens = group_values_by_key(row[:2] for row in open_events if row[2])
    holdout_opens = group_values_by_key(row[:2] for row in open_events if not row[2])
    client_counts = Counter(slug for slugs in train_opens.values() for slug in slugs)
    popular_slugs = sorted(client_counts, key=lambda slug: (-client_counts[slug], slug))

    result_df = jobs.recommend_for_clients(spark, data_dir)
    recommendations = group_values_by_key(
        collect_sorted_rows(result_df.select("client_id", "slug"))
    )
    assert recommendations.keys() == train_opens.keys()
    hits = baseline_hits = 0
    for client_id, seen in train_opens.items():
        eligible = [slug for slug in popular_slugs if slug not in seen]
        assert len(recommendations[client_id].intersection(eligible)) == len(
            eligible[:5]
        )
        assert len(recommendations[client_id]) == len(eligible[:5])
        hits += len(holdout_opens[client_id] & recommendations[client_id])
        baseline_hits += len(holdout_opens[client_id].intersection(eligible[:5]))
    assert hits >= least_lift * baseline_hits


def test_recommendations_skip_already_seen_talks(spark, tmp_path):
    tags = ["sea"] * 45 + ["law"] * 10
    open_events = (
        [(1, n) for n in range(40)] + [(2, n) for n in range(55)] + [(3, 50), (4, 51)]
    )
    base_request = {"requested_at": START_TIME.replace(year=2024), "tool": "get_talk"}
    data_dir = write_tables(
        tmp_path,
        talks=[
            {"_id": str(n), "slug": str(n), "tags": [tag]} for n, tag in enumerate(tags)
        ],
        lookup_requests=[
            {
                **base_request,
                "request_id": n,
                "client_id": client_id,
                "argument": str(talk_id),
            }
            for n, (client_id, talk_id) in enumerate(open_events)
        ],
    )
    result_df = jobs.recommend_for_clients(spark, data_dir).filter("client_id = 1")
    assert collect_sorted_rows(result_df) == [
        (1, rank, str(39 + rank)) for rank in range(1, 6)
    ]


def test_paginated_recommendations_match_full_scan(spark, sample_dir):
    inputs = read_inputs(spark, sample_dir, LOOKUP_REQUESTS, TALKS)
    full_scan_df = personal_suggestions(*inputs, page_growth=10**6)
    assert collect_sorted_rows(
        personal_suggestions(*inputs, page_growth=4)
    ) == collect_sorted_rows(full_scan_df)


def test_communities_have_high_modularity(spark, data_dir):
    rows = collect_sorted_rows(jobs.related_communities(spark, data_dir))
    labels = {slug: label for slug, label, _ in rows}
    members = group_values_by_key((label, slug) for slug, label in labels.items())
    assert all(
        label == min(members[label]) and size == len(members[label])
        for _, label, size in rows
    )

    edges = {frozenset(link) for link in query_rows(data_dir, "FROM links")}
    internal_edge_ratio = sum(labels[a] == labels[b] for a, b in edges) / len(edges)
    degree_sums = Counter(labels[slug] for edge in edges for slug in edge)
    assert (
        internal_edge_ratio
        - sum((degree / degree_sums.total()) ** 2 for degree in degree_sums.values())
        >= 0.5
    )
    isolated_slugs = labels.keys() - set().union(*edges)
    assert all(members[slug] == {slug} for slug in isolated_slugs)


@pytest.mark.parametrize(
    "size, tags", [(1, ["art"]), (3, ["art"]), (60, ["art"]), (5, [])]
)
def test_models_handle_talks_with_identical_content(spark, tmp_path, size, tags):
    base_talk = {"title": "same", "tags": tags}
    talks = [
        {
            **base_talk,
            "_id": str(n),
            "slug": str(n),
            "publishedAt": "2020-01-01" if n else "2024-01-01",
        }
        for n in range(size)
    ]
    data_dir = write_tables(
        tmp_path,
        talks=talks,
        video_matches=[
            {"_id": str(n), "slug": str(n), "yt_id": str(n)} for n in range(size)
        ],
        video_stats=[
            {"id": str(n), "statistics": {"viewCount": str(n)}} for n in range(size)
        ],
    )
    assert [
        row[2] for row in collect_sorted_rows(jobs.talk_topics(spark, data_dir))
    ] == [["same"]] * size
    expected_tags = tags if size > 1 else []
    assert collect_sorted_rows(jobs.suggest_tags(spark, data_dir)) == [
        ("0", 1, tag) for tag in expected_tags
    ]
    assert math.isfinite(
        jobs.predict_platform_views(spark, data_dir).first().predicted_log_views
    )
