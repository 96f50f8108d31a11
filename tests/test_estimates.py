"""Tests that compare approximate results with exact results."""

import math
from collections import Counter

import pytest
import regex

from lectern import jobs
from lectern.recommend.wording import recommend_by_text
from lectern.sources.inputs import read_input
from lectern.sources.tables import TALKS
from tests.comparing import query_rows, collect_sorted_rows


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_watch_next_finds_best_score_for_most_talks(spark, data_dir):
    best_scores = dict(query_rows(data_dir, "SELECT slug, score FROM choices"))
    tags = dict(query_rows(data_dir, "SELECT slug, tags FROM talks"))
    actual = collect_sorted_rows(jobs.approx_watch_next(spark, data_dir))
    assert [slug for slug, _, _ in actual] == sorted(best_scores)
    for slug, next_slug, score in actual:
        assert slug != next_slug
        assert score == sum(
            tags[next_slug].count(tag) for tag in tags[slug] if tag is not None
        )
    assert sum(score == best_scores[slug] for slug, _, score in actual) >= 0.9 * len(
        best_scores
    )


def test_approx_view_quantiles_are_within_rank_error_bound(spark, data_dir):
    exact_sql = """
        SELECT year, source, list(views ORDER BY views)
        FROM (SELECT year, site_views AS site, platform_views AS platform FROM audience)
        UNPIVOT (views FOR source IN (site, platform))
        WHERE year IS NOT NULL GROUP BY ALL ORDER BY ALL
    """
    actual = collect_sorted_rows(jobs.approx_view_quantiles(spark, data_dir))
    for row, (year, source, views) in zip(
        actual, query_rows(data_dir, exact_sql), strict=True
    ):
        assert row[:3] == (year, source, len(views))
        for estimate, quantile in zip(row[3:], (0.5, 0.9, 0.99)):
            ranks = [rank for rank, value in enumerate(views, 1) if value == estimate]
            rank_error = min(abs(rank - quantile * len(views)) for rank in ranks)
            assert rank_error <= len(views) / 200 + 1


def test_approx_tag_audience_is_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT tag, count(*), count(DISTINCT client_id) FROM calls JOIN tag_sets ON slug = argument
        WHERE tool = 'get_talk' AND client_id IS NOT NULL GROUP BY tag ORDER BY tag
    """
    actual = collect_sorted_rows(jobs.approx_tag_audience(spark, data_dir))
    for row, (tag, opens, clients) in zip(
        actual, query_rows(data_dir, exact_sql), strict=True
    ):
        assert row == (tag, opens, pytest.approx(clients, rel=0.05, abs=2))


def test_approx_frequent_lookups_finds_heavy_hitters(spark, data_dir):
    exact_sql = "SELECT tool, argument, count(*) FROM calls WHERE argument IS NOT NULL GROUP BY ALL"
    counts = {
        (tool, argument): count
        for tool, argument, count in query_rows(data_dir, exact_sql)
    }
    error_bound = sum(counts.values()) / 2000
    actual = {
        row[:2]: row[2]
        for row in collect_sorted_rows(jobs.approx_frequent_lookups(spark, data_dir))
    }
    assert actual.keys() >= {
        lookup for lookup, count in counts.items() if count >= 2 * error_bound
    }
    for lookup, estimate in actual.items():
        assert counts[lookup] >= error_bound >= abs(estimate - counts[lookup])


@pytest.mark.parametrize(
    "folder, quality, offers",
    [("sample_dir", 0.9, 32), ("sample_dir", 1, 1), ("odd_dir", 0.9, 32)],
)
def test_text_recommendations_meet_quality_bound_even_with_poor_candidates(
    spark, request, folder, quality, offers
):
    talks_df = read_input(spark, request.getfixturevalue(folder), TALKS)
    rows = talks_df.fillna("").collect()
    texts = {row.slug: f"{row.title} {row.description}".lower() for row in rows}
    term_freqs = {
        slug: Counter(regex.findall(r"[\p{L}\p{Nd}]+", text))
        for slug, text in texts.items()
    }
    doc_freqs = Counter(term for terms in term_freqs.values() for term in terms)
    tfidf = {
        slug: {
            term: tf * math.log(len(rows) / doc_freqs[term])
            for term, tf in terms.items()
        }
        for slug, terms in term_freqs.items()
    }

    def cosine_similarity(a, b):
        dot = sum(weight * tfidf[b].get(term, 0) for term, weight in tfidf[a].items())
        return dot and dot / math.hypot(*tfidf[a].values()) / math.hypot(
            *tfidf[b].values()
        )

    untagged_slugs = [
        row.slug for row in rows if all(tag is None for tag in row.tags or [])
    ]
    best_scores = {
        a: max(cosine_similarity(a, b) for b in tfidf if b != a) for a in untagged_slugs
    }
    actual = collect_sorted_rows(recommend_by_text(talks_df, quality, offers))
    assert [row[0] for row in actual] == sorted(
        slug for slug in best_scores if best_scores[slug] > 0
    )
    for slug, next_slug, similarity in actual:
        assert slug != next_slug and similarity == pytest.approx(
            cosine_similarity(slug, next_slug)
        )
        assert similarity >= quality * best_scores[slug] - 1e-9
    assert sum(row[2] for row in actual) >= 0.9 * sum(best_scores.values())
