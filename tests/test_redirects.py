"""Tests for redirecting unknown slugs. All slugs are synthetic; some are deliberately malformed."""

import itertools
import random

from lectern import jobs
from lectern.lookups.redirects import find_nearest_slugs
from tests.comparing import collect_sorted_rows
from tests.odd_tables import START_TIME, write_tables


def test_redirects_match_hand_computed_results(spark, tmp_path):
    slugs = [
        "tidal_clock",
        "the_tidal_clock",
        "reef_reef_song",
        "sky_a",
        "sky_b",
        "é",
        "__",
    ]
    expected = {
        "Tidal-Clock!": (1, "tidal_clock"),
        "the tidal clock 2": (1, "the_tidal_clock"),
        "clock_tidal": (0, None),
        "reef_song": (1, "reef_reef_song"),
        "reef_reef_reef_song": (1, "reef_reef_song"),
        "sky": (2, None),
        "sky_c": (0, None),
        "É": (1, "é"),
        "e": (0, None),
        "-": (0, None),
        "": (0, None),
        "_".join(map(str, range(200_000))): (0, None),
    }
    requests = [(1, "get_talk", "sky"), (1, "get_talk", "sky"), (2, "get_talk", "sky")]
    requests += [(3, "GET_TALK", "sky"), (4, "get_talk", None), (5, "get_talk", "a")]
    data_dir = write_tables(
        tmp_path,
        talks=[{"_id": slug, "slug": slug} for slug in slugs],
        video_matches=[
            {"_id": str(n), "slug": slug}
            for n, slug in enumerate([*expected, "é", None])
        ],
        lookup_requests=[
            {
                "request_id": request_id,
                "requested_at": START_TIME,
                "tool": tool,
                "argument": argument,
            }
            for request_id, tool, argument in requests
        ],
    )
    expected_from_matches = [
        (slug, 1, 2 * (slug == "sky"), *redirect) for slug, redirect in expected.items()
    ]
    actual = collect_sorted_rows(jobs.slug_redirects(spark, data_dir))
    assert actual == sorted([*expected_from_matches, ("a", 0, 1, 1, "sky_a")])


def test_nearest_slugs_match_brute_force(spark, as_on_a_cluster):
    sequences = [
        tokens
        for size in range(1, 6)
        for tokens in itertools.product("abc", repeat=size)
    ]
    rng = random.Random(3)
    known_slugs = {
        sep.join(tokens): tokens for sep in "_-" for tokens in rng.sample(sequences, 50)
    }
    query_slugs = {" ".join(tokens).upper(): tokens for tokens in sequences}

    def get_deletion_variants(tokens):
        return set(itertools.combinations(tokens, len(tokens) - 1))

    expected = []
    for slug, query_tokens in query_slugs.items():
        matches = [
            candidate
            for candidate, tokens in known_slugs.items()
            if tokens == query_tokens
        ] or [
            candidate
            for candidate, tokens in known_slugs.items()
            if tokens in get_deletion_variants(query_tokens)
            or query_tokens in get_deletion_variants(tokens)
        ]
        if matches:
            expected.append(
                (slug, len(matches), matches[0] if len(matches) == 1 else None)
            )

    dfs = [
        spark.createDataFrame(list(zip(slugs)), "slug string")
        for slugs in (query_slugs, known_slugs)
    ]
    assert collect_sorted_rows(find_nearest_slugs(*dfs)) == sorted(expected)
