import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lectern.operators.overlap import Effort, best_partners, overlapping_pairs, search
from lectern.recommend.tags import APPROXIMATE
from tests.comparing import collect_sorted_rows

EFFORTS = {
    "rare tokens only": Effort(rare_holders=10_000),
    "subsets only": Effort(rare_holders=0, subset_budget=5000),
    "all three ways": Effort(rare_holders=8, subset_budget=30),
    "prefixes only": Effort(rare_holders=0, subset_budget=1),
    "deep prefixes": Effort(rare_holders=0, subset_budget=7, pairs_per_row=0.5),
}
parametrize_effort = pytest.mark.parametrize("effort", EFFORTS.values(), ids=EFFORTS)


def generate_token_lists(seed, repeats):
    """Generate lists with hot and rare tokens, duplicates, nulls and concatenation collisions."""
    rng = random.Random(seed)
    pool = (
        ["hot"] * 12
        + ["a", "b", "ab", "1:a", "", "c", "d", None] * 4
        + list("rstuvwxyzRSTUVW")
    )
    token_lists = [
        rng.choices(pool, k=rng.choice([0, 1, 2, 3, 4, 5, 14])) for _ in range(110)
    ]
    if not repeats:
        token_lists = [list(dict.fromkeys(tokens)) for tokens in token_lists]
    token_lists += [max(token_lists, key=len)] * 12 + [None, ["alone"]]
    rng.shuffle(token_lists)
    return {f"item {i}": tokens for i, tokens in enumerate(token_lists)}


def create_tokens_df(spark, token_lists):
    return spark.createDataFrame(
        list(token_lists.items()), "item string, tokens array<string>"
    )


def shared(a, b):
    return sum(x == y and x is not None for x in a or [] for y in b or [])


def jaccard(a, b):
    return shared(a, b) and shared(a, b) / len({*a, *b} - {None})


def top_k_brute_force(items, candidates, score_fn, k, min_score=0.0):
    rows = []
    for item, tokens in items.items():
        others = [
            other for other in candidates if candidates is not items or other != item
        ]
        ranked = sorted(
            (-score_fn(tokens, candidates[other]), other) for other in others
        )
        matches = [
            (other, -neg_score)
            for neg_score, other in ranked
            if neg_score < 0 and -neg_score >= min_score
        ]
        rows += [(item, rank, *match) for rank, match in enumerate(matches[:k], 1)]
    return sorted(rows)


@parametrize_effort
def test_best_partners_by_weighted_overlap(spark, effort):
    token_lists = generate_token_lists(1, repeats=True)
    actual = best_partners(create_tokens_df(spark, token_lists), k=2, effort=effort)
    assert collect_sorted_rows(actual.drop("shared")) == top_k_brute_force(
        token_lists, token_lists, shared, 2
    )


@parametrize_effort
def test_best_partners_by_jaccard_similarity(spark, as_on_a_cluster, effort):
    token_lists = generate_token_lists(2, repeats=False)
    actual = best_partners(
        create_tokens_df(spark, token_lists), k=5, jaccard=True, effort=effort
    )
    assert collect_sorted_rows(actual.drop("shared")) == top_k_brute_force(
        token_lists, token_lists, jaccard, 5
    )


@parametrize_effort
def test_best_partners_with_separate_candidates_and_min_similarity(spark, effort):
    items = generate_token_lists(3, repeats=False)
    candidates = generate_token_lists(4, repeats=False)
    actual = best_partners(
        create_tokens_df(spark, items),
        1,
        create_tokens_df(spark, candidates),
        True,
        0.6,
        effort,
    )
    assert collect_sorted_rows(actual.drop("shared")) == top_k_brute_force(
        items, candidates, jaccard, 1, 0.6
    )


@parametrize_effort
@pytest.mark.parametrize("least", [4, 7])
def test_overlapping_pairs(spark, effort, least):
    token_lists = generate_token_lists(5, repeats=True)
    scores = [
        (a, b, shared(token_lists[a], token_lists[b]))
        for a, b in combinations(sorted(token_lists), 2)
    ]
    actual = overlapping_pairs(create_tokens_df(spark, token_lists), least, effort)
    assert collect_sorted_rows(actual) == [row for row in scores if row[2] >= least]


def test_approximate_search_finds_best_scores_when_most_lists_are_long(spark):
    rng = random.Random(7)
    tags = [rng.sample(range(60), rng.randint(6, 20)) for _ in range(4000)]
    tag_matrix = np.array(
        [np.isin(range(60), item_tags) for item_tags in tags], np.float32
    )
    scores = tag_matrix @ tag_matrix.T * (1 - np.eye(len(tags)))
    token_lists = {
        str(i): list(map(str, item_tags)) for i, item_tags in enumerate(tags)
    }
    actual = best_partners(
        create_tokens_df(spark, token_lists), effort=APPROXIMATE
    ).collect()
    assert sorted(row.item for row in actual) == sorted(token_lists)
    for row in actual:
        assert (
            row.shared
            == scores[int(row.item), int(row.partner)]
            == scores[int(row.item)].max()
        )


def test_candidate_pairs_grow_subquadratically_with_long_lists(spark, monkeypatch):
    counts = []
    original_with_shared = search._with_shared
    monkeypatch.setattr(
        search,
        "_with_shared",
        lambda pairs: counts.append(pairs.count()) or original_with_shared(pairs),
    )

    def count_candidate_pairs(size):
        rng = random.Random(size)
        pool = [f"tag {i}" for i in range(90)]
        lengths = [
            rng.randint(1, 8) if n % 10 else rng.randint(11, 20) for n in range(size)
        ]
        token_lists = {
            str(i): rng.sample(pool, length) for i, length in enumerate(lengths)
        }
        counts.clear()
        best_partners(create_tokens_df(spark, token_lists))
        return sum(counts)

    assert count_candidate_pairs(16_000) < 3**2 * count_candidate_pairs(4000)


def test_token_shared_by_all_items_avoids_cartesian_product(spark):
    """Pairing all items that share the token would produce 10 billion rows."""
    item_id = F.format_string("%06d", "id")
    items = (
        spark.range(100_000)
        .select(item_id, F.array(F.lit("hot"), item_id))
        .toDF("item", "tokens")
    )
    partner_counts = best_partners(items).groupBy("partner").count()
    assert collect_sorted_rows(partner_counts) == [("000000", 99_999), ("000001", 1)]
