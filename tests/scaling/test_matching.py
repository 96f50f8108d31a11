import random

from lectern import jobs
from lectern.operators.overlap import best_partners
from tests.comparing import collect_sorted_rows


def test_match_candidates_does_not_copy_slugs_to_each_token(
    spark, large_sample_dir, shuffled_mb
):
    assert jobs.match_candidates(spark, large_sample_dir).collect()
    assert shuffled_mb() < 10


def test_titles_with_moderately_frequent_tokens_skip_subset_enumeration(
    spark, shuffled_mb
):
    rng = random.Random(1)
    words = [f"word{i}" for i in range(100)]
    rows = [(f"{i:04d}", rng.sample(words, 8)) for i in range(3000)]
    titles = spark.createDataFrame(rows, "item string, tokens array<string>")
    actual = best_partners(titles, among=titles, jaccard=True, min_similarity=0.6)
    assert collect_sorted_rows(actual) == [(item, 1, item, 8, 1.0) for item, _ in rows]
    assert shuffled_mb() < 5
