from lectern import jobs


def test_candidates_are_pruned_before_full_scoring(
    spark, large_sample_dir, shuffled_mb
):
    assert jobs.recommend_for_clients(spark, large_sample_dir).collect()
    assert shuffled_mb() < 50
