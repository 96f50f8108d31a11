from lectern import jobs, session
from lectern.operators.overlap import best_partners


def test_candidate_pairs_use_numeric_ids_instead_of_slugs(
    spark, large_sample_dir, shuffled_mb
):
    assert jobs.similar_talks(spark, large_sample_dir).collect()
    assert shuffled_mb() < 27


def test_ranking_partition_count_scales_with_candidate_pairs(
    spark, monkeypatch, capsys
):
    """Each of the 300 items matches 30 items on its group token and itself on its unique token."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1000)
    rows = [(str(i), [f"group {i % 10}", f"own {i}"]) for i in range(300)]
    best_partners(
        spark.createDataFrame(rows, "item string, tokens array<string>")
    ).explain()
    assert ", 10), REPARTITION_BY_NUM" in capsys.readouterr().out
