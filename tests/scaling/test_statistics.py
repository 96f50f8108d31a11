from lectern import jobs


def test_published_collections_stay_within_storage_budget(
    spark, large_sample_dir, tmp_path
):
    jobs.publish_fetched_statistics(spark, large_sample_dir, str(tmp_path))
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) / 1e6 < 15
