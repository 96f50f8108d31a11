"""Test jobs under simulated large-cluster conditions: many partitions and lost shuffle files."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lectern import jobs
from tests.comparing import assert_matches_sql

SCANNING_JOBS = [
    "next_talk_moves",
    "playlist_listing",
    "speaker_career",
    "speaker_talk_pages",
    "stats_request_batches",
    "stream_view_drops",
    "tag_performance",
    "talk_scorecard",
    "video_title_history",
]


def simulate_executor_loss(spark):
    """Unregister all shuffle output and drop cached blocks to simulate losing an executor."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in java_context.getPersistentRDDs().values():
        rdd.unpersist(True)


def test_groups_spanning_multiple_partitions(spark, as_on_a_cluster, odd_dir):
    def check_job(name):
        assert_matches_sql(getattr(jobs, name)(spark, odd_dir), name, odd_dir)

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(check_job, SCANNING_JOBS))


@pytest.mark.parametrize("name", ["stats_request_batches", "speaker_circles"])
def test_result_can_be_recomputed_after_executor_loss(
    spark, as_on_a_cluster, odd_dir, name
):
    result = getattr(jobs, name)(spark, odd_dir)
    result.toArrow()
    simulate_executor_loss(spark)
    assert_matches_sql(result, name, odd_dir)
