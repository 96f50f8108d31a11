import pytest
from pyspark.sql import functions as F

from lectern import jobs
from lectern.merges.talks import merged_talks
from lectern.sources.tables import TALK


def test_publish_delivery_stays_within_shuffle_budget(
    spark, large_sample_dir, shuffled_mb
):
    assert jobs.publish_delivery(spark, large_sample_dir).collect()
    assert shuffled_mb() < 64


def test_upsert_does_not_shuffle_updated_talks(spark, shuffled_mb):
    """The descriptions total 4 MB on each side of the merge."""

    def create_talks_df(start_id):
        fields = {
            "_id": F.col("id").cast("string"),
            "description": F.randstr(4000, start_id),
        }
        return spark.range(start_id, start_id + 1000).withColumns(fields).to(TALK)

    actions = [
        row.action
        for row in merged_talks(create_talks_df(0), create_talks_df(10)).collect()
    ]
    assert sorted(actions) == ["inserted"] * 10 + ["kept"] * 10 + ["replaced"] * 990
    assert shuffled_mb() < 1


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_both_merge_strategies_preserve_duplicate_and_null_ids(spark, broadcast_ids):
    def create_talks_df(title, *ids):
        return spark.createDataFrame(
            [{"_id": talk_id, "title": title} for talk_id in ids], TALK
        )

    existing = create_talks_df("old", "1", "2", "3", "3", None)
    incoming = create_talks_df("new", "2", "3", "4", None)
    merged = merged_talks(existing, incoming, broadcast_ids).select(
        "_id", "title", "action"
    )
    assert merged.orderBy("_id", "title").collect() == [
        (None, "new", "inserted"),
        (None, "old", "kept"),
        ("1", "old", "kept"),
        ("2", "new", "replaced"),
        ("3", "new", "replaced"),
        ("3", "new", "replaced"),
        ("4", "new", "inserted"),
    ]
