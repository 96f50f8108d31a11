from pyspark.sql import functions as F

from lectern import jobs
from lectern.documents.talks import catalogue, with_watch_next


def test_collection_rebuild_stays_within_shuffle_budget(
    spark, large_sample_dir, shuffled_mb
):
    assert jobs.rebuild_all_collections(spark, large_sample_dir).collect()
    assert shuffled_mb() < 74


def test_watch_next_shuffles_talks_once_and_recommended_talks_twice(
    spark, shuffled_mb, tmp_path
):
    """Talks recommend each other in pairs, and their descriptions total 4 MB."""
    tags = F.array(F.floor(F.col("id") / 2).cast("string"))
    talks = spark.range(1000).select(
        F.col("id").cast("string"), tags, F.randstr(4000, 1)
    )
    talks.toDF("slug", "tags", "description").write.parquet(f"{tmp_path}/talks")
    rows = with_watch_next(spark.read.parquet(f"{tmp_path}/talks")).collect()
    assert [int(row.slug) ^ int(row.watch_next.slug) for row in rows] == [1] * 1000
    assert shuffled_mb() < 10


def test_catalogue_shuffles_talk_list_once(spark, shuffled_mb):
    def create_df(*columns):
        return spark.range(1000).withColumns(
            dict.fromkeys(columns, F.col("id").cast("string"))
        )

    talk_list = create_df("slug", "speakers", "url").withColumn(
        "title", F.randstr(4000, 1)
    )
    details = create_df("description", "duration", "publishedAt")
    assert (
        len(
            catalogue(
                talk_list, details, create_df("tag"), create_df("related_id")
            ).collect()
        )
        == 1000
    )
    assert shuffled_mb() < 6
