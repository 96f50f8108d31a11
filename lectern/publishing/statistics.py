"""Publish newly fetched video statistics to the served documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.documents.jobs import SPEAKER_FULL_DOCUMENTS, TALK_FULL_DOCUMENTS
from lectern.merges.videos import REFRESHED_VIDEOS, store_merged_videos
from lectern.operators.joins import skew_join
from lectern.plans.resumable import run_jobs
from lectern.sources.inputs import read_checked_inputs, overlay_store
from lectern.sources.store import Store
from lectern.sources.tables import VIDEO_STATS
from lectern.videos.responses import collect_video_stats


def build_served_statistics(
    talks: DataFrame, speakers: DataFrame, videos: DataFrame
) -> DataFrame:
    """Return each talk document's statistics, fetch time and number of matching speaker documents.

    A speaker document matches if it lists the slug with the same five counts (null-safe equality).
    """
    stat_fields = talks.schema["statistics"].dataType.fieldNames()
    reordered_stats = F.struct(
        *[F.col(f"statistics.{name}").alias(name) for name in stat_fields]
    )
    speaker_counts = (
        speakers.select("speaker", F.inline("talks"))
        .select("speaker", "slug", reordered_stats.alias("statistics"))
        .groupBy("slug", "statistics")
        .agg(F.count_distinct("speaker").alias("speaker_documents"))
    )
    # Any video that has been fetched has exactly one record.
    fetch_times = videos.dropna(subset=["fetched_at"]).select(
        F.col("id").alias("yt_id"), "fetched_at"
    )
    talks = talks.select("_id", "slug", "yt_id", "watch_next", "statistics")
    with_fetch_times = skew_join(talks, fetch_times, "yt_id", "left")
    return (
        skew_join(with_fetch_times, speaker_counts, ["slug", "statistics"], "left")
        .select(*talks.columns, "fetched_at", "speaker_documents")
        .fillna({"speaker_documents": 0})
    )


def publish_fetched_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge fetched statistics into the video records and refresh the talk and speaker documents.

    Responses are stored as JSON records and merged into the videos in ``output_dir``, which the
    first run seeds from the input. Only collections that depend on the videos or another changed
    input are rebuilt. Duplicate and late-arriving responses leave the documents unchanged.
    """
    (video_stats,) = read_checked_inputs(spark, data_dir, VIDEO_STATS)
    store = Store(spark, output_dir)
    store_merged_videos(
        store, video_stats, collect_video_stats(spark, data_dir, store.root)
    )
    document_jobs = [TALK_FULL_DOCUMENTS, SPEAKER_FULL_DOCUMENTS]
    run_jobs(spark, overlay_store(store, data_dir), store, document_jobs)
    talks, speakers = (store.read(job.collection) for job in document_jobs)
    return build_served_statistics(talks, speakers, store.read(REFRESHED_VIDEOS))
