"""Performance metrics for video platform channels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.values import as_count, or_zero
from lectern.operators.joins import skew_join
from lectern.sources.inputs import read_inputs
from lectern.sources.tables import VIDEO_MATCHES, VIDEO_STATS


def aggregate_audience_by_channel(
    video_stats: DataFrame, matches: DataFrame
) -> DataFrame:
    """Aggregate video and view counts per channel, overall and for videos matched to a talk."""
    videos = (
        video_stats.filter(F.col("snippet.channelId").isNotNull())
        .groupBy(
            F.col("snippet.channelId").alias("channel_id"), F.col("id").alias("yt_id")
        )
        .agg(or_zero(F.max(as_count("statistics.viewCount"))).alias("views"))
    )
    matched_ids = matches.select("yt_id").distinct().withColumn("matched", F.lit(True))
    return (
        skew_join(videos, matched_ids, "yt_id", "left")
        .groupBy("channel_id")
        .agg(
            F.count("*").alias("videos"),
            F.count("matched").alias("matched_videos"),
            F.sum("views").alias("total_views"),
            or_zero(F.sum(F.when(F.col("matched"), F.col("views")))).alias(
                "matched_views"
            ),
        )
    )


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report video and view counts per channel, overall and for catalogued talks."""
    return aggregate_audience_by_channel(
        *read_inputs(spark, data_dir, VIDEO_STATS, VIDEO_MATCHES)
    )
