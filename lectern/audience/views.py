"""Reconcile duplicate and conflicting source records into one set of counts per talk.

Counts never decrease, so the maximum parseable value is treated as the latest.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.values import as_count, as_date, or_zero
from lectern.operators.joins import skew_join
from lectern.sources.inputs import read_input, read_inputs
from lectern.sources.tables import RELATED_VIDEOS, TALKS, VIDEO_MATCHES, VIDEO_STATS

PLATFORM_COUNTS = {
    "platform_views": "viewCount",
    "likes": "likeCount",
    "comments": "commentCount",
}


def summarize_site_views(related_videos: DataFrame) -> DataFrame:
    """Compute max and min views, plus total and unparseable row counts, per linked slug."""
    return (
        related_videos.dropna(subset=["slug"])
        .withColumn("views", as_count("viewedCount"))
        .groupBy("slug")
        .agg(
            F.max("views").alias("site_views"),
            F.min("views").alias("lowest_views"),
            F.count("*").alias("link_rows"),
            (F.count("viewedCount") - F.count("views")).alias("unreadable_rows"),
        )
    )


def get_site_views(related_videos: DataFrame) -> DataFrame:
    """Return ``site_views`` for each linked ``slug``."""
    return summarize_site_views(related_videos).select("slug", "site_views")


def get_platform_counts(matches: DataFrame, video_stats: DataFrame) -> DataFrame:
    """Return the maximum view, like and comment counts across each slug's matched videos."""
    video_counts = video_stats.groupBy(F.col("id").alias("yt_id")).agg(
        *[
            F.max(as_count(f"statistics.{field}")).alias(name)
            for name, field in PLATFORM_COUNTS.items()
        ]
    )
    return (
        skew_join(matches.select("slug", "yt_id"), video_counts, "yt_id")
        .groupBy("slug")
        .agg(*[F.max(name).alias(name) for name in PLATFORM_COUNTS])
    )


def build_talk_audience(
    talks: DataFrame,
    related_videos: DataFrame,
    matches: DataFrame,
    video_stats: DataFrame,
) -> DataFrame:
    """Enrich talks with ``year``, ``site_views`` and ``PLATFORM_COUNTS`` (null when unknown)."""
    return (
        talks.withColumn("year", F.year(as_date("publishedAt")))
        .join(get_site_views(related_videos), "slug", "left")
        .join(get_platform_counts(matches, video_stats), "slug", "left")
    )


def read_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input tables from ``data_dir`` and apply ``build_talk_audience``."""
    return build_talk_audience(
        *read_inputs(spark, data_dir, TALKS, RELATED_VIDEOS, VIDEO_MATCHES, VIDEO_STATS)
    )


def total_views() -> Column:
    """Sum a talk's site and platform views, treating nulls as zero."""
    return or_zero("site_views") + or_zero("platform_views")


def site_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile site view counts per talk and report discrepancies between source records."""
    return summarize_site_views(read_input(spark, data_dir, RELATED_VIDEOS))
