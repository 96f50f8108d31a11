"""Build one nested document per talk, from the source files through to the serving format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.audience.views import get_site_views
from lectern.functions.lists import collect_sorted_list
from lectern.functions.values import as_count, is_unparseable_count
from lectern.operators.joins import left_join_all, left_join_many
from lectern.recommend.tags import recommend_by_tags
from lectern.sources.tables import STATISTICS, TALKS


def collect_per_talk(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Collect non-null values into a sorted array per ``id``, preserving duplicates."""
    return (
        df.dropna(subset=["id"])
        .groupBy("id")
        .agg(collect_sorted_list(value_col).alias(output_col))
    )


def catalogue(
    talk_list: DataFrame, details: DataFrame, tags: DataFrame, related_videos: DataFrame
) -> DataFrame:
    """Left join the talk list to its detail rows, tags and related talk IDs.

    Every ``talk_list`` row is preserved, even if its ID is null. An array is null if the talk has
    no rows in the corresponding source, and empty if those rows contain only null values.
    """
    array_dfs = [
        collect_per_talk(tags, "tag", "tags"),
        collect_per_talk(related_videos, "related_id", "related"),
    ]
    return (
        left_join_all(talk_list, array_dfs, details, "id")
        .withColumnRenamed("id", "_id")
        .select(*TALKS.columns, "related")
    )


def with_platform_data(
    talks: DataFrame, matches: DataFrame, video_stats: DataFrame
) -> DataFrame:
    """Left join talks to all their video matches and each matched video's statistics records."""
    prefixed_stats = video_stats.withColumnsRenamed(
        {name: f"yt_{name}" for name in video_stats.columns}
    )
    videos = left_join_many(
        matches.select("slug", "yt_id", "yt_title"), prefixed_stats, "yt_id"
    )
    return left_join_many(talks, videos, "slug").select(
        *talks.columns, "yt_id", "yt_title", "yt_snippet", "yt_statistics"
    )


def with_watch_next(talks: DataFrame, distinct_tags: bool = False) -> DataFrame:
    """Add a ``watch_next`` struct holding the talk with the most shared tags, or null if none."""
    # Wrapping the join key in an array makes it non-nullable, so neither join adds a null filter
    # to the talks and both can reuse the same shuffle exchange.
    keyed_talks = talks.withColumn("_key", F.array("slug"))
    recommendations = recommend_by_tags(talks, distinct_tags).select(
        F.col("slug").alias("_chooser"), F.array("watch_next").alias("_key")
    )
    recommended_talks = recommendations.join(keyed_talks, "_key").select(
        F.array("_chooser").alias("_key"), F.struct(*talks.columns).alias("watch_next")
    )
    return keyed_talks.join(recommended_talks, "_key", "left").select(
        *talks.columns, "watch_next"
    )


def parse_video_counts(stats_col: str) -> list[Column]:
    """Parse a video statistics struct into numeric columns such as ``viewCount_yt``."""
    field_names = STATISTICS.fieldNames()
    return [as_count(f"{stats_col}.{name}").alias(f"{name}_yt") for name in field_names]


def full_talks(
    platform: DataFrame, watch_next: DataFrame, related_videos: DataFrame
) -> DataFrame:
    """Enrich each platform row with its watch-next slug and a struct of site and video counts."""
    recommendations = watch_next.select(
        "slug", F.col("watch_next.slug").alias("watch_next")
    )
    counts = F.struct(
        *parse_video_counts("yt_statistics"),
        F.col("site_views").alias("viewCount_site"),
    )
    return (
        left_join_all(
            platform, [get_site_views(related_videos)], recommendations, "slug"
        )
        .withColumn("statistics", counts)
        .drop("related", "yt_title", "yt_snippet", "yt_statistics", "site_views")
    )


def count_unparseable_values(
    platform: DataFrame, related_videos: DataFrame
) -> DataFrame:
    """Return one row with the number of non-null video and site counts that fail to parse."""
    video_error_counts = [
        F.count_if(is_unparseable_count(f"yt_statistics.{name}"))
        for name in STATISTICS.fieldNames()
    ]
    site_error_count = related_videos.agg(
        F.count_if(is_unparseable_count("viewedCount"))
    )
    return platform.agg(
        sum(video_error_counts).alias("unreadable_video_counts")
    ).withColumn("unreadable_site_counts", site_error_count.scalar())
