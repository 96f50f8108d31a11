"""Audience metrics, top tags and career timelines for each registered speaker.

A talk is attributed to every speaker whose name appears in its credit. Joint talks count in full
for each speaker.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.audience.views import read_audience, get_site_views, total_views
from lectern.functions.lists import clean_tags
from lectern.functions.values import as_date
from lectern.operators.ranking import ordered_scan, top_k
from lectern.sources.inputs import read_input, read_inputs
from lectern.sources.tables import RELATED_VIDEOS, SPEAKER_NAMES, TALKS
from lectern.speakers.credits import match_talks_to_speakers


def aggregate_speaker_audience(
    speaker_names: DataFrame, audience: DataFrame
) -> DataFrame:
    """Sum the ``build_talk_audience`` metrics per speaker and find their most viewed talk."""
    metric_cols = ("site_views", "platform_views", "likes", "comments")
    return (
        match_talks_to_speakers(speaker_names, audience)
        .groupBy("speaker")
        .agg(
            F.count("*").alias("talk_count"),
            *[F.sum(name).alias(name) for name in metric_cols],
            F.min_by("slug", F.struct(-total_views(), "slug")).alias("best_slug"),
        )
    )


def rank_speakers_per_year(
    speaker_names: DataFrame, audience: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` speakers by total views of each year's talks, breaking ties by name."""
    totals = (
        match_talks_to_speakers(speaker_names, audience.dropna(subset=["year"]))
        .groupBy("year", "speaker")
        .agg(
            F.count("*").alias("talk_count"), F.sum(total_views()).alias("total_views")
        )
    )
    return top_k(totals, ["year"], [F.desc("total_views"), "speaker"], k).select(
        "year", "position", "speaker", "talk_count", "total_views"
    )


def get_top_tags_per_speaker(
    speaker_names: DataFrame, talks: DataFrame, k: int = 3
) -> DataFrame:
    """Return each speaker's ``k`` most frequent tags and the share of their talks with each tag."""
    # Add an empty sentinel tag to every talk. Its count is the speaker's total, so it ranks first.
    tags = F.array_prepend(clean_tags("tags"), "")
    tag_counts = (
        match_talks_to_speakers(speaker_names, talks)
        .select("speaker", F.explode(tags).alias("tag"))
        .groupBy("speaker", "tag")
        .agg(F.count("*").alias("tagged_talks"))
    )
    total_talks = F.max("tagged_talks").over(Window.partitionBy("speaker"))
    return (
        top_k(tag_counts, ["speaker"], [F.desc("tagged_talks"), "tag"], k + 1)
        .select(
            "speaker",
            (F.col("position") - 1).alias("position"),
            "tag",
            "tagged_talks",
            (F.col("tagged_talks") / total_talks).alias("share"),
        )
        .filter(F.col("position") > 0)
    )


def build_career_timelines(
    speaker_names: DataFrame, talks: DataFrame, related_videos: DataFrame
) -> DataFrame:
    """Number each speaker's dated talks, with days since the previous and cumulative site views."""
    dated_talks = (
        talks.select("slug", "speakers", as_date("publishedAt").alias("published_date"))
        .dropna(subset=["published_date"])
        .join(get_site_views(related_videos), "slug", "left")
    )
    return ordered_scan(
        match_talks_to_speakers(speaker_names, dated_talks).drop("speakers"),
        ["speaker"],
        ["published_date", "slug"],
        sums={"talk_no": F.lit(1), "running_views": F.col("site_views")},
        previous={"previous_date": F.col("published_date")},
    ).select(
        "speaker",
        F.col("talk_no").cast("int"),
        "slug",
        "published_date",
        F.datediff("published_date", "previous_date").alias("days_since_previous"),
        "site_views",
        "running_views",
    )


def speaker_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each speaker's views, likes and comments, and find their most viewed talk."""
    speaker_names = read_input(spark, data_dir, SPEAKER_NAMES)
    return aggregate_speaker_audience(speaker_names, read_audience(spark, data_dir))


def speaker_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten speakers per year by combined site and platform views."""
    speaker_names = read_input(spark, data_dir, SPEAKER_NAMES)
    return rank_speakers_per_year(speaker_names, read_audience(spark, data_dir))


def speaker_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each speaker's three most frequent tags."""
    return get_top_tags_per_speaker(*read_inputs(spark, data_dir, SPEAKER_NAMES, TALKS))


def speaker_career(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a timeline of each speaker's talks with cumulative site views."""
    return build_career_timelines(
        *read_inputs(spark, data_dir, SPEAKER_NAMES, TALKS, RELATED_VIDEOS)
    )
