"""Build one nested document per speaker.

A document contains all of a speaker's talks, so its size grows with their talk count. Talks are
joined as flat rows and nested only in the final step. Use ``talk_pages`` when a speaker has too
many talks to fit in one row; pages support the same enrichment as unpaginated documents.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.audience.views import get_site_views
from lectern.documents.collections import ENRICHED_FIELDS, TALK_SUMMARY
from lectern.documents.talks import parse_video_counts
from lectern.functions.lists import collect_sorted_list
from lectern.functions.text import NAME_SEPARATOR
from lectern.operators.joins import left_join_all, left_join_many
from lectern.operators.ranking import ordered_scan
from lectern.speakers.credits import match_talks_to_speakers

TALKS_PER_PAGE = 50


def solo_entries(register: DataFrame) -> DataFrame:
    """Return single-speaker registry entries: those with no comma, plus sign or whole word "and"."""
    return register.filter(~F.col("speakers").rlike(NAME_SEPARATOR))


def talk_lists(
    register: DataFrame, talks: DataFrame, whole_word: bool = False
) -> DataFrame:
    """Collect each registered speaker's talks, sorted by slug, omitting speakers with no talks."""
    return (
        match_talks_to_speakers(register, talks, whole_word)
        .groupBy("speaker")
        .agg(collect_sorted_list(F.struct(*TALK_SUMMARY.fieldNames())).alias("talks"))
    )


def talk_pages(
    register: DataFrame, talks: DataFrame, page_size: int = TALKS_PER_PAGE
) -> DataFrame:
    """Collect talks as in ``talk_lists``, in zero-indexed pages of at most ``page_size`` talks."""
    fields = TALK_SUMMARY.fieldNames()
    speaker_talks = match_talks_to_speakers(register, talks).select("speaker", *fields)
    page_no = F.floor((F.col("talk_no") - 1) / page_size).cast("int")
    return (
        ordered_scan(speaker_talks, ["speaker"], ["slug"], sums={"talk_no": F.lit(1)})
        .groupBy("speaker", page_no.alias("page_no"))
        .agg(collect_sorted_list(F.struct(*fields)).alias("talks"))
    )


def with_video_statistics(speakers: DataFrame, platform: DataFrame) -> DataFrame:
    """Add raw video statistics to nested talks, repeating each talk per matching platform row."""
    talks = left_join_many(
        _explode_talks(speakers), _select_video_stats(platform), "slug"
    )
    return _nest_talks(talks, speakers, "yt_statistics")


def full_speakers(
    speakers: DataFrame, platform: DataFrame, related_videos: DataFrame
) -> DataFrame:
    """Add a struct of site and video counts to each talk in the speaker documents."""
    counts = F.struct(
        F.col("site_views").alias("viewCount_site"),
        *parse_video_counts("yt_statistics")
    )
    views = get_site_views(related_videos)
    talks = left_join_all(
        _explode_talks(speakers), [views], _select_video_stats(platform), "slug"
    )
    return _nest_talks(talks.withColumn("statistics", counts), speakers, "statistics")


def _explode_talks(speakers: DataFrame) -> DataFrame:
    return speakers.select("*", F.inline("talks")).drop("talks")


def _select_video_stats(platform: DataFrame) -> DataFrame:
    return platform.select("slug", "yt_statistics")


def _nest_talks(talks: DataFrame, speakers: DataFrame, stats_col: str) -> DataFrame:
    """Collect talks into an array per document or page, sorted by slug and then ``stats_col``."""
    entry = F.struct("slug", F.struct(*ENRICHED_FIELDS, stats_col).alias("talk"))
    group_keys = speakers.drop("talks").columns
    return talks.groupBy(group_keys).agg(
        collect_sorted_list(entry)["talk"].alias("talks")
    )
