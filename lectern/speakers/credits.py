"""Match names from the speaker register against talk credits and descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.text import is_blank
from lectern.operators.joins import skew_join, ensure_parallelism
from lectern.operators.substrings import find_occurrences
from lectern.sources.inputs import read_inputs
from lectern.sources.tables import SPEAKER_NAMES, TALKS


def match_talks_to_speakers(
    speaker_names: DataFrame, talks: DataFrame, whole_word: bool = False
) -> DataFrame:
    """Return one row per talk and registered name in its credit, adding a ``speaker`` column.

    Names are matched as literal substrings, so "Zuvo" matches "Zuvoli" unless ``whole_word`` is
    set. Blank names are excluded because they would match almost every credit.
    """
    credits = talks.select(F.col("speakers").alias("text_id")).distinct()
    texts = credits.withColumn("text", F.col("text_id"))
    matches = find_occurrences(
        _get_distinct_names(speaker_names), texts, whole_word
    ).distinct()
    return skew_join(talks, matches.toDF("speakers", "speaker"), "speakers")


def count_mentions_by_others(speaker_names: DataFrame, talks: DataFrame) -> DataFrame:
    """Count mentions of each registered name per talk description, excluding their own talks."""
    descriptions = ensure_parallelism(
        talks.select("slug", "speakers", "description"), "slug"
    ).select(
        F.struct("slug", "speakers").alias("text_id"),
        F.col("description").alias("text"),
    )
    is_own_talk = F.contains(F.coalesce("text_id.speakers", F.lit("")), "needle")
    return (
        find_occurrences(
            _get_distinct_names(speaker_names), descriptions, whole_word=True
        )
        .filter(~is_own_talk)
        .groupBy(F.col("needle").alias("speaker"), "text_id.slug")
        .agg(F.count("*").alias("mentions"))
    )


def speaker_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each registered name to every talk whose credit contains it, one row per match."""
    return _build_credit_rows(
        *read_inputs(spark, data_dir, SPEAKER_NAMES, TALKS), whole_word=False
    )


def speaker_talks_whole_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match names to talks on word boundaries, so a name does not match inside a longer word."""
    return _build_credit_rows(
        *read_inputs(spark, data_dir, SPEAKER_NAMES, TALKS), whole_word=True
    )


def speaker_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find speakers mentioned in the descriptions of other speakers' talks."""
    return count_mentions_by_others(*read_inputs(spark, data_dir, SPEAKER_NAMES, TALKS))


def _get_distinct_names(speaker_names: DataFrame) -> DataFrame:
    return (
        speaker_names.filter(~is_blank("speakers"))
        .select("speakers")
        .distinct()
        .toDF("needle")
    )


def _build_credit_rows(
    speaker_names: DataFrame, talks: DataFrame, whole_word: bool
) -> DataFrame:
    speaker_talks = match_talks_to_speakers(speaker_names, talks, whole_word)
    return speaker_talks.select("speaker", "slug", F.col("speakers").alias("credit"))
