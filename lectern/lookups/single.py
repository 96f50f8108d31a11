"""Single lookups against the talk collection. Search results are ordered by slug."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.patterns import (
    BACKTRACKING_RISK_PATTERN,
    found_in,
    quote_pattern,
    safely_found_in,
)
from lectern.sources.inputs import read_input
from lectern.sources.tables import TALKS

DEFAULT_LIMIT = 5
DEFAULT_TAG_LIMIT = 10

# Fields searched and returned by each search type.
SPEAKER_SEARCH_FIELDS = ("speakers",)
KEYWORD_SEARCH_FIELDS = ("title", "description")
TAG_RESULT_FIELDS = ("title", "speakers", "url", "tags", "duration")
SPEAKER_RESULT_FIELDS = ("title", "speakers", "url", "publishedAt")
KEYWORD_RESULT_FIELDS = ("title", "speakers", "url", "description")


def with_tag(talks: DataFrame, tag: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Return talks with the given tag. Only the argument is lowercased, not the stored tags."""
    return _select_first_matches(
        talks, F.array_contains("tags", F.lower(F.lit(tag))), TAG_RESULT_FIELDS, limit
    )


def with_speaker(
    talks: DataFrame, pattern: str, limit: int = DEFAULT_LIMIT, literal: bool = False
) -> DataFrame:
    """Return talks whose speakers match the regex or ``literal`` text, ignoring case."""
    return _select_first_matches(
        talks,
        _build_match_condition(pattern, literal, SPEAKER_SEARCH_FIELDS),
        SPEAKER_RESULT_FIELDS,
        limit,
    )


def with_keyword(
    talks: DataFrame, pattern: str, limit: int = DEFAULT_LIMIT, literal: bool = False
) -> DataFrame:
    """Return talks whose title or description matches the regex or ``literal`` text."""
    return _select_first_matches(
        talks,
        _build_match_condition(pattern, literal, KEYWORD_SEARCH_FIELDS),
        KEYWORD_RESULT_FIELDS,
        limit,
    )


def get_talk_by_slug(talks: DataFrame, slug: str) -> DataFrame:
    """Return the talk with this exact slug, without ``_id``, or an empty DataFrame if not found."""
    return talks.filter(F.col("slug") == slug).drop("_id")


def get_top_tags(talks: DataFrame, limit: int = DEFAULT_TAG_LIMIT) -> DataFrame:
    """Return the most frequent tags, counting duplicates and nulls and breaking ties by tag."""
    counts = talks.select(F.explode("tags").alias("tag")).groupBy("tag").count()
    return counts.orderBy(F.desc("count"), "tag").limit(max(limit, 0))


def search_by_tag(
    spark: SparkSession, data_dir: str, tag: str = "feminism", limit: int = 3
) -> DataFrame:
    """Return the first talks with the given tag."""
    return with_tag(read_input(spark, data_dir, TALKS), tag, limit)


def search_by_speaker(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "élvane tormiquel",
    limit: int = DEFAULT_LIMIT,
    literal: bool = False,
) -> DataFrame:
    """Return the first talks whose speakers match a pattern, ignoring case."""
    return with_speaker(read_input(spark, data_dir, TALKS), pattern, limit, literal)


def search_by_keyword(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "écolume|tidal (clock|garden)",
    limit: int = DEFAULT_LIMIT,
    literal: bool = False,
) -> DataFrame:
    """Return the first talks whose title or description matches a pattern, ignoring case."""
    return with_keyword(read_input(spark, data_dir, TALKS), pattern, limit, literal)


def get_talk(
    spark: SparkSession, data_dir: str, slug: str = "elvane_tormiquel_the_tidal_clock_1"
) -> DataFrame:
    """Return the full record of the talk with the given slug."""
    return get_talk_by_slug(read_input(spark, data_dir, TALKS), slug)


def top_tags(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_TAG_LIMIT
) -> DataFrame:
    """Return the most frequent tags in the catalogue."""
    return get_top_tags(read_input(spark, data_dir, TALKS), limit)


def collection_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the talks available to the lookup service."""
    return read_input(spark, data_dir, TALKS).agg(F.count("*").alias("total_talks"))


def _build_match_condition(
    pattern: str, literal: bool, fields: Sequence[str]
) -> Column:
    if literal or not re.search(BACKTRACKING_RISK_PATTERN, pattern):
        return found_in(F.lit(quote_pattern(pattern) if literal else pattern), *fields)
    pattern_error = F.raise_error(
        f"The pattern is invalid or takes too long: {pattern}"
    )
    return F.coalesce(safely_found_in(F.lit(pattern), *fields), pattern_error)


def _select_first_matches(
    talks: DataFrame, condition: Column, fields: Sequence[str], limit: int
) -> DataFrame:
    return talks.filter(condition).orderBy("slug").limit(max(limit, 0)).select(*fields)
