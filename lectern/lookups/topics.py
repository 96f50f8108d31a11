"""Talk recommendations and catalogue coverage for searched topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.lookups import log
from lectern.operators.joins import skew_join, ensure_parallelism
from lectern.operators.ranking import top_k, top_k_distinct
from lectern.operators.substrings import find_occurrences
from lectern.sources.inputs import read_inputs
from lectern.sources.tables import LOOKUP_REQUESTS, TALKS

# Fields a topic can match, in descending order of relevance.
MATCH_FIELDS = ["tag", "title", "description"]


def extract_search_topics(requests: DataFrame) -> DataFrame:
    """Return tag and keyword searches with the trimmed, lowercased argument as ``topic``."""
    searches = log.filter_by_tools(requests, log.SEARCH_BY_TAG, log.SEARCH_BY_KEYWORD)
    return searches.withColumn("topic", F.lower(F.trim("argument"))).filter(
        F.col("topic") != ""
    )


def find_topic_matches(topics: DataFrame, talks: DataFrame) -> DataFrame:
    """Return each ``topic`` match in a talk (``slug``), with ``place`` indexing ``MATCH_FIELDS``.

    Topics are literal text, matched exactly against tags and as substrings of title or description.
    """
    search_terms = topics.select(F.col("topic").alias("needle")).distinct()
    tags = talks.select(
        "slug", F.lit(0).alias("place"), F.explode("tags").alias("needle")
    )
    texts = (
        ensure_parallelism(talks.select("slug", *MATCH_FIELDS[1:]), "slug")
        .select("slug", F.posexplode(F.array(*MATCH_FIELDS[1:])).alias("index", "text"))
        .select(
            F.struct("slug", (F.col("index") + 1).alias("place")).alias("text_id"),
            F.lower("text").alias("text"),
        )
    )
    return (
        skew_join(tags, search_terms, "needle")
        .unionByName(
            find_occurrences(search_terms, texts).select("needle", "text_id.*")
        )
        .withColumnRenamed("needle", "topic")
    )


def rank_talks_per_topic(
    requests: DataFrame, talks: DataFrame, k: int = 3
) -> DataFrame:
    """Return the ``k`` most relevant talks for each searched topic, breaking ties by slug."""
    matches = find_topic_matches(extract_search_topics(requests), talks)
    candidates = (
        top_k_distinct(matches, ["topic", "place"], ["slug"], k)
        .groupBy("topic", "slug")
        .agg(F.min("place").alias("place"))
    )
    top_matches = top_k(candidates, ["topic"], ["place", "slug"], k)
    matched_by = F.get(F.lit(MATCH_FIELDS), "place").alias("matched_by")
    return skew_join(top_matches, talks, "slug").select(
        "topic", "position", "slug", "speakers", "title", "url", matched_by
    )


def find_unmatched_topics(requests: DataFrame, talks: DataFrame) -> DataFrame:
    """Return searched topics that match no talk, with their search and distinct client counts."""
    searches = extract_search_topics(requests)
    search_stats = (
        log.deduplicate_requests(searches)
        .groupBy("topic")
        .agg(
            F.count("*").alias("searches"),
            F.count_distinct("client_id").alias("clients"),
            F.max("requested_at").alias("last_searched_at"),
        )
    )
    matched_topics = find_topic_matches(searches, talks).select("topic").distinct()
    return search_stats.join(matched_topics, "topic", "left_anti")


def topic_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to three talks for every topic that was searched by tag or keyword."""
    return rank_talks_per_topic(*read_inputs(spark, data_dir, LOOKUP_REQUESTS, TALKS))


def unanswered_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report searched topics with no matching talk, so organizers can identify coverage gaps."""
    return find_unmatched_topics(*read_inputs(spark, data_dir, LOOKUP_REQUESTS, TALKS))
