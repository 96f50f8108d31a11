"""Centrality, reachability and cycle analysis for related links and autoplay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.audience.views import get_site_views
from lectern.graph.links import build_talk_links, build_talk_nodes
from lectern.operators.chains import find_roots
from lectern.operators.joins import skew_join
from lectern.operators.pagerank import pagerank
from lectern.operators.paths import find_nearest_origins
from lectern.recommend.tags import recommend_by_tags
from lectern.sources.inputs import read_input, read_inputs
from lectern.sources.scratch import materialize
from lectern.sources.tables import RELATED_VIDEOS, TALKS

POPULAR_VIEWS_THRESHOLD = 1_000_000


def compute_centrality(talks: DataFrame, related_videos: DataFrame) -> DataFrame:
    """Return each slug with its PageRank ``score``. The scores sum to 1."""
    nodes = build_talk_nodes(talks)
    scores = pagerank(nodes, build_talk_links(talks, related_videos))
    return nodes.join(scores, "node").select(F.col("name").alias("slug"), "score")


def compute_distance_from_popular(
    talks: DataFrame,
    related_videos: DataFrame,
    popular_views: int = POPULAR_VIEWS_THRESHOLD,
) -> DataFrame:
    """Return each slug's nearest popular talk and hop count from it, or nulls if unreachable."""
    nodes = build_talk_nodes(talks).withColumnRenamed("name", "slug")
    popular_talks = get_site_views(related_videos).filter(
        F.col("site_views") >= popular_views
    )
    origins = nodes.join(popular_talks, "slug").withColumnRenamed("slug", "origin")
    distances = find_nearest_origins(build_talk_links(talks, related_videos), origins)
    return nodes.join(distances, "node", "left").select(
        "slug", "hops", F.col("origin").alias("from_slug")
    )


def find_autoplay_cycles(talks: DataFrame) -> DataFrame:
    """For each talk with a successor, return the cycle autoplay ends in and the steps to reach it.

    Scores are symmetric and ties are broken by smallest slug, so every cycle is a pair of talks
    that recommend each other. With those talks as roots, the recommendations form a forest.
    """
    successors = materialize(
        recommend_by_tags(talks).drop("score").toDF("node", "next")
    )
    is_in_cycle = F.col("after_next") == F.col("node")
    forest = skew_join(
        successors, successors.toDF("next", "after_next"), "next"
    ).select(
        "node",
        F.when(is_in_cycle, F.col("node")).otherwise(F.col("next")).alias("parent"),
    )
    talk_cycles = skew_join(
        find_roots(forest), successors.toDF("root", "partner"), "root"
    ).select(
        F.col("node").alias("slug"),
        F.col("steps").alias("steps_to_loop"),
        F.least("root", "partner").alias("loop_slug"),
    )
    talk_counts = talk_cycles.groupBy("loop_slug").agg(
        F.count("*").alias("trapped_talks")
    )
    return skew_join(talk_cycles, talk_counts, "loop_slug").select(
        *talk_cycles.columns, "trapped_talks"
    )


def related_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each talk by how likely a viewer who follows related links is to land on it."""
    return compute_centrality(*read_inputs(spark, data_dir, TALKS, RELATED_VIDEOS))


def clicks_from_popular(
    spark: SparkSession, data_dir: str, popular_views: int = POPULAR_VIEWS_THRESHOLD
) -> DataFrame:
    """Compute each talk's click distance from a popular talk to find hard-to-discover talks."""
    talks, related_videos = read_inputs(spark, data_dir, TALKS, RELATED_VIDEOS)
    return compute_distance_from_popular(talks, related_videos, popular_views)


def watch_next_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cycle that autoplay eventually enters from each starting talk."""
    return find_autoplay_cycles(read_input(spark, data_dir, TALKS))
