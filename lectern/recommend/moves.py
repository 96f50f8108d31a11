"""Compare observed client transitions between talks with the recommendations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.values import MICROS_PER_MINUTE
from lectern.graph.links import extract_links
from lectern.lookups.log import get_talk_requests
from lectern.operators.joins import skew_join
from lectern.operators.ranking import ordered_scan
from lectern.recommend.tags import recommend_by_tags
from lectern.sources.inputs import read_inputs
from lectern.sources.tables import LOOKUP_REQUESTS, RELATED_VIDEOS, TALKS

MAX_GAP_MINUTES = 30


def count_transitions(
    talks: DataFrame, requests: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Count transitions (``moves``) per ``origin`` and ``destination``, both (_id, slug) structs.

    A transition is two consecutive requests by one client for different talks, at most
    ``max_gap_minutes`` apart. Anonymous requests and requests for unknown slugs neither create nor
    interrupt a transition. A high-volume client's requests are scanned across multiple tasks.
    """
    talk_requests = get_talk_requests(requests.dropna(subset=["client_id"]))
    visits = skew_join(talk_requests, talks.select("_id", "slug"), "slug").select(
        "client_id",
        "requested_at",
        "request_id",
        F.struct("_id", "slug").alias("destination"),
    )
    request_micros = F.unix_micros("requested_at")
    lag_columns = {"origin": F.col("destination"), "time_before": request_micros}
    return (
        ordered_scan(
            visits, ["client_id"], ["requested_at", "request_id"], previous=lag_columns
        )
        .filter(F.col("origin.slug") != F.col("destination.slug"))
        .filter(
            request_micros - F.col("time_before") <= max_gap_minutes * MICROS_PER_MINUTE
        )
        .groupBy("origin", "destination")
        .agg(F.count("*").alias("moves"))
    )


def count_predicted_transitions(
    transitions: DataFrame, recommendations: DataFrame, related_videos: DataFrame
) -> DataFrame:
    """Count each origin's transitions to its top destination, recommendation and related talks.

    ``top_next`` is the most frequent destination, with ties broken by the smallest slug.
    """
    edges = transitions.select(
        F.col("origin._id").alias("source"),
        F.col("destination._id").alias("target"),
        "origin.slug",
        F.col("destination.slug").alias("next_slug"),
        F.col("moves").alias("taken"),
    )
    links = extract_links(related_videos).withColumn("is_linked", F.lit(True))
    edges = edges.join(links, ["source", "target"], "left")
    top_destination = F.min(F.struct(-F.col("taken"), "next_slug", "taken"))
    return (
        skew_join(edges, recommendations.select("slug", "watch_next"), "slug", "left")
        .groupBy("slug")
        .agg(
            F.sum("taken").alias("moves"),
            top_destination["next_slug"].alias("top_next"),
            top_destination["taken"].alias("to_top_next"),
            F.min("watch_next").alias("watch_next"),
            _sum_transitions_where(F.col("next_slug") == F.col("watch_next")).alias(
                "to_watch_next"
            ),
            _sum_transitions_where(F.col("is_linked")).alias("to_related"),
        )
    )


def next_talk_moves(
    spark: SparkSession, data_dir: str, max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Report which talk clients open after each talk and how often recommendations predict it."""
    talks, requests, related = read_inputs(
        spark, data_dir, TALKS, LOOKUP_REQUESTS, RELATED_VIDEOS
    )
    transitions = count_transitions(talks, requests, max_gap_minutes)
    return count_predicted_transitions(transitions, recommend_by_tags(talks), related)


def _sum_transitions_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("taken")).otherwise(0))
