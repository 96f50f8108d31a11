"""Groups of talks in the link graph. Each group is identified by its smallest slug."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.lists import to_sorted_set
from lectern.graph.links import (
    build_undirected_edges,
    build_talk_links,
    build_talk_nodes,
)
from lectern.operators.communities import find_communities
from lectern.operators.components import connected_components, assign_group_names
from lectern.operators.joins import skew_join
from lectern.sources.inputs import read_inputs
from lectern.sources.scratch import materialize
from lectern.sources.tables import RELATED_VIDEOS, TALKS

# Tags on more than this fraction of talks are too general to seed a community.
MAX_TOPIC_SHARE = 0.05


def find_mutual_components(talks: DataFrame, related_videos: DataFrame) -> DataFrame:
    """Return each slug with its connected component in the graph of mutual links."""
    edges = build_undirected_edges(build_talk_links(talks, related_videos))
    mutual_edges = materialize(
        edges.filter(F.col("forth") & F.col("back")).select("source", "target")
    )
    groups = assign_group_names(
        build_talk_nodes(talks), connected_components(mutual_edges)
    )
    return groups.toDF("slug", "group_slug", "group_size")


def detect_communities(
    talks: DataFrame,
    related_videos: DataFrame,
    max_topic_share: float = MAX_TOPIC_SHARE,
) -> DataFrame:
    """Return each slug with its community, treating links as undirected edges.

    Communities are seeded with each talk's most frequent tag, ignoring tags on more than
    ``max_topic_share`` of the talks. After initialization, only the links affect the assignment.
    """
    edges = build_undirected_edges(build_talk_links(talks, related_videos)).select(
        "source", "target"
    )
    communities = find_communities(edges, _get_topic_hints(talks, max_topic_share))
    groups = assign_group_names(build_talk_nodes(talks), communities)
    return groups.toDF("slug", "community", "community_size")


def mutual_link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group mutually linked talks so they can be offered as a series."""
    return find_mutual_components(*read_inputs(spark, data_dir, TALKS, RELATED_VIDEOS))


def related_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the catalogue into densely linked communities with few links between them."""
    return detect_communities(*read_inputs(spark, data_dir, TALKS, RELATED_VIDEOS))


def _get_topic_hints(talks: DataFrame, max_share: float) -> DataFrame:
    """Return each talk's most frequent tag as ``hint``, ignoring tags above ``max_share``."""
    talk_tags = talks.select(
        F.col("_id").alias("node"), F.explode(to_sorted_set("tags")).alias("tag")
    )
    max_talk_count = talks.agg(F.count("*") * max_share).scalar()
    topics = talk_tags.groupBy("tag").count().filter(F.col("count") <= max_talk_count)
    # Force a sort-merge join: Spark sizes the exploded tags like the talks and would broadcast them.
    return (
        skew_join(talk_tags.hint("merge"), topics, "tag")
        .groupBy("node")
        .agg(F.max_by("tag", F.struct("count", "tag")).alias("hint"))
    )
