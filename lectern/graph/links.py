"""The directed graph of links from a talk's page to related talks. Nodes are talk ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators.joins import skew_join
from lectern.sources.inputs import read_inputs
from lectern.sources.tables import RELATED_VIDEOS, TALKS


def extract_links(related_videos: DataFrame) -> DataFrame:
    """Return distinct ``(source, target)`` links without self-loops, including unknown talk ids."""
    links = related_videos.select("id", "related_id").toDF("source", "target")
    return links.filter(F.col("source") != F.col("target")).distinct()


def build_talk_links(talks: DataFrame, related_videos: DataFrame) -> DataFrame:
    """Return the links whose source and target both exist in ``talks``."""
    links = extract_links(related_videos)
    for endpoint in ("target", "source"):
        links = skew_join(links, talks.select(F.col("_id").alias(endpoint)), endpoint)
    return links


def build_undirected_edges(links: DataFrame) -> DataFrame:
    """Return one ``source < target`` edge per pair, with direction flags ``forth`` and ``back``."""
    is_forward = F.col("source") < F.col("target")
    canonical_links = links.select(
        F.least("source", "target").alias("source"),
        F.greatest("source", "target").alias("target"),
        is_forward.alias("ascends"),
    )
    return canonical_links.groupBy("source", "target").agg(
        F.bool_or("ascends").alias("forth"), F.bool_or(~F.col("ascends")).alias("back")
    )


def build_talk_nodes(talks: DataFrame) -> DataFrame:
    """Return each talk's id as ``node`` and its slug as ``name``."""
    return talks.select(F.col("_id").alias("node"), F.col("slug").alias("name"))


def compute_degrees(talks: DataFrame, related_videos: DataFrame) -> DataFrame:
    """Return each talk's out-degree, in-degree and mutual link count."""

    def endpoint_struct(node_col: str, out_col: str, in_col: str) -> Column:
        return F.struct(
            F.col(node_col).alias("_id"),
            F.col(out_col).alias("out"),
            F.col(in_col).alias("in"),
        )

    endpoints = F.array(
        endpoint_struct("source", "forth", "back"),
        endpoint_struct("target", "back", "forth"),
    )
    degrees = (
        build_undirected_edges(build_talk_links(talks, related_videos))
        .select(F.inline(endpoints))
        .groupBy("_id")
        .agg(
            F.count_if("out").alias("links_out"),
            F.count_if("in").alias("links_in"),
            F.count_if(F.col("out") & F.col("in")).alias("mutual_links"),
        )
    )
    return (
        talks.select("_id", "slug").join(degrees, "_id", "left").drop("_id").fillna(0)
    )


def related_link_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each talk's inbound and outbound links to find promoted and unreachable talks."""
    return compute_degrees(*read_inputs(spark, data_dir, TALKS, RELATED_VIDEOS))
