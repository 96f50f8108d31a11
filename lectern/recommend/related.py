"""The related talks that the site itself shows on a talk's page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.audience.views import get_site_views
from lectern.functions.lists import count_equal_pairs, collect_sorted_list
from lectern.functions.values import or_zero
from lectern.graph.links import extract_links
from lectern.operators.joins import skew_join
from lectern.recommend.tags import recommend_by_tags
from lectern.sources.inputs import read_inputs
from lectern.sources.tables import RELATED_VIDEOS, TALKS


def build_related_cards(talks: DataFrame, related_videos: DataFrame) -> DataFrame:
    """Build each talk's related-talk cards, most viewed first, and count its unresolved links."""
    cards = talks.join(get_site_views(related_videos), "slug", "left").select(
        F.col("_id").alias("target"),
        F.struct(
            F.coalesce(-F.col("site_views"), F.lit(1)).alias("order"),
            F.struct("slug", "title", "speakers", "site_views").alias("card"),
        ).alias("entry"),
    )
    cards_per_talk = (
        skew_join(extract_links(related_videos), cards, "target", "left")
        .groupBy(F.col("source").alias("_id"))
        .agg(
            collect_sorted_list("entry")["card"].alias("related"),
            F.count_if(F.col("entry").isNull()).alias("unresolved"),
        )
    )
    return talks.join(cards_per_talk, "_id", "left").select(
        "slug",
        F.coalesce("related", F.array()).alias("related"),
        or_zero("unresolved").alias("unresolved"),
    )


def compare_recommendations_to_links(
    talks: DataFrame, related_videos: DataFrame
) -> DataFrame:
    """Return each tag recommendation, whether the site links to it, and the best link's score."""
    talk_tags = talks.select(
        "_id", "slug", F.coalesce(F.array_compact("tags"), F.array())
    )
    sources = talk_tags.toDF("source", "slug", "tags").join(
        recommend_by_tags(talks), "slug"
    )
    targets = talk_tags.toDF("target", "target_slug", "target_tags")
    links = skew_join(extract_links(related_videos), targets, "target")
    # Add a null-target row per talk so that the inner join keeps talks without links.
    padded_links = links.unionByName(
        talks.select("_id").toDF("source"), allowMissingColumns=True
    )
    link_score = F.when(
        F.col("target").isNotNull(), count_equal_pairs("tags", "target_tags")
    )
    return (
        skew_join(padded_links, sources, "source")
        .groupBy("slug", "watch_next", "score")
        .agg(
            F.count("target").alias("related_count"),
            F.bool_or(F.col("target_slug").eqNullSafe(F.col("watch_next"))).alias(
                "agrees"
            ),
            F.max(link_score).alias("best_related_score"),
        )
    )


def related_talk_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each talk's related ids to display cards, most viewed first."""
    return build_related_cards(*read_inputs(spark, data_dir, TALKS, RELATED_VIDEOS))


def watch_next_vs_related(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tag-based watch-next recommendations with the site's related links."""
    return compare_recommendations_to_links(
        *read_inputs(spark, data_dir, TALKS, RELATED_VIDEOS)
    )
