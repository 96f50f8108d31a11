"""Co-speaker pairs and groups, derived from talks that credit multiple speakers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.audience.views import get_site_views
from lectern.functions.text import credited_names
from lectern.functions.values import or_zero
from lectern.operators.components import connected_components, assign_group_names
from lectern.operators.pairs import explode_pairs
from lectern.sources.inputs import read_input, read_inputs
from lectern.sources.tables import RELATED_VIDEOS, TALKS


def find_co_speakers(talks: DataFrame, related_videos: DataFrame) -> DataFrame:
    """Return each pair of co-speakers with the count and total site views of their joint talks."""
    joint_talks = (
        talks.select("slug", credited_names("speakers").alias("names"))
        .filter(F.size("names") > 1)
        .join(get_site_views(related_videos), "slug", "left")
    )
    return (
        explode_pairs(joint_talks, "names", "name_a", "name_b")
        .groupBy("name_a", "name_b")
        .agg(
            F.count("*").alias("joint_talks"),
            F.sum(or_zero("site_views")).alias("site_views"),
        )
    )


def find_co_speaker_groups(talks: DataFrame) -> DataFrame:
    """Return each credited name with the first member and the size of its co-speaker group."""
    # Linking each name to the first in its credit gives the same components as linking all pairs.
    edges = talks.select(credited_names("speakers").alias("names")).select(
        F.get("names", 0).alias("source"), F.explode("names").alias("target")
    )
    nodes = (
        edges.select(F.col("target").alias("node"))
        .distinct()
        .withColumn("name", F.col("node"))
    )
    components = connected_components(edges.filter(F.col("source") != F.col("target")))
    return assign_group_names(nodes, components).toDF("name", "circle", "circle_size")


def co_speaker_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs of speakers who gave talks together, with the site views of those talks."""
    return find_co_speakers(*read_inputs(spark, data_dir, TALKS, RELATED_VIDEOS))


def speaker_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group speakers into the connected components of the co-speaker graph."""
    return find_co_speaker_groups(read_input(spark, data_dir, TALKS))
