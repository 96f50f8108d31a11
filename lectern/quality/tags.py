"""Detect unnormalized tags that tag search fails to match."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.lists import to_sorted_set
from lectern.sources.inputs import read_input
from lectern.sources.tables import TALKS


def find_unnormalized_tags(talks: DataFrame) -> DataFrame:
    """Return tags that are not lowercase and trimmed, with their normalized form and talk count.

    ``hidden_talks`` counts the talks that lack the normalized tag, so a search for it misses them.
    """
    return (
        talks.select(to_sorted_set("tags").alias("tags"))
        .withColumn("tag", F.explode("tags"))
        .withColumn("clean_tag", F.lower(F.trim("tag")))
        .filter(F.col("tag") != F.col("clean_tag"))
        .groupBy("tag", "clean_tag")
        .agg(
            F.count("*").alias("talk_count"),
            F.count_if(~F.array_contains("tags", F.col("clean_tag"))).alias(
                "hidden_talks"
            ),
        )
    )


def unsearchable_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tags that editors should normalize and how many talks tag search misses for each."""
    return find_unnormalized_tags(read_input(spark, data_dir, TALKS))
