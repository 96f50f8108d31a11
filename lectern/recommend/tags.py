"""Recommendations based on tag overlap between talks.

The score of two talks is the dot product of their tag counts, so duplicate tags add weight. Tags
are matched exactly and frequent tags are not filtered out. Ties are broken by the smallest slug.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.lists import to_sorted_set
from lectern.operators.joins import skew_join
from lectern.operators.overlap import EXACT, Effort, best_partners, overlapping_pairs
from lectern.operators.pairs import explode_pairs
from lectern.operators.ranking import first_per_group
from lectern.sources.inputs import read_input
from lectern.sources.tables import TALKS

# Keep searching only where a higher score is possible, not to break ties by the smallest slug.
APPROXIMATE = Effort(settles_ties=False)


def recommend_by_tags(
    talks: DataFrame, distinct_tags: bool = False, effort: Effort = EXACT
) -> DataFrame:
    """Return the ``watch_next`` slug and its ``score`` for each talk that shares a tag.

    With ``distinct_tags``, each talk's tags are deduplicated before scoring.
    """
    tags = F.array_distinct("tags") if distinct_tags else F.col("tags")
    best_matches = best_partners(_to_token_items(talks, tags), effort=effort)
    return best_matches.select("item", "partner", "shared").toDF(
        "slug", "watch_next", "score"
    )


def recommend_from_candidates(talks: DataFrame, candidates: DataFrame) -> DataFrame:
    """Like ``recommend_by_tags``, but choose from ``candidates``, excluding self-matches."""
    query_items, candidate_items = (
        _to_token_items(df, F.col("tags")) for df in (talks, candidates)
    )
    matches = best_partners(query_items, among=candidate_items, others_only=True)
    best_matches = first_per_group(matches, ["item"], [F.desc("shared"), "partner"])
    return best_matches.select("item", "partner", "shared").toDF(
        "slug", "watch_next", "score"
    )


def find_similar_talks(talks: DataFrame, k: int = 5) -> DataFrame:
    """Return each talk's top ``k`` matches by Jaccard similarity of their tag sets."""
    return best_partners(
        _to_token_items(talks, F.array_distinct("tags")), k, jaccard=True
    ).select(
        F.col("item").alias("slug"),
        "position",
        F.col("partner").alias("similar_slug"),
        F.col("shared").cast("int"),
        F.col("score").alias("similarity"),
    )


def find_overlapping_pairs(talks: DataFrame, min_score: int = 4) -> DataFrame:
    """Return all talk pairs that score at least ``min_score``, with the smaller slug first."""
    pairs = overlapping_pairs(_to_token_items(talks, F.col("tags")), min_score)
    return pairs.toDF("slug_a", "slug_b", "shared")


def compute_tag_cooccurrence(talks: DataFrame, min_talks: int = 3) -> DataFrame:
    """Return tag pairs on at least ``min_talks`` talks, with ``lift`` (observed / expected)."""
    tag_sets = talks.select(to_sorted_set("tags").alias("tags")).filter(
        F.size("tags") > 0
    )
    tag_counts = tag_sets.select(F.explode("tags").alias("tag")).groupBy("tag").count()
    frequent_tags = tag_counts.filter(F.col("count") >= min_talks)
    pairs = (
        explode_pairs(tag_sets, "tags", "tag_a", "tag_b")
        .groupBy("tag_a", "tag_b")
        .agg(F.count("*").alias("talks_both"))
        .filter(F.col("talks_both") >= min_talks)
    )
    for side in "ab":
        pairs = skew_join(
            pairs, frequent_tags.toDF(f"tag_{side}", f"talks_{side}"), f"tag_{side}"
        )
    num_tagged = tag_sets.agg(F.count("*").cast("double")).scalar()
    lift = (
        F.col("talks_both")
        * num_tagged
        / (F.col("talks_a").cast("double") * F.col("talks_b"))
    )
    return pairs.select("tag_a", "tag_b", "talks_both", lift.alias("lift"))


def approx_watch_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a top-scoring next talk, skipping the cost of exact tie-breaking."""
    return recommend_by_tags(read_input(spark, data_dir, TALKS), effort=APPROXIMATE)


def similar_talks(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """List ``k`` similar talks per talk, normalized so that heavily tagged ones rank no higher."""
    return find_similar_talks(read_input(spark, data_dir, TALKS), k)


def shared_tag_pairs(
    spark: SparkSession, data_dir: str, min_score: int = 4
) -> DataFrame:
    """List the talk pairs whose tag overlap score is at least ``min_score``."""
    return find_overlapping_pairs(read_input(spark, data_dir, TALKS), min_score)


def tag_cooccurrence(
    spark: SparkSession, data_dir: str, min_talks: int = 3
) -> DataFrame:
    """Find co-occurring tags to suggest as related topics."""
    return compute_tag_cooccurrence(read_input(spark, data_dir, TALKS), min_talks)


def _to_token_items(talks: DataFrame, tags: Column) -> DataFrame:
    return talks.select(F.col("slug").alias("item"), tags.alias("tokens"))
