"""Incremental updates to the stored watch-next recommendations for newly delivered talks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.documents.talks import collect_per_talk
from lectern.functions.values import or_zero
from lectern.operators.joins import skew_join
from lectern.recommend.tags import recommend_from_candidates, recommend_by_tags
from lectern.session import run_concurrently
from lectern.sources.inputs import compute_input_fingerprint, read_inputs
from lectern.sources.scratch import materialize
from lectern.sources.store import Store
from lectern.sources.tables import (
    LONG,
    TALK_LIST,
    TALK_TAGS,
    TALKS,
    Table,
    build_struct,
)

RECOMMENDATION = build_struct("slug", "watch_next", score=LONG)
# Base recommendations cover only the stored talks; current ones also include the delivered talks.
BASE_RECOMMENDATIONS = Table("watch_next_base_choices", RECOMMENDATION)
CURRENT_RECOMMENDATIONS = Table("watch_next_choices", RECOMMENDATION)


def find_new_talks(
    stored: DataFrame, talk_list: DataFrame, tags: DataFrame
) -> DataFrame:
    """Return the delivered slugs that are not yet stored, each with the tags of its smallest id."""
    delivered = (
        talk_list.dropna(subset=["slug"]).groupBy("slug").agg(F.min("id").alias("id"))
    )
    new_talks = delivered.join(stored, "slug", "left_anti")
    new_talk_tags = skew_join(tags, new_talks.select("id").distinct(), "id")
    return skew_join(
        new_talks, collect_per_talk(new_talk_tags, "tag", "tags"), "id", "left"
    ).drop("id")


def recommend_with_new_talks(stored: DataFrame, new_talks: DataFrame) -> DataFrame:
    """Return every stored and new talk with its best recommendation among pairs with a new talk.

    New talks are scored against all other talks and stored talks only against new ones, so pairs
    of stored talks are never rescored.
    """
    stored, new_talks = stored.select("slug", "tags"), materialize(new_talks)
    all_talks = stored.withColumn("is_new", F.lit(False)).union(
        new_talks.select("*", F.lit(True))
    )
    new_talk_recs, stored_talk_recs = run_concurrently(
        stored.sparkSession,
        lambda: recommend_from_candidates(new_talks, stored.union(new_talks)),
        lambda: recommend_from_candidates(stored, new_talks),
    )
    return all_talks.join(new_talk_recs.union(stored_talk_recs), "slug", "left")


def filter_changed_recommendations(
    candidate_recs: DataFrame, base_recs: DataFrame
) -> DataFrame:
    """Keep candidates that belong to a new talk or outrank a stored talk's base recommendation."""
    score_delta = F.col("score") - or_zero("previous_score")
    wins_tiebreak = (score_delta == 0) & (F.col("watch_next") < F.col("previous_next"))
    should_update = F.col("is_new") | (score_delta > 0) | wins_tiebreak
    return (
        candidate_recs.join(
            base_recs.toDF("slug", "previous_next", "previous_score"), "slug", "left"
        )
        .filter(should_update)
        .select("slug", "is_new", "previous_next", "watch_next", "score")
    )


def refresh_watch_next(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the watch-next recommendations for newly delivered talks, and return the changes.

    Base recommendations are computed once and reused until the stored talks change.
    """
    talks, talk_list, tags = read_inputs(spark, data_dir, TALKS, TALK_LIST, TALK_TAGS)
    store = Store(spark, output_dir)
    fingerprints = {TALKS.name: compute_input_fingerprint(spark, data_dir, TALKS)}

    def load_or_build_base_recs() -> DataFrame:
        if not store.is_built_from(BASE_RECOMMENDATIONS, fingerprints):
            store.replace(
                BASE_RECOMMENDATIONS, recommend_by_tags(talks), built_from=fingerprints
            )
        return store.read(BASE_RECOMMENDATIONS)

    new_talks = find_new_talks(talks, talk_list, tags)
    base_recs, candidate_recs = run_concurrently(
        spark,
        load_or_build_base_recs,
        lambda: recommend_with_new_talks(talks, new_talks),
    )
    changes = materialize(filter_changed_recommendations(candidate_recs, base_recs))
    updates = changes.dropna(subset=["watch_next"]).select(
        CURRENT_RECOMMENDATIONS.columns
    )
    store.replace(
        CURRENT_RECOMMENDATIONS,
        base_recs.join(changes, "slug", "left_anti").unionByName(updates),
    )
    return changes
