"""Publish a new delivery of talks to the serving collections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.documents.jobs import SPEAKER_TALKS, WATCH_NEXT
from lectern.functions.lists import collect_sorted_list
from lectern.merges.register import sync_speaker_names
from lectern.merges.talks import build_delivered_documents, store_merged_talks
from lectern.operators.joins import skew_join
from lectern.plans.resumable import run_jobs
from lectern.sources.inputs import read_checked_inputs, overlay_store
from lectern.sources.scratch import discard, materialize
from lectern.sources.store import Store
from lectern.sources.tables import (
    SPEAKER_NAMES,
    TALK,
    TALK_DETAILS,
    TALK_LIST,
    TALK_TAGS,
    TALKS,
    Table,
    build_struct,
)

REJECTED_TALKS = Table("rejected_talks", build_struct(*TALK, "reason"))

MISSING_ID = "missing_id"
MISSING_SLUG = "missing_slug"
SLUG_OF_STORED_TALK = "slug_of_stored_talk"
SLUG_DELIVERED_TWICE = "slug_delivered_twice"
REASONS = (MISSING_ID, MISSING_SLUG, SLUG_OF_STORED_TALK, SLUG_DELIVERED_TWICE)


def find_slug_conflicts(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return ``_id`` and ``reason`` for each delivered talk with a missing or conflicting slug.

    A stored talk still owns its current slug even if the delivery assigns it a different one.
    A new slug goes to the smallest id delivered with it.
    """
    all_slugs = stored.select("slug", F.lit(False).alias("is_new"), "_id").union(
        delivered.select("slug", F.lit(True), "_id")
    )
    owners = all_slugs.groupBy("slug").agg(
        F.min(F.struct("is_new", "_id")).alias("owner")
    )
    has_conflict = F.col("owner._id") != F.col("_id")
    reason = (
        F.when(F.col("slug").isNull(), MISSING_SLUG)
        .when(has_conflict & F.col("owner.is_new"), SLUG_DELIVERED_TWICE)
        .when(has_conflict, SLUG_OF_STORED_TALK)
    )
    with_owners = skew_join(delivered.select("_id", "slug"), owners, "slug", "left")
    return with_owners.select("_id", reason.alias("reason")).dropna(subset=["reason"])


def build_rejected_talks(
    talk_list: DataFrame, delivered: DataFrame, conflicts: DataFrame
) -> DataFrame:
    """Return talks with slug conflicts and talk list rows with null ids, with rejection reasons."""
    without_id = talk_list.filter(F.col("id").isNull()).withColumnRenamed("id", "_id")
    return delivered.join(conflicts, "_id").unionByName(
        without_id.withColumn("reason", F.lit(MISSING_ID)), allowMissingColumns=True
    )


def build_served_talks(
    merged: DataFrame, watch_next: DataFrame, speakers: DataFrame
) -> DataFrame:
    """Return each merged talk with its merge action, watch-next slug and speakers that list it."""
    speakers_by_slug = (
        speakers.select("speaker", F.explode("talks.slug").alias("slug"))
        .groupBy("slug")
        .agg(collect_sorted_list("speaker").alias("listed_under"))
    )
    return (
        merged.join(
            watch_next.select("_id", F.col("watch_next.slug").alias("watch_next")),
            "_id",
        )
        .join(speakers_by_slug, "slug", "left")
        .withColumn("listed_under", F.coalesce("listed_under", F.array()))
        .select("_id", "slug", "title", "action", "watch_next", "listed_under")
    )


def publish_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a delivery's valid talks, add new speaker names and rebuild the serving collections.

    The first run seeds ``output_dir`` with the input talks and speaker registry; later runs merge
    into those. Talks with a missing id or a missing or conflicting slug are skipped and written to
    ``rejected_talks``, whose manifest counts them by reason. A slug freed by one delivery can be
    reused in the next. Each collection is committed atomically; rerun the job if it stops between
    commits.
    """
    talks, talk_list, details, tags, _ = read_checked_inputs(
        spark, data_dir, TALKS, TALK_LIST, TALK_DETAILS, TALK_TAGS, SPEAKER_NAMES
    )
    store = Store(spark, output_dir)
    stored = store.read_or_seed(TALKS, talks)
    delivered = materialize(
        build_delivered_documents(talk_list, details, tags), compact=True
    )
    conflicts = materialize(find_slug_conflicts(stored, delivered))
    rejected = build_rejected_talks(talk_list, delivered, conflicts)
    reason_counts = [
        F.count_if(F.col("reason") == reason).alias(reason) for reason in REASONS
    ]
    store.replace(REJECTED_TALKS, rejected, rejected.agg(*reason_counts))
    merged = store_merged_talks(
        store, stored, delivered.join(conflicts, "_id", "left_anti")
    )
    discard(delivered, conflicts)

    merged_dir = overlay_store(store, data_dir)
    sync_speaker_names(spark, merged_dir, store.root)
    run_jobs(spark, merged_dir, store, [WATCH_NEXT, SPEAKER_TALKS])
    return build_served_talks(
        merged, store.read(WATCH_NEXT.collection), store.read(SPEAKER_TALKS.collection)
    )
