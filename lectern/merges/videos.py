"""Upserts of fetched statistics into the stored video records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators.joins import skew_join
from lectern.operators.ranking import last_per_group
from lectern.sources.inputs import read_inputs
from lectern.sources.store import Store
from lectern.sources.tables import (
    INSTANT,
    LONG,
    STATS_RESPONSES,
    VIDEO,
    VIDEO_STATS,
    Table,
    build_struct,
)
from lectern.videos.responses import RECORD_ORDER, RESPONSE_ORDER, explode_video_records

# Stored video records with the fetch time and id of their source response, if any.
REFRESHED_VIDEOS = Table(
    VIDEO_STATS.name, build_struct(*VIDEO, fetched_at=INSTANT, response_id=LONG)
)


def upsert_videos(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert the latest fetched statistics for each video into the stored records.

    Records are versioned by their source response, so late-arriving data never overwrites a newer
    record, even in a later merge.
    """
    valid_records = records.dropna(subset=["id", "statistics"])
    version = F.struct(*RESPONSE_ORDER)
    stored_versions = stored.groupBy("id").agg(F.max(version).alias("stored_edition"))
    is_new = F.col("stored_edition").isNull()
    updates = (
        last_per_group(valid_records, ["id"], RECORD_ORDER)
        .join(stored_versions, "id", "left")
        .filter(is_new | (version >= F.col("stored_edition")))
        .withColumn("action", F.when(is_new, "inserted").otherwise("updated"))
        .select(*REFRESHED_VIDEOS.columns, "action")
    )
    unchanged = skew_join(stored, updates, "id", "left_anti").withColumn(
        "action", F.lit("kept")
    )
    return updates.unionByName(unchanged)


def store_merged_videos(store: Store, seed: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert records into the video table, created from ``seed`` if absent, and return the result."""
    store.read_or_seed(VIDEO_STATS, seed)
    merged = upsert_videos(store.read(REFRESHED_VIDEOS), records)
    store.replace(REFRESHED_VIDEOS, merged)
    return merged


def refresh_video_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the latest fetched statistics into the stored video records.

    The first run seeds ``output_dir`` from the input video records; later runs merge into that copy.
    The result includes each record's ``action``, and ``fetched_at`` if it was inserted or updated.
    """
    video_stats, responses = read_inputs(spark, data_dir, VIDEO_STATS, STATS_RESPONSES)
    merged = store_merged_videos(
        Store(spark, output_dir), video_stats, explode_video_records(responses)
    )
    upserted_fetched_at = F.when(F.col("action") != "kept", F.col("fetched_at"))
    return merged.withColumn("fetched_at", upserted_fetched_at).drop("response_id")
