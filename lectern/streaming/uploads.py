"""Streaming job that queues new uploads from fetched playlist pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators.joins import skew_join
from lectern.sources.inputs import read_input
from lectern.sources.keyed import KeyedTable
from lectern.sources.store import Store
from lectern.sources.tables import (
    INSTANT,
    PLAYLIST_PAGES,
    TEXT,
    VIDEO_STATS,
    Table,
    build_struct,
)
from lectern.streaming.runner import (
    DEFAULT_OPTIONS,
    StreamOptions,
    apply_updates,
    read_stream,
)
from lectern.videos.playlists import OCCURRENCE_ORDER, explode_uploads

NEW_UPLOADS = Table(
    "new_uploads",
    build_struct("video_id", first_seen_at=INSTANT, playlistId=TEXT, title=TEXT),
)


def get_first_seen_uploads(pages: DataFrame) -> DataFrame:
    """Return each video's first occurrence in a playlist, using one state row per video."""
    first_seen = F.min(F.struct(*OCCURRENCE_ORDER, "playlistId", "title")).alias(
        "first"
    )
    return (
        explode_uploads(pages)
        .groupBy("video_id")
        .agg(first_seen)
        .select("video_id", "first.fetched_at", "first.playlistId", "first.title")
        .withColumnRenamed("fetched_at", "first_seen_at")
    )


def stream_new_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Maintain a queue with one row per playlist video that has no stored statistics yet."""
    store = Store(spark, output_dir)
    queue = KeyedTable(store, NEW_UPLOADS, ["video_id"])
    stored_ids = read_input(spark, data_dir, VIDEO_STATS).select("id").toDF("video_id")

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        # Semi-join against the batch first to avoid shuffling all stored IDs for a small batch.
        matched_ids = skew_join(stored_ids, batch, "video_id", "left_semi").distinct()
        queue.upsert(batch.join(matched_ids, "video_id", "left_anti"), batch_id)

    pages = read_stream(spark, data_dir, PLAYLIST_PAGES, options)
    apply_updates(get_first_seen_uploads(pages), store, NEW_UPLOADS, upsert_batch)
    return queue.read()
