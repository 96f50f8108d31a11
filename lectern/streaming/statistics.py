"""Streaming jobs over video statistics responses.

Responses are processed by event time (``fetched_at``) rather than arrival time, so late and
duplicate responses produce the same tables as an in-order stream.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.lists import array_size_or_zero
from lectern.functions.values import as_count, or_zero
from lectern.operators.joins import skew_join
from lectern.operators.ranking import last_per_group, ordered_scan
from lectern.sources.inputs import read_input, read_inputs
from lectern.sources.keyed import (
    SMALL_PAGE_PARQUET,
    KeyedTable,
    compute_bucket,
    build_bucket_filter,
)
from lectern.sources.scratch import materialize
from lectern.sources.store import Store
from lectern.sources.tables import (
    INSTANT,
    LONG,
    SPEAKER_NAMES,
    STATS_RESPONSES,
    TALKS,
    VIDEO_MATCHES,
    Table,
    build_struct,
)
from lectern.speakers.credits import match_talks_to_speakers
from lectern.streaming.runner import (
    DEFAULT_OPTIONS,
    StreamOptions,
    apply_updates,
    read_stream,
)
from lectern.videos.responses import (
    RECORD_ORDER,
    RESPONSE_ORDER,
    deduplicate_responses,
    explode_video_records,
    extract_view_counts,
)

# Error code returned by the platform when a request exceeds the daily quota.
QUOTA_EXCEEDED_STATUS = 403

TALK_STATISTICS = Table(
    "talk_statistics",
    build_struct(
        "slug", "yt_id", fetched_at=INSTANT, views=LONG, likes=LONG, comments=LONG
    ),
)
LATEST_VIEWS = Table(
    "latest_views", build_struct("yt_id", fetched_at=INSTANT, views=LONG)
)
VIDEO_OWNERS = Table(
    "video_owners", build_struct("speaker", "yt_id", bucket=LONG), SMALL_PAGE_PARQUET
)
SPEAKER_VIEWS = Table(
    "speaker_views", build_struct("speaker", videos=LONG, views=LONG, as_of=INSTANT)
)
FETCH_HEALTH = Table(
    "fetch_health",
    build_struct(
        hour_start=INSTANT,
        responses=LONG,
        failed=LONG,
        over_quota=LONG,
        ids_asked=LONG,
        items_returned=LONG,
    ),
)
VIEW_READINGS = Table(
    "view_readings",
    build_struct("yt_id", response_id=LONG, fetched_at=INSTANT, views=LONG),
)
VIEW_DROPS = Table(
    "view_drops",
    build_struct(
        "yt_id", response_id=LONG, fetched_at=INSTANT, previous_views=LONG, views=LONG
    ),
)


def get_latest_per_video(records: DataFrame, *fields: str) -> DataFrame:
    """Return the given fields of each video's latest record, using one state row per video."""
    latest = F.max(F.struct(*RECORD_ORDER, *fields)).alias("latest")
    return records.groupBy("yt_id").agg(latest).select("yt_id", "latest.*")


def build_video_owners(
    speaker_names: DataFrame, talks: DataFrame, matches: DataFrame
) -> DataFrame:
    """Map speakers to the videos of their talks, sorted by video bucket within each partition."""
    speaker_talks = match_talks_to_speakers(speaker_names, talks).select(
        "speaker", "slug"
    )
    talk_videos = matches.select("slug", "yt_id").dropna().distinct()
    speaker_videos = (
        skew_join(speaker_talks, talk_videos, "slug").drop("slug").distinct()
    )
    return speaker_videos.withColumn(
        "bucket", compute_bucket("yt_id")
    ).sortWithinPartitions("bucket")


def compute_view_deltas(
    new_readings: DataFrame, previous_readings: DataFrame
) -> DataFrame:
    """Compute per-video deltas from the previous reading, to be added to the speaker totals."""
    previous_views = previous_readings.select(
        "yt_id", F.col("views").alias("views_before")
    )
    return new_readings.join(previous_views, "yt_id", "left").select(
        "yt_id",
        F.col("views_before").isNull().cast("long").alias("videos"),
        (F.col("views") - or_zero("views_before")).alias("views"),
        F.col("fetched_at").alias("as_of"),
    )


def aggregate_hourly_health(responses: DataFrame) -> DataFrame:
    """Count responses, failures, and requested and returned videos per UTC hour."""
    requested_count = F.size(F.array_remove(F.split("requested_ids", ","), ""))
    outcomes = responses.select(
        *RESPONSE_ORDER,
        "error",
        requested_count.alias("asked"),
        array_size_or_zero("items").alias("returned"),
    )
    return (
        deduplicate_responses(outcomes)
        .groupBy(F.window("fetched_at", "1 hour"))
        .agg(
            F.count("*").alias("responses"),
            F.count("error").alias("failed"),
            F.count_if(F.col("error.code") == QUOTA_EXCEEDED_STATUS).alias(
                "over_quota"
            ),
            F.sum("asked").alias("ids_asked"),
            F.sum("returned").alias("items_returned"),
        )
        .withColumn("hour_start", F.col("window.start"))
        .select(FETCH_HEALTH.columns)
    )


def compute_view_drop_updates(
    readings: DataFrame, batch: DataFrame, batch_id: int
) -> DataFrame:
    """Return a batch's readings and their successors, marked ``withdrawn`` unless views decreased.

    Of the readings that precede a video's earliest in the batch, only the latest is shuffled.
    """
    earliest_per_video = batch.groupBy("yt_id").agg(
        F.min("fetched_at").alias("earliest")
    )
    history = skew_join(readings, earliest_per_video, "yt_id")
    is_recent = F.col("fetched_at") >= F.col("earliest")
    recent = last_per_group(
        history.filter(is_recent), ["yt_id", "response_id"], ["batch_id"]
    )
    baseline = last_per_group(history.filter(~is_recent), ["yt_id"], RESPONSE_ORDER)

    is_new = F.col("batch_id") == batch_id
    lag_cols = {"previous_views": F.col("views"), "follows_new": is_new}
    return (
        ordered_scan(
            recent.union(baseline), ["yt_id"], RESPONSE_ORDER, previous=lag_cols
        )
        .filter(F.col("previous_views").isNotNull() & (is_new | F.col("follows_new")))
        .withColumn("withdrawn", F.col("views") >= F.col("previous_views"))
    )


def stream_talk_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Maintain a table of the latest views, likes and comments for each talk and its video."""
    store = Store(spark, output_dir)
    table = KeyedTable(store, TALK_STATISTICS, ["slug", "yt_id"])
    talk_videos = (
        read_input(spark, data_dir, VIDEO_MATCHES).select("slug", "yt_id").dropna()
    )
    metric_fields = {
        "views": "viewCount",
        "likes": "likeCount",
        "comments": "commentCount",
    }
    records = (
        explode_video_records(read_stream(spark, data_dir, STATS_RESPONSES, options))
        .dropna(subset=["id", "statistics"])
        .withColumnRenamed("id", "yt_id")
        .withColumns(
            {
                name: as_count(f"statistics.{field}")
                for name, field in metric_fields.items()
            }
        )
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(skew_join(talk_videos, batch, "yt_id").distinct(), batch_id)

    apply_updates(
        get_latest_per_video(records, *metric_fields),
        store,
        TALK_STATISTICS,
        upsert_batch,
    )
    return table.read()


def stream_speaker_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Maintain a table of video views per speaker, updated incrementally with each batch's deltas.

    The speaker-to-video mapping is built once, on the first run for an ``output_dir``.
    """
    store = Store(spark, output_dir)
    latest_table = KeyedTable(store, LATEST_VIEWS, ["yt_id"])
    totals_table = KeyedTable(store, SPEAKER_VIEWS, ["speaker"])
    if not store.current_path(VIDEO_OWNERS):
        static_inputs = read_inputs(
            spark, data_dir, SPEAKER_NAMES, TALKS, VIDEO_MATCHES
        )
        store.replace(VIDEO_OWNERS, build_video_owners(*static_inputs))

    def aggregate_by_speaker(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("videos", "views")]
        return df.groupBy("speaker").agg(*sums, F.max("as_of").alias("as_of"))

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        owners = store.read(VIDEO_OWNERS).filter(build_bucket_filter("yt_id", batch))
        video_deltas = compute_view_deltas(batch, latest_table.rows_sharing(batch))
        speaker_deltas = materialize(
            aggregate_by_speaker(skew_join(owners, video_deltas, "yt_id"))
        )
        # Upsert the totals first so a replayed batch never treats its own readings as previous ones.
        totals_table.upsert(
            aggregate_by_speaker(
                speaker_deltas.unionByName(totals_table.rows_sharing(speaker_deltas))
            ),
            batch_id,
        )
        latest_table.upsert(batch, batch_id)

    readings = extract_view_counts(
        read_stream(spark, data_dir, STATS_RESPONSES, options)
    )
    apply_updates(
        get_latest_per_video(readings, "views"), store, SPEAKER_VIEWS, upsert_batch
    )
    return totals_table.read()


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Maintain hourly metrics on statistics fetches, to detect failures and quota exhaustion."""
    store = Store(spark, output_dir)
    table = KeyedTable(store, FETCH_HEALTH, ["hour_start"])
    responses = read_stream(spark, data_dir, STATS_RESPONSES, options)
    apply_updates(aggregate_hourly_health(responses), store, FETCH_HEALTH, table.upsert)
    return table.read()


def stream_view_drops(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Maintain a table of readings where a video's view count fell below the previous reading.

    A late reading can fall between any two others, so the full history is retained. It is stored
    in a table rather than in one state row per video.
    """
    store = Store(spark, output_dir)
    key_cols = ["yt_id", "response_id"]
    readings_table = KeyedTable(store, VIEW_READINGS, key_cols)
    drops_table = KeyedTable(store, VIEW_DROPS, key_cols)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        readings_table.upsert(last_per_group(batch, key_cols, ["position"]), batch_id)
        drops_table.upsert(
            compute_view_drop_updates(readings_table.near(batch), batch, batch_id),
            batch_id,
        )

    stream = extract_view_counts(read_stream(spark, data_dir, STATS_RESPONSES, options))
    apply_updates(stream, store, VIEW_DROPS, upsert_batch)
    return drops_table.read()
