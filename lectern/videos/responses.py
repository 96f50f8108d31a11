"""Extract video records from raw statistics API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lectern.functions.values import as_count
from lectern.operators.joins import skew_join
from lectern.operators.ranking import last_per_group
from lectern.sources.formats import JSON_LINES
from lectern.sources.inputs import read_input, read_inputs
from lectern.sources.store import Store
from lectern.sources.tables import (
    INSTANT,
    INT,
    LONG,
    RESPONSE_ERROR,
    STATS_RESPONSES,
    VIDEO,
    VIDEO_MATCHES,
    Table,
    build_struct,
)

# Sort keys for fetch order, which may differ from arrival order.
RESPONSE_ORDER = ("fetched_at", "response_id")
RECORD_ORDER = (*RESPONSE_ORDER, "position")

VIDEO_RECORDS = Table(
    "video_records",
    build_struct(
        *build_struct(response_id=LONG, position=INT, fetched_at=INSTANT), *VIDEO
    ),
    JSON_LINES,
)
MATCH_RESPONSES = Table(
    "match_responses",
    build_struct(
        "_id", "yt_id", response_id=LONG, items=ArrayType(VIDEO), error=RESPONSE_ERROR
    ),
    JSON_LINES,
)


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Drop duplicate responses. The key includes event time so a watermark can evict state."""
    return responses.dropDuplicates(["response_id", "fetched_at"])


def explode_video_records(responses: DataFrame) -> DataFrame:
    """Explode response items into one row each, with a zero-based ``position``."""
    items = responses.select(
        *RESPONSE_ORDER, F.posexplode("items").alias("position", "video")
    )
    return items.select("response_id", "position", "fetched_at", "video.*")


def extract_view_counts(responses: DataFrame) -> DataFrame:
    """Return the records that have a video ID (``yt_id``) and a parsable ``views`` count."""
    views = as_count("statistics.viewCount")
    view_counts = explode_video_records(responses).select(
        F.col("id").alias("yt_id"), *RECORD_ORDER, views.alias("views")
    )
    return view_counts.dropna(subset=["yt_id", "views"])


def join_latest_responses(matches: DataFrame, responses: DataFrame) -> DataFrame:
    """Left join each match that has a video to the latest full response for that video alone."""
    keyed_responses = responses.withColumnRenamed("requested_ids", "yt_id")
    latest_responses = last_per_group(keyed_responses, ["yt_id"], RESPONSE_ORDER)
    matched = matches.dropna(subset=["yt_id"]).select("_id", "yt_id")
    return skew_join(matched, latest_responses, "yt_id", "left").select(
        MATCH_RESPONSES.columns
    )


def collect_video_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the statistics responses and write one JSON record per returned video."""
    records = explode_video_records(
        deduplicate_responses(read_input(spark, data_dir, STATS_RESPONSES))
    )
    return Store(spark, output_dir).replace(VIDEO_RECORDS, records)


def collect_stats_per_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest response to a single-video request for each matched talk as JSON."""
    joined = join_latest_responses(
        *read_inputs(spark, data_dir, VIDEO_MATCHES, STATS_RESPONSES)
    )
    return Store(spark, output_dir).replace(MATCH_RESPONSES, joined)
