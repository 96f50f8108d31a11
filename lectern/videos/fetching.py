"""Build video statistics request batches and identify videos that need a retry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.lists import collect_sorted_list
from lectern.functions.values import or_zero
from lectern.operators.ranking import ordered_scan
from lectern.sources.inputs import read_input, read_inputs
from lectern.sources.tables import STATS_RESPONSES, VIDEO_MATCHES
from lectern.videos.responses import RESPONSE_ORDER

# Maximum number of IDs the platform accepts per statistics request.
IDS_PER_REQUEST = 50


def build_request_batches(
    matches: DataFrame, batch_size: int = IDS_PER_REQUEST
) -> DataFrame:
    """Split matched video IDs, ordered by ``_id``, into consecutive comma-separated batches."""
    matched = matches.dropna(subset=["yt_id"]).select("_id", "yt_id")
    return (
        ordered_scan(matched, [], ["_id"], sums={"number": F.lit(1)})
        .groupBy(F.floor((F.col("number") - 1) / batch_size).alias("batch_no"))
        .agg(
            F.count("*").cast("int").alias("id_count"),
            F.array_join(
                collect_sorted_list(F.struct("number", "yt_id"))["yt_id"], ","
            ).alias("ids"),
        )
    )


def find_pending_videos(matches: DataFrame, responses: DataFrame) -> DataFrame:
    """Return matched videos never requested, or whose latest request failed or omitted them."""
    outcome = (
        F.when(F.col("failed"), "failed")
        .when(F.array_contains("returned", F.col("yt_id")), "returned")
        .otherwise("not_returned")
    )
    request_history = (
        responses.select(
            *RESPONSE_ORDER,
            "requested_ids",
            F.col("error").isNotNull().alias("failed"),
            F.col("items.id").alias("returned"),
        )
        .distinct()
        .withColumn("yt_id", F.explode(F.array_distinct(F.split("requested_ids", ","))))
        .groupBy("yt_id")
        .agg(
            F.max_by(outcome, F.struct(*RESPONSE_ORDER)).alias("outcome"),
            F.count("*").alias("attempts"),
            F.max("fetched_at").alias("last_asked_at"),
        )
    )
    videos = matches.select("yt_id").dropna().distinct()
    return (
        videos.join(request_history, "yt_id", "left")
        .select(
            "yt_id",
            F.coalesce("outcome", F.lit("never_asked")).alias("reason"),
            or_zero("attempts").alias("attempts"),
            "last_asked_at",
        )
        .filter(F.col("reason") != "returned")
    )


def stats_request_batches(
    spark: SparkSession, data_dir: str, batch_size: int = IDS_PER_REQUEST
) -> DataFrame:
    """Batch matched video IDs for statistics requests, 50 per batch by default."""
    return build_request_batches(read_input(spark, data_dir, VIDEO_MATCHES), batch_size)


def stats_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the matched videos to request when resuming a fetch, with the reason for each."""
    return find_pending_videos(
        *read_inputs(spark, data_dir, VIDEO_MATCHES, STATS_RESPONSES)
    )
