"""Extract uploaded videos from channel records and crawled playlist pages.

A crawl is one paginated pass through a playlist, with each page holding the next page's token.
Pages may be missing, failed, duplicated or cyclic, so the chain must be traversed from its start.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.lists import array_size_or_zero
from lectern.functions.values import or_zero
from lectern.operators.chains import FIRST_TOKEN, walk_chains
from lectern.operators.joins import skew_join
from lectern.operators.ranking import last_per_group, ordered_scan
from lectern.sources.formats import JSON_LINES
from lectern.sources.inputs import read_input, read_inputs
from lectern.sources.store import Store
from lectern.sources.tables import (
    CHANNEL_RESPONSES,
    INT,
    LONG,
    PLAYLIST_PAGES,
    TEXT,
    VIDEO_MATCHES,
    Table,
    build_struct,
)
from lectern.videos.responses import RESPONSE_ORDER

CRAWL_KEY = ["crawl_id", "playlistId"]
PAGE_ORDER = ("fetched_at", "page_id")
OCCURRENCE_ORDER = (*PAGE_ORDER, "position")

PLAYLIST_LISTING = Table(
    "playlist_listing",
    build_struct(
        crawl_id=LONG,
        playlistId=TEXT,
        position=LONG,
        page_no=INT,
        video_id=TEXT,
        title=TEXT,
        publishedAt=TEXT,
    ),
    JSON_LINES,
)


def get_channel_playlists(channel_responses: DataFrame) -> DataFrame:
    """Return the ``uploads`` playlist from each channel's latest response, or null if absent."""
    uploads = F.get("items", 0)["contentDetails"]["relatedPlaylists"]["uploads"]
    responses = channel_responses.select(
        "channel_id", *RESPONSE_ORDER, uploads.alias("uploads")
    )
    return last_per_group(responses, ["channel_id"], RESPONSE_ORDER).drop("response_id")


def explode_uploads(pages: DataFrame) -> DataFrame:
    """Return one row per video occurrence on any page, including pages of incomplete crawls."""
    return (
        pages.select(
            "playlistId", *PAGE_ORDER, F.posexplode("items").alias("position", "upload")
        )
        .select(
            "playlistId",
            *OCCURRENCE_ORDER,
            F.col("upload.snippet.resourceId.videoId").alias("video_id"),
            "upload.snippet.title",
            "upload.snippet.publishedAt",
        )
        .dropna(subset=["video_id"])
    )


def build_playlist_listing(pages: DataFrame) -> DataFrame:
    """Return the items in each crawl's page chain with zero-based positions across all pages."""
    latest_pages = _get_latest_pages(pages)
    chain = walk_chains(
        latest_pages.withColumn("size", array_size_or_zero("items")).drop("items"),
        CRAWL_KEY,
    )
    running_totals = ordered_scan(
        chain, CRAWL_KEY, ["step"], sums={"listed": F.col("size")}
    )
    items = latest_pages.join(running_totals, [*CRAWL_KEY, "token"]).select(
        *CRAWL_KEY,
        "step",
        (F.col("listed") - F.col("size")).alias("offset"),
        F.posexplode("items").alias("index", "upload"),
    )
    return items.select(
        *CRAWL_KEY,
        (F.col("offset") + F.col("index")).alias("position"),
        F.col("step").alias("page_no"),
        F.col("upload.snippet.resourceId.videoId").alias("video_id"),
        "upload.snippet.title",
        "upload.snippet.publishedAt",
    )


def summarize_crawl_progress(pages: DataFrame) -> DataFrame:
    """Return the progress, status and resume token of each crawl.

    The status is ``complete``, ``failed`` (a page has null items), ``missing`` (a token has no
    page) or ``loop`` (a token points to a visited page). A null token means the first page.
    """
    is_failed = F.col("items").isNull()
    links = _get_latest_pages(pages).withColumns(
        {
            "items": F.array_size("items"),
            "next_token": F.when(~is_failed, F.col("next_token")),
        }
    )
    page_state = F.struct("token", "next_token", is_failed.alias("failed"))
    progress = (
        walk_chains(links, CRAWL_KEY)
        .groupBy(*CRAWL_KEY)
        .agg(
            F.count("items").alias("pages_read"),
            F.sum("items").alias("items_read"),
            F.max_by(page_state, "step").alias("last"),
        )
        .select(*CRAWL_KEY, "pages_read", "items_read", "last.*")
    )
    fetched_tokens = links.select(
        *CRAWL_KEY, F.col("token").alias("next_token"), F.lit(True).alias("seen")
    )
    status = (
        F.when(F.col("failed"), "failed")
        .when(F.col("seen"), "loop")
        .when(F.col("token").isNotNull() & F.col("next_token").isNull(), "complete")
        .otherwise("missing")
    )
    resume_token = F.when(F.col("failed"), F.col("token")).otherwise(
        F.col("next_token")
    )
    return (
        pages.select(CRAWL_KEY)
        .distinct()
        .join(
            progress.join(fetched_tokens, [*CRAWL_KEY, "next_token"], "left"),
            CRAWL_KEY,
            "left",
        )
        .select(
            *CRAWL_KEY,
            status.alias("status"),
            or_zero("pages_read").alias("pages_read"),
            or_zero("items_read").alias("items_read"),
            F.nullif(resume_token, F.lit(FIRST_TOKEN)).alias("resume_token"),
        )
    )


def build_upload_inventory(
    channel_responses: DataFrame, pages: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return the latest record of each channel upload with its number of matched talks."""
    playlists = get_channel_playlists(channel_responses).select(
        "channel_id", F.col("uploads").alias("playlistId")
    )
    uploads = last_per_group(
        explode_uploads(pages), ["playlistId", "video_id"], OCCURRENCE_ORDER
    )
    match_counts = matches.groupBy(F.col("yt_id").alias("video_id")).agg(
        F.count_distinct("slug").alias("matched_talks")
    )
    uploads_with_channel = skew_join(uploads, playlists, "playlistId")
    return skew_join(uploads_with_channel, match_counts, "video_id", "left").select(
        "channel_id",
        "video_id",
        "title",
        F.col("fetched_at").alias("last_seen_at"),
        or_zero("matched_talks").alias("matched_talks"),
    )


def uploads_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the uploads playlist of each channel."""
    return get_channel_playlists(read_input(spark, data_dir, CHANNEL_RESPONSES))


def playlist_listing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each crawl's videos as JSON, numbered in playlist order."""
    listing = build_playlist_listing(read_input(spark, data_dir, PLAYLIST_PAGES))
    return Store(spark, output_dir).replace(PLAYLIST_LISTING, listing)


def playlist_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which crawls are incomplete and the page token to resume each from."""
    return summarize_crawl_progress(read_input(spark, data_dir, PLAYLIST_PAGES))


def channel_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every channel's uploads and show which are not matched to any talk."""
    return build_upload_inventory(
        *read_inputs(spark, data_dir, CHANNEL_RESPONSES, PLAYLIST_PAGES, VIDEO_MATCHES)
    )


def _get_latest_pages(pages: DataFrame) -> DataFrame:
    """Return the latest page per crawl and token, excluding empty tokens, which end a chain."""
    reachable_pages = pages.filter(~F.col("pageToken").eqNullSafe("")).select(
        *CRAWL_KEY,
        *PAGE_ORDER,
        F.coalesce("pageToken", F.lit(FIRST_TOKEN)).alias("token"),
        F.nullif("nextPageToken", F.lit("")).alias("next_token"),
        "items",
    )
    return last_per_group(reachable_pages, [*CRAWL_KEY, "token"], PAGE_ORDER).drop(
        *PAGE_ORDER
    )
