"""Track changes in video view counts and titles across fetches.

View count snapshots are first aggregated to one row per video and day or week, so a per-video
window partition holds at most one row per calendar day regardless of fetch frequency.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.functions.values import utc_day
from lectern.operators.joins import skew_join
from lectern.operators.ranking import ordered_scan, top_k
from lectern.sources.inputs import read_input, read_inputs
from lectern.sources.store import Store
from lectern.sources.tables import (
    INSTANT,
    INT,
    LONG,
    STATS_RESPONSES,
    TALKS,
    TEXT,
    VIDEO_MATCHES,
    Table,
    build_struct,
)
from lectern.videos.responses import (
    RECORD_ORDER,
    explode_video_records,
    extract_view_counts,
)

FORECAST_DAYS = 7
MIN_FORECAST_POINTS = 3

TITLE_HISTORY = Table(
    "video_title_history",
    build_struct(
        "yt_id",
        version=INT,
        title=TEXT,
        valid_from=INSTANT,
        valid_to=INSTANT,
        sightings=LONG,
    ),
)


def get_daily_views(responses: DataFrame) -> DataFrame:
    """Return the latest view count per video for each UTC day that has one."""
    return (
        extract_view_counts(responses)
        .groupBy("yt_id", utc_day("fetched_at").alias("day"))
        .agg(F.max_by("views", F.struct(*RECORD_ORDER)).alias("views"))
    )


def compute_daily_growth(responses: DataFrame) -> DataFrame:
    """Return daily views with the gain and days elapsed since each video's previous row."""
    video_window = Window.partitionBy("yt_id").orderBy("day")
    return get_daily_views(responses).withColumns(
        {
            "gain": F.col("views") - F.lag("views").over(video_window),
            "days_elapsed": F.datediff("day", F.lag("day").over(video_window)),
        }
    )


def fit_view_trends(responses: DataFrame, days_ahead: int = FORECAST_DAYS) -> DataFrame:
    """Fit a least-squares line to each video's daily views and forecast ``days_ahead`` days."""
    # Sum as exact decimals: subtracting large floating-point sums loses precision in the slope.
    x = F.unix_date("day").cast("decimal(8)")
    y = F.col("views").cast("decimal(15)")
    n = F.count("*")
    scaled_covariance = n * F.sum(x * y) - F.sum(x) * F.sum(y)
    scaled_variance = n * F.sum(x * x) - F.sum(x) * F.sum(x)
    slope = F.try_divide(
        scaled_covariance.cast("double"), scaled_variance.cast("double")
    )
    forecast = (F.sum(y) + slope * (n * (F.max(x) + days_ahead) - F.sum(x))) / n
    return (
        get_daily_views(responses)
        .groupBy("yt_id")
        .agg(
            n.alias("points"),
            F.max("day").alias("last_day"),
            slope.alias("views_per_day"),
            forecast.alias("forecast_views"),
        )
        .filter(F.col("points") >= MIN_FORECAST_POINTS)
    )


def rank_weekly_gainers(
    responses: DataFrame, matches: DataFrame, talks: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` talks by video views gained within each week (starting Monday)."""
    sort_key = F.struct(*RECORD_ORDER)
    video_gains = (
        extract_view_counts(responses)
        .groupBy("yt_id", F.trunc(utc_day("fetched_at"), "week").alias("week_start"))
        .agg((F.max_by("views", sort_key) - F.min_by("views", sort_key)).alias("gain"))
        .filter(F.col("gain") != 0)
    )
    talk_gains = (
        skew_join(video_gains, matches.select("slug", "yt_id").distinct(), "yt_id")
        .groupBy("week_start", "slug")
        .agg(F.sum("gain").alias("gain"))
        .filter(F.col("gain") > 0)
        .join(talks.select("slug", "title"), "slug")
    )
    return top_k(talk_gains, ["week_start"], [F.desc("gain"), "slug"], k).select(
        "week_start", "position", "slug", "title", "gain"
    )


def build_title_history(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per video and run of fetches with the same title."""
    snapshots = (
        explode_video_records(responses)
        .select(F.col("id").alias("yt_id"), *RECORD_ORDER, "snippet.title")
        .dropna()
        .distinct()
    )
    numbered = ordered_scan(
        snapshots,
        ["yt_id"],
        RECORD_ORDER,
        sums={"number": F.lit(1)},
        previous={"old_title": F.col("title")},
    )
    changes = numbered.filter(~F.col("title").eqNullSafe(F.col("old_title"))).select(
        "yt_id", "number", "title", "fetched_at"
    )
    # Each change closes the previous period; a sentinel row after the last snapshot closes the
    # final one.
    sentinels = snapshots.groupBy("yt_id").agg((F.count("*") + 1).alias("number"))
    boundaries = ordered_scan(
        changes.unionByName(sentinels, allowMissingColumns=True),
        ["yt_id"],
        ["number"],
        sums={"changes": F.lit(1)},
        previous={"start": F.struct("number", "title", "fetched_at")},
    )
    return boundaries.filter(F.col("changes") > 1).select(
        "yt_id",
        (F.col("changes") - 1).cast("int").alias("version"),
        "start.title",
        F.col("start.fetched_at").alias("valid_from"),
        F.col("fetched_at").alias("valid_to"),
        (F.col("number") - F.col("start.number")).alias("sightings"),
    )


def video_daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily time series of views and view gains for each video."""
    return compute_daily_growth(read_input(spark, data_dir, STATS_RESPONSES))


def video_view_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast views one week ahead for each video with at least three days of data."""
    return fit_view_trends(read_input(spark, data_dir, STATS_RESPONSES))


def trending_talks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten talks by video views gained in each week."""
    return rank_weekly_gainers(
        *read_inputs(spark, data_dir, STATS_RESPONSES, VIDEO_MATCHES, TALKS)
    )


def video_title_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the validity period of each video title, since renaming breaks title matches."""
    periods = build_title_history(read_input(spark, data_dir, STATS_RESPONSES))
    return Store(spark, output_dir).replace(TITLE_HISTORY, periods)
