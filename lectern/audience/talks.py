"""Per-talk and yearly metrics. ``audience`` is always the output of ``build_talk_audience``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.audience.views import read_audience, get_site_views, total_views
from lectern.functions.values import as_count, as_date
from lectern.operators.joins import skew_join
from lectern.operators.ranking import ordered_scan
from lectern.sources.inputs import read_inputs
from lectern.sources.scratch import materialize
from lectern.sources.tables import RELATED_VIDEOS, TALKS

# Inclusive duration bounds, in seconds, for a medium-length talk.
MEDIUM_FROM, MEDIUM_TO = 360, 1080

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def build_scorecards(audience: DataFrame) -> DataFrame:
    """Compute each talk's views, likes and comments per video view, and rank within its year."""
    scorecards = materialize(
        audience.select(
            "slug",
            "year",
            "site_views",
            "platform_views",
            F.try_divide("likes", "platform_views").alias("like_rate"),
            F.try_divide("comments", "platform_views").alias("comment_rate"),
        )
    )
    with_totals = scorecards.withColumn("views", total_views())
    frequencies = with_totals.dropna(subset=["year"]).groupBy("year", "views").count()
    ranks = ordered_scan(
        frequencies, ["year"], [F.desc("views")], sums={"so_far": F.col("count")}
    ).select("year", "views", (F.col("so_far") - F.col("count") + 1).alias("year_rank"))
    return skew_join(with_totals, ranks, ["year", "views"], "left").select(
        *scorecards.columns, "year_rank"
    )


def compare_platforms(audience: DataFrame) -> DataFrame:
    """Compute yearly totals and log-view correlation for talks with site and platform counts."""
    site = F.col("site_views")
    platform = F.col("platform_views")
    x, y = F.log1p(site), F.log1p(platform)
    both_have_variance = (F.min(site) < F.max(site)) & (
        F.min(platform) < F.max(platform)
    )
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return (
        audience.dropna(subset=["year", "site_views", "platform_views"])
        .groupBy("year")
        .agg(
            F.count("*").alias("talk_count"),
            F.sum(site).alias("site_views"),
            F.sum(platform).alias("platform_views"),
            F.count_if(platform > site).alias("platform_ahead"),
            F.when(both_have_variance, correlation).alias("correlation"),
        )
    )


def compute_view_quantiles(audience: DataFrame) -> DataFrame:
    """Compute approximate ``QUANTILES`` of views by year and source (site or platform)."""
    estimates = F.percentile_approx(
        "views", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        audience.withColumnsRenamed(
            {"site_views": "site", "platform_views": "platform"}
        )
        .unpivot("year", ["site", "platform"], "source", "views")
        .dropna()
        .groupBy("year", "source")
        .agg(
            F.count("*").alias("talk_count"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def aggregate_views_by_duration(
    talks: DataFrame, related_videos: DataFrame
) -> DataFrame:
    """Compute mean site views by year and duration band, with subtotals labelled ``all``."""
    duration_seconds = as_count("duration")
    band = (
        F.when(duration_seconds.isNull(), "unknown")
        .when(duration_seconds < MEDIUM_FROM, "short")
        .when(duration_seconds <= MEDIUM_TO, "medium")
        .otherwise("long")
    )
    is_undated = as_date("publishedAt").isNull()
    year = F.when(is_undated, "unknown").otherwise(F.substring("publishedAt", 1, 4))
    return (
        talks.select("slug", year.alias("year"), band.alias("band"))
        .join(get_site_views(related_videos), "slug", "left")
        .cube("year", "band")
        .agg(
            F.count("*").alias("talk_count"),
            F.count("site_views").alias("viewed_talks"),
            F.avg("site_views").alias("mean_views"),
        )
        .fillna("all", ["year", "band"])
    )


def talk_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each talk's views, like and comment rates, and rank within its publication year."""
    return build_scorecards(read_audience(spark, data_dir))


def site_vs_platform_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare site views with video platform views by publication year."""
    return compare_platforms(read_audience(spark, data_dir))


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate quantiles of talk views by publication year."""
    return compute_view_quantiles(read_audience(spark, data_dir))


def duration_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean site views for short, medium and long talks by publication year."""
    return aggregate_views_by_duration(
        *read_inputs(spark, data_dir, TALKS, RELATED_VIDEOS)
    )
