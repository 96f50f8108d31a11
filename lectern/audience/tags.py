"""Performance metrics by tag. Tags are trimmed, lowercased and deduplicated per talk."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.audience.views import read_audience, total_views
from lectern.functions.lists import clean_tags
from lectern.functions.values import as_date, or_zero
from lectern.operators.joins import skew_join
from lectern.operators.ranking import ordered_scan
from lectern.sources.inputs import read_input
from lectern.sources.scratch import materialize
from lectern.sources.tables import TALKS


def aggregate_audience_by_tag(audience: DataFrame) -> DataFrame:
    """Compute the talk count, total views, exact median views and most-viewed talk per tag.

    View metrics exclude talks with unknown views. The median is derived from a cumulative count
    to avoid collecting all of a tag's talks in memory.
    """
    views = F.when(
        F.coalesce("site_views", "platform_views").isNotNull(), total_views()
    )
    talk_tags = materialize(
        audience.select("slug", views.alias("views"), "tags")
    ).select("slug", "views", F.explode(clean_tags("tags")).alias("tag"))
    has_view_count = F.col("views").isNotNull()
    totals = talk_tags.groupBy("tag").agg(
        F.count("*").alias("talk_count"),
        F.count("views").alias("viewed"),
        F.sum("views").alias("total_views"),
        F.min_by(
            "slug", F.when(has_view_count, F.struct(-F.col("views"), "slug"))
        ).alias("best_slug"),
    )
    frequencies = talk_tags.filter(has_view_count).groupBy("tag", "views").count()
    cumulative = ordered_scan(
        frequencies, ["tag"], ["views"], sums={"so_far": F.col("count")}
    )
    midpoint = F.col("viewed") / 2
    medians = (
        skew_join(cumulative, totals.select("tag", "viewed"), "tag")
        .filter(midpoint.between(F.col("so_far") - F.col("count"), F.col("so_far")))
        .groupBy("tag")
        .agg(F.avg("views").alias("median_views"))
    )
    return totals.join(medians, "tag", "left").select(
        "tag", "talk_count", "total_views", "median_views", "best_slug"
    )


def compute_yearly_tag_shares(talks: DataFrame) -> DataFrame:
    """Compute each tag's share of talks per year, alongside its previous calendar year's share."""
    dated_talks = talks.withColumn("year", F.year(as_date("publishedAt"))).dropna(
        subset=["year"]
    )
    previous_year_window = (
        Window.partitionBy("tag").orderBy("year").rangeBetween(-1, -1)
    )
    tag_counts = (
        dated_talks.select("year", F.explode(clean_tags("tags")).alias("tag"))
        .groupBy("tag", "year")
        .agg(F.count("*").alias("talk_count"))
        .withColumn(
            "count_before", or_zero(F.sum("talk_count").over(previous_year_window))
        )
    )
    # Safe to broadcast: years have four digits, so this table has fewer than 10,000 rows.
    yearly_totals = dated_talks.groupBy("year").agg(F.count("*").alias("talks"))
    previous_totals = yearly_totals.select(
        (F.col("year") + 1).alias("year"), F.col("talks").alias("before")
    )
    return (
        tag_counts.join(F.broadcast(yearly_totals), "year")
        .join(F.broadcast(previous_totals), "year", "left")
        .select(
            "tag",
            "year",
            "talk_count",
            (F.col("talk_count") / F.col("talks")).alias("share"),
            (F.col("count_before") / F.col("before")).alias("previous_share"),
        )
    )


def tag_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the talk count, views and most-viewed talk for each tag."""
    return aggregate_audience_by_tag(read_audience(spark, data_dir))


def tag_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-over-year trends in each tag's share of talks."""
    return compute_yearly_tag_shares(read_input(spark, data_dir, TALKS))
