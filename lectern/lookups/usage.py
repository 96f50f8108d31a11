"""Approximate usage metrics for the lookup service, computed from fixed-size sketches."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.lists import to_sorted_set
from lectern.lookups.log import get_talk_requests
from lectern.sources.inputs import read_input, read_inputs
from lectern.sources.tables import LOOKUP_REQUESTS, TALKS

# A HyperLogLog sketch with 2^13 registers has a standard error of about 1.1%.
HLL_LG_CONFIG_K = 13


def estimate_audience_per_tag(requests: DataFrame, talks: DataFrame) -> DataFrame:
    """Count talk opens and approximate distinct clients per tag, excluding anonymous requests.

    The log is pre-aggregated to one sketch per talk before the join; sketches are then merged by tag.
    """
    talk_sketches = (
        get_talk_requests(requests.dropna(subset=["client_id"]))
        .groupBy("slug")
        .agg(
            F.count("*").alias("opens"),
            F.hll_sketch_agg("client_id", HLL_LG_CONFIG_K).alias("seen"),
        )
    )
    return (
        talk_sketches.join(talks.select("slug", "tags"), "slug")
        .withColumn("tag", F.explode(to_sorted_set("tags")))
        .groupBy("tag")
        .agg(
            F.sum("opens").alias("opens"),
            F.hll_sketch_estimate(F.hll_union_agg("seen")).alias("audience"),
        )
    )


def find_frequent_lookups(requests: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the (tool, argument) pairs that account for at least ``min_share`` of the requests.

    A frequent-items sketch tracking 12 / min_share items has an error below min_share / 4. A cutoff
    of 0.75 * min_share therefore keeps every qualifying pair and none below min_share / 2.
    """
    lookups = requests.select("request_id", "tool", "argument").dropna().distinct()
    top_lookups = F.call_function(
        "approx_top_k",
        F.to_json(F.struct("tool", "argument")),
        F.lit(math.ceil(2 / min_share)),
        F.lit(math.ceil(12 / min_share)),
    )
    return (
        lookups.agg(F.count("*").alias("total"), top_lookups.alias("leading"))
        .select("total", F.inline("leading"))
        .filter(F.col("count") >= 0.75 * min_share * F.col("total"))
        .withColumn("lookup", F.from_json("item", "tool string, argument string"))
        .select("lookup.tool", "lookup.argument", F.col("count").alias("requests"))
    )


def approx_tag_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct clients who open talks with each tag."""
    return estimate_audience_per_tag(
        *read_inputs(spark, data_dir, LOOKUP_REQUESTS, TALKS)
    )


def approx_frequent_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lookups that account for at least 0.1% of all requests and are worth caching."""
    return find_frequent_lookups(read_input(spark, data_dir, LOOKUP_REQUESTS))
