"""Fuzzy matching of unknown slugs to their likely redirect targets.

Slugs are compared by their words, ignoring case and separators. To avoid a pairwise comparison,
talks are pre-aggregated into counts per word signature, and each unknown slug sums the counts of
the few signatures it matches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.text import words
from lectern.functions.values import or_zero
from lectern.lookups.log import get_talk_requests
from lectern.operators.joins import skew_join
from lectern.sources.inputs import read_inputs
from lectern.sources.scratch import materialize
from lectern.sources.tables import LOOKUP_REQUESTS, TALKS, VIDEO_MATCHES


def find_unknown_slugs(
    talks: DataFrame, matches: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return each ``slug`` missing from the talks, with its ``match_rows`` and ``requests`` counts."""
    references = matches.select("slug", F.lit(True).alias("is_match")).union(
        get_talk_requests(requests).select("slug", F.lit(False))
    )
    return (
        references.dropna(subset=["slug"])
        .groupBy("slug")
        .agg(
            F.count_if("is_match").alias("match_rows"),
            F.count_if(~F.col("is_match")).alias("requests"),
        )
        .join(talks, "slug", "left_anti")
    )


def find_nearest_slugs(query_slugs: DataFrame, known_slugs: DataFrame) -> DataFrame:
    """Return each matched ``slug`` with its ``candidates`` count and, if unique, ``target_slug``.

    Candidates are the known slugs with the same words or, failing that, with one word added or
    removed. A slug without words matches nothing. Slugs must be unique within each input.
    """
    signature_counts = (
        _build_slug_signatures(known_slugs, query_slugs)
        .groupBy("wording", "dropped")
        .agg(F.count("*").alias("holders"), F.min("slug").alias("holder"))
    )
    # Distance is the total number of words dropped from both slugs. For the join, a probe's
    # ``dropped`` is set to the number dropped from the known slug.
    probes = (
        _build_slug_signatures(query_slugs, known_slugs)
        .withColumn("distance", F.explode(F.sequence("dropped", F.lit(1))))
        .withColumn("dropped", F.col("distance") - F.col("dropped"))
    )
    unique_target = F.when(F.col("nearest.holders") == 1, F.col("nearest.holder"))
    return (
        skew_join(probes, signature_counts, ["wording", "dropped"])
        .groupBy("slug", "distance")
        .agg(F.sum("holders").alias("holders"), F.min("holder").alias("holder"))
        .groupBy("slug")
        .agg(F.min(F.struct("distance", "holders", "holder")).alias("nearest"))
        .select("slug", "nearest.holders", unique_target)
        .toDF("slug", "candidates", "target_slug")
    )


def build_redirects(
    talks: DataFrame, matches: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return each unknown slug with reference and candidate counts, and its target if unambiguous."""
    unknown_slugs = materialize(find_unknown_slugs(talks, matches, requests))
    return (
        unknown_slugs.join(find_nearest_slugs(unknown_slugs, talks), "slug", "left")
        .withColumn("candidates", or_zero("candidates"))
        .withColumnRenamed("slug", "unknown_slug")
    )


def slug_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redirect targets for the unknown slugs in the video matches and the request log."""
    return build_redirects(
        *read_inputs(spark, data_dir, TALKS, VIDEO_MATCHES, LOOKUP_REQUESTS)
    )


def _build_slug_signatures(slugs: DataFrame, other_slugs: DataFrame) -> DataFrame:
    """Hash each slug's word list and each distinct variant with one word ``dropped``.

    Generating variants is quadratic in slug length. It is skipped when they would still be longer
    than all of ``other_slugs``, so an oversized request cannot stall a task.
    """
    word_count = F.size("words")
    drop_position = F.col("place")
    max_other_word_count = other_slugs.agg(F.max(F.size(words("slug")))).scalar()
    # Positions are 1-based; position 0 means no word is dropped.
    max_drop_position = F.when(
        word_count <= F.col("longest_other") + 1, word_count
    ).otherwise(0)
    # Dropping any of several consecutive identical words produces the same variant.
    is_repeated_word = F.get("words", drop_position - 1) == F.get(
        "words", drop_position - 2
    )
    remaining_words = F.filter("words", lambda _, index: index + 1 != drop_position)
    return (
        slugs.select(
            "slug",
            words("slug").alias("words"),
            max_other_word_count.alias("longest_other"),
        )
        .filter(word_count > 0)
        .withColumn("place", F.explode(F.sequence(F.lit(0), max_drop_position)))
        .filter((drop_position < 2) | ~is_repeated_word)
        .select(
            "slug",
            F.unhex(F.sha2(F.array_join(remaining_words, " "), 256)).alias("wording"),
            (drop_position > 0).cast("int").alias("dropped"),
        )
    )
