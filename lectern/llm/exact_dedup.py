"""Exact deduplication with separate handling of heavy hitters, using only DataFrame functions.

Misra-Gries summaries identify candidate heavy-hitter digests, and an exact count verifies them.
The winners of those groups are broadcast, so their duplicates are resolved map-side. Only the
remaining digests are shuffled.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as
empty. Each group keeps the row with the most code points, breaking ties by the smallest ``doc_id``
(nulls last). If rows still tie, as identical rows do, exactly one is kept. Empty input produces an
empty result, and other columns do not affect deduplication.
"""

import functools
import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.corpus import (
    rank_to_id,
    id_to_rank,
    restore_columns,
    nest_extra_columns,
    text_or_empty,
    select_texts,
)
from lectern.operators.joins import skew_join
from lectern.operators.ranking import first_per_group, top_k
from lectern.session import get_parallelism
from lectern.sources.scratch import discard, materialize, materialize_and_count

NUM_COUNTERS = 1024
ROWS_PER_SUMMARY = 1_000_000
SUMMARIES_PER_MERGE = 256


def find_exact_duplicate_groups(
    documents: DataFrame, num_counters: int = NUM_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    At most ``num_counters`` groups are broadcast; this limit does not affect the result.
    """
    digests_df, num_rows = _build_digest_table(documents)
    joined_df = digests_df.join(
        F.broadcast(_find_heavy_hitters(digests_df, num_rows, num_counters)),
        "digest",
        "left",
    )
    heavy_hitters_df = joined_df.filter(F.col("winner").isNotNull())
    long_tail_df = joined_df.filter(F.col("winner").isNull()).select(digests_df.columns)
    return heavy_hitters_df.unionByName(
        skew_join(long_tail_df, _group_by_digest(long_tail_df), "digest")
    ).select(
        "doc_id",
        rank_to_id(F.col("winner.standing.rank")).alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, num_counters: int = NUM_COUNTERS
) -> DataFrame:
    """Keep one row per group of duplicate texts, preserving all columns."""
    digests_df, num_rows = _build_digest_table(documents)
    heavy_hitters_df = _find_heavy_hitters(digests_df, num_rows, num_counters)
    discard(digests_df)
    candidates_df = (
        nest_extra_columns(documents)
        .withColumns({"digest": _digest(), "standing": _dedup_priority()})
        .join(F.broadcast(heavy_hitters_df), "digest", "left")
        .filter(
            F.col("winner").isNull() | (F.col("standing") == F.col("winner.standing"))
        )
    )
    return restore_columns(
        first_per_group(candidates_df, ["digest"], ["standing"]), documents
    )


def find_heavy_hitter_candidates(
    df: DataFrame, num_rows: int, num_counters: int
) -> DataFrame:
    """Compute a Misra-Gries summary of the ``value`` column of ``df``, which has ``num_rows`` rows.

    Returns at most ``num_counters`` rows of ``value`` and ``count``. Every value that occurs more
    than ``num_rows / (num_counters + 1)`` times is included, and counts are underestimated by at
    most that amount. Rows are distributed evenly across partial summaries by hashing ``row``, and
    the summaries are merged by tree reduction (Agarwal et al., "Mergeable summaries", 2012).
    """
    num_summaries = max(
        math.ceil(num_rows / ROWS_PER_SUMMARY), get_parallelism(df.sparkSession)
    )
    counts_df = df.select(
        F.pmod(F.xxhash64("row"), F.lit(num_summaries)).alias("summary"),
        "value",
        F.lit(1).alias("count"),
    )
    counts_df = _merge_summaries(counts_df, num_counters)
    while num_summaries > 1:
        num_summaries = math.ceil(num_summaries / SUMMARIES_PER_MERGE)
        counts_df = _merge_summaries(
            counts_df.withColumn("summary", F.col("summary") % num_summaries),
            num_counters,
        )
    return counts_df.drop("summary")


def _merge_summaries(counts_df: DataFrame, num_counters: int) -> DataFrame:
    """Sum counts per summary and value, then subtract the largest count outside the top k.

    Here k is ``num_counters``. Only values whose count remains positive are kept.
    """
    totals_df = (
        counts_df.repartition("summary")
        .groupBy("summary", "value")
        .agg(F.sum("count").alias("n"))
    )
    top_df = top_k(totals_df, ["summary"], [F.desc("n"), "value"], num_counters + 1)
    overflow_count = F.when(F.col("position") > num_counters, F.col("n")).otherwise(0)
    decremented_count = F.col("n") - F.max(overflow_count).over(
        Window.partitionBy("summary")
    )
    return top_df.select("summary", "value", decremented_count.alias("count")).filter(
        "count > 0"
    )


def _find_heavy_hitters(
    digests_df: DataFrame, num_rows: int, num_counters: int
) -> DataFrame:
    """Return groups with over ``num_rows / (num_counters + 1)`` rows (at most ``num_counters``)."""
    short_digest = F.xxhash64("digest")
    candidates_df = find_heavy_hitter_candidates(
        digests_df.withColumn("value", short_digest), num_rows, num_counters
    )
    candidate_rows_df = digests_df.join(
        F.broadcast(candidates_df), short_digest == F.col("value"), "left_semi"
    )
    return materialize(
        _group_by_digest(candidate_rows_df).filter(
            F.col("group_size") > num_rows / (num_counters + 1)
        )
    )


def _group_by_digest(digests_df: DataFrame) -> DataFrame:
    return digests_df.groupBy("digest").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct("standing", "row")).alias("winner"),
    )


def _build_digest_table(documents: DataFrame) -> tuple[DataFrame, int]:
    """Return the narrow digest table and its row count. Materializing makes the row IDs stable."""
    return materialize_and_count(
        select_texts(documents).select(
            "doc_id",
            _digest().alias("digest"),
            _dedup_priority().alias("standing"),
            F.monotonically_increasing_id().alias("row"),
        )
    )


def _digest() -> Column:
    normalized_text = functools.reduce(
        F.replace, map(F.lit, string.whitespace), text_or_empty()
    )
    return F.unhex(F.sha2(normalized_text, 256))


def _dedup_priority() -> Column:
    """Build the sort key for duplicates; the row with the smallest key in each group is kept."""
    return F.struct(
        (-F.length(text_or_empty())).alias("shortness"),
        id_to_rank().alias("rank"),
        F.xxhash64("text").alias("version"),
    )
