"""Deduplicate items into profiles and generate the join keys used to pair them.

A profile is replicated for each of its join keys and candidate pairs, so items, tokens and profiles
are assigned integer IDs first and only the IDs are shuffled.
"""

import math
from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.functions.lists import (
    to_sorted_multiset,
    count_occurrences,
    collect_sorted_list,
)
from lectern.functions.values import or_zero
from lectern.operators.joins import skew_join
from lectern.operators.ranking import top_k
from lectern.session import get_parallelism
from lectern.sources.scratch import discard, materialize, materialize_and_measure

# The higher a token's document frequency, the more pairs subset enumeration avoids. The default
# subset budget therefore scales with the most frequent token, within these bounds.
LEAST_BUDGET, GREATEST_BUDGET = 256, 1024
POSTINGS_PER_SUBSET = 16
# Up to this document frequency, the profiles containing a token can be paired row by row.
LOW_DOC_FREQ = 32
# Maximum number of queries per rare token, since all its profiles are compared in a single task.
RARE_SEEKERS = 100_000

# Columns a profile carries into a join. PROFILE_COLUMNS adds those that describe the join key.
PAYLOAD_COLUMNS = ("profile", "items", "size", "codes", "repeats")
PROFILE_COLUMNS = (*PAYLOAD_COLUMNS, "length", "weight")


@dataclass(frozen=True)
class Effort:
    """Tuning options that divide work among the three matching strategies. None affects scores.

    A token is rare if at most ``rare_holders`` candidates contain it; by default, each search picks
    its own threshold. A profile is long if its subset count exceeds ``subset_budget``. Profiles
    sharing a prefix are paired once that produces at most ``pairs_per_row`` pairs for each row that
    extending the prefix would produce. If ``settles_ties`` is false, the search may return any of
    several tied matches.
    """

    rare_holders: int | None = None
    subset_budget: int | None = None
    pairs_per_row: float = 4
    settles_ties: bool = True

    def longest_listed(self, max_doc_freq: int) -> int:
        """Return the maximum number of common tokens for which all subsets are enumerated."""
        default_budget = min(
            max(max_doc_freq // POSTINGS_PER_SUBSET, LEAST_BUDGET), GREATEST_BUDGET
        )
        return int(math.log2((self.subset_budget or default_budget) + 1))


EXACT = Effort()


@dataclass(frozen=True)
class Profiles:
    """Profile ``rows``, the ``digests`` linking each ``profile`` to its members, and statistics.

    ``longest`` is the ``Effort.longest_listed`` limit for these profiles, and ``any_long`` is true
    if any profile exceeds it. ``meetings`` estimates the number of query-candidate pairs, counting
    at most ``LOW_DOC_FREQ`` per query and key. ``offers_repeat`` is true if any candidate contains
    a repeated token.
    """

    rows: DataFrame
    digests: DataFrame
    longest: int
    any_long: bool
    meetings: float
    offers_repeat: bool


def build_members(items: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Return the items with role flags, a ``digest`` of their tokens and an ID (``number``).

    IDs sort in the same order as their items. Exactly one row per ID is flagged as ``first``.
    """

    def add_role_flags(df: DataFrame, is_query: bool, is_candidate: bool) -> DataFrame:
        role_flags = {"seeks": F.lit(is_query), "offered": F.lit(is_candidate)}
        return df.select("item", "tokens").withColumns(role_flags)

    members = add_role_flags(items, True, among is None)
    if among is not None:
        members = members.union(add_role_flags(among, False, True))
    item_id = F.when(
        F.col("item").isNotNull(), F.min("row").over(Window.partitionBy("item"))
    )
    return materialize(
        _add_ordered_ids(members, "row", "item")
        .withColumns({"number": item_id, "tokens": to_sorted_multiset("tokens")})
        .withColumn("first", F.col("number") == F.col("row"))
        .withColumn(
            "digest", F.unhex(F.sha1(F.coalesce(F.to_json("tokens"), F.lit(""))))
        )
        .drop("row")
    )


def build_profiles(
    members: DataFrame,
    max_items: int,
    effort: Effort,
    default_rare_threshold: int = LOW_DOC_FREQ,
) -> Profiles:
    """Deduplicate members into one row per profile and compute the statistics the search needs.

    Each profile has the IDs of its first ``max_items`` ``items``, and its ``size``. Only tokens
    that occur in both a query and a candidate are kept. They are sorted rarest first, so the last
    ``common`` entries are the common tokens, and stored as two parallel arrays: token IDs
    (``codes``) and term frequencies (``times``).
    """
    dedup_keys = ["digest", "seeks", "offered"]
    deduplicated = materialize(
        top_k(members, dedup_keys, ["number"], max_items)
        .groupBy(*dedup_keys, "tokens")
        .agg(collect_sorted_list("number").alias("items"))
        .withColumn("profile", F.monotonically_increasing_id())
    )
    postings = deduplicated.withColumn("token", F.explode(F.array_distinct("tokens")))
    rare_threshold = (
        default_rare_threshold if effort.rare_holders is None else effort.rare_holders
    )
    exceeds_rare_limits = (F.col("holders") > rare_threshold) | (
        F.col("seekers") > RARE_SEEKERS
    )
    vocabulary = (
        postings.groupBy("token")
        .agg(
            F.count_if("offered").alias("holders"), F.count_if("seeks").alias("seekers")
        )
        .filter("seekers > 0 AND holders > 0")
        .select("token", "holders", exceeds_rare_limits.alias("is_common"))
    )
    tie_break = F.concat_ws(":", F.octet_length("token"), "token")
    vocabulary = materialize(
        _add_ordered_ids(vocabulary, "codes", "is_common", "holders", tie_break)
    )
    term_freq = count_occurrences(F.col("token"), "tokens").alias("times")
    profile_attributes = deduplicated.withColumn("size", F.size("tokens")).drop(
        "digest", "tokens"
    )
    is_common = F.col("is_common")
    rare_candidate_count = F.when(~is_common, F.least("holders", F.lit(LOW_DOC_FREQ)))
    subset_count = F.pow(2, "common")
    enumerated_count = F.when(
        subset_count <= (effort.subset_budget or GREATEST_BUDGET) + 1, subset_count
    )
    pairs_per_query = F.col("rare_offers") + max_items * enumerated_count.otherwise(
        F.col("common")
    )
    (
        profiles,
        max_common_tokens,
        max_doc_freq,
        estimated_pairs,
        candidates_have_repeats,
    ) = materialize_and_measure(
        skew_join(postings.select("profile", "token", term_freq), vocabulary, "token")
        # Each profile explodes into many keys, so write enough files to keep all cores busy.
        .repartition(get_parallelism(members.sparkSession), "profile")
        .groupBy("profile")
        .agg(
            collect_sorted_list(F.struct("codes", "times")).alias("ranked"),
            F.count_if(is_common).cast("int").alias("common"),
            F.bool_or(F.col("times") > 1).alias("repeats"),
            F.max("holders").alias("most_holders"),
            or_zero(F.sum(rare_candidate_count)).alias("rare_offers"),
        )
        .join(profile_attributes.hint("merge"), "profile")
        .select("*", "ranked.codes", "ranked.times")
        .drop("ranked"),
        or_zero(F.max("common")),
        or_zero(F.max("most_holders")),
        or_zero(F.sum(F.when(F.col("seeks"), pairs_per_query))),
        F.count(F.when(F.col("offered") & F.col("repeats"), 1)) > 0,
    )
    discard(vocabulary)
    longest = min(effort.longest_listed(max_doc_freq), max_common_tokens)
    digests = deduplicated.filter("seeks").select("digest", "profile")
    return Profiles(
        profiles,
        digests,
        longest,
        max_common_tokens > longest,
        estimated_pairs,
        candidates_have_repeats,
    )


def build_join_keys(
    profiles: DataFrame, longest: int, depth: int, min_overlap: Column
) -> DataFrame:
    """Return one row per profile and join ``key``: a single token or a subset of common tokens.

    For profiles with at most ``longest`` common tokens, subsets of up to ``depth`` tokens are
    enumerated. ``length`` is the number of tokens in the key, ``weight`` their total occurrence
    count and ``pattern`` their individual counts. Subsets smaller than ``min_overlap`` are dropped,
    as are ``rare`` tokens followed by too few tokens to reach it. ``repeats`` holds the profile's
    ``times``, or null if they are all 1.
    """
    token_keys = profiles.select(
        "*", F.posexplode("codes").alias("place", "key")
    ).withColumns(
        {
            "length": F.lit(1),
            "left": F.size("codes") - F.col("place") - 1,
            "weight": F.get("times", "place"),
            "pattern": F.get("times", "place").cast("string"),
        }
    )
    # Subset positions are negative indices, since common tokens are at the end of the array.
    positions = [F.get("places", index) for index in range(max(depth, 1))]
    term_freqs = [F.try_element_at("times", position) for position in positions]
    subset_positions = _enumerate_subset_positions(
        profiles.sparkSession, longest, depth
    )
    eligible_profiles = profiles.filter(F.col("common") >= min_overlap)
    subset_keys = eligible_profiles.join(
        F.broadcast(subset_positions), "common"
    ).withColumns(
        {
            "key": F.xxhash64(
                *[F.try_element_at("codes", position) for position in positions]
            ),
            "weight": sum(map(or_zero, term_freqs)),
            "pattern": F.concat_ws(",", *term_freqs),
        }
    )
    is_rare = F.col("left") >= F.col("common")
    return (
        token_keys.drop("place")
        .unionByName(subset_keys.drop("places"))
        .filter(
            F.col("length") + F.when(is_rare, F.col("left")).otherwise(0) >= min_overlap
        )
        .withColumns(
            {"repeats": F.when(F.col("repeats"), F.col("times")), "rare": is_rare}
        )
        .select("key", "pattern", "rare", "seeks", "offered", *PROFILE_COLUMNS)
    )


def _add_ordered_ids(df: DataFrame, name: str, *order_by: Column | str) -> DataFrame:
    """Add unique IDs that increase in sort order. They are stable only once materialized."""
    return df.orderBy(*order_by).withColumn(name, F.monotonically_increasing_id())


def _enumerate_subset_positions(
    spark: SparkSession, longest: int, depth: int
) -> DataFrame:
    """Return the positions of subsets of 2 to ``depth`` tokens. The budget bounds their number."""
    subsets = [
        {
            "common": num_common,
            "places": positions,
            "length": size,
            "left": -positions[-1] - 1,
        }
        for num_common in range(longest + 1)
        for size in range(2, depth + 1)
        for positions in combinations(range(-num_common, 0), size)
    ]
    int_type = pa.int32()
    schema = pa.schema(
        dict(common=int_type, places=pa.list_(int_type), length=int_type, left=int_type)
    )
    return spark.createDataFrame(pa.Table.from_pylist(subsets, schema))
