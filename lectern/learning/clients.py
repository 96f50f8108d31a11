"""Personalized recommendations based on the talks that clients opened.

A client has an affinity (``taste``) for each tag they opened, plus a weak one for all talks. A
talk's score is its client count times the client's total affinity for its tags. Each tag has a list
of talks ranked by popularity, and a client's lists are scanned until no remaining talk can enter
their top k. This is the threshold algorithm (Fagin, Lotem and Naor, "Optimal aggregation algorithms
for middleware", 2003). It needs no client-to-client comparisons or talk co-occurrence pairs.

A talk's partial score from the scanned pages gives lower and upper bounds on its full score. Only
the few candidates that survive pruning by these bounds are scored on all their tags.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.functions.lists import to_sorted_set
from lectern.functions.values import or_zero
from lectern.lookups import log
from lectern.operators.joins import skew_join
from lectern.operators.ranking import ordered_scan, top_k
from lectern.session import compute_num_partitions
from lectern.sources.inputs import read_inputs
from lectern.sources.scratch import discard, materialize, materialize_and_count
from lectern.sources.tables import LOOKUP_REQUESTS, TALKS

TRAINING_CUTOFF = "2025-03-24T00:00:00Z"
POPULARITY_WEIGHT = 20.0
# Each page of a ranked list grows by this factor. The value does not affect the result.
PAGE_GROWTH_FACTOR = 16
# Candidates for a client with more tag lists than this are pruned in multiple partitions.
LISTS_PER_PART = 1000
_ALL_TALKS_TAG = ""
_SCORE_DECIMALS = 9
_SCORE_TOLERANCE = 1e-8


def personal_suggestions(
    requests: DataFrame,
    talks: DataFrame,
    until: str = TRAINING_CUTOFF,
    k: int = 5,
    page_growth: int = PAGE_GROWTH_FACTOR,
) -> DataFrame:
    """Return each client's top ``k`` talks among those only others opened before ``until``."""
    # Prefix real tags to reserve the empty string for the list of all talks.
    tag_hashes = F.transform(
        to_sorted_set("tags"), lambda tag: F.xxhash64(F.concat(F.lit("#"), tag))
    )
    list_keys = F.array_append(
        F.coalesce(tag_hashes, F.array()), F.xxhash64(F.lit(_ALL_TALKS_TAG))
    )
    interactions = materialize(
        skew_join(
            log.filter_by_tools(requests, log.GET_TALK)
            .filter(F.col("requested_at") < F.to_timestamp(F.lit(until)))
            .select("client_id", F.col("argument").alias("slug"))
            .dropna()
            .distinct(),
            talks.select("slug", list_keys.alias("tags")),
            "slug",
        )
    )
    talk_popularity, talk_count = materialize_and_count(
        interactions.groupBy("slug", "tags")
        .agg(F.count("*").alias("clients"))
        .withColumn("talk", F.xxhash64("slug"))
    )
    rankings = materialize(_rank_talks_by_tag(talk_popularity))
    affinities = materialize(_compute_tag_affinities(interactions))

    active_lists = affinities.withColumn("forgone", F.lit(0.0))
    depth = 0
    active_count = affinities.count()
    top_talks = interactions.select(
        "client_id", "slug", F.lit(0.0).alias("score")
    ).limit(0)
    while active_count or not depth:
        page_end = page_growth * max(depth, 1)
        page = rankings.filter(F.col("rank").between(depth + 1, page_end))
        list_bounds = materialize(_with_upper_bounds(active_lists, rankings, page_end))
        client_bounds = materialize(_aggregate_client_bounds(list_bounds))
        num_partitions = compute_num_partitions(
            talks.sparkSession, active_count * min(page_growth, talk_count)
        )
        candidates = _select_candidates(
            list_bounds, client_bounds, page, interactions, k, num_partitions
        )
        scored = _score_candidates(
            skew_join(candidates, talk_popularity, "talk"), affinities
        )
        # Deduplicate, since a talk selected from one list may reappear later in another.
        previous_top_talks = top_talks
        combined = scored.unionByName(top_talks.drop("position"))
        deduplicated = combined.groupBy("client_id", "slug").agg(
            F.max("score").alias("score")
        )
        top_talks = materialize(
            top_k(deduplicated, ["client_id"], [F.desc("score"), "slug"], k)
        )
        discard(active_lists, previous_top_talks)
        active_lists, active_count = materialize_and_count(
            _get_unresolved_lists(list_bounds, client_bounds, top_talks, k)
        )
        discard(list_bounds, client_bounds)
        depth = page_end
    discard(interactions, talk_popularity, rankings, affinities, active_lists)
    return top_talks.select("client_id", "position", "slug")


def recommend_for_clients(
    spark: SparkSession, data_dir: str, until: str = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend five talks to each known client based on the talks they have opened."""
    requests, talks = read_inputs(spark, data_dir, LOOKUP_REQUESTS, TALKS)
    return personal_suggestions(requests, talks, until)


def _rank_talks_by_tag(talk_popularity: DataFrame) -> DataFrame:
    """Rank the talks within each tag by descending ``clients`` count."""
    talk_tags = talk_popularity.select(
        F.explode("tags").alias("tag"), "talk", "clients"
    )
    return ordered_scan(
        talk_tags, ["tag"], [F.desc("clients"), "talk"], {"rank": F.lit(1)}
    )


def _compute_tag_affinities(interactions: DataFrame) -> DataFrame:
    tag_interactions = interactions.withColumn("tag", F.explode("tags"))
    is_all_talks_tag = F.col("tag") == F.xxhash64(F.lit(_ALL_TALKS_TAG))
    tag_totals = tag_interactions.groupBy("tag").agg(F.count("*").alias("tag_opens"))
    # Square the count so that a repeatedly opened tag outweighs several incidental ones.
    weight = F.when(is_all_talks_tag, POPULARITY_WEIGHT).otherwise(F.col("count") ** 2)
    return skew_join(
        tag_interactions.groupBy("client_id", "tag").count(), tag_totals, "tag"
    ).select("client_id", "tag", (weight / F.col("tag_opens")).alias("taste"))


def _with_upper_bounds(
    active_lists: DataFrame, rankings: DataFrame, depth: int
) -> DataFrame:
    """Add ``bound``, each list's maximum contribution to an unscanned talk; null if exhausted."""
    next_entries = rankings.filter(F.col("rank") == depth + 1).select("tag", "clients")
    bound = F.col("taste") * F.col("clients")
    return (
        skew_join(active_lists, next_entries, "tag", "left")
        .withColumn("bound", bound)
        .drop("clients")
    )


def _aggregate_client_bounds(list_bounds: DataFrame) -> DataFrame:
    """Return each client's upper bound on a talk's score from unscanned entries, as ``unread``."""
    return list_bounds.groupBy("client_id").agg(
        (or_zero(F.sum("bound")) + F.max("forgone")).alias("unread"),
        F.ceil(F.count("*") / LISTS_PER_PART).alias("parts"),
        F.count("bound").alias("lists"),
    )


def _select_candidates(
    active_lists: DataFrame,
    client_bounds: DataFrame,
    page: DataFrame,
    interactions: DataFrame,
    k: int,
    num_partitions: int,
) -> DataFrame:
    """Return the talks on a client's pages that they have not opened and could enter their top k.

    The upper bound only holds for talks encountered for the first time. All others were already
    scored or pruned on an earlier page.
    """
    client_lists = skew_join(
        active_lists.select("client_id", "tag", "taste"), client_bounds, "client_id"
    )
    contributions = skew_join(
        client_lists, page.select("tag", "talk", "clients"), "tag"
    ).withColumn("gain", F.col("taste") * F.col("clients"))
    exclusions = skew_join(
        interactions.select("client_id", F.xxhash64("slug").alias("talk")),
        client_bounds,
        "client_id",
    ).withColumn("gain", F.lit(float("-inf")))
    columns = [
        "client_id",
        F.pmod("talk", "parts").alias("part"),
        "unread",
        "talk",
        "gain",
    ]
    gain_window = Window.partitionBy("client_id", "part").orderBy(F.desc("gain"))
    threshold = F.nth_value("gain", k).over(
        gain_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        contributions.select(columns)
        .union(exclusions.select(columns))
        .repartition(num_partitions, "client_id", "part")
        .groupBy("client_id", "part", "talk")
        .agg(F.sum("gain").alias("gain"), F.max("unread").alias("unread"))
        .filter("gain > 0")
        .withColumn("bar", or_zero(threshold))
        .filter(
            F.col("gain") + F.col("unread")
            >= F.col("bar") * (1 - _SCORE_TOLERANCE) - _SCORE_TOLERANCE
        )
        .select("client_id", "talk")
    )


def _score_candidates(candidates: DataFrame, affinities: DataFrame) -> DataFrame:
    """Compute the full ``score`` of each client's candidate talks across all their tags."""
    candidate_tags = candidates.withColumn("tag", F.explode("tags"))
    return (
        skew_join(candidate_tags, affinities, ["client_id", "tag"])
        .groupBy("client_id", "slug")
        .agg(
            F.round(F.sum(F.col("taste") * F.col("clients")), _SCORE_DECIMALS).alias(
                "score"
            )
        )
    )


def _get_unresolved_lists(
    list_bounds: DataFrame, client_bounds: DataFrame, top_talks: DataFrame, k: int
) -> DataFrame:
    """Return the lists to keep scanning, for clients whose top ``k`` could still change.

    Lists that together contribute less than half of the score an unscanned talk still needs are
    pruned, and their bounds are added to ``forgone``. These are mostly the long lists of broad tags.
    """
    kth_scores = top_talks.filter(F.col("position") == k).select("client_id", "score")
    unresolved_clients = client_bounds.join(kth_scores, "client_id", "left").filter(
        F.round("unread", _SCORE_DECIMALS) >= or_zero("score")
    )
    score_gap = or_zero("score") - F.col("forgone") - _SCORE_TOLERANCE
    client_lists = skew_join(
        list_bounds.filter("bound IS NOT NULL"), unresolved_clients, "client_id"
    ).withColumn("faint", F.col("bound") * F.col("lists") < score_gap / 2)
    pruned_bound = F.max("forgone") + or_zero(
        F.sum(F.when(F.col("faint"), F.col("bound")))
    )
    return skew_join(
        client_lists.filter("NOT faint").select("client_id", "tag", "taste"),
        client_lists.groupBy("client_id").agg(pruned_bound.alias("forgone")),
        "client_id",
    )
