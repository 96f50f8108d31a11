"""Set-similarity search: join token profiles on their keys and score the candidate pairs."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.functions.lists import collect_sorted_list
from lectern.functions.values import or_zero
from lectern.operators.joins import salted_join, skew_join
from lectern.operators.overlap.holders import match_by_rare_tokens
from lectern.operators.overlap.keys import (
    PROFILE_COLUMNS,
    EXACT,
    PAYLOAD_COLUMNS,
    Effort,
    Profiles,
    build_join_keys,
    build_members,
    build_profiles,
)
from lectern.operators.overlap.prefixes import (
    init_prefixes,
    extend_prefixes,
    prune_prefixes,
)
from lectern.operators.ranking import top_k, top_k_distinct
from lectern.session import compute_num_partitions
from lectern.sources.scratch import discard, materialize

REPEATED_PREFIX = "repeated "
# Smaller than any gap between distinct scores, but larger than their floating-point error.
EPSILON = 1e-10
# Up to this document frequency, in-memory comparison is cheaper than enumerating a token's subsets.
MAX_RARE_DOC_FREQ = 128
# With a similarity threshold, only a list's rarest tokens generate candidates, and few qualify.
MAX_RARE_DOC_FREQ_WITH_THRESHOLD = 8192


def best_partners(
    items: DataFrame,
    k: int = 1,
    among: DataFrame | None = None,
    jaccard: bool = False,
    min_similarity: float = 0.0,
    effort: Effort = EXACT,
    others_only: bool = False,
) -> DataFrame:
    """Return the top ``k`` matches per item as ``item, position, partner, shared, score``.

    ``items`` and ``among`` have a string column ``item`` and an array column ``tokens``. Candidates
    come from ``among`` if given, otherwise from the other items. ``shared`` counts the pairs of
    equal non-null tokens, one from each array, and is at least 1. It is also the score, unless
    ``jaccard`` selects the Jaccard similarity of two duplicate-free arrays, which must reach
    ``min_similarity``. Ties go to the smallest partner. ``others_only`` excludes self-matches for
    items that also appear in ``among``.
    """
    members = build_members(items, among)
    # An item can match its own profile, so fetch one extra match and drop the self-match later.
    others_only = others_only or among is None
    limit = k + 1 if others_only else k
    max_doc_freq = (
        MAX_RARE_DOC_FREQ_WITH_THRESHOLD if min_similarity else MAX_RARE_DOC_FREQ
    )
    profiles = build_profiles(members, limit, effort, max_doc_freq)
    ranking = _Ranking(limit, jaccard, min_similarity)

    min_shared = F.ceil(F.col("size") * (min_similarity - EPSILON))
    # Join tasks are sized by their input, so repartition before sorting the much larger output.
    tasks = compute_num_partitions(items.sparkSession, profiles.meetings)
    rare_matches = match_by_rare_tokens(
        profiles.rows, min_shared, limit, jaccard, tasks
    )
    subset_matches = _match_by_subsets(profiles, min_shared, ranking, tasks)
    scored = ranking.scored(
        rare_matches.union(subset_matches.select(rare_matches.columns))
    )
    top_matches = ranking.best(scored.repartition(tasks, "profile"))
    if profiles.any_long:
        top_matches = _refine_by_prefixes(top_matches, profiles, ranking, effort)

    entry = F.struct("position", "partner", "shared", "score")
    match_lists = top_matches.groupBy("profile").agg(
        collect_sorted_list(entry).alias("shelf")
    )
    match_list = F.col("shelf")
    if others_only:
        match_list = F.filter(
            match_list, lambda entry: entry["partner"] != F.col("number")
        )
    queries = skew_join(members.filter("seeks"), profiles.digests, "digest")
    item_matches = (
        skew_join(queries, match_lists, "profile")
        .select("item", F.posexplode(F.slice(match_list, 1, k)).alias("index", "entry"))
        .select("item", (F.col("index") + 1).alias("place"), "entry.*")
        .withColumnRenamed("partner", "number")
    )
    partner_names = members.filter("first").select(
        "number", F.col("item").alias("partner")
    )
    return skew_join(item_matches, partner_names, "number").select(
        "item", F.col("place").alias("position"), "partner", "shared", "score"
    )


def overlapping_pairs(
    items: DataFrame, min_shared: int, effort: Effort = EXACT
) -> DataFrame:
    """Return all pairs ``item_a < item_b`` with at least ``min_shared`` pairs of equal tokens.

    Common tokens are joined only through subsets whose weight is high enough for the pair to
    qualify, so the cost scales with the output size.
    """
    if min_shared < 1:
        raise ValueError("Items that overlap share at least one token")
    members = build_members(items)
    profiles = build_profiles(members, 1, effort)
    profiles_df = profiles.rows
    max_length = profiles.longest
    has_hot_keys = profiles.any_long
    members = skew_join(members, profiles.digests, "digest")
    keys = build_join_keys(
        profiles_df, max_length, min(max_length, min_shared), F.lit(1)
    )
    keys = keys.withColumn("key", F.col("key").cast("string"))
    rare_keys = keys.filter("rare")
    subsets = keys.filter("NOT rare").select("key", *PROFILE_COLUMNS)
    is_ordered = F.col("a_profile") <= F.col("b_profile")
    pair_dfs = [_join_on_key(rare_keys, rare_keys).filter(is_ordered)]

    prefixes = init_prefixes(
        profiles_df.withColumn("seeks", F.col("common") > max_length), max_length
    )
    prefixes = _update_required_overlap(
        prefixes.filter("seekers_long"), _min_tokens_for_weight(F.lit(min_shared))
    )
    while has_hot_keys:
        level, has_hot_keys = prune_prefixes(extend_prefixes(prefixes), effort)
        joinable = level.filter("NOT crowded")
        pair_dfs.append(
            _join_feasible_candidates(
                joinable.filter("seeking"), joinable.filter("NOT seeking")
            )
        )
        prefixes = level.filter("crowded")
        subsets = subsets.union(
            prefixes.select(F.col("key").cast("string"), *PROFILE_COLUMNS)
        )
        prefixes = prefixes.filter(F.col("weight") < min_shared)

    meets_threshold = F.col("weight") >= min_shared
    # A lower-weight subset reaches the threshold only if both sides repeat some of its tokens.
    # These profiles get a separate join key.
    repeated = subsets.filter(
        ~meets_threshold & (F.col("weight") > F.col("length"))
    ).withColumn("key", F.concat(F.lit(REPEATED_PREFIX), "key"))
    small_df = subsets.filter(meets_threshold).union(repeated)
    large_df = subsets.union(repeated)
    subset_matches = salted_join(
        _prefix_columns(small_df, "a"),
        _prefix_columns(large_df, "b"),
        "key",
        "b_profile",
    )
    pair_dfs.append(
        subset_matches.filter(is_ordered | ~F.col("key").startswith(REPEATED_PREFIX))
    )
    pair_columns = [f"{side}_{name}" for side in "ab" for name in PAYLOAD_COLUMNS]
    pairs = (
        _with_shared(
            reduce(DataFrame.union, [df.select(pair_columns) for df in pair_dfs])
        )
        .filter(F.col("shared") >= min_shared)
        .select(
            F.least("a_profile", "b_profile"),
            F.greatest("a_profile", "b_profile"),
            "shared",
        )
        .toDF("a_profile", "b_profile", "shared")
        .distinct()
    )
    for side in "ab":
        profile_items = members.select("profile", "item").toDF(f"{side}_profile", side)
        pairs = skew_join(pairs, profile_items, f"{side}_profile")
    is_canonical_pair = (F.col("a_profile") != F.col("b_profile")) | (
        F.col("a") < F.col("b")
    )
    return pairs.filter(is_canonical_pair).select(
        F.least("a", "b").alias("item_a"),
        F.greatest("a", "b").alias("item_b"),
        "shared",
    )


@dataclass(frozen=True)
class _Ranking:
    """Scoring and ranking rules for selecting the top ``wanted`` matches per profile."""

    wanted: int
    jaccard: bool
    min_similarity: float

    def leaders(self, candidates: DataFrame) -> DataFrame:
        """Return the top candidates per join key and pattern, in tie-break order."""
        tie_break = ["size", "items"] if self.jaccard else ["items"]
        return top_k(candidates, ["key", "pattern"], tie_break, self.wanted).drop(
            "position"
        )

    def all_or_leaders(self, candidates: DataFrame, is_hot_key: Column) -> DataFrame:
        """Keep only the top candidates for hot keys, and all candidates for other keys."""
        return candidates.filter(~is_hot_key).union(
            self.leaders(candidates.filter(is_hot_key))
        )

    def high_enough(
        self, meetings: DataFrame, least: Column | None = None
    ) -> DataFrame:
        """Compute ``score`` from ``shared`` and drop candidate pairs below the threshold."""
        shared = F.col("shared")
        score = (
            shared / (F.col("a_size") + F.col("b_size") - shared)
            if self.jaccard
            else shared
        )
        scored = meetings.withColumn("score", score)
        if least is not None or self.min_similarity:
            scored = scored.filter(
                score >= F.greatest(F.lit(least), F.lit(self.min_similarity))
            )
        return scored

    def scored(self, meetings: DataFrame, least: Column | None = None) -> DataFrame:
        """Explode pairs that meet the score threshold into ``profile``, ``partner`` rows."""
        profile = F.col("a_profile").alias("profile")
        partner = F.explode("b_items")
        scored = self.high_enough(meetings, least)
        return scored.select(profile, partner.alias("partner"), "shared", "score")

    def best(self, scored: DataFrame) -> DataFrame:
        """Return the deduplicated top matches per profile, with their rank as ``position``."""
        return top_k_distinct(
            scored, ["profile"], [F.desc("score"), "partner"], self.wanted
        )


def _match_by_subsets(
    profiles: Profiles, min_shared: Column, ranking: _Ranking, tasks: int
) -> DataFrame:
    """Pair each query profile with its top candidates based on common tokens alone.

    Queries with the same ``core`` (common-token signature) have the same top candidates, so the
    search runs once per core. Among candidates with the same core, only the first few can rank.
    """
    common_count = F.col("common")
    start = -F.greatest(common_count, F.lit(1))
    core = F.struct(
        *[
            F.slice(name, start, common_count).alias(name)
            for name in ("codes", "times")
        ],
        (F.col("size") if ranking.jaccard else F.lit(0)).alias("size"),
    )
    eligible = profiles.rows.filter(
        (common_count > 0) & (common_count >= min_shared)
    ).withColumn("core", core)

    def build_subset_keys(df: DataFrame) -> DataFrame:
        return build_join_keys(
            df, profiles.longest, profiles.longest, min_shared
        ).filter("NOT rare")

    # Each core explodes into many keys, so use more partitions than the input size suggests.
    cores = (
        eligible.filter("seeks").select("core").distinct().repartition(tasks, "core")
    )
    cores = cores.select(F.col("core").alias("profile"), "core.*").withColumns(
        {
            "common": F.size("codes"),
            "repeats": F.array_max("times") > 1,
            **dict.fromkeys(["items", "seeks", "offered"], F.lit(None)),
        }
    )
    top_per_core = top_k(
        eligible.filter("offered"), ["core"], ["items"], ranking.wanted
    )
    top_per_key = ranking.leaders(
        build_subset_keys(top_per_core.repartition(tasks, "profile"))
    )
    candidate_cols = [f"b_{name}" for name in PAYLOAD_COLUMNS]
    pairs = ranking.high_enough(
        _with_shared(_join_on_key(build_subset_keys(cores), top_per_key))
    )
    pairs = pairs.select(F.col("a_profile").alias("core"), "score", *candidate_cols)
    top_matches = top_k_distinct(
        pairs.filter(F.size("b_items") > 0).repartition(tasks, "core"),
        ["core"],
        [F.desc("score"), "b_items"],
        ranking.wanted,
    )
    queries = eligible.filter("seeks").withColumn(
        "repeats", F.when(F.col("repeats"), F.col("times"))
    )
    queries = queries.select(
        "core", *[F.col(name).alias(f"a_{name}") for name in PAYLOAD_COLUMNS]
    )
    return _with_shared(
        skew_join(
            queries.hint("merge"), top_matches.select("core", *candidate_cols), "core"
        )
    )


def _refine_by_prefixes(
    top_matches: DataFrame, profiles: Profiles, ranking: _Ranking, effort: Effort
) -> DataFrame:
    """Add matches involving a long profile, tightening the score threshold after each level."""
    min_score = F.col("least")
    max_length = profiles.longest
    default_threshold = ranking.min_similarity - EPSILON
    required_overlap = _min_tokens_for_weight(min_score)
    if ranking.jaccard:
        total_size = F.col("size") + F.when(F.col("seekers_long"), 0).otherwise(
            max_length + 1
        )
        required_overlap = F.greatest(
            min_score * F.col("size"), min_score * total_size / (1 + min_score)
        )
    threshold = F.col("score") + (-EPSILON if effort.settles_ties else EPSILON)

    prefixes = init_prefixes(profiles.rows, max_length)
    if not profiles.offers_repeat:
        prefixes = prefixes.filter("NOT offers_repeat")
    if ranking.jaccard:
        min_overlap = F.greatest("need", F.ceil(F.col("size") * default_threshold))
        prefixes = prefixes.withColumn("need", min_overlap).filter("left >= need")
    top_matches = materialize(top_matches)
    has_hot_keys = True
    stale_dfs = []
    while has_hot_keys:
        thresholds = top_matches.filter(F.col("position") == ranking.wanted).select(
            "profile", threshold.alias("least")
        )
        queries = skew_join(
            prefixes.filter("seeking").drop("least"), thresholds, "profile", "left"
        )
        queries = _update_required_overlap(
            queries.fillna({"least": default_threshold}), required_overlap
        )
        prefixes = queries.unionByName(
            prefixes.filter("NOT seeking"), allowMissingColumns=True
        )
        level, has_hot_keys = prune_prefixes(extend_prefixes(prefixes), effort)
        candidates = ranking.all_or_leaders(
            level.filter("NOT seeking"), F.col("crowded")
        )
        pairs = _with_shared(
            _join_feasible_candidates(level.filter("seeking"), candidates)
        )
        new_matches = ranking.scored(pairs, F.col("a_least"))
        updated = materialize(
            ranking.best(new_matches.unionByName(top_matches.drop("position")))
        )
        discard(top_matches, *stale_dfs)
        top_matches = updated
        prefixes = level.filter("crowded")
        stale_dfs = [level]
    discard(*stale_dfs)
    return top_matches


def _min_tokens_for_weight(weight: Column) -> Column:
    """Return how many distinct tokens a query must share to reach ``weight`` equal-token pairs."""
    duplicate_count = F.aggregate(
        "repeats", F.lit(0).cast("long"), lambda acc, n: acc + n - 1
    )
    return F.when(~F.col("offers_repeat"), weight - or_zero(duplicate_count))


def _update_required_overlap(
    prefixes: DataFrame, min_query_overlap: Column
) -> DataFrame:
    required_overlap = F.when(F.col("seeking"), F.ceil(min_query_overlap))
    return prefixes.withColumn("need", F.greatest(required_overlap, "need"))


def _join_on_key(a: DataFrame, b: DataFrame) -> DataFrame:
    # Spark estimates the exploded keys at the size of their profiles and would broadcast them.
    return skew_join(
        _prefix_columns(a, "a").hint("merge"), _prefix_columns(b, "b"), "key"
    )


def _join_feasible_candidates(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    return _join_on_key(queries, candidates).filter("b_length + b_left >= a_need")


def _prefix_columns(df: DataFrame, side: str) -> DataFrame:
    return df.toDF(
        *[name if name == "key" else f"{side}_{name}" for name in df.columns]
    )


def _with_shared(meetings: DataFrame) -> DataFrame:
    """Add each pair's overlap as ``shared``, counting occurrences only if a token repeats."""

    def get_count(side: str, token: Column) -> Column:
        index = F.array_position(f"{side}_codes", token).cast("int")
        return F.coalesce(F.element_at(f"{side}_repeats", index), F.lit(1))

    zero = F.lit(0).cast("long")
    weighted = F.aggregate(
        "both", zero, lambda acc, x: acc + get_count("a", x) * get_count("b", x)
    )
    has_repeats = F.coalesce("a_repeats", "b_repeats").isNotNull()
    return meetings.withColumn(
        "both", F.array_intersect("a_codes", "b_codes")
    ).withColumn("shared", F.when(has_repeats, weighted).otherwise(F.size("both")))
