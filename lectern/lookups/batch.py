"""Batch processing of the lookup request log, evaluating each distinct search only once."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.patterns import (
    BACKTRACKING_RISK_PATTERN,
    fold_case,
    found_in,
    is_valid_pattern,
    required_literals,
    safely_found_in,
)
from lectern.lookups import log, single
from lectern.operators.joins import salted_join, skew_join, ensure_parallelism
from lectern.operators.ranking import top_k, get_top_k_threshold
from lectern.operators.substrings import find_occurrences
from lectern.sources.inputs import read_inputs
from lectern.sources.scratch import discard, materialize, materialize_and_measure
from lectern.sources.store import Store
from lectern.sources.tables import (
    LONG,
    LOOKUP_REQUESTS,
    TALKS,
    TEXT,
    Table,
    build_struct,
)

# Maximum number of patterns without a required literal to inline in the scan of the talks.
INLINE_PATTERNS = 200
# Candidates evaluated per pattern in each pass (None means all). A pattern only moves on to the
# next pass if it still needs more matches.
SCAN_LIMITS = (200, 1000, None)

INVALID_REQUEST = build_struct(request_id=LONG, argument=TEXT)
INVALID_SPEAKER_PATTERNS = Table("invalid_speaker_patterns", INVALID_REQUEST)
INVALID_KEYWORD_PATTERNS = Table("invalid_keyword_patterns", INVALID_REQUEST)

_PATTERN_FIELDS = {
    log.SEARCH_BY_SPEAKER: (single.SPEAKER_SEARCH_FIELDS, single.SPEAKER_RESULT_FIELDS),
    log.SEARCH_BY_KEYWORD: (single.KEYWORD_SEARCH_FIELDS, single.KEYWORD_RESULT_FIELDS),
}


def answer_tag_searches(requests: DataFrame, talks: DataFrame) -> DataFrame:
    """Return one row per tag search and matching talk, up to the request's limit."""
    searches = _filter_valid_searches(requests, log.SEARCH_BY_TAG, F.lower("argument"))
    talk_tags = talks.select("slug", F.explode(F.array_distinct("tags")).alias("term"))
    return _build_answers(searches, talk_tags, talks, single.TAG_RESULT_FIELDS)


def answer_pattern_searches(
    requests: DataFrame, talks: DataFrame, tool: str
) -> tuple[DataFrame, DataFrame]:
    """Return one row per speaker or keyword search and matching talk, and the rejected requests.

    A request is rejected if its pattern is missing, is not a valid regex or times out.
    """
    search_fields, result_fields = _PATTERN_FIELDS[tool]
    searches = _filter_valid_searches(requests, tool, F.col("argument"))
    results = find_pattern_matches(searches, talks, search_fields)
    failed_terms = results.filter("found IS NULL").select("term").distinct()
    matches = skew_join(
        results.filter("found").drop("found"), failed_terms, "term", "left_anti"
    )

    request_terms = log.filter_by_tools(requests, tool).select(
        "request_id", F.col("argument").alias("term")
    )
    invalid = request_terms.filter(~is_valid_pattern(F.col("term")))
    rejected = invalid.unionByName(
        skew_join(request_terms, failed_terms, "term")
    ).distinct()
    return _build_answers(searches, matches, talks, result_fields), rejected.toDF(
        *INVALID_REQUEST.fieldNames()
    )


def answer_talk_requests(requests: DataFrame, talks: DataFrame) -> DataFrame:
    """Return one row per slug request, with a ``found`` flag and the talk if it exists."""
    talk_requests = (
        log.filter_by_tools(requests, log.GET_TALK)
        .select("request_id", "argument")
        .distinct()
    )
    return skew_join(
        talk_requests.toDF("request_id", "slug"), talks, "slug", "left"
    ).select(
        "request_id",
        F.col("_id").isNotNull().alias("found"),
        *talks.drop("_id").columns
    )


def find_pattern_matches(
    searches: DataFrame, talks: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Match each regex (``term``) against the talks (``slug``), with the result in ``found``.

    The output includes at least each term's first matches up to its maximum ``limit``. ``found``
    is null where evaluation failed. A substring join narrows the candidates to talks containing
    one of the term's required literals; if it has none, all talks are candidates.
    """
    term_limits = searches.groupBy("term").agg(F.max("limit").alias("limit"))
    literals, has_risky_patterns = materialize_and_measure(
        term_limits.filter(is_valid_pattern(F.col("term"))).withColumn(
            "needle", F.explode(required_literals(F.col("term")))
        ),
        F.bool_or(F.col("term").rlike(BACKTRACKING_RISK_PATTERN)),
    )
    searchable_talks = ensure_parallelism(talks.select("slug", *fields), "slug")
    texts = searchable_talks.select(
        F.col("slug").alias("text_id"),
        fold_case(F.concat_ws("\n", *fields)).alias("text"),
    )
    hits = find_occurrences(literals.select("needle").distinct(), texts)
    pending = skew_join(hits, literals, "needle").select(
        "term", F.col("text_id").alias("slug")
    )
    pending = candidates = materialize(pending.distinct())

    completed_results = []
    for scan_limit in SCAN_LIMITS:
        candidates_to_scan = pending
        talks_to_scan = searchable_talks
        if scan_limit:
            candidates_to_scan = top_k(pending, ["term"], ["slug"], scan_limit).drop(
                "position"
            )
            talks_to_scan = (
                talks.select(searchable_talks.columns).orderBy("slug").limit(scan_limit)
            )
        cross_pairs = _cross_join_patterns(
            talks_to_scan, literals.filter(F.col("needle") == "")
        )
        pairs = skew_join(candidates_to_scan, searchable_talks, "slug").unionByName(
            cross_pairs
        )
        results = materialize(_evaluate_patterns(pairs, fields, has_risky_patterns))
        totals = results.groupBy("term").agg(F.count("found"), F.count_if("found"))
        totals = totals.toDF("term", "tried", "matches").filter(
            F.col("tried") == F.lit(scan_limit)
        )
        literals, pending_count = materialize_and_measure(
            literals.join(totals, "term")
            .filter("matches < limit")
            .select(literals.columns),
            F.count("*"),
        )
        if not pending_count:
            break
        completed_results.append(skew_join(results, literals, "term", "left_anti"))
        pending = skew_join(candidates, literals, "term", "left_semi")
    discard(candidates)
    return reduce(DataFrame.unionByName, completed_results, results).filter(
        "found IS NOT FALSE"
    )


def batch_search_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all tag searches in the request log."""
    return answer_tag_searches(*read_inputs(spark, data_dir, LOOKUP_REQUESTS, TALKS))


def batch_search_by_speaker(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer all speaker searches in the request log, and store those with an invalid pattern."""
    requests, talks = read_inputs(spark, data_dir, LOOKUP_REQUESTS, TALKS)
    answers, rejected = answer_pattern_searches(requests, talks, log.SEARCH_BY_SPEAKER)
    Store(spark, output_dir).replace(INVALID_SPEAKER_PATTERNS, rejected)
    return answers


def batch_search_by_keyword(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer all keyword searches in the request log, and store those with an invalid pattern."""
    requests, talks = read_inputs(spark, data_dir, LOOKUP_REQUESTS, TALKS)
    answers, rejected = answer_pattern_searches(requests, talks, log.SEARCH_BY_KEYWORD)
    Store(spark, output_dir).replace(INVALID_KEYWORD_PATTERNS, rejected)
    return answers


def batch_get_talk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all talk requests in the log, and flag those with an unknown slug."""
    return answer_talk_requests(*read_inputs(spark, data_dir, LOOKUP_REQUESTS, TALKS))


def _evaluate_patterns(
    pairs: DataFrame, fields: Sequence[str], has_risky_patterns: bool
) -> DataFrame:
    def apply_matcher(df: DataFrame, matcher: Callable[..., Column]) -> DataFrame:
        return df.select("term", "slug", matcher(F.col("term"), *fields).alias("found"))

    is_risky = F.col("term").rlike(BACKTRACKING_RISK_PATTERN)
    low_risk_results = apply_matcher(
        pairs.filter(~is_risky) if has_risky_patterns else pairs, found_in
    ).fillna({"found": False})
    return (
        low_risk_results.union(apply_matcher(pairs.filter(is_risky), safely_found_in))
        if has_risky_patterns
        else low_risk_results
    )


def _cross_join_patterns(talks: DataFrame, patterns: DataFrame) -> DataFrame:
    """Pair every talk with every pattern, inlining a few patterns or using a salted join for many."""
    terms = [row.term for row in patterns.select("term").head(INLINE_PATTERNS + 1)]
    if len(terms) <= INLINE_PATTERNS:
        return talks.withColumn("term", F.explode(F.lit(terms).cast("array<string>")))
    keyed_talks = talks.withColumn("needle", F.lit(""))
    return salted_join(patterns, keyed_talks, "needle", spread_by="slug").drop(
        "needle", "limit"
    )


def _filter_valid_searches(requests: DataFrame, tool: str, term: Column) -> DataFrame:
    """Return a tool's requests with a non-null term and a positive limit, including duplicates."""
    limit = F.coalesce("max_rows", F.lit(single.DEFAULT_LIMIT))
    return (
        log.filter_by_tools(requests, tool)
        .select("request_id", term.alias("term"), limit.alias("limit"))
        .filter(F.col("term").isNotNull() & (F.col("limit") > 0))
    )


def _build_answers(
    searches: DataFrame, matches: DataFrame, talks: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Build one result set per term and limit from the matches, and join it back to the requests."""
    term_limits = searches.groupBy("term").agg(F.max("limit").alias("limit"))
    is_large_limit = F.col("limit") > get_top_k_threshold(searches.sparkSession)
    max_small_limit, max_limit = term_limits.agg(
        F.max(F.when(~is_large_limit, F.col("limit"))), F.max("limit")
    ).first()
    ranked = top_k(matches, ["term"], ["slug"], max_small_limit or 1)
    if max_limit != max_small_limit:
        large_limit_matches = skew_join(
            matches, term_limits.filter(is_large_limit), "term", "left_semi"
        )
        large_limit_ranked = top_k(large_limit_matches, ["term"], ["slug"], max_limit)
        ranked = ranked.unionByName(
            large_limit_ranked.filter(F.col("position") > (max_small_limit or 1))
        )
    answers = skew_join(
        ranked, searches.select("term", "limit").distinct(), "term"
    ).filter(F.col("position") <= F.col("limit"))
    enriched = skew_join(answers, talks.select("slug", *fields), "slug")
    return skew_join(searches.distinct(), enriched, ["term", "limit"]).select(
        "request_id", "position", "slug", *fields
    )
