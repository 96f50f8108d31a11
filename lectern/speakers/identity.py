"""Entity resolution for the names in talk credits and the speaker register.

Names that differ only in case, whitespace or accents normalize to the same *spelling*. A talk's
tags and co-speakers are *features* that identify its speaker, weighted by inverse frequency across
names. Spellings one edit apart are merged if they share a feature, unless they co-occur in a
credit. A spelling is then split into different people if its talks form several *clusters* that
have no features in common, each supported by its own recurring features.

Features are stored in the ``clue`` column and cluster IDs in the ``body`` column.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.lists import clean_tags
from lectern.functions.text import NAME_SEPARATOR, bare_name, credited_names
from lectern.operators.components import connected_components
from lectern.operators.edits import find_single_edit_pairs
from lectern.operators.joins import skew_join, ensure_parallelism
from lectern.operators.ranking import first_per_group
from lectern.sources.inputs import read_inputs
from lectern.sources.scratch import materialize
from lectern.sources.tables import SPEAKER_NAMES, TALKS
from lectern.speakers.variants import MIN_NAME_LENGTH

# Names may also be separated by "&" or a case-insensitive "and".
ANY_SEPARATOR = f"(?i)&|{NAME_SEPARATOR}"

MENTION_KEY = ("source", "record_id", "name")


@dataclass(frozen=True)
class EvidenceThresholds:
    """Thresholds for merging two spellings or splitting one.

    Names shorter than ``min_name_length`` are excluded from typo matching because they are often
    one edit apart by chance. A feature shared by two names is ignored if more than
    ``max_clue_share`` of all names also have it. A cluster counts as a person if its talk count,
    multiplied by the recurring fraction of its feature weight, is at least ``min_support``.
    """

    min_name_length: int = MIN_NAME_LENGTH
    max_clue_share: float = 0.25
    min_support: float = 1.5


def resolve_identities(
    speaker_names: DataFrame,
    talks: DataFrame,
    thresholds: EvidenceThresholds = EvidenceThresholds(),
) -> DataFrame:
    """Resolve each ``name`` in each record to a ``person_id`` and ``person_name``.

    ``source`` is either ``talk``, with the slug as ``record_id``, or ``register``, with the entry
    ID. ``person_name`` is the person's most frequent name.
    """
    mentions = materialize(_extract_mentions(speaker_names, talks))
    features = materialize(_extract_features(mentions, thresholds))
    corrections = materialize(
        _build_spelling_corrections(mentions, features, thresholds)
    )
    mentions, features = (
        skew_join(df, corrections, "spelling", "left")
        .withColumn("spelling", F.coalesce("merged", "spelling"))
        .drop("merged")
        for df in (mentions, features)
    )
    resolved = materialize(
        _assign_person(mentions, _cluster_features(features), thresholds)
    )
    canonical_names = (
        resolved.groupBy("person_id", "name")
        .count()
        .groupBy("person_id")
        .agg(F.max_by("name", F.struct("count", "name")).alias("person_name"))
    )
    resolved_with_names = skew_join(resolved, canonical_names, "person_id")
    return resolved_with_names.select("person_id", "person_name", *MENTION_KEY)


def speaker_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each credited or registered name to a person, handling typos and shared names."""
    return resolve_identities(*read_inputs(spark, data_dir, SPEAKER_NAMES, TALKS))


def _extract_mentions(speaker_names: DataFrame, talks: DataFrame) -> DataFrame:
    """Return one row per record and name, with its ``spelling``, ``partners`` and ``tags``."""
    records = talks.select(F.lit("talk"), "slug", "speakers", clean_tags("tags")).union(
        speaker_names.select(F.lit("register"), "_id", "speakers", F.array())
    )

    def disambiguate_spelling(spelling: Column, index: Column) -> Column:
        """Add a numeric suffix to repeated spellings in a credit, as they are different people."""
        prior_count = F.size(
            F.filter(F.slice("spellings", 1, index), lambda other: other == spelling)
        )
        return F.concat_ws(" #", spelling, F.when(prior_count > 0, prior_count))

    return (
        ensure_parallelism(
            records.toDF("source", "record_id", "credit", "tags"), "record_id"
        )
        .withColumn("names", credited_names("credit", ANY_SEPARATOR))
        .withColumn("spellings", F.transform("names", bare_name))
        .withColumn("spellings", F.transform("spellings", disambiguate_spelling))
        .select("*", F.posexplode("names").alias("index", "name"))
        .withColumn("spelling", F.get("spellings", "index"))
        .withColumn("partners", F.array_remove("spellings", F.col("spelling")))
        .select(*MENTION_KEY, "spelling", "partners", "tags")
    )


def _extract_features(mentions: DataFrame, thresholds: EvidenceThresholds) -> DataFrame:
    """Extract weighted features per talk and spelling, dropping overly common ones."""
    tag_features = F.transform("tags", lambda tag: F.concat(F.lit("on "), tag))
    co_speaker_features = F.transform(
        "partners", lambda co_speaker: F.concat(F.lit("with "), co_speaker)
    )
    feature = F.explode(F.concat(tag_features, co_speaker_features)).alias("clue")
    talk_mentions = mentions.filter("source = 'talk'")
    features = talk_mentions.select("record_id", "spelling", feature)
    spelling_count = talk_mentions.agg(F.count_distinct("spelling")).scalar()
    weights = (
        features.groupBy("clue")
        .agg(F.count_distinct("spelling").alias("holders"))
        .filter(F.col("holders") - 2 <= thresholds.max_clue_share * spelling_count)
        .select("clue", F.log1p(spelling_count / F.col("holders")).alias("weight"))
    )
    return skew_join(features, weights, "clue")


def _build_spelling_corrections(
    mentions: DataFrame, features: DataFrame, thresholds: EvidenceThresholds
) -> DataFrame:
    """Map each mergeable spelling to its canonical spelling in the ``merged`` column.

    Spellings that are connected by typos but co-occur in a credit *conflict* and are not merged.
    Every other spelling in their component maps to at most one adjacent conflicting spelling.
    """
    spellings = (
        mentions.filter(F.length("spelling") >= thresholds.min_name_length)
        .groupBy(F.col("spelling").alias("text"))
        .agg(F.count_if(F.col("source") == "talk").alias("talks"))
    )
    candidates = find_single_edit_pairs(spellings)
    candidates = candidates.select(
        F.stack(F.lit(2), "text_a", "text_b", "text_b", "text_a")
    )
    candidates = candidates.toDF("source", "target")
    for side in ("source", "target"):
        candidates = skew_join(candidates, spellings.toDF(side, f"{side}_talks"), side)
    typos = materialize(_find_typos(materialize(candidates), features))
    components = connected_components(typos.select("source", "target")).toDF(
        "spelling", "merged"
    )

    members = skew_join(mentions.filter(F.size("partners") > 0), components, "spelling")
    co_occurring = members.groupBy("source", "record_id", "merged").agg(
        F.collect_set("spelling")
    )
    co_occurring = co_occurring.toDF("source", "record_id", "merged", "all").filter(
        F.size("all") > 1
    )
    conflicts = materialize(
        co_occurring.select("merged", F.explode("all").alias("rival")).distinct()
    )
    edges_to_conflicts = typos.join(
        conflicts, F.expr("target = rival"), "left_semi"
    ).join(conflicts, F.expr("source = rival"), "left_anti")
    conflict_free = skew_join(components, conflicts, "merged", "left_anti").select(
        "spelling", "merged"
    )
    return conflict_free.union(
        _select_most_credited_target(edges_to_conflicts).select("source", "target")
    )


def _find_typos(candidates: DataFrame, features: DataFrame) -> DataFrame:
    """Return pairs that share a feature, plus the best match for each spelling with no talks."""
    spelling_features = features.select("spelling", "clue").distinct()
    feature_matches = skew_join(
        candidates, spelling_features.toDF("source", "clue"), "source"
    ).join(spelling_features.toDF("target", "clue"), ["target", "clue"], "left_semi")
    fallback_matches = _select_most_credited_target(
        candidates.filter("source_talks = 0 AND target_talks > 0")
    )
    return (
        feature_matches.select(candidates.columns)
        .distinct()
        .unionByName(fallback_matches)
    )


def _select_most_credited_target(pairs: DataFrame) -> DataFrame:
    return first_per_group(pairs, ["source"], [F.desc("target_talks"), "target"])


def _cluster_features(features: DataFrame) -> DataFrame:
    """Add a cluster ID (``body``) shared by a spelling's features that its talks connect."""
    talk_node, feature_node = (
        F.to_json(F.struct("spelling", name)) for name in ("record_id", "clue")
    )
    # This sort order puts nearly every cluster in a single block of edges, so it merges in one pass.
    sort_cols = ["spelling", "record_id"]
    features = features.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    edges = materialize(
        features.withColumns({"source": talk_node, "target": feature_node})
    )
    clusters = connected_components(edges.select("source", "target")).toDF(
        "source", "body"
    )
    return materialize(skew_join(edges, clusters, "source").drop("source", "target"))


def _assign_person(
    mentions: DataFrame, features: DataFrame, thresholds: EvidenceThresholds
) -> DataFrame:
    """Assign a ``person_id`` to each mention, one per cluster that meets ``min_support``.

    Other mentions fall back to their spelling's largest qualifying cluster, if there is one.
    """
    talks = features.select("spelling", "record_id", "body").distinct()
    cluster_sizes = talks.groupBy("spelling", "body").agg(
        F.count("*").alias("talks"), F.min("record_id").alias("first_talk")
    )
    feature_stats = features.groupBy("body", "clue").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("n")
    )
    recurring_share = F.sum(F.when(F.col("n") > 1, F.col("weight"))) / F.sum("weight")
    supported_clusters = materialize(
        cluster_sizes.join(
            feature_stats.groupBy("body").agg(recurring_share.alias("recurring")),
            "body",
        ).filter(
            F.round(F.col("talks") * F.col("recurring"), 9) >= thresholds.min_support
        )
    )
    largest_clusters = supported_clusters.groupBy("spelling").agg(
        F.min_by("first_talk", F.struct(-F.col("talks"), "first_talk")).alias(
            "fallback"
        )
    )
    talk_clusters = skew_join(
        talks, supported_clusters.select("body", "first_talk"), "body"
    )
    talk_clusters = talk_clusters.withColumn("source", F.lit("talk"))
    assigned = mentions.join(talk_clusters, ["source", "record_id", "spelling"], "left")
    assigned = skew_join(assigned, largest_clusters, "spelling", "left")
    person_key = F.to_json(F.array("spelling", F.coalesce("first_talk", "fallback")))
    return assigned.select(F.sha1(person_key).alias("person_id"), *MENTION_KEY)
