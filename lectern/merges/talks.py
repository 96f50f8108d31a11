"""Change detection and upserts of delivered talks into the stored collection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.documents.talks import collect_per_talk
from lectern.operators.ranking import last_per_group
from lectern.sources.inputs import read_checked_inputs, read_inputs
from lectern.sources.scratch import discard, materialize, materialize_and_count
from lectern.sources.store import Store
from lectern.sources.tables import (
    DETAIL_FIELDS,
    FLAG,
    LISTED_FIELDS,
    TALK,
    TALK_DETAILS,
    TALK_LIST,
    TALK_TAGS,
    TALKS,
    WITHHELD,
    Table,
    build_struct,
)

MERGED_TALKS = Table(TALKS.name, build_struct(*TALK, **{WITHHELD: FLAG}))
TALKS_WITHOUT_ID = Table("talks_without_id", TALK_LIST.schema)

# A broadcast lookup table with this many ids takes about 50 MB.
MAX_BROADCAST_IDS = 1_000_000


def diff_talks(
    stored: DataFrame, talk_list: DataFrame, details: DataFrame, tags: DataFrame
) -> DataFrame:
    """Return the ids that a delivery adds, withdraws or changes, with the changed field names.

    A field has changed if any delivered row differs from the stored talk. Tags are compared as sets.
    """
    delivered = (
        _aggregate_min_max(talk_list, LISTED_FIELDS)
        .join(_aggregate_min_max(details, DETAIL_FIELDS), "id", "left")
        .join(_find_retagged_ids(stored, tags), "id", "left")
    )
    is_changed = {
        name: _is_field_changed(name) for name in (*LISTED_FIELDS, *DETAIL_FIELDS)
    }
    is_changed["tags"] = F.col("retagged")
    changed_fields = F.array_compact(
        F.array(*[F.when(is_changed[name], name) for name in sorted(is_changed)])
    )
    change_type = (
        F.when(F.col("_id").isNull(), "added")
        .when(F.col("id").isNull(), "withdrawn")
        .otherwise("changed")
    )
    return (
        stored.join(delivered, F.col("_id") == F.col("id"), "full")
        .select(
            F.coalesce("_id", "id").alias("_id"),
            change_type.alias("change"),
            F.when(change_type == "changed", changed_fields)
            .otherwise(F.array())
            .alias("changed_fields"),
        )
        .filter((F.col("change") != "changed") | (F.size("changed_fields") > 0))
    )


def build_delivered_documents(
    talk_list: DataFrame, details: DataFrame, tags: DataFrame
) -> DataFrame:
    """Build one talk per delivered id, resolving conflicts by keeping the row that sorts last."""
    return (
        last_per_group(talk_list.dropna(subset=["id"]), ["id"], LISTED_FIELDS)
        .join(last_per_group(details, ["id"], DETAIL_FIELDS), "id", "left")
        .join(collect_per_talk(tags, "tag", "tags"), "id", "left")
        .withColumnRenamed("id", "_id")
    )


def merged_talks(
    stored: DataFrame, delivered: DataFrame, max_broadcast_ids: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Upsert talks by ``_id``. A delivered talk overwrites every stored field, even with nulls.

    In a full delivery, most ids occur once on each side, so the delivered row is used directly. If
    at most ``max_broadcast_ids`` other ids remain, only their talks are shuffled.
    """
    all_ids = stored.select("_id", F.lit(False).alias("is_new")).union(
        delivered.select("_id", F.lit(True))
    )
    is_paired = (F.count("_id") == 2) & (F.count_if("is_new") == 1)
    id_status = all_ids.groupBy("_id").agg(is_paired.alias("paired"))
    unpaired_ids, unpaired_count = materialize_and_count(
        id_status.filter("NOT paired").select("_id").toDF("unpaired")
    )
    if unpaired_count > max_broadcast_ids:
        discard(unpaired_ids)
        return _upsert_with_full_join(stored, delivered)
    lookup = F.broadcast(unpaired_ids)
    join_condition = F.col("_id").eqNullSafe(F.col("unpaired"))
    merged_unpaired = _upsert_with_full_join(
        *[df.join(lookup, join_condition, "semi") for df in (stored, delivered)]
    )
    replaced = delivered.join(lookup, join_condition, "left_anti").select(TALKS.columns)
    return replaced.withColumn("action", F.lit("replaced")).unionByName(merged_unpaired)


def find_missing_or_duplicate_slugs(talks: DataFrame) -> DataFrame:
    """Return the ``_id`` of each talk whose slug is null or also used by a talk with a smaller id."""
    canonical_ids = (
        talks.dropna(subset=["slug"]).groupBy("slug").agg(F.min("_id").alias("_id"))
    )
    return talks.select("_id").join(canonical_ids, "_id", "left_anti")


def store_merged_talks(
    store: Store, stored: DataFrame, delivered: DataFrame
) -> DataFrame:
    """Write the merged talks, withholding those with a missing or duplicate slug, and return all."""
    merged = materialize(merged_talks(stored, delivered), compact=True)
    # Materialize so Spark knows the size and can join a small id set without shuffling the talks.
    withheld = materialize(
        find_missing_or_duplicate_slugs(merged).withColumn(WITHHELD, F.lit(True))
    )
    report = withheld.agg(F.count("*").alias("withheld_talks"))
    store.replace(MERGED_TALKS, merged.join(withheld, "_id", "left"), report)
    discard(withheld)
    return merged


def catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the talks added, withdrawn or changed by the delivered files."""
    return diff_talks(
        *read_inputs(spark, data_dir, TALKS, TALK_LIST, TALK_DETAILS, TALK_TAGS)
    )


def upsert_talks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered files into the stored talks, and quarantine rows without an id.

    The first run seeds ``output_dir`` from the input talks; later runs merge into that copy.
    Downstream jobs require unique slugs, so talks with a missing or duplicate slug are stored but
    withheld from those jobs until a delivery corrects them. The manifest records their count.
    """
    talks, talk_list, details, tags = read_checked_inputs(
        spark, data_dir, TALKS, TALK_LIST, TALK_DETAILS, TALK_TAGS
    )
    store = Store(spark, output_dir)
    stored = store.read_or_seed(TALKS, talks)
    store.replace(TALKS_WITHOUT_ID, talk_list.filter(F.col("id").isNull()))
    delivered = materialize(
        build_delivered_documents(talk_list, details, tags), compact=True
    )
    merged = store_merged_talks(store, stored, delivered)
    discard(delivered)
    return merged


def _upsert_with_full_join(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    fields = [name for name in TALKS.columns if name != "_id"]
    action = (
        F.when(F.col("new").isNull(), "kept")
        .when(F.col("old").isNull(), "inserted")
        .otherwise("replaced")
    )
    return (
        stored.select("_id", F.struct(*fields).alias("old"))
        .join(delivered.select("_id", F.struct(*fields).alias("new")), "_id", "full")
        .select("_id", F.coalesce("new", "old").alias("talk"), action.alias("action"))
        .select("_id", "talk.*", "action")
    )


def _aggregate_min_max(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute each field's min and max per id, wrapped in arrays so nulls are not ignored."""
    min_exprs = [F.min(F.array(name)).alias(f"least_{name}") for name in fields]
    max_exprs = [F.max(F.array(name)).alias(f"greatest_{name}") for name in fields]
    return df.dropna(subset=["id"]).groupBy("id").agg(*min_exprs, *max_exprs)


def _find_retagged_ids(stored: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the ids whose stored and delivered tag sets differ, flagged as ``retagged``."""
    all_tags = tags.select("id", "tag", F.lit(True).alias("delivered")).union(
        stored.select("_id", F.explode("tags"), F.lit(False))
    )
    is_unmatched = F.min("delivered") == F.max("delivered")
    tag_status = (
        all_tags.dropna().groupBy("id", "tag").agg(is_unmatched.alias("retagged"))
    )
    return tag_status.filter("retagged").drop("tag").distinct()


def _is_field_changed(name: str) -> Column:
    return (F.col(f"least_{name}") != F.array(name)) | (
        F.col(f"greatest_{name}") != F.array(name)
    )
