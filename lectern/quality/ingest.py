"""Ingest raw string-typed deliveries into validated and typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from lectern.functions.lists import clean_tags
from lectern.functions.values import as_count, as_date, is_unparseable_count
from lectern.operators.joins import skew_join
from lectern.sources.inputs import read_input
from lectern.sources.scratch import materialize
from lectern.sources.store import Store
from lectern.sources.tables import (
    INT,
    LONG,
    TALK_LIST,
    TALKS,
    TEXTS,
    Table,
    build_struct,
)

ACCEPTED_TALKS = Table("accepted_talks", build_struct(*TALK_LIST.schema, copies=LONG))
QUARANTINED_TALKS = Table(
    "quarantined_talks", build_struct(*ACCEPTED_TALKS.schema, "reject_reason")
)
TYPED_TALKS = Table(
    "typed_talks",
    build_struct(
        "_id",
        "slug",
        "speakers",
        "title",
        duration_seconds=LONG,
        published_date=DateType(),
        published_year=INT,
        tags=TEXTS,
    ),
    partition_by=("published_year",),
)


def validate_rows(talk_list: DataFrame) -> DataFrame:
    """Deduplicate rows, adding a ``copies`` count and the first applicable rejection reason.

    Distinct rows that share an id or a slug are all rejected, so accepted rows are unique on each.
    """
    deduped = materialize(
        talk_list.groupBy(*TALK_LIST.columns).agg(F.count("*").alias("copies"))
    )
    flagged = deduped
    for key in ("id", "slug"):
        conflict_flags = deduped.groupBy(key).agg(
            (F.count("*") > 1).alias(f"{key}_conflict")
        )
        flagged = skew_join(
            flagged, conflict_flags.filter(f"{key}_conflict"), key, "left"
        )
    reason = (
        F.when(F.col("id").isNull(), "null_id")
        .when(~F.col("id").rlike(r"\A[0-9]+\z"), "bad_id")
        .when(F.col("slug").isNull(), "null_slug")
        .when(F.col("id_conflict"), "id_conflict")
        .when(F.col("slug_conflict"), "slug_conflict")
    )
    return flagged.select(*deduped.columns, reason.alias("reject_reason"))


def parse_talk_fields(talks: DataFrame) -> DataFrame:
    """Parse each talk's duration and date and clean its tags; malformed values become null."""
    published_date = as_date("publishedAt")
    return talks.withColumns(
        {
            "duration_seconds": as_count("duration"),
            "published_date": published_date,
            "published_year": F.year(published_date),
            "tags": clean_tags("tags"),
        }
    ).select(TYPED_TALKS.columns)


def ingest_talk_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the delivered talk list into accepted and quarantine tables and return their union."""
    validated = validate_rows(read_input(spark, data_dir, TALK_LIST))
    store = Store(spark, output_dir)
    is_valid = F.col("reject_reason").isNull()
    rejected = store.replace(QUARANTINED_TALKS, validated.filter(~is_valid))
    accepted = store.replace(ACCEPTED_TALKS, validated.filter(is_valid))
    return accepted.unionByName(rejected, allowMissingColumns=True)


def typed_talks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the talks with typed numeric and date columns for analytics, partitioned by year."""
    talks = read_input(spark, data_dir, TALKS)
    report = talks.agg(
        F.count_if(is_unparseable_count("duration")).alias("unreadable_durations"),
        (F.count("publishedAt") - F.count(as_date("publishedAt"))).alias(
            "unreadable_dates"
        ),
    )
    talks_by_year = parse_talk_fields(talks).hint("rebalance", "published_year")
    return Store(spark, output_dir).replace(TYPED_TALKS, talks_by_year, report)
