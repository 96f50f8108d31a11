"""Key profiling and referential integrity checks for the input tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.values import or_zero
from lectern.sources.inputs import read_input
from lectern.sources.tables import DELIVERED_FILES, VIDEO_MATCHES, VIDEO_STATS

# Maps each foreign key column to the column it references, grouped by key type.
FOREIGN_KEYS = {
    "talk": {
        "talk_details.id": "talk_list.id",
        "talk_tags.id": "talk_list.id",
        "related_videos.id": "talk_list.id",
        "related_videos.related_id": "talk_list.id",
    },
    "slug": {"video_matches.slug": "talk_list.slug"},
    "video": {
        "video_matches.yt_id": "video_stats.id",
        "video_stats.id": "video_matches.yt_id",
    },
}


def count_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count total rows, rows with a non-null ``id`` and distinct ids for each table."""
    profiles = [
        df.agg(
            F.lit(name).alias("source"),
            F.count("*").alias("total_rows"),
            F.count("id").alias("rows_with_id"),
            F.count_distinct("id").alias("distinct_ids"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, profiles)


def count_orphans(
    tables: Mapping[str, DataFrame],
    foreign_keys: Mapping[str, Mapping[str, str]] = FOREIGN_KEYS,
) -> DataFrame:
    """Count null and orphaned rows for each foreign key column.

    One aggregation counts each value's occurrences in every column of the same key type, so all
    foreign keys are checked in a single shuffle and without a join.
    """
    key_types = {
        name: kind
        for kind, fks in foreign_keys.items()
        for fk in fks.items()
        for name in fk
    }
    column_index = {name: index for index, name in enumerate(key_types)}

    def select_key_values(name: str) -> DataFrame:
        table, column = name.split(".")
        values_df = tables[table].select(
            F.lit(key_types[name]), column, F.lit(column_index[name])
        )
        return values_df.toDF("kind", "value", "column")

    def build_summary(source: str, target: str) -> Column:
        row_count = F.col("rows")[column_index[source]]
        is_null = F.col("value").isNull()
        is_orphan = (
            ~is_null & (row_count > 0) & (F.col("rows")[column_index[target]] == 0)
        )
        return F.struct(
            F.lit(source).alias("source_column"),
            or_zero(F.sum(row_count)).alias("total_rows"),
            or_zero(F.sum(F.when(is_null, row_count))).alias("null_rows"),
            or_zero(F.sum(F.when(is_orphan, row_count))).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_values"),
        )

    counts_per_column = [
        F.count_if(F.col("column") == index) for index in column_index.values()
    ]
    summaries = [
        build_summary(*fk) for fks in foreign_keys.values() for fk in fks.items()
    ]
    return (
        reduce(DataFrame.unionByName, map(select_key_values, key_types))
        .groupBy("kind", "value")
        .agg(F.array(*counts_per_column).alias("rows"))
        .agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
    )


def key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the row and id counts of each raw input file before a load."""
    return count_ids(
        {table.name: read_input(spark, data_dir, table) for table in DELIVERED_FILES}
    )


def reference_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows for each foreign key in the input tables."""
    tables = (*DELIVERED_FILES, VIDEO_MATCHES, VIDEO_STATS)
    return count_orphans(
        {table.name: read_input(spark, data_dir, table) for table in tables}
    )
