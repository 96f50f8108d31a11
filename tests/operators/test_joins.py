import pytest
from pyspark.sql import functions as F

from lectern.operators.joins import (
    left_join_all,
    left_join_many,
    salted_join,
    skew_join,
)
from tests.comparing import collect_sorted_rows

SKEW_JOIN_CONFIG = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def skewed(spark, as_on_a_cluster, configured):
    """Yield a DataFrame with key 0 in half its rows, with AQE configured to detect the skew."""
    key = F.when(F.col("id") % 2 == 0, F.lit(0).cast("long")).otherwise(F.col("id"))
    with configured(SKEW_JOIN_CONFIG):
        yield spark.range(0, 40_000, 1, 8).select(
            key.alias("key"), F.xxhash64("id").alias("value")
        )


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    partition_ids = df.select(F.spark_partition_id().alias("task"), "*").toPandas()[
        "task"
    ]
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, as_on_a_cluster, how):
    left = spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", 2), (None, 3)], "key string, x int"
    )
    right = spark.createDataFrame(
        [("a", 4), ("a", 5), ("c", 6), (None, 7)], "key string, y int"
    )
    assert collect_sorted_rows(
        skew_join(left, right, "key", how)
    ) == collect_sorted_rows(left.join(right, "key", how))


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(skewed):
    counts = skewed.groupBy("key").count()
    assert get_max_partition_fraction(skewed.join(counts, "key")) > 0.5
    assert get_max_partition_fraction(skew_join(skewed, counts, "key")) < 0.25


def test_left_join_many_splits_hot_key_on_right_side(spark, skewed):
    left = spark.createDataFrame([(0,), (1,), (2,), (None,)], "key long")
    joined = left_join_many(left, skewed, "key", hot_key_rows=1000)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        left.join(skewed, "key", "left")
    )
    assert get_max_partition_fraction(joined) < 0.3


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_left_join_all_splits_hot_key_and_matches_standard_joins(
    spark, skewed, hot_side
):
    small = spark.createDataFrame([(0,), (1,), (2,), (None,)], "key long")
    lookup = spark.createDataFrame([(0, "a"), (3, "b")], "key long, name string")
    left, right = (skewed, small) if hot_side == "left" else (small, skewed)
    joined = left_join_all(left, [lookup], right, "key", unsplit_rows=1000)
    expected = collect_sorted_rows(
        left.join(lookup, "key", "left").join(right, "key", "left")
    )
    assert (
        collect_sorted_rows(joined)
        == collect_sorted_rows(left_join_all(left, [lookup], right, "key"))
        == expected
    )
    assert get_max_partition_fraction(joined) < 0.3


def test_salted_join_distributes_hot_key_across_partitions(spark):
    key = F.least("id", F.lit(3)).alias("key")
    small = spark.range(20).select(key, F.col("id").alias("a"))
    large = spark.range(500).select(key, F.col("id").alias("b"))
    joined = salted_join(small, large, "key", spread_by="b", pairs_per_salt=100)
    assert collect_sorted_rows(joined) == collect_sorted_rows(small.join(large, "key"))
    assert get_max_partition_fraction(joined) < 0.5
