"""Skew-resistant joins that stay parallel when one key accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.session import get_parallelism
from lectern.sources.scratch import materialize

HOT_KEY_ROWS = 1_000_000
MAX_UNSPLIT_KEY_ROWS = 100_000
KEY_COUNT_BUCKETS = 4096
PAIRS_PER_SALT = 100_000
SALTS_PER_TASK = 4


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two DataFrames so that Spark can always split a hot key across tasks.

    The join keys must have the same names and types on both sides.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. Joining to an aggregate over
    the same key, or grouping by the key afterwards, silently disables this. Adding the key's hash
    to the join keys forces dedicated shuffles. Outer, semi and anti joins are split on the left
    side only. A side that Spark measures as small is still broadcast.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    left, right = (
        side.withColumn("_key_hash", F.hash(*join_keys)) for side in (left, right)
    )
    return left.join(right, ["_key_hash", *join_keys], how).drop("_key_hash")


def left_join_many(
    left: DataFrame, right: DataFrame, key: str, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Left join with handling for hot keys on the right side, which Spark would not split.

    Left rows with such a key always have a match, so they go through an inner join, which Spark can
    split on either side.
    """
    hot_keys = _find_hot_keys(right.dropna(subset=[key]), key, hot_key_rows)
    if hot_keys.isEmpty():
        return skew_join(left, right, key, "left")
    hot_keys = materialize(hot_keys)
    hot_sides = [skew_join(side, hot_keys, key, "left_semi") for side in (left, right)]
    non_hot_sides = [
        skew_join(side, hot_keys, key, "left_anti") for side in (left, right)
    ]
    return skew_join(*hot_sides, key).unionByName(
        skew_join(*non_hot_sides, key, "left")
    )


def left_join_all(
    left: DataFrame,
    to_one_dfs: Sequence[DataFrame],
    to_many_df: DataFrame,
    key: str,
    unsplit_rows: int = MAX_UNSPLIT_KEY_ROWS,
) -> DataFrame:
    """Left join each of ``to_one_dfs`` (unique keys), then ``to_many_df`` (many rows per key).

    Skew joins reshuffle the rows for every join, so they are only used if some key has more than
    ``unsplit_rows`` rows. Otherwise each DataFrame is shuffled once and all joins share a stage.
    """
    keys = left.select(key).union(to_many_df.select(key).dropna())
    is_skewed = not _find_hot_keys(keys, key, unsplit_rows).isEmpty()
    for right in to_one_dfs:
        left = (
            skew_join(left, right, key, "left")
            if is_skewed
            else left.join(right, key, "left")
        )
    return (
        left_join_many(left, to_many_df, key, unsplit_rows)
        if is_skewed
        else left.join(to_many_df, key, "left")
    )


def salted_join(
    small_df: DataFrame,
    large_df: DataFrame,
    key: str,
    spread_by: str,
    pairs_per_salt: int = PAIRS_PER_SALT,
) -> DataFrame:
    """Inner join with key salting, for joins whose output per key is far larger than their input.

    AQE sizes tasks by their input, so it would coalesce these partitions instead of splitting them.
    Here the number of salts for a key scales with its output pair count. Rows of ``large_df`` are
    assigned a salt by hashing ``spread_by``, and rows of ``small_df`` are replicated to every salt.
    """
    num_partitions = get_parallelism(large_df.sparkSession)
    small_counts = small_df.groupBy(key).agg(F.count("*").alias("few"))
    large_counts = large_df.groupBy(key).agg(F.count("*").alias("many"))
    pair_count = F.col("few").cast("double") * F.col("many")
    hot_keys = materialize(
        small_counts.hint("merge")
        .join(large_counts, key)
        .filter(pair_count > pairs_per_salt)
        .select(
            key,
            F.least(
                F.ceil(pair_count / pairs_per_salt),
                F.lit(SALTS_PER_TASK * num_partitions),
            ),
        )
        .toDF(key, "_salts")
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    row_salt = F.pmod(F.hash(spread_by), num_salts)
    replicated_df, salted_df = (
        skew_join(side, hot_keys, key, "left")
        .withColumn("_salt", salt)
        .drop("_salts")
        .repartition(num_partitions, key, "_salt")
        for side, salt in ((small_df, all_salts), (large_df, row_salt))
    )
    return replicated_df.hint("merge").join(salted_df, [key, "_salt"]).drop("_salt")


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition by a unique key so that compute-heavy downstream work uses all cores.

    A DataFrame that is read from enough files to occupy the cores is returned unchanged.
    """
    spark = df.sparkSession
    if len(df.inputFiles()) >= spark.sparkContext.defaultParallelism:
        return df
    return df.repartition(get_parallelism(spark), key)


def _find_hot_keys(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return the keys with more than ``max_rows`` rows.

    Only keys whose hash bucket exceeds the threshold are counted individually.
    """
    bucketed_keys = df.select(
        key, F.pmod(F.hash(key), F.lit(KEY_COUNT_BUCKETS)).alias("_slot")
    )
    exceeds_threshold = F.col("count") > max_rows
    hot_buckets = bucketed_keys.groupBy("_slot").count().filter(exceeds_threshold)
    candidate_keys = bucketed_keys.join(F.broadcast(hot_buckets), "_slot", "left_semi")
    return candidate_keys.groupBy(key).count().filter(exceeds_threshold).select(key)
