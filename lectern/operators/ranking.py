"""Ranking, running sums and lag values over arbitrarily large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.functions.values import or_zero
from lectern.sources.scratch import materialize_and_measure

Order = Sequence[Column | str]


def get_top_k_threshold(spark: SparkSession) -> int:
    """Return the largest ``k`` for which Spark applies a window group limit before the shuffle."""
    return int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold"))


def top_k(
    df: DataFrame, keys: Sequence[str], order: Order, k: int, rank_col: str = "position"
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    Spark limits every group to ``k`` rows per task before the shuffle, so a skewed group costs no
    more than any other. This optimization only applies to small ``k``; larger values fall back to
    a range-partitioned scan.
    """
    if k <= get_top_k_threshold(df.sparkSession):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)
    ranked = ordered_scan(df, keys, order, sums={rank_col: F.lit(1)})
    return ranked.filter(F.col(rank_col) <= k).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def top_k_distinct(
    df: DataFrame, keys: Sequence[str], order: Order, k: int, rank_col: str = "position"
) -> DataFrame:
    """Return the first ``k`` distinct rows per group, assuming tied rows are duplicates.

    Intended for small ``k``. Groups are limited before deduplication to avoid shuffling every
    duplicate.
    """
    rank = F.dense_rank().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= k).distinct()


def first_per_group(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group in the given order."""
    return top_k(df, keys, order, 1, "_place").drop("_place")


def last_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row of each group, sorted ascending by ``order`` with nulls first."""
    return first_per_group(df, keys, [F.desc(name) for name in order])


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    sums: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and lag values without sorting a whole group in a single task.

    ``sums`` maps output columns to values summed up to and including the current row, treating null
    as zero; summing ones gives row numbers. ``previous`` maps output columns to values from the
    preceding row and requires ascending order. ``order`` must be unique within a group. If ``keys``
    is empty, all rows form one group.

    Rows are range-partitioned evenly and each partition is scanned independently. Totals from
    earlier partitions of the same group are then carried forward.
    """
    sums, previous = sums or {}, previous or {}
    # Range boundaries are sampled, so both passes must read the same materialized partitions.
    partitioned, max_partition_id = materialize_and_measure(
        df.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        ),
        F.max("_slice"),
    )
    local_window = Window.partitionBy("_slice", *keys).orderBy(*order)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    new_columns = {
        name: F.sum(or_zero(value)).over(running_window) for name, value in sums.items()
    }
    new_columns |= {
        name: F.lag(value).over(local_window) for name, value in previous.items()
    }
    if not max_partition_id:
        return partitioned.withColumns(new_columns).drop("_slice")

    is_first = F.row_number().over(local_window) == 1
    for name in sums:
        new_columns[name] += or_zero(f"_carry.{name}")
    for name in previous:
        new_columns[name] = F.when(is_first, F.col(f"_carry.{name}")).otherwise(
            new_columns[name]
        )
    # Wrapping the keys in a struct makes the join null-safe and also works without any keys.
    grouped = partitioned.withColumn(
        "_group", F.struct(F.col("_slice").isNotNull(), *keys)
    )
    carries = _compute_partition_carries(grouped, order, sums, previous)
    return (
        grouped.join(F.broadcast(carries), ["_slice", "_group"], "left")
        .withColumns(new_columns)
        .drop("_slice", "_group", "_carry")
    )


def _compute_partition_carries(
    partitioned: DataFrame,
    order: Order,
    sums: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    """Compute the sums and lag values carried into each partition from earlier partitions.

    Only a group that spans the boundary has a carry, so there is at most one row per partition.
    """
    totals = partitioned.groupBy("_group", "_slice").agg(
        *[F.sum(value).alias(name) for name, value in sums.items()],
        *[
            F.max_by(value, F.struct(*order)).alias(name)
            for name, value in previous.items()
        ],
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    carry = F.struct(
        F.lag("_slice").over(group_window).alias("_from_slice"),
        *[F.sum(name).over(preceding_window).alias(name) for name in sums],
        *[F.lag(name).over(group_window).alias(name) for name in previous],
    )
    carries = totals.select("_slice", "_group", carry.alias("_carry"))
    return carries.filter(F.col("_carry._from_slice").isNotNull())
