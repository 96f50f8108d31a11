"""Exact Hamming-distance self-join using a hierarchical Gray-order index.

Neighbours in Gray order differ in few bits, so a run of them shares a masked pattern that can be
stored in one parent node (Tang et al., "Efficient processing of Hamming-distance-based
similarity-search queries over MapReduce", 2015). Sorted fingerprints are split into shards of
bounded size, regardless of skew. Levels above the shards are DataFrames traversed with joins.
Lower levels are built in the task that compares a shard pair the upper levels could not prune.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.simhash.gray_tree import GrayTree, find_spanning_links
from lectern.session import get_parallelism
from lectern.sources.scratch import discard, materialize, materialize_and_count

SHARD_SIZE = 1 << 15
_BITS_PER_LEVEL = 4


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return links (``source``, ``target``) spanning each cluster of ``fingerprint`` values.

    Two values are connected if and only if there is a path between them in which each step has a
    Hamming distance of at most ``max_distance``. A dense cluster yields a tree, not all its pairs.
    """

    def compare_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def build_tree(ranks: pa.ListScalar) -> GrayTree:
            return GrayTree(np.sort(ranks.values.to_numpy().view(np.uint64)))

        for batch in batches:
            for is_same_shard, left_ranks, right_ranks in zip(*batch.columns):
                left = build_tree(left_ranks)
                right = left if is_same_shard.as_py() else build_tree(right_ranks)
                links = find_spanning_links(left, right, max_distance).view(np.int64)
                yield pa.record_batch(list(links), names=["source", "target"])

    distinct = fingerprints.select("fingerprint").distinct()
    ranks, count = materialize_and_count(
        distinct.select(gray_rank("fingerprint").alias("rank"))
    )
    depth = (count // shard_size).bit_length()
    shards = materialize(_build_shards(ranks, depth, shard_size))
    shard_ranks = shards.select("node", "ranks")
    links = materialize(
        _find_candidate_shard_pairs(shards, depth, max_distance)
        .join(shard_ranks.toDF("left", "left_ranks"), "left")
        .repartition(get_parallelism(fingerprints.sparkSession), "right")
        .join(shard_ranks.toDF("right", "right_ranks"), "right")
        .select(F.col("left") == F.col("right"), "left_ranks", "right_ranks")
        .toDF("same", "left_ranks", "right_ranks")
        .mapInArrow(compare_shards, "source long, target long")
    )
    discard(ranks, shards)
    return links


def gray_rank(fingerprint_col: str) -> Column:
    """Return the rank of a 64-bit pattern in the reflected Gray code."""
    rank = F.col(fingerprint_col)
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
    return rank


def _build_shards(ranks: DataFrame, depth: int, shard_size: int) -> DataFrame:
    """Build shards of at most ``shard_size`` consecutive ranks sharing a ``depth``-bit prefix."""
    fingerprint = F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", 1))
    prefix = F.shiftrightunsigned(F.shiftrightunsigned("rank", 1), 63 - depth)
    row_id = F.col("place")
    return (
        ranks.repartitionByRange("rank")
        .sortWithinPartitions("rank")
        .withColumn("place", F.monotonically_increasing_id())
        .groupBy(prefix.alias("parent"), (row_id - row_id % shard_size).alias("run"))
        .agg(
            F.min("rank").alias("node"),
            F.bit_and(fingerprint).alias("ones"),
            F.bit_and(F.bitwise_not(fingerprint)).alias("zeros"),
            F.collect_list("rank").alias("ranks"),
        )
    )


def _find_candidate_shard_pairs(
    shards: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    """Return the unique shard pairs whose bit masks allow a match within ``max_distance``."""
    depths = [*range(0, depth, _BITS_PER_LEVEL), depth]
    levels = [
        shards.groupBy(
            F.shiftright("parent", depth - parent_depth).alias("parent"),
            F.shiftright("parent", depth - node_depth).alias("node"),
        ).agg(F.bit_and("ones").alias("ones"), F.bit_and("zeros").alias("zeros"))
        for parent_depth, node_depth in pairwise(depths)
    ]
    pairs = shards.sparkSession.range(1).selectExpr("id AS left", "id AS right")
    for level in [*levels, shards]:
        children = level.select("parent", F.struct("node", "ones", "zeros"))
        pairs = (
            pairs.join(children.toDF("left", "a"), "left")
            .join(children.toDF("right", "b"), "right")
            .filter("left <> right OR a.node <= b.node")
            .filter(
                F.expr("bit_count(a.ones & b.zeros | a.zeros & b.ones)") <= max_distance
            )
            .selectExpr("a.node AS left", "b.node AS right")
        )
    return pairs
