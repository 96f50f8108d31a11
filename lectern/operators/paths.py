"""Multi-source shortest paths.

The breadth-first search normally advances one level per iteration, which suits the small diameter
of link graphs. Long chains would need one iteration per node, so a long-running search adds
shortcut edges over the unvisited subgraph and advances several levels at a time.
"""

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.values import or_zero
from lectern.operators.joins import skew_join
from lectern.sources.scratch import (
    discard,
    materialize,
    materialize_and_count,
    materialize_and_measure,
)

PASSES_WITHOUT_SHORTCUTS = 8
SHORTCUT_BUDGET = 1_000_000


def find_nearest_origins(
    edges: DataFrame, origins: DataFrame, shortcut_budget: int = SHORTCUT_BUDGET
) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``origin`` and the distance in ``hops``.

    ``edges`` are directed from ``source`` to ``target``; ``origins`` labels each starting ``node``
    with an ``origin``. Ties go to the smallest origin. The shortcuts added per iteration are capped
    at the edge count plus ``shortcut_budget``.
    """
    paths, edge_count = materialize_and_count(edges.withColumn("length", F.lit(1)))
    levels = [materialize(origins.select("node", "origin", F.lit(0).alias("hops")))]
    # Invariant: nodes within ``depth`` are visited; ``paths`` has all distances up to ``stride``.
    depth, stride = 0, 1
    for iteration in itertools.count():
        visited = reduce(DataFrame.unionByName, levels)
        if iteration >= PASSES_WITHOUT_SHORTCUTS:
            stale_dfs = [paths, *levels]
            visited = materialize(visited)
            levels = [visited]
            visited_targets = visited.select(F.col("node").alias("target"))
            paths = skew_join(paths, visited_targets, "target", "left_anti")
            if _estimate_shortcut_count(paths, stride) <= edge_count + shortcut_budget:
                paths = _add_shortcuts(paths, stride)
                stride = 2 * stride
            paths = materialize(paths)
            discard(*stale_dfs)

        frontier = (
            levels[-1]
            .filter(F.col("hops") == depth)
            .withColumnRenamed("node", "source")
        )
        nearest = F.min(
            F.struct((F.col("hops") + F.col("length")).alias("hops"), "origin")
        )
        level, max_hops = materialize_and_measure(
            skew_join(paths, frontier, "source")
            .groupBy(F.col("target").alias("node"))
            .agg(nearest["origin"].alias("origin"), nearest["hops"].alias("hops"))
            .join(visited, "node", "left_anti"),
            F.max("hops"),
        )
        levels.append(level)
        depth += stride
        if max_hops != depth:
            return reduce(DataFrame.unionByName, levels)


def _estimate_shortcut_count(paths: DataFrame, stride: int) -> float:
    """Return an upper bound on the rows ``_add_shortcuts`` would add, without generating them."""
    in_degrees = (
        paths.filter(F.col("length") == stride)
        .groupBy("target")
        .count()
        .toDF("via", "into")
    )
    out_degrees = paths.groupBy("source").count().toDF("via", "onward")
    total = F.sum(F.col("into").cast("double") * F.col("onward"))
    return in_degrees.join(out_degrees, "via").agg(or_zero(total)).first()[0]


def _add_shortcuts(paths: DataFrame, stride: int) -> DataFrame:
    """Extend shortest paths of length up to ``stride`` to cover lengths up to ``2 * stride``."""
    longest = paths.filter(F.col("length") == stride).select(
        "source", F.col("target").alias("via")
    )
    shortcuts = skew_join(
        longest, paths.withColumnRenamed("source", "via"), "via"
    ).select("source", "target", (F.col("length") + stride).alias("length"))
    all_paths = paths.unionByName(shortcuts)
    return all_paths.groupBy("source", "target").agg(F.min("length").alias("length"))
