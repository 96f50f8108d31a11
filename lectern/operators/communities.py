"""Community detection using a synchronous variant of the Louvain method.

In each local-move pass, nodes move to the neighbouring community with the largest modularity gain.
Once the passes converge, each community is contracted to a single node and the process repeats on
the smaller graph (Blondel et al., "Fast unfolding of communities in large networks", 2008). Every
step is a join or a partial aggregate, so no task collects all of a hub's neighbours or a
community's members. Per-node tables are never broadcast, since that would send the graph through
the driver on every pass.
"""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.operators.joins import skew_join
from lectern.sources.scratch import (
    discard,
    materialize,
    materialize_and_count,
    materialize_and_measure,
)

# Skip one in N nodes per pass. If all nodes moved at once, neighbours would swap labels forever.
SKIP_ONE_IN_N = 5


def find_communities(
    edges: DataFrame, hints: DataFrame | None = None, tolerance: float = 0.02
) -> DataFrame:
    """Assign a community (``component``) to each ``node`` of an undirected graph.

    ``edges`` has ``source`` and ``target`` columns. ``hints`` optionally maps nodes to a ``hint``.
    Nodes with the same hint start in the same community, so good hints reduce the number of passes.
    Iteration stops when the modularity gain falls below ``tolerance``.
    """
    both_directions = F.array(
        F.struct("source", "target"),
        F.struct(F.col("target").alias("source"), F.col("source").alias("target")),
    )
    directed_edges, total_weight = materialize_and_count(
        edges.select(F.inline(both_directions), F.lit(1).alias("weight"))
    )
    if not total_weight:
        return _init_singleton_communities(directed_edges).drop("degree")

    initial_labels = _init_singleton_communities(directed_edges)
    if hints is not None:
        hinted_label = F.coalesce(
            F.concat(F.lit("hint "), "hint"), F.concat(F.lit("node "), "node")
        )
        initial_labels = initial_labels.join(hints.hint("merge"), "node", "left")
        initial_labels = initial_labels.withColumn("component", hinted_label).drop(
            "hint"
        )
    level_labels, modularity = _optimize_modularity(
        directed_edges, initial_labels, total_weight, tolerance
    )
    labels = level_labels.select("node", "component")
    while True:
        previous_edges = directed_edges
        directed_edges = materialize(_contract_graph(directed_edges, level_labels))
        discard(previous_edges)
        level_labels, new_modularity = _optimize_modularity(
            directed_edges,
            _init_singleton_communities(directed_edges),
            total_weight,
            tolerance,
        )
        label_mapping = level_labels.select(
            F.col("node").alias("component"), F.col("component").alias("merged")
        )
        labels = (
            _join_node_attributes(labels, label_mapping, "component")
            .drop("component")
            .toDF("node", "component")
        )
        if new_modularity - modularity < tolerance:
            return labels
        modularity = new_modularity


def _join_node_attributes(
    df: DataFrame, node_attributes: DataFrame, key: str
) -> DataFrame:
    return skew_join(df, node_attributes.hint("merge"), key)


def _init_singleton_communities(edges: DataFrame) -> DataFrame:
    degrees = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    return degrees.withColumn("component", F.col("node"))


def _contract_graph(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        endpoint_labels = labels.select(F.col("node").alias(endpoint), "component")
        edges = (
            _join_node_attributes(edges, endpoint_labels, endpoint)
            .drop(endpoint)
            .withColumnRenamed("component", endpoint)
        )
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def _optimize_modularity(
    edges: DataFrame, labels: DataFrame, total_weight: int, tolerance: float
) -> tuple[DataFrame, float]:
    """Run local-move passes until convergence and return the best labels and their modularity."""
    labels = materialize(labels)
    best_labels, best_modularity = labels, -math.inf
    for iteration in itertools.count():
        next_labels, modularity = materialize_and_measure(
            _run_local_move_pass(
                edges, labels.drop("fit_before"), total_weight, iteration
            ),
            F.sum("fit_before") / total_weight,
        )
        gain = modularity - best_modularity
        if gain > 0:
            discard(*{best_labels} - {labels})
            best_labels, best_modularity = labels, modularity
        if gain < tolerance:
            discard(*{labels, next_labels} - {best_labels})
            return best_labels.drop("fit_before"), best_modularity
        labels = next_labels


def _run_local_move_pass(
    edges: DataFrame, labels: DataFrame, total_weight: int, seed: int
) -> DataFrame:
    """Run one local-move pass and return the updated labels.

    ``fit_before`` is each node's unnormalized contribution to the modularity of the input labels.
    """
    community_degrees = labels.groupBy("component").agg(F.sum("degree").alias("size"))
    node_communities = _join_node_attributes(
        labels, community_degrees, "component"
    ).select("node", "component", "size")
    neighbours = node_communities.toDF("target", "option", "size")
    is_self_loop = F.col("source") == F.col("target")
    neighbour_weights = _join_node_attributes(edges, neighbours, "target").select(
        F.col("source").alias("node"),
        "option",
        "size",
        F.when(~is_self_loop, F.col("weight")).otherwise(0).alias("pull"),
        F.when(is_self_loop, F.col("weight")).otherwise(0).alias("loops"),
    )
    current_communities = node_communities.select("*", F.lit(0), F.lit(0))
    candidate_communities = (
        neighbour_weights.union(current_communities)
        .groupBy("node", "option", "size")
        .agg(F.sum("pull").alias("pull"), F.sum("loops").alias("loops"))
    )

    is_current = F.col("option") == F.col("component")
    degree_fraction = F.col("degree") / total_weight
    other_members_degree = F.col("size") - F.when(
        is_current, F.col("degree")
    ).otherwise(0)
    move_score = F.struct(
        F.col("pull") - degree_fraction * other_members_degree,
        is_current,
        F.xxhash64(F.lit(seed), "option"),
    )
    can_move = F.pmod(F.xxhash64(F.lit(seed), "node"), F.lit(SKIP_ONE_IN_N)) > 0
    modularity_contribution = (
        F.col("pull") + F.col("loops") - degree_fraction * F.col("size")
    )
    return (
        _join_node_attributes(candidate_communities, labels, "node")
        .filter(is_current | can_move)
        .groupBy("node", "degree")
        .agg(
            F.max_by("option", move_score).alias("component"),
            F.sum(F.when(is_current, modularity_contribution)).alias("fit_before"),
        )
    )
