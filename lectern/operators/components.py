"""Connected components by iterative graph contraction.

Each task finds the local components of a bounded block of edges. Every node then selects one of its
local representatives, edges are relabelled with those representatives, and self-loops are dropped.
Representatives are chosen in a new pseudo-random order each time, so an iteration removes a
constant fraction of the nodes regardless of the graph's diameter (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020). No step collects all edges of a node or all nodes
of a component in one task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.operators.blocks import coalesce_batches
from lectern.operators.joins import skew_join
from lectern.sources.scratch import discard, materialize, materialize_and_count

# Size of the edge block a task processes at once. In bytes, since node IDs can be any length.
BLOCK_BYTES = 16 * 2**20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in a (``source``, ``target``) edge list."""
    contractions = []
    remaining_edges = True
    while remaining_edges:
        representatives = materialize(_select_representatives(edges, len(contractions)))
        contractions.append(representatives)
        previous = [edges] if len(contractions) > 1 else []
        for endpoint in ("source", "target"):
            edges = skew_join(
                edges, representatives.withColumnRenamed("node", endpoint), endpoint
            )
            edges = edges.drop(endpoint).withColumnRenamed("component", endpoint)
        edges, remaining_edges = materialize_and_count(
            edges.filter("source <> target").distinct()
        )
        discard(*previous)

    labels = contractions.pop()
    for previous in reversed(contractions):
        labels = skew_join(
            previous, labels.toDF("component", "merged"), "component", "left"
        ).select("node", F.coalesce("merged", "component").alias("component"))
    return labels


def assign_group_names(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each ``name`` with the smallest name in its group and the group's size.

    ``members`` maps every ``node`` to a ``name``, and ``labels`` maps nodes to a ``component``.
    Unlabelled nodes form singleton groups.
    """
    is_singleton = F.col("component").isNull()
    labelled_members = members.join(labels, "node", "left").select(
        "name",
        F.coalesce("component", "node").alias("component"),
        is_singleton.alias("alone"),
    )
    groups = labelled_members.groupBy("component", "alone").agg(
        F.min("name").alias("group_name"), F.count("*").alias("group_size")
    )
    return skew_join(labelled_members, groups, ["component", "alone"]).drop(
        "component", "alone"
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on each block of edges and yield every ``node`` with its local ``root``."""
    for block in coalesce_batches(batches, BLOCK_BYTES):
        endpoints = pa.concat_arrays(block["source"].chunks + block["target"].chunks)
        endpoints = endpoints.dictionary_encode(null_encoding="encode")
        node_indices = endpoints.indices.to_numpy()
        nodes = endpoints.dictionary
        priority = np.empty(len(nodes), np.int64)
        priority[node_indices] = np.concatenate(
            [block["source_priority"], block["target_priority"]]
        )
        priority_order = np.argsort(priority, kind="stable")
        sources, targets = np.split(np.argsort(priority_order)[node_indices], 2)

        parent = np.arange(len(nodes))
        while (parent[sources] != parent[targets]).any():
            roots = np.stack([parent[sources], parent[targets]])
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while (parent[parent] != parent).any():
                parent = parent[parent]
        nodes = nodes.take(priority_order)
        yield pa.record_batch({"node": nodes, "root": nodes.take(parent)})


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = edges.select(
        F.col("source").cast("binary"), F.col("target").cast("binary")
    )
    priorities = {
        f"{endpoint}_priority": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in endpoints.columns
    }
    representative = F.min_by("root", F.struct(F.xxhash64(F.lit(seed), "root"), "root"))
    return (
        endpoints.withColumns(priorities)
        .mapInArrow(_find_local_components, "node binary, root binary")
        .groupBy(F.col("node").cast("string").alias("node"))
        .agg(representative.cast("string").alias("component"))
    )
