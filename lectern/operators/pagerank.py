"""PageRank with a fixed number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.values import or_zero
from lectern.operators.joins import skew_join
from lectern.sources.scratch import discard, materialize, materialize_and_measure

TARGETS_PER_LIST = 4096


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute a ``score`` per ``node``, given distinct edges from ``source`` to ``target``.

    Each node splits its damped score evenly across its outgoing edges. The remaining rank mass,
    including the full score of dangling nodes, is distributed uniformly over all nodes. Since
    scores sum to 1, this base score is derived from the sum of edge contributions, which is
    measured while each iteration is materialized.
    """
    node_count = max(nodes.count(), 1)
    adjacency_lists = materialize(_build_adjacency_lists(edges))

    base_score = 1 / node_count
    contributions = nodes.select("node", F.lit(0.0).alias("received")).limit(0)
    for _ in range(iterations):
        edge_contribution = (
            (or_zero("received") + base_score) * damping / F.col("degree")
        )
        previous_contributions = contributions
        contributions, total = materialize_and_measure(
            skew_join(adjacency_lists, contributions, "node", "left")
            .select(
                F.explode("targets").alias("node"), edge_contribution.alias("share")
            )
            .groupBy("node")
            .agg(F.sum("share").alias("received")),
            or_zero(F.sum("received")),
        )
        base_score = (1 - total) / node_count
        discard(previous_contributions)
    discard(adjacency_lists)
    score = or_zero("received") + base_score
    return nodes.join(contributions, "node", "left").select(
        "node", score.alias("score")
    )


def _build_adjacency_lists(edges: DataFrame) -> DataFrame:
    """Group edges into lists so iterations join fewer rows; high-degree nodes get several lists."""
    degrees = edges.groupBy("source").agg(F.count("*").alias("degree"))
    bucket = F.pmod(F.xxhash64("target"), F.ceil(F.col("degree") / TARGETS_PER_LIST))
    return (
        skew_join(edges, degrees, "source")
        .groupBy(F.col("source").alias("node"), "degree", bucket.alias("part"))
        .agg(F.collect_list("target").alias("targets"))
    )
