"""Traversal of pointer chains of any length in a logarithmic number of joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.operators.joins import skew_join
from lectern.operators.ranking import top_k
from lectern.sources.scratch import discard, materialize, materialize_and_measure

FIRST_TOKEN = ""
LONG_CHAIN_THRESHOLD = 1000


def walk_chains(
    links: DataFrame,
    keys: Sequence[str],
    long_chain_threshold: int = LONG_CHAIN_THRESHOLD,
) -> DataFrame:
    """Return the rows reachable from the head of their chain, with a zero-based ``step``.

    ``keys`` identify the chain. Within it, ``token`` is unique, the head has ``FIRST_TOKEN``, and
    ``next_token`` references the next row. Traversal stops at a dangling token or a cycle.

    Chains with fewer than ``long_chain_threshold`` rows are aggregated and traversed in a single
    row. Longer chains stay distributed and use pointer doubling.
    """
    pointers = links.select(*keys, "token", "next_token")
    successor_map = F.map_from_entries(F.collect_list(F.struct("token", "next_token")))
    chains, max_chain_size = materialize_and_measure(
        top_k(pointers, keys, ["token"], long_chain_threshold)
        .groupBy(*keys)
        .agg(successor_map.alias("next")),
        F.max(F.size("next")),
    )
    is_long = F.size("next") == long_chain_threshold
    reachable = chains.filter(~is_long).select(
        *keys, F.posexplode(_tokens_on_path(F.col("next"))).alias("step", "token")
    )
    if max_chain_size == long_chain_threshold:
        long_chain_pointers = skew_join(
            pointers, chains.filter(is_long), keys, "left_semi"
        )
        reachable = reachable.unionByName(
            _walk_by_pointer_doubling(long_chain_pointers, keys)
        )
    return links.join(reachable, [*keys, "token"])


def find_roots(pointers: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root`` and the distance to it in ``steps``.

    ``pointers`` has one row (``node``, ``parent``) for every node of a forest; a root is its own
    parent.
    """
    is_root = F.col("node") == F.col("parent")
    state = pointers.select(
        "node",
        "parent",
        (~is_root).cast("int").alias("steps"),
        is_root.alias("arrived"),
    )
    previous_state = state
    while True:
        state, unresolved_count = materialize_and_measure(
            state, F.count_if(~F.col("arrived"))
        )
        discard(previous_state)
        previous_state = state
        if not unresolved_count:
            return state.select("node", F.col("parent").alias("root"), "steps")
        next_hops = state.toDF("parent", "further", "further_steps", "arrived")
        state = skew_join(state.drop("arrived"), next_hops, "parent").select(
            "node",
            F.col("further").alias("parent"),
            (F.col("steps") + F.col("further_steps")).alias("steps"),
            "arrived",
        )


def _tokens_on_path(successor_map: Column) -> Column:
    def extend_path(path: Column, _: Column) -> Column:
        next_token = F.try_element_at(successor_map, F.element_at(path, -1))
        extended_path = F.concat(path, F.array(next_token))
        return F.when(~F.array_contains(path, next_token), extended_path).otherwise(
            path
        )

    initial_path = F.array(F.lit(FIRST_TOKEN)).cast("array<string>")
    return F.aggregate(F.map_keys(successor_map), initial_path, extend_path)


def _walk_by_pointer_doubling(pointers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign a ``step`` to each reachable row using pointer doubling.

    Loop invariant: ``ahead`` is the token ``stride`` steps after each row, and the first ``stride``
    rows of each chain already have a ``step``.
    """
    state = materialize(
        pointers.withColumnRenamed("next_token", "ahead").withColumn(
            "step", F.when(F.col("token") == FIRST_TOKEN, 0)
        )
    )
    stride, max_step = 1, 0
    while max_step == stride - 1:
        candidate_steps = (
            state.dropna(subset=["step", "ahead"])
            .groupBy(*keys, F.col("ahead").alias("token"))
            .agg((F.min("step") + stride).alias("arrival"))
        )
        next_hops = state.select(
            *keys, F.col("token").alias("ahead"), F.col("ahead").alias("beyond")
        )
        previous_state = state
        state, max_step = materialize_and_measure(
            skew_join(state, next_hops, [*keys, "ahead"], "left")
            .join(candidate_steps, [*keys, "token"], "left")
            .select(
                *keys,
                "token",
                F.col("beyond").alias("ahead"),
                F.coalesce("step", "arrival").alias("step"),
            ),
            F.max("step"),
        )
        discard(previous_state)
        stride *= 2
    return state.dropna(subset=["step"]).drop("ahead")
