"""Prefix filtering on shared common tokens, for pairs in which at least one profile is long.

Tokens are ordered rarest first. Each row represents a profile under one prefix ``key``, as either a
query (``seeking``) or a candidate, with ``left`` tokens remaining after the prefix. A query's
``need`` is the minimum overlap that a match must have.

Keys also encode the *comparison group* within which rows are paired. Long queries are compared with
all candidates, and other queries only with long candidates. Candidates with repeated tokens are
grouped separately, because they can score highly on few shared tokens.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.operators.joins import skew_join
from lectern.operators.overlap.keys import PAYLOAD_COLUMNS, Effort
from lectern.sources.scratch import materialize_and_measure

# Pairs that share only one token are already covered by the single-token join keys.
MIN_REQUIRED_OVERLAP = 2


def init_prefixes(profiles: DataFrame, max_common_tokens: int) -> DataFrame:
    """Return an empty-prefix row for each profile, role and comparison group."""
    is_long = F.col("common") > max_common_tokens
    is_query = F.col("seeks")
    is_candidate = F.col("offered")

    def build_role(
        condition: Column,
        as_query: bool,
        long_queries: Column | bool,
        has_repeats: Column | bool,
    ) -> Column:
        flags = {
            "seeking": as_query,
            "seekers_long": long_queries,
            "offers_repeat": has_repeats,
        }
        return F.when(
            condition,
            F.struct(*[F.lit(flag).alias(name) for name, flag in flags.items()]),
        )

    roles = F.array(
        build_role(is_query, True, is_long, False),
        build_role(is_query, True, is_long, True),
        build_role(is_candidate, False, True, F.col("repeats")),
        build_role(is_candidate & is_long, False, False, F.col("repeats")),
    )
    return (
        profiles.filter(F.col("common") >= MIN_REQUIRED_OVERLAP)
        .withColumn("role", F.explode(F.array_compact(roles)))
        .withColumn("repeats", F.when(F.col("repeats"), F.col("times")))
        .select(*PAYLOAD_COLUMNS, "role.*", F.col("common").alias("left"))
        .withColumn("key", F.xxhash64("seekers_long", "offers_repeat"))
        .withColumns(dict.fromkeys(["length", "weight", "pattern"], F.lit(0)))
        .withColumn("need", F.lit(MIN_REQUIRED_OVERLAP))
    )


def extend_prefixes(prefixes: DataFrame) -> DataFrame:
    """Return every one-token extension of each prefix that can still reach its minimum overlap."""
    position = -F.col("left") - 1
    term_freq = F.coalesce(F.element_at("repeats", position), F.lit(1))
    return (
        prefixes.filter(_count_extensions() > 0)
        .drop("crowded")
        .withColumn(
            "left",
            F.explode(
                F.sequence(F.col("left") - _count_extensions(), F.col("left") - 1)
            ),
        )
        .withColumns(
            {
                "key": F.xxhash64("key", F.element_at("codes", position)),
                "length": F.col("length") + 1,
                "weight": F.col("weight") + term_freq,
                "pattern": F.xxhash64("pattern", term_freq),
            }
        )
    )


def prune_prefixes(prefixes: DataFrame, effort: Effort) -> tuple[DataFrame, bool]:
    """Drop rows that cannot produce a match under their key.

    Return the remaining rows and whether any key has too many pairs to join (``crowded``). Each
    candidate inherits the smallest ``need`` among the queries with the same key.
    """
    is_query = F.col("seeking")
    pair_count = F.count_if(is_query).cast("double") * F.count_if(~is_query)
    key_stats = prefixes.groupBy("key").agg(
        pair_count.alias("pairs"),
        F.min(F.when(is_query, F.col("need"))).alias("least_need"),
        (pair_count > effort.pairs_per_row * F.sum(1 + _count_extensions())).alias(
            "crowded"
        ),
    )
    return materialize_and_measure(
        skew_join(
            prefixes.hint("merge"), key_stats.filter("pairs > 0").drop("pairs"), "key"
        )
        .withColumn(
            "need", F.when(is_query, F.col("need")).otherwise(F.col("least_need"))
        )
        .filter("length + left >= need")
        .drop("least_need"),
        F.bool_or("crowded"),
    )


def _count_extensions() -> Column:
    return F.col("left") - F.greatest(
        F.col("need") - F.col("length") - 1, F.lit(0)
    ).cast("int")
