"""Multi-pattern substring search using only equi-joins.

Search strings (needles) are indexed by a hash of their first few bytes. Each text position probes
this prefix index for the lengths of the needles that could start there. Substrings of those lengths
are then joined to the needles. Needles with a common prefix are never compared with a text
individually, so the cost scales with the volume of text. Comparing UTF-8 bytes is exact, because no
character's encoding occurs inside another's.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.functions.text import WORD_CHARACTER
from lectern.operators.joins import skew_join

PREFIX_WIDTHS = (1, 2, 4, 8)
MAX_CHAR_BYTES = 4

# Each needle adds at most one prefix hash and one length to the index, about 60 bytes in total.
MAX_BROADCAST_NEEDLES = 2_000_000

# Above that limit, broadcast only a prefilter on the leading bytes, capped at this many hash slots.
PREFILTER_BYTES = 4
PREFILTER_SLOTS = 2**21


def find_occurrences(
    needles: DataFrame,
    texts: DataFrame,
    whole_word: bool = False,
    broadcast_limit: int = MAX_BROADCAST_NEEDLES,
) -> DataFrame:
    """Return one (``text_id``, ``needle``) row per occurrence of a needle in a text.

    ``needles`` has a ``needle`` column of distinct values; empty needles are ignored. ``texts`` has
    a unique, non-null ``text_id`` and ``text``. With ``whole_word``, an occurrence counts only if
    it is not adjacent to a letter, digit or underscore.
    """
    prefix_width = F.greatest(
        *[F.when(F.col("length") >= width, width) for width in PREFIX_WIDTHS]
    )
    needles = (
        needles.filter(F.col("needle") != "")
        .select("needle", F.col("needle").cast("binary").alias("piece"))
        .withColumn("length", F.length("piece"))
        .withColumn("width", prefix_width)
    )
    texts = texts.filter(F.col("text") != "").select(
        "text_id", F.col("text").cast("binary")
    )
    starts = _find_candidate_starts(texts, needles, broadcast_limit)
    candidates = starts.withColumn("length", F.explode("lengths")).filter(
        (prefix_width == F.col("width")) & _fits_in_text(F.col("length"))
    )
    if whole_word:
        candidates = candidates.filter(_is_whole_word())
    candidates = candidates.select(
        "text_id", F.substring("text", "start", "length").alias("piece")
    )
    return skew_join(candidates, needles, "piece").select("text_id", "needle")


def _find_candidate_starts(
    texts: DataFrame, needles: DataFrame, broadcast_limit: int
) -> DataFrame:
    """Return a row per prefix match in a text, with its ``start`` and candidate ``lengths``."""
    needle_count, widths = needles.agg(F.count("*"), F.collect_set("width")).first()
    needles = _add_prefix_hash(needles, F.substring("piece", 1, "width"))
    prefix_index = needles.groupBy("head").agg(F.collect_set("length").alias("lengths"))
    positions = (
        texts.withColumn("width", F.explode(F.lit(sorted(widths)).cast("array<int>")))
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.length("text"))))
        .filter(_fits_in_text(F.col("width")))
    )
    probes = _add_prefix_hash(positions, F.substring("text", "start", "width"))
    if needle_count <= broadcast_limit:
        return probes.join(F.broadcast(prefix_index), "head")

    prefiltered = probes.join(F.broadcast(needles.select("slot").distinct()), "slot")
    # Drop the text and join it back afterwards to avoid shuffling it once per position.
    hits = (
        skew_join(prefiltered.drop("text").hint("merge"), prefix_index, "head")
        .groupBy("text_id")
        .agg(F.collect_list(F.struct("start", "width", "lengths")).alias("hits"))
    )
    return texts.join(hits, "text_id").select("text_id", "text", F.inline("hits"))


def _add_prefix_hash(df: DataFrame, prefix: Column) -> DataFrame:
    slot = F.pmod(
        F.xxhash64("width", F.substring(prefix, 1, PREFILTER_BYTES)),
        F.lit(PREFILTER_SLOTS),
    )
    return df.withColumns({"head": F.xxhash64(prefix), "slot": slot})


def _fits_in_text(length: Column) -> Column:
    return F.col("start") + length - 1 <= F.length("text")


def _is_whole_word() -> Column:
    start = F.col("start")
    lookbehind_bytes = F.least(start - 1, F.lit(MAX_CHAR_BYTES))
    before = F.substring("text", start - lookbehind_bytes, lookbehind_bytes).cast(
        "string"
    )
    after = F.substring("text", start + F.col("length"), MAX_CHAR_BYTES).cast("string")
    return ~before.rlike(rf"{WORD_CHARACTER}\z") & ~after.rlike(rf"\A{WORD_CHARACTER}")
