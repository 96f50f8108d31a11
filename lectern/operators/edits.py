"""Find pairs of strings at edit distance 1."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.operators.joins import skew_join


def find_single_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return all pairs ``text_a < text_b`` at edit distance exactly 1.

    Values in the ``text`` column must be distinct. Two matching strings have the same prefix and
    suffix around a gap that covers one character of the first and at most one of the second. The
    join key is a hash of that prefix and suffix, so every candidate pair is a true match, barring
    hash collisions.
    """
    texts = texts.select("text", F.xxhash64("text").alias("text_id"))
    start, width = F.col("start"), F.col("width")
    prefix = F.left("text", start)
    suffix = F.substr("text", start + width + 1)
    blocking_keys = (
        texts.withColumn("width", F.explode(F.lit([0, 1])))
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.length("text"))))
        .filter(start + width <= F.length("text"))
        .withColumn("gap", F.xxhash64(start, prefix, suffix))
    )
    pairs = (
        blocking_keys.filter(width == 1)
        .select("gap", F.col("text_id").alias("id_a"))
        .hint("merge")
        .join(blocking_keys.select("gap", F.col("text_id").alias("id_b")), "gap")
        .filter(F.col("id_a") != F.col("id_b"))
    )
    for side in "ab":
        pairs = skew_join(pairs, texts.toDF(side, f"id_{side}"), f"id_{side}")
    return (
        pairs.filter(F.levenshtein("a", "b", 1) == 1)
        .select(F.least("a", "b").alias("text_a"), F.greatest("a", "b").alias("text_b"))
        .distinct()
    )
