"""Detect near-duplicate names in the speaker register."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.text import normalize_name
from lectern.operators.edits import find_single_edit_pairs
from lectern.operators.joins import skew_join
from lectern.sources.inputs import read_input
from lectern.sources.tables import SPEAKER_NAMES

# In shorter names, a one-character difference usually means a different person.
MIN_NAME_LENGTH = 8


def find_near_duplicates(speaker_names: DataFrame) -> DataFrame:
    """Return name pairs with an edit distance of 0 or 1 after normalizing case and whitespace."""
    names = (
        speaker_names.select(F.col("speakers").alias("name"))
        .distinct()
        .withColumn("text", normalize_name("name"))
        .filter(F.length("text") >= MIN_NAME_LENGTH)
    )
    normalized_names = names.groupBy("text").count()
    exact_matches = normalized_names.filter(F.col("count") > 1).select(
        F.col("text").alias("text_a"), F.col("text").alias("text_b")
    )
    pairs = find_single_edit_pairs(normalized_names).unionByName(exact_matches)
    for side in "ab":
        pairs = skew_join(pairs, names.toDF(side, f"text_{side}"), f"text_{side}")
    texts_differ = F.col("text_a") != F.col("text_b")
    return pairs.filter(texts_differ | (F.col("a") < F.col("b"))).select(
        F.least("a", "b").alias("name_a"),
        F.greatest("a", "b").alias("name_b"),
        texts_differ.cast("int").alias("distance"),
    )


def speaker_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate names in the register, which may split one person's statistics."""
    return find_near_duplicates(read_input(spark, data_dir, SPEAKER_NAMES))
