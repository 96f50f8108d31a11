"""Watch-next recommendations for untagged talks, based on TF-IDF cosine similarity.

Joining on common words would pair each untagged talk with nearly the whole catalogue. Instead,
talks are sent to tasks as whole vectors, and pairs are generated only in task memory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.lists import array_size_or_zero, collect_sorted_list
from lectern.functions.text import words
from lectern.operators.cosine import find_nearest_by_cosine
from lectern.operators.joins import skew_join
from lectern.session import get_parallelism
from lectern.sources.inputs import read_input
from lectern.sources.scratch import discard, materialize
from lectern.sources.tables import TALKS

APPROXIMATION_RATIO = 0.9
# Initial candidate talks per word. Affects only how work is divided, not the quality guarantee.
CANDIDATES_PER_WORD = 32


def build_word_vectors(talks: DataFrame) -> DataFrame:
    """Materialize an L2-normalized TF-IDF vector per talk: hashed ``words``, positive ``weights``."""
    tokenized = materialize(
        talks.withColumn("untagged", array_size_or_zero(F.array_compact("tags")) == 0)
        .withColumn("talk", F.xxhash64("slug", "untagged"))
        .repartition(get_parallelism(talks.sparkSession), "talk")
        .withColumn(
            "words", F.transform(words("title", "description"), lambda w: F.xxhash64(w))
        )
        .select("talk", "slug", "untagged", "words")
    )
    doc_frequencies = materialize(
        tokenized.select(F.explode(F.array_distinct("words")).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("holders"))
    )
    talk_count = talks.count()
    occurrences = tokenized.select("talk", F.explode("words").alias("word"))
    tf_idf = F.col("count") * F.log(talk_count / F.col("holders"))
    vectors = materialize(
        skew_join(
            occurrences, doc_frequencies.filter(F.col("holders") < talk_count), "word"
        )
        .repartition(get_parallelism(talks.sparkSession), "talk")
        .groupBy("talk", "word", "holders")
        .count()
        .groupBy("talk")
        .agg(
            collect_sorted_list(F.struct("word", tf_idf.alias("weight"))).alias(
                "entries"
            ),
            F.sqrt(F.sum(tf_idf * tf_idf)).alias("norm"),
        )
        .join(tokenized.drop("words").hint("merge"), "talk")
        .withColumn(
            "weights",
            F.transform("entries.weight", lambda weight: weight / F.col("norm")),
        )
        .select("slug", "untagged", F.col("entries.word").alias("words"), "weights")
    )
    discard(tokenized, doc_frequencies)
    return vectors


def recommend_by_text(
    talks: DataFrame,
    quality: float = APPROXIMATION_RATIO,
    candidates_per_word: int = CANDIDATES_PER_WORD,
) -> DataFrame:
    """Return a ``watch_next`` slug and its similarity for each untagged talk that shares a word.

    Each talk's similarity is guaranteed to be at least ``quality`` times that of its best match.
    """
    vectors = build_word_vectors(talks).toDF("item", "seeks", "dimensions", "weights")
    nearest = find_nearest_by_cosine(vectors, quality, candidates_per_word)
    return nearest.toDF("slug", "watch_next", "similarity")


def text_watch_next(
    spark: SparkSession, data_dir: str, quality: float = APPROXIMATION_RATIO
) -> DataFrame:
    """Recommend a talk with similar text for each untagged talk."""
    return recommend_by_text(read_input(spark, data_dir, TALKS), quality)
