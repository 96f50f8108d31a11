"""Cluster the catalogue into topics using only titles and descriptions."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.functions.lists import collect_sorted_list
from lectern.functions.text import words
from lectern.operators.joins import ensure_parallelism
from lectern.operators.ranking import top_k
from lectern.sources.inputs import read_input
from lectern.sources.scratch import discard, materialize, materialize_and_count
from lectern.sources.tables import TALKS

TOPIC_COUNT = 12
WORDS_PER_TOPIC = 5
DIMENSIONS = 2**14
ITERATIONS = 12
SEED = 1


def assign_topics(
    talks: DataFrame, topic_count: int = TOPIC_COUNT, num_features: int = DIMENSIONS
) -> DataFrame:
    """Return the topic id and topic keywords for each talk with at least one word.

    Topics are spherical k-means clusters over the TF-IDF weights of all words, hashed into
    ``num_features`` dimensions.
    """
    tokenized, talk_count = materialize_and_count(
        ensure_parallelism(talks.select("slug", "title", "description"), "slug")
        .select("slug", words("title", "description").alias("words"))
        .filter(F.size("words") > 0)
    )
    clustered = tokenized.withColumn("topic", F.lit(0))
    if talk_count > 1:
        clustered = _cluster_talks(tokenized, topic_count, num_features)
    assignments = materialize(clustered.select("slug", "topic", "words"))
    discard(tokenized)
    # The keywords are safe to broadcast, as there is only one row per topic.
    return assignments.join(
        F.broadcast(_extract_topic_keywords(assignments, talk_count)), "topic"
    ).select("slug", "topic", "topic_words")


def talk_topics(
    spark: SparkSession, data_dir: str, topic_count: int = TOPIC_COUNT
) -> DataFrame:
    """Discover topics (twelve by default) in the talks' text and assign one to each talk."""
    return assign_topics(read_input(spark, data_dir, TALKS), topic_count)


def _cluster_talks(
    tokenized: DataFrame, topic_count: int, num_features: int
) -> DataFrame:
    stages = [
        HashingTF(numFeatures=num_features, inputCol="words", outputCol="counts"),
        IDF(inputCol="counts", outputCol="weights"),
        Normalizer(inputCol="weights", outputCol="direction"),
        VectorAssembler(inputCols=["direction", "anchor"], outputCol="features"),
        KMeans(
            k=topic_count,
            distanceMeasure="cosine",
            maxIter=ITERATIONS,
            seed=SEED,
            predictionCol="topic",
        ),
    ]
    # A small constant feature avoids a zero vector, for which cosine distance is undefined, when
    # all of a talk's words occur in every talk.
    with_constant = ensure_parallelism(tokenized, "slug").withColumn(
        "anchor", F.lit(0.001)
    )
    return Pipeline(stages=stages).fit(with_constant).transform(with_constant)


def _extract_topic_keywords(assignments: DataFrame, talk_count: int) -> DataFrame:
    """Return the words that are frequent within each topic and rare outside it."""
    word_counts = (
        assignments.select("topic", F.explode(F.array_distinct("words")).alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    doc_frequency = F.sum("count").over(Window.partitionBy("word"))
    keyword_score = (
        F.col("count") ** 2 / doc_frequency * F.log((talk_count + 1) / doc_frequency)
    )
    scored_words = word_counts.withColumn("merit", keyword_score)
    return (
        top_k(scored_words, ["topic"], [F.desc("merit"), "word"], WORDS_PER_TOPIC)
        .groupBy("topic")
        .agg(
            collect_sorted_list(F.struct("position", "word"))["word"].alias(
                "topic_words"
            )
        )
    )
