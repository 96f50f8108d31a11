"""Predict common tags from a talk's title and description."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.lists import to_sorted_set
from lectern.functions.text import words
from lectern.learning.split import FIRST_TEST_YEAR, split_by_year
from lectern.lookups.single import get_top_tags
from lectern.operators.joins import ensure_parallelism
from lectern.sources.inputs import read_input
from lectern.sources.tables import TALKS

LABEL_COUNT = 30
WORD_FEATURES = 2**16
SMOOTHING = 0.1


def predict_tags(
    talks: DataFrame, first_new_year: int = FIRST_TEST_YEAR, k: int = 3
) -> DataFrame:
    """Predict the top ``k`` tags for each test talk from the most frequent training tags.

    A naive Bayes classifier is fitted on one example per training talk and frequent tag it has.
    """
    train_talks, test_talks = split_by_year(
        talks.withColumn("tags", to_sorted_set("tags")), first_new_year
    )
    labels = [row.tag for row in get_top_tags(train_talks, LABEL_COUNT).collect()]
    if not labels:
        return talks.sparkSession.createDataFrame(
            [], "slug string, position int, tag string"
        )

    label = F.array_position(F.lit(labels), F.col("tag")) - 1
    train_examples = (
        _with_word_features(train_talks)
        .select(
            "features", F.explode(F.array_intersect("tags", F.lit(labels))).alias("tag")
        )
        .withColumn("label", label)
    )
    model = NaiveBayes(smoothing=SMOOTHING).fit(train_examples)
    scored_tags = F.zip_with(
        vector_to_array(F.col("rawPrediction")),
        F.lit(labels),
        lambda likelihood, tag: F.struct(
            (-likelihood).alias("order"), tag.alias("tag")
        ),
    )
    top_tags = F.slice(F.sort_array(scored_tags)["tag"], 1, k)
    return (
        model.transform(_with_word_features(test_talks))
        .select("slug", F.posexplode(top_tags).alias("position", "tag"))
        .withColumn("position", F.col("position") + 1)
    )


def suggest_tags(
    spark: SparkSession, data_dir: str, first_new_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Suggest three common tags for each recent talk, so that tag search can find it."""
    return predict_tags(read_input(spark, data_dir, TALKS), first_new_year)


def _with_word_features(talks: DataFrame) -> DataFrame:
    tokenized = ensure_parallelism(talks, "slug").withColumn(
        "words", words("title", "description")
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=WORD_FEATURES
    )
    return hashing_tf.setBinary(True).transform(tokenized)
