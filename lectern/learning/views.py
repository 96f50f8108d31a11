"""Predict a talk's view count on the video platform."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.audience.views import read_audience
from lectern.functions.lists import clean_tags
from lectern.functions.values import as_count, or_zero
from lectern.learning.split import FIRST_TEST_YEAR, split_by_year
from lectern.sources.scratch import materialize

TAG_DIMENSIONS = 1024
# Ridge penalty, expressed as the talk count at which a tag's coefficient shrinks by about half.
PRIOR_TALKS = 10


def predict_views(
    audience: DataFrame,
    first_new_year: int = FIRST_TEST_YEAR,
    tag_dimensions: int = TAG_DIMENSIONS,
) -> DataFrame:
    """Return the actual and predicted log platform views for each test talk.

    A ridge regression is fitted on the training talks' site views, duration and tags (hashed into
    ``tag_dimensions``). If the training labels have no variance, their mean is predicted instead.
    """
    log_views = F.when(F.col("platform_views") > 0, F.log("platform_views")).alias(
        "actual_log_views"
    )
    tags = clean_tags("tags").alias("tags")
    examples = materialize(
        audience.select(
            "slug", "publishedAt", "site_views", "duration", tags, log_views
        )
    ).withColumn("measures", _build_numeric_features())
    train_talks, test_talks = split_by_year(examples, first_new_year)
    train_examples = train_talks.dropna(subset=["actual_log_views"])
    label = F.col("actual_log_views")
    label_stats = train_examples.agg(
        F.count("*"), F.avg(label), F.min(label) < F.max(label)
    )
    train_count, label_mean, has_variance = label_stats.first()

    if has_variance:
        stages = [
            HashingTF(numFeatures=tag_dimensions, inputCol="tags", outputCol="topics"),
            VectorAssembler(inputCols=["measures", "topics"], outputCol="features"),
            LinearRegression(
                labelCol="actual_log_views",
                regParam=PRIOR_TALKS / train_count,
                standardization=False,
            ),
        ]
        predictions = Pipeline(stages=stages).fit(train_examples).transform(test_talks)
    else:
        predictions = test_talks.withColumn("prediction", F.lit(label_mean or 0.0))
    return predictions.select(
        "slug", label, F.col("prediction").alias("predicted_log_views")
    )


def predict_platform_views(
    spark: SparkSession, data_dir: str, first_new_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Predict the video views of recent talks, including those that have no video yet."""
    return predict_views(read_audience(spark, data_dir), first_new_year)


def _build_numeric_features() -> Column:
    """Build a vector of log site views, log duration and a missing-value indicator for each.

    Indicators are scaled to a typical log value so that, under regularization, they can compensate
    for the missing feature.
    """
    log_features = [F.log1p("site_views"), F.log1p(as_count("duration"))]
    missing_indicators = [
        F.when(value > 0, 0.0).otherwise(10.0) for value in log_features
    ]
    return array_to_vector(F.array(*map(or_zero, log_features), *missing_indicators))
