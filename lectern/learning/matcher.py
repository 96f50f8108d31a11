"""Match talks to uploads with a model trained on the existing matches.

An upload is a candidate only if its title overlaps enough with the talk's title or mentions its
speakers, and every such title is found. The model is monotonic: it never favors lower similarity
or a larger date gap. Among uploads with equivalent text, only the nearest on either side of the
talk's date and one undated upload can therefore rank first, and only those are scored.

Candidate pairs far outnumber talks and uploads, so each side carries all feature inputs into a
single join and the pairs are never shuffled.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.functions.lists import collect_sorted_list
from lectern.functions.text import words
from lectern.functions.values import as_date, or_zero
from lectern.learning.split import FIRST_TEST_YEAR, split_by_year
from lectern.operators.joins import salted_join, skew_join
from lectern.operators.ranking import first_per_group
from lectern.operators.substrings import find_occurrences
from lectern.sources.inputs import read_inputs
from lectern.sources.scratch import materialize
from lectern.sources.tables import PLAYLIST_PAGES, TALKS, VIDEO_MATCHES
from lectern.videos.playlists import explode_uploads

MIN_TITLE_OVERLAP = 0.4
MIN_CONFIDENCE = 0.2
REGULARIZATION = 0.001
ITERATIONS = 20
# The first five features have non-negative coefficients; the others may take either sign.
_COEFFICIENT_LOWER_BOUNDS = [0.0] * 5 + [-1000.0] * 2


def build_candidate_features(
    talks: DataFrame, pages: DataFrame, min_overlap: float = MIN_TITLE_OVERLAP
) -> DataFrame:
    """Return candidate talk-upload pairs with a numeric feature array in ``evidence``.

    ``score`` is the IDF-weighted fraction of the talk's title bigrams found in the upload's title.
    Overlap below ``min_overlap`` is treated as coincidental and scores zero.
    All talk columns except ``title`` and ``speakers`` are passed through.
    """
    uploads = materialize(
        explode_uploads(pages)
        .groupBy("video_id", _normalize_text("title").alias("video_title"))
        .agg(F.min(as_date("publishedAt")).alias("uploaded"))
    )
    passthrough_cols = talks.drop("title", "speakers").columns
    talks = talks.select(
        *passthrough_cols,
        as_date("publishedAt").alias("day"),
        *[_normalize_text(field).alias(field) for field in ("title", "speakers")],
    )
    talks = materialize(talks)
    bigram_index = _build_bigram_index(uploads, talks)
    talks = materialize(
        skew_join(
            talks,
            _compute_bigram_weights(talks, bigram_index, uploads),
            "title",
            "left",
        )
    )
    title_overlaps = _find_title_overlaps(talks, bigram_index, min_overlap)
    nearest_uploads = F.inline(_find_nearest_in_timeline())
    title_candidates = title_overlaps.select(
        *talks.columns, "score", "video_title", nearest_uploads
    )

    titles = uploads.select(F.struct("*"), "video_title").toDF("text_id", "text")
    speaker_mentions = find_occurrences(
        talks.select("speakers").distinct().toDF("needle"), titles, True
    )
    speaker_candidates = _join_nearest_uploads(
        talks.withColumns({"likeness": F.col("speakers"), "score": F.lit(0.0)}),
        speaker_mentions.select("text_id.*", F.col("needle").alias("likeness")),
    )
    # The nearest upload mentioning the speakers is also the nearest with that video title, so it
    # is already a title candidate if the overlap is high enough.
    overlap = or_zero(
        _sum_weights(
            _filter_matching_bigrams(
                _weighted_bigrams(), _pad_with_spaces("video_title")
            )
        )
    )
    pairs = title_candidates.unionByName(
        speaker_candidates.filter((overlap < min_overlap) | (overlap == 0))
    )

    texts = {"own": F.concat_ws(" ", "title", "speakers"), "theirs": "video_title"}
    pairs = pairs.withColumns(
        {side: F.array_remove(F.split(text, " "), "") for side, text in texts.items()}
    )
    talk_tokens = F.col("own")
    video_tokens = F.col("theirs")
    speaker_tokens = F.split("speakers", " ")
    jaccard = F.size(F.array_intersect(talk_tokens, video_tokens)) / F.size(
        F.array_union(talk_tokens, video_tokens)
    )
    padded_texts = [_pad_with_spaces(field) for field in ("video_title", "speakers")]
    delay_days = F.datediff("uploaded", "day")
    features = [
        F.col("score"),
        F.when(F.col("score") > 0, jaccard),
        F.when(F.col("score") > 0, F.arrays_overlap(speaker_tokens, video_tokens)),
        F.contains(*padded_texts),
        -F.log1p(F.abs(delay_days)),
        delay_days < 0,
        delay_days.isNull(),
    ]
    feature_array = F.array(*[or_zero(feature.cast("double")) for feature in features])
    return pairs.select(
        *passthrough_cols, "video_id", "score", feature_array.alias("evidence")
    )


def predict_matches(
    talks: DataFrame,
    matches: DataFrame,
    pages: DataFrame,
    first_new_year: int = FIRST_TEST_YEAR,
    min_overlap: float = MIN_TITLE_OVERLAP,
) -> DataFrame:
    """Return each test talk with its most likely upload, or nulls if confidence is too low.

    A logistic regression is fitted on the training talks that have a video. Unless they provide
    both positive and negative examples, the title overlap score is used as the confidence.
    """
    talks = talks.select("slug", "publishedAt", "title", "speakers")
    train_talks, test_talks = split_by_year(talks, first_new_year)
    known_matches = (
        matches.select("slug", "yt_id")
        .dropna()
        .groupBy("slug")
        .agg(F.collect_set("yt_id"))
    )
    # Training examples need no identifiers, which would take up most of the storage.
    labeled_talks = train_talks.join(known_matches.toDF("slug", "known"), "slug").drop(
        "slug"
    )
    talks_to_match = labeled_talks.unionByName(test_talks, allowMissingColumns=True)
    candidates = materialize(
        build_candidate_features(talks_to_match, pages, min_overlap).select(
            "slug",
            F.when(F.col("known").isNull(), F.col("video_id")).alias("video_id"),
            F.array_contains("known", F.col("video_id")).cast("int").alias("label"),
            "evidence",
        )
    )
    train_examples = candidates.filter("label IS NOT NULL").select("evidence", "label")
    test_examples = candidates.filter("label IS NULL").withColumn(
        "score", F.col("evidence")[0]
    )
    scored = test_examples.select(
        "slug", "video_id", _fit_confidence_model(train_examples).alias("confidence")
    )
    confident_matches = scored.filter(F.col("confidence") >= MIN_CONFIDENCE)
    best_matches = first_per_group(
        confident_matches, ["slug"], [F.desc("confidence"), "video_id"]
    )
    return test_talks.select("slug").join(best_matches, "slug", "left")


def learn_video_matcher(
    spark: SparkSession, data_dir: str, first_new_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Match recent talks to uploads without the external matcher, with a confidence per match."""
    talks, matches, pages = read_inputs(
        spark, data_dir, TALKS, VIDEO_MATCHES, PLAYLIST_PAGES
    )
    return predict_matches(talks, matches, pages, first_new_year)


def _normalize_text(text_col: str) -> Column:
    return F.array_join(words(text_col), " ")


def _extract_bigrams(text_col: str) -> Column:
    """Return the distinct word bigrams, or the word itself for single-word text."""
    return F.array_distinct(
        F.regexp_extract_all(text_col, F.lit(r"(?<!\S)(?=(\S+ \S+|^\S+$))"))
    )


def _pad_with_spaces(text_col: Column | str) -> Column:
    return F.concat(F.lit(" "), text_col, F.lit(" "))


def _build_bigram_index(uploads: DataFrame, talks: DataFrame) -> DataFrame:
    """Index each ``video_title`` by ``phrase``, with a ``timeline`` of one upload per day."""
    titles = materialize(
        uploads.groupBy("video_title", "uploaded")
        .agg(F.min("video_id").alias("video_id"))
        .groupBy("video_title")
        .agg(collect_sorted_list(F.struct("uploaded", "video_id")).alias("timeline"))
    )
    single_word_titles = talks.filter(~F.col("title").contains(" ")).select(
        F.col("title").alias("phrase")
    )
    unigrams = titles.withColumn(
        "phrase", F.explode(F.array_distinct(F.split("video_title", " ")))
    )
    return titles.withColumn(
        "phrase", F.explode(_extract_bigrams("video_title"))
    ).union(
        skew_join(
            unigrams, materialize(single_word_titles.distinct()), "phrase", "left_semi"
        )
        .filter("phrase <> video_title")
        .select(unigrams.columns)
    )


def _compute_bigram_weights(
    talks: DataFrame, bigram_index: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Return each ``title`` with its normalized IDF weights as ``shares``, in bigram order."""
    bigrams = F.posexplode(_extract_bigrams("title")).alias("place", "phrase")
    talk_bigrams = talks.select("title").distinct().select("title", bigrams)
    doc_frequencies = bigram_index.groupBy("phrase").agg(F.count("*").alias("holders"))
    idf = F.log1p(
        uploads.agg(F.count("*") + 1).scalar() / F.coalesce("holders", F.lit(1))
    )
    weights = collect_sorted_list(F.struct("place", "weight"))["weight"]
    return (
        skew_join(talk_bigrams, doc_frequencies, "phrase", "left")
        .withColumn("weight", idf)
        .groupBy("title")
        .agg(weights.alias("weights"), F.sum("weight").alias("whole"))
        .select(
            "title",
            F.transform("weights", lambda weight: weight / F.col("whole")).alias(
                "shares"
            ),
        )
    )


def _weighted_bigrams() -> Column:
    """Return the padded bigrams of a talk's title with their weights, most frequent first."""

    def to_entry(weight: Column, bigram: Column) -> Column:
        return F.struct(weight.alias("share"), _pad_with_spaces(bigram).alias("phrase"))

    return F.sort_array(F.zip_with("shares", _extract_bigrams("title"), to_entry))


def _filter_matching_bigrams(
    weighted_bigrams: Column | str, padded_title: Column
) -> Column:
    return F.filter(
        weighted_bigrams, lambda entry: padded_title.contains(entry["phrase"])
    )


def _sum_weights(weighted_bigrams: Column) -> Column:
    return F.round(
        F.aggregate(weighted_bigrams["share"], F.lit(0.0), lambda acc, x: acc + x), 9
    )


def _find_title_overlaps(
    talks: DataFrame, bigram_index: DataFrame, min_overlap: float
) -> DataFrame:
    """Return one row per talk and ``video_title`` whose overlap ``score`` reaches ``min_overlap``.

    Prefix filtering skips a title's most frequent bigrams, whose combined weight is below the
    threshold. Pairs are deduplicated by keeping the row joined on their rarest shared bigram.
    """
    prefix_bigrams = (
        talks.withColumn("weighted", _weighted_bigrams())
        .select("*", F.posexplode("weighted.phrase").alias("place", "phrase"))
        .filter(_sum_weights(F.slice("weighted", 1, F.col("place") + 1)) >= min_overlap)
        .select(*talks.columns, "weighted", F.xxhash64("phrase").alias("key"))
    )
    bigram_index = bigram_index.withColumn(
        "key", F.xxhash64(_pad_with_spaces("phrase"))
    ).drop("phrase")
    # Explode a single-element array so Spark does not re-evaluate the expression for each use.
    shared_bigrams = F.explode(
        F.array(_filter_matching_bigrams("weighted", _pad_with_spaces("video_title")))
    )
    return (
        salted_join(prefix_bigrams, bigram_index, "key", "video_title")
        .withColumn("held", shared_bigrams)
        .filter(
            F.xxhash64(F.try_element_at("held", F.lit(-1))["phrase"]) == F.col("key")
        )
        .withColumn("score", _sum_weights(F.col("held")))
        .filter(F.col("score") >= min_overlap)
    )


def _find_nearest_in_timeline() -> Column:
    """Select the same uploads as ``_join_nearest_uploads``, from the row's ``timeline`` array."""
    day = F.col("day")
    neighbors = F.array(
        F.array_min(F.filter("timeline", lambda upload: upload["uploaded"] >= day)),
        F.array_max(F.filter("timeline", lambda upload: upload["uploaded"] < day)),
        F.array_min(F.filter("timeline", lambda upload: upload["uploaded"].isNull())),
    )
    video_ids = F.col("timeline.video_id")
    min_id_upload = F.slice(
        "timeline", F.array_position(video_ids, F.array_min(video_ids)).cast("int"), 1
    )
    return (
        F.when(F.size("timeline") == 1, F.col("timeline"))
        .when(day.isNull(), min_id_upload)
        .otherwise(F.array_compact(neighbors))
    )


def _join_nearest_uploads(talks: DataFrame, uploads: DataFrame) -> DataFrame:
    """Join each talk to the next, the previous and one undated upload with the same ``likeness``.

    For an undated talk, all uploads tie on distance and the smallest video id is used. Each window
    partition has at most one row per day.
    """
    upload = F.struct("video_id", "video_title", "uploaded").alias("upload")
    key_window = Window.partitionBy("likeness")
    preceding_window = key_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    dated_upload = F.when(F.col("day").isNotNull(), F.col("upload"))
    neighbors = F.array(
        F.last(dated_upload, ignorenulls=True).over(key_window.orderBy(F.desc("day"))),
        F.last(dated_upload, ignorenulls=True).over(preceding_window),
        F.min(F.when(F.col("day").isNull(), F.col("upload"))).over(key_window),
    )
    nearest = F.when(
        F.col("day").isNull(), F.array(F.min("upload").over(key_window))
    ).otherwise(neighbors)
    # Wrap the join key in a struct so that the join is null-safe on day.
    join_key = F.struct("likeness", "day").alias("place")
    nearest_by_day = (
        uploads.select("likeness", F.col("uploaded").alias("day"), upload)
        .unionByName(talks.select("likeness", "day"), allowMissingColumns=True)
        .groupBy("likeness", "day")
        .agg(F.min("upload").alias("upload"))
        .select(join_key, nearest.alias("nearest"))
    )
    joined = skew_join(talks.select("*", join_key), nearest_by_day, "place")
    return joined.select(
        *talks.drop("likeness").columns, F.inline(F.array_compact("nearest"))
    )


def _fit_confidence_model(train_examples: DataFrame) -> Column:
    """Fit the model and return its match probability as a column expression over ``evidence``."""
    if not train_examples.agg(F.min("label") < F.max("label")).first()[0]:
        return F.col("score")
    vectorized = train_examples.withColumn(
        "features", array_to_vector(F.col("evidence"))
    )
    bounds = DenseMatrix(1, len(_COEFFICIENT_LOWER_BOUNDS), _COEFFICIENT_LOWER_BOUNDS)
    model = LogisticRegression(
        regParam=REGULARIZATION, maxIter=ITERATIONS, lowerBoundsOnCoefficients=bounds
    ).fit(vectorized)
    terms = [
        F.col("evidence")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    ]
    return 1 / (1 + F.exp(-(model.intercept + sum(terms))))
