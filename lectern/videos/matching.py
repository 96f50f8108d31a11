"""Talk-to-video matching: coverage, conflict resolution, quality checks and match candidates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.text import words
from lectern.operators.joins import skew_join
from lectern.operators.overlap import best_partners
from lectern.sources.inputs import read_input, read_inputs
from lectern.sources.tables import PLAYLIST_PAGES, TALKS, VIDEO_MATCHES
from lectern.videos.playlists import explode_uploads

MIN_SIMILARITY = 0.6
LOW_SIMILARITY_THRESHOLD = 0.3


def compute_coverage(matches: DataFrame) -> DataFrame:
    """Return the total match record count, and the count and fraction without a video."""
    total = F.count("*")
    unmatched = F.count_if(F.col("yt_id").isNull())
    return matches.agg(
        total.alias("total"),
        unmatched.alias("unmatched"),
        F.try_divide(unmatched, total).alias("unmatched_share"),
    )


def flag_mutual_best_matches(matches: DataFrame) -> DataFrame:
    """Flag each talk-video pair as ``kept`` if it ranks first for both the talk and the video."""
    score = F.col("score")
    pairs = (
        matches.dropna(subset=["slug", "yt_id"])
        .groupBy("slug", "yt_id")
        .agg(F.max(F.when(~F.isnan(score), score)).alias("score"))
    )

    def pick_best_match(id_col: str) -> Column:
        return F.min_by(id_col, F.struct(score.isNull(), -score, id_col))

    per_talk = pairs.groupBy("slug").agg(
        F.count("*").alias("videos_for_slug"),
        pick_best_match("yt_id").alias("best_video"),
    )
    per_video = pairs.groupBy("yt_id").agg(
        F.count("*").alias("slugs_for_video"),
        pick_best_match("slug").alias("best_slug"),
    )
    is_mutual_best = (F.col("best_video") == F.col("yt_id")) & (
        F.col("best_slug") == F.col("slug")
    )
    return skew_join(skew_join(pairs, per_talk, "slug"), per_video, "yt_id").select(
        "slug",
        "yt_id",
        "score",
        "videos_for_slug",
        "slugs_for_video",
        is_mutual_best.alias("kept"),
    )


def find_low_similarity_matches(
    talks: DataFrame, matches: DataFrame, below: float = LOW_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find matches whose video title has low Jaccard similarity to the talk title and speakers."""
    talk_words = words("title", "speakers")
    video_words = words("yt_title")
    similarity = F.try_divide(
        F.size(F.array_intersect(talk_words, video_words)),
        F.size(F.array_union(talk_words, video_words)),
    )
    titled_matches = matches.select("slug", "yt_id", "yt_title").dropna().distinct()
    return (
        skew_join(titled_matches, talks, "slug")
        .select("slug", "yt_id", "title", "yt_title", similarity.alias("similarity"))
        .filter(F.col("similarity") < below)
    )


def propose_matches(
    talks: DataFrame,
    matches: DataFrame,
    pages: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return the most similar unmatched upload for each talk without a video.

    The score is the Jaccard similarity between the words in the upload's title and the words in
    the talk's title and speakers.
    """
    matched = matches.dropna(subset=["yt_id"]).select(
        "slug", F.col("yt_id").alias("video_id")
    )
    unmatched_talks = talks.join(matched.select("slug").distinct(), "slug", "left_anti")
    uploads = explode_uploads(pages).select("video_id", "title")
    candidates = skew_join(
        uploads, matched.select("video_id").distinct(), "video_id", "left_anti"
    )
    best_matches = best_partners(
        _build_word_sets(unmatched_talks, "slug", "title", "speakers"),
        among=_build_word_sets(candidates.distinct(), "video_id", "title"),
        jaccard=True,
        min_similarity=min_similarity,
    )
    return best_matches.select("item", "partner", "score").toDF(
        "slug", "video_id", "similarity"
    )


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many talks the matcher found no video for."""
    return compute_coverage(read_input(spark, data_dir, VIDEO_MATCHES))


def resolve_match_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve conflicting matches so that each talk and each video is kept at most once."""
    return flag_mutual_best_matches(read_input(spark, data_dir, VIDEO_MATCHES))


def doubtful_matches(
    spark: SparkSession, data_dir: str, below: float = LOW_SIMILARITY_THRESHOLD
) -> DataFrame:
    """List likely false matches, which would attribute views to the wrong talk."""
    return find_low_similarity_matches(
        *read_inputs(spark, data_dir, TALKS, VIDEO_MATCHES), below
    )


def match_candidates(
    spark: SparkSession, data_dir: str, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Suggest an unmatched upload for each talk without a video, based on word overlap."""
    talks, matches, pages = read_inputs(
        spark, data_dir, TALKS, VIDEO_MATCHES, PLAYLIST_PAGES
    )
    return propose_matches(talks, matches, pages, min_similarity)


def _build_word_sets(df: DataFrame, key_col: str, *text_cols: str) -> DataFrame:
    """Return each row's key as ``item`` and the distinct words of its text as ``tokens``."""
    return df.select(
        F.col(key_col).alias("item"),
        F.array_distinct(words(*text_cols)).alias("tokens"),
    )
