from lectern.learning.matcher import build_candidate_features
from lectern.sources.tables import PLAYLIST_PAGES
from tests.comparing import collect_sorted_rows


def candidates(spark, talks, uploads):
    items = [
        {
            "snippet": {
                "title": title,
                "publishedAt": date,
                "resourceId": {"videoId": video_id},
            }
        }
        for video_id, title, date in uploads
    ]
    schema = "slug string, title string, speakers string, publishedAt string"
    pages = spark.createDataFrame([{"items": items}], PLAYLIST_PAGES.schema)
    return build_candidate_features(spark.createDataFrame(talks, schema), pages)


def test_same_series_titles_generate_all_pairs_without_shuffling_them(
    spark, shuffled_mb
):
    series = " ".join(f"word{i}" for i in range(12))
    talks = [
        (f"talk {n}", f"{series} a{n}", f"name{n}", "2020-01-01") for n in range(400)
    ]
    uploads = [(f"video {n}", f"{series} b{n}", "2020-01-02") for n in range(400)]
    assert candidates(spark, talks, uploads).count() == 400 * 400
    assert shuffled_mb() < 3


def test_candidates_are_unique_and_limited_to_nearest_uploads_per_title(spark):
    talks = [
        ("dated", "Tidal clocks", "Ann Lee", "2020-01-10"),
        ("undated", "Tidal clocks", None, None),
        ("one word", "Kelp", None, "2020-01-10"),
    ]
    dates = ["2020-01-01", "2020-01-09", "2020-01-10", "2020-01-10", "2020-01-11", None]
    uploads = [
        (f"v{i}", "Tidal clocks | Ann Lee", date) for i, date in enumerate(dates)
    ]
    uploads += [("k1", "Kelp", None), ("k2", "On kelp", None)]
    assert collect_sorted_rows(
        candidates(spark, talks, uploads).select("slug", "video_id", "score")
    ) == [
        ("dated", "v1", 1.0),
        ("dated", "v2", 1.0),
        ("dated", "v5", 1.0),
        ("one word", "k1", 1.0),
        ("one word", "k2", 1.0),
        ("undated", "v0", 1.0),
    ]
