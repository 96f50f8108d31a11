import pyarrow as pa
from pyspark.sql import functions as F

from lectern import jobs
from lectern.operators.overlap import holders, keys
from lectern.recommend.tags import recommend_from_candidates, recommend_by_tags
from tests.comparing import collect_sorted_rows


def test_refresh_does_not_copy_slugs_to_each_candidate_pair(
    spark, large_sample_dir, shuffled_mb
):
    assert jobs.refresh_watch_next(spark, large_sample_dir).collect()
    assert shuffled_mb() < 45


def test_talks_sharing_rare_tag_are_not_shuffled_as_pairs(spark, shuffled_mb):
    """Each talk shares one tag with each of 120 others: its row, column and diagonals in a grid."""
    grid = F.floor(F.col("id") / 961)
    x = F.col("id") % 31
    y = F.floor(F.col("id") / 31) % 31
    lines = enumerate([x, y, (x + y) % 31, (x + 2 * y) % 31])
    tags = F.array(
        *[F.concat_ws(" ", grid, F.lit(direction), line) for direction, line in lines]
    )
    talks = (
        spark.range(9610)
        .select(F.format_string("%04d", "id"), tags)
        .toDF("slug", "tags")
    )
    assert [row.score for row in recommend_by_tags(talks).collect()] == [1] * 9610
    assert shuffled_mb() < 9


def test_tag_with_few_candidates_and_many_queries_gives_same_recommendations(
    spark, monkeypatch
):
    monkeypatch.setattr(keys, "RARE_SEEKERS", 2)
    rows = [
        ("a", ["x", "y"]),
        ("b", ["y"]),
        ("c", ["x", "x"]),
        ("d", ["x", "z"]),
        ("e", ["z"]),
    ]
    talks = spark.createDataFrame(rows, "slug string, tags array<string>")
    actual = recommend_from_candidates(talks, talks.filter("slug IN ('a', 'b', 'e')"))
    assert collect_sorted_rows(actual) == [
        ("a", "b", 1),
        ("b", "a", 1),
        ("c", "a", 2),
        ("d", "a", 1),
    ]


def test_scores_do_not_overflow_with_many_duplicate_tags(spark):
    rows = [("a", ["x"] * 300), ("b", ["x"] * 300), ("c", ["x"])]
    actual = recommend_by_tags(
        spark.createDataFrame(rows, "slug string, tags array<string>")
    )
    assert collect_sorted_rows(actual) == [
        ("a", "b", 90_000),
        ("b", "a", 90_000),
        ("c", "a", 300),
    ]


def test_rows_with_same_key_stay_in_one_block(monkeypatch):
    monkeypatch.setattr(holders, "BLOCK_BYTES", 1)
    batches = [
        pa.record_batch({"key": values}) for values in ([1, 2], [2, 2], [2, 3], [4])
    ]
    blocks = [
        block["key"].to_pylist() for block in holders._iter_key_aligned_blocks(batches)
    ]
    assert blocks == [[1], [2, 2, 2, 2], [3], [4]]
