import numpy as np
import pytest

from lectern import jobs
from lectern.operators.cosine import find_nearest_by_cosine
from tests.comparing import collect_sorted_rows


def test_text_watch_next_does_not_shuffle_talk_pairs(
    spark, large_sample_dir, shuffled_mb
):
    assert jobs.text_watch_next(spark, large_sample_dir).collect()
    assert shuffled_mb() < 35


@pytest.mark.parametrize("quality", [1, 0.7])
def test_nearest_neighbors_across_many_groups_and_blocks(spark, configured, quality):
    rng = np.random.default_rng(1)
    dense = rng.random((300, 60)) * (
        rng.random((300, 60)) < 1 / np.arange(1, 61) ** 0.7
    )
    dense[200:220] = dense[0]
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    rows = [
        (f"{i:03}", i % 2 == 0, np.flatnonzero(row).tolist(), row[row > 0].tolist())
        for i, row in enumerate(dense)
    ]
    schema = "item string, seeks boolean, dimensions array<long>, weights array<double>"
    vectors = spark.createDataFrame([*rows, ("alone", True, [99], [1.0])], schema)
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = collect_sorted_rows(
            find_nearest_by_cosine(
                vectors, quality, 1, group_entries=700, block_bytes=2000
            )
        )
    similarities = dense @ dense.T * (1 - np.eye(len(dense)))
    assert [int(row[0]) for row in actual] == list(range(0, 300, 2))
    for item, neighbor, similarity in actual:
        assert similarity == pytest.approx(similarities[int(item), int(neighbor)])
        assert similarity >= quality * similarities[int(item)].max() - 1e-9
