import numpy as np
import pyarrow as pa

from lectern.llm.substrings.candidates import (
    _pack_windows_by_partition,
    _filter_repeated_windows,
)


def test_packs_windows_by_partition_and_keeps_only_repeated_windows():
    def make_batch(doc_rank, signatures):
        ranks = np.full(len(signatures), doc_rank)
        all_true = np.ones(len(signatures), bool)
        return _pack_windows_by_partition(
            [signatures, 7 * signatures, ranks, -ranks, all_true, signatures != 5],
            tasks=3,
        )

    packed_windows = pa.concat_batches(
        [make_batch(1, np.arange(1000)), make_batch(2, np.arange(998, 2000))]
    )
    assert len(packed_windows) == 6
    actual = [
        (row["key"]["rank"], row["key"]["version"], row["signature"], row["place"])
        for task in range(3)
        for batch in _filter_repeated_windows(
            [packed_windows.filter(packed_windows["task"].to_numpy() == task)]
        )
        for row in batch.to_pylist()
    ]
    repeated_windows = [(1, 5), (1, 998), (1, 999), (2, 998), (2, 999)]
    assert sorted(actual) == [
        (rank, -rank, signature, 7 * signature) for rank, signature in repeated_windows
    ]
