"""Merge spans of hashed words into passages."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from lectern.llm.arrays import merge_spans

WORD_DTYPE = np.dtype("<u4")
WORDS_PER_BLOCK = 100_000


def spans_to_passages(
    spans: pa.StructArray, min_words: int
) -> Iterator[tuple[int, int, int]]:
    """Merge sorted spans into passages of at least ``min_words`` words.

    Returns the first span's index and the start and stop word offsets of each passage. Length is
    measured from ``match_start`` to ``match_stop``, which includes matching words separated from
    the shared shingles by an edit near either end.
    """
    starts = spans.field("start").to_numpy()
    first_idx, stops = merge_spans(starts, spans.field("stop").to_numpy())
    match_starts = np.minimum.reduceat(spans.field("match_start").to_numpy(), first_idx)
    match_stops = np.maximum.reduceat(spans.field("match_stop").to_numpy(), first_idx)
    is_long_enough = match_stops - match_starts >= min_words
    return zip(
        *[
            values[is_long_enough].tolist()
            for values in (first_idx, starts[first_idx], stops)
        ]
    )
