"""Match residual passages, which their candidate sources did not eliminate, against each other.

The first document with a passage's min-hashes may quote only part of it or be too dissimilar.
All copies of the passage then remain, and this pass matches them to their earliest copy. Matching
on min-hash bands alone could find another partial quote, so passages are also matched on their
first and last shingles, which excludes shorter quotes, and on their full text, which matches only
exact duplicates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.arrays import (
    splitmix64,
    sizes_to_offsets,
    reduce_ranges,
    run_starts,
    iter_slices,
)
from lectern.llm.corpus import KEY_TYPE
from lectern.llm.substrings.candidates import (
    Similarity,
    merge_ranges_by_tile,
    with_first_occurrence,
)
from lectern.llm.substrings.spans import WORD_DTYPE, WORDS_PER_BLOCK, spans_to_passages
from lectern.llm.words import shingle_hashes
from lectern.operators.joins import skew_join
from lectern.sources.scratch import discard, materialize

_POSITION_MASK = np.uint64(2**32 - 1)


def find_residual_ranges(
    candidates: DataFrame,
    spans: DataFrame,
    word_hashes: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Find new candidate ranges for passages in ``candidates`` not fully removed by ``spans``."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_counts = batch["bytes"].to_numpy() // WORD_DTYPE.itemsize
            for row_slice in iter_slices(word_counts, WORDS_PER_BLOCK):
                yield _compute_residual_signatures(
                    batch[row_slice], word_counts[row_slice], similarity
                )

    checked_ranges = candidates.groupBy("key").agg(
        F.collect_set(F.struct("first", "last")).alias("tried")
    )
    words = word_hashes.select(
        F.col("holder").alias("key"), "hashes", F.length("hashes").alias("bytes")
    )
    documents = words.join(checked_ranges, "key").join(spans, "key", "left")
    schema = f"key {KEY_TYPE}, signature long, center long, first long, last long"
    signatures = materialize(documents.mapInArrow(compute_signatures, schema))
    is_shared = F.min("key.version") != F.max("key.version")
    shared_signatures = (
        signatures.groupBy("signature")
        .agg(is_shared.alias("is_shared"))
        .filter("is_shared")
    )
    shared_ranges = materialize(
        skew_join(signatures, shared_signatures, "signature", "left_semi")
    )
    discard(signatures)
    matches = with_first_occurrence(shared_ranges).filter("key <> source")
    ranges = materialize(merge_ranges_by_tile(matches, "key", "source", "shift"))
    discard(shared_ranges)
    return ranges


def _compute_residual_signatures(
    block: pa.RecordBatch, word_counts: np.ndarray, similarity: Similarity
) -> pa.RecordBatch:
    offsets = sizes_to_offsets(word_counts)
    is_residual = np.zeros(offsets[-1], bool)
    for row, (checked_ranges, spans) in enumerate(
        zip(block["tried"].to_pylist(), block["spans"])
    ):
        document_mask = is_residual[
            offsets[row] : offsets[row + 1] - similarity.words + 1
        ]
        for checked_range in checked_ranges:
            document_mask[checked_range["first"] : checked_range["last"] + 1] = True
        if spans.is_valid:
            for _, start, stop in spans_to_passages(spans.values, similarity.words):
                document_mask[start : max(start, stop - similarity.words + 1)] = False
    word_hashes = np.frombuffer(b"".join(block["hashes"].to_pylist()), WORD_DTYPE)
    shingles = shingle_hashes(word_hashes, similarity.shingle_words)
    signature, *positions = np.hstack(
        [*_iter_signatures(shingles, np.flatnonzero(is_residual), similarity)]
    )
    row = np.searchsorted(offsets, positions[0], "right") - 1
    return pa.record_batch(
        [
            block["key"].take(row),
            signature,
            *[position - offsets[row] for position in positions],
        ],
        names=["key", "signature", "center", "first", "last"],
    )


def _iter_signatures(
    shingles: np.ndarray, starts: np.ndarray, similarity: Similarity
) -> Iterator[np.ndarray]:
    """Yield the signature, center, and first and last start position for passages at ``starts``."""

    def hash_band(band_index: int, band: list[np.ndarray]) -> np.ndarray:
        follows_gap = run_starts(starts - np.arange(len(starts)))
        is_run_start = np.any([follows_gap, *map(run_starts, band)], axis=0)
        band_signature = np.full(is_run_start.sum(), band_index, np.uint64)
        for positions in band:
            band_signature = (
                splitmix64(band_signature) ^ shingles[positions[is_run_start]]
            )
        bounds = starts[is_run_start], starts[np.roll(is_run_start, -1)]
        return np.stack([band_signature.view(np.int64), band[0][is_run_start], *bounds])

    width, centers = similarity.width, []
    positions = np.arange(len(shingles), dtype=np.uint64)
    for multiplier in similarity.multipliers:
        keys = np.append(
            shingles * multiplier & ~_POSITION_MASK | positions, _POSITION_MASK
        )
        min_keys = reduce_ranges(np.minimum, keys, starts, starts + width)
        centers.append((min_keys & _POSITION_MASK).view(np.int64))
    pairs = [centers[i : i + 2] for i in range(0, len(centers) - 1, 2)]
    full_text_band = [
        starts + offset
        for offset in [*range(0, width - 1, similarity.shingle_words), width - 1]
    ]
    for band_index, band in enumerate(
        [*pairs, centers, [full_text_band[0], full_text_band[-1]], full_text_band]
    ):
        yield hash_band(band_index, band)
