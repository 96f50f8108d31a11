"""Generate aligned candidate ranges for document pairs whose subsequences share enough min-hashes.

Windows are matched by signature. Each is joined only to the first occurrence of its signature, so
cost is linear in the number of copies, even for a passage found in a third of all documents. In a
large corpus, many shingles first occur in unrelated texts. If the first occurrences of a
subsequence's signatures disagree, it is *ambiguous*. It is then also joined to the earliest
subsequence matching all of its signatures, and to the earliest matching each two-hash band.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.arrays import (
    binary_array,
    splitmix64,
    segment_ids,
    concat_ranges,
    run_starts,
    iter_slices,
    iter_text_blocks,
)
from lectern.llm.corpus import KEY_TYPE
from lectern.llm.substrings.windows import (
    find_compact_windows,
    join_overlapping_intervals,
    tie_breakers,
)
from lectern.llm.words import ALPHANUMERIC_UNCASED, TokenizedTexts, shingle_hashes
from lectern.operators.joins import skew_join
from lectern.session import compute_num_partitions
from lectern.sources.scratch import discard, materialize

# Candidates are split at multiples of this many words to bound row size.
TILE_WORDS = 1024
# The low bits of a signature hold the index of its hash function.
_FUNCTION_MASK = 0xFF
# The ``place`` column packs a window's center and how far before it its subsequences can start.
_REACH_BITS = 16
_REACH_MASK = (1 << _REACH_BITS) - 1
_WINDOWS_PER_BLOCK = 100_000
# Minimum size in bytes of a word plus its separator.
_MIN_WORD_BYTES = 2
_WINDOW_DTYPE = np.dtype(
    [(name, "<i8") for name in ("signature", "place", "rank", "version")]
    + [(name, "?") for name in ("leads", "alone")]
)


@dataclass(frozen=True)
class Similarity:
    """Similarity criteria and MinHash settings for near-duplicate passage detection.

    Passages of ``words`` words are near-duplicates if their shingle sets have a Jaccard similarity
    of at least ``threshold``. They are compared if at least ``agreeing`` of their ``hashes``
    min-hashes match. The defaults give 99% recall at the threshold and 100% for exact duplicates.
    """

    words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 8
    agreeing: int = 4

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.words <= _REACH_MASK:
            raise ValueError(f"Need 1 <= shingle_words <= words <= {_REACH_MASK}")
        if not 1 <= self.agreeing <= self.hashes <= _FUNCTION_MASK:
            raise ValueError(f"Need 1 <= agreeing <= hashes <= {_FUNCTION_MASK}")
        if not 0 < self.threshold <= 1:
            raise ValueError("Need 0 < threshold <= 1")

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.words - self.shingle_words + 1

    @property
    def drift(self) -> int:
        """The maximum word offset that insertions or deletions cause between near-duplicates."""
        return int(self.width * (1 - self.threshold) / (1 + self.threshold))

    @property
    def multipliers(self) -> np.ndarray:
        """The odd multiplier that each hash function applies to a shingle hash."""
        return splitmix64(np.arange(1, self.hashes + 1, dtype=np.uint64)) | 1


def find_candidate_ranges(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Find ranges where document ``key`` may duplicate passages from an earlier ``source``.

    The passages start at word positions ``first`` through ``last``, offset by ``shift`` words in
    the source. A document can be its own source if the same min-hashes occur earlier in it.
    """
    windows = materialize(_find_repeated_windows(texts, similarity))
    center = F.shiftright("place", 2 * _REACH_BITS)
    matched_windows = with_first_occurrence(windows.withColumn("center", center))
    ranges = materialize(_interval_join(matched_windows, similarity))
    ambiguous = ranges.filter(F.col("source").isNull()).drop("source", "shift")
    matches = ranges.unionByName(with_first_occurrence(ambiguous))
    non_self_matches = matches.filter("key <> source OR shift <> 0")
    candidates = materialize(
        merge_ranges_by_tile(non_self_matches, "key", "source", "shift")
    )
    discard(windows, ranges)
    return candidates


def _find_repeated_windows(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the compact windows whose signature occurs more than once in the corpus.

    One representative window per signature and block (per task, for hot signatures) is partitioned
    by signature to be matched across blocks. The rest are known duplicates and are salted to avoid
    skew. Windows from duplicate rows are deduplicated in the process, so a document retains at
    most two copies of each.

    Windows are small and numerous, so they are shuffled as packed buffers, one per block and
    target partition. The partition count scales with text size to bound the windows per partition.
    """
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    max_windows = (
        2 * similarity.hashes * text_bytes / _MIN_WORD_BYTES / similarity.width
    )
    num_partitions = compute_num_partitions(texts.sparkSession, max_windows)

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_signatures = np.empty(0, np.int64)
        for rows in iter_text_blocks(batches):
            _, unique_indices = np.unique(
                rows["key"].field("version"), return_index=True
            )
            block = rows.take(np.sort(unique_indices))
            row_ids, signature, packed_position = _compute_window_signatures(
                TokenizedTexts(block["text"], ALPHANUMERIC_UNCASED), similarity
            )
            order = np.argsort(signature)
            is_representative, is_singleton = np.empty((2, len(order)), bool)
            is_run_start = run_starts(signature[order])
            is_representative[order] = is_run_start & ~np.isin(
                signature[order], hot_signatures
            )
            is_singleton[order] = is_representative[order] & np.roll(is_run_start, -1)
            hot_signatures = signature[~is_singleton]
            key = [
                block["key"].field(name).to_numpy()[row_ids]
                for name in ("rank", "version")
            ]
            yield _pack_windows_by_partition(
                [signature, packed_position, *key, is_representative, is_singleton],
                num_partitions,
            )

    return (
        texts.select("key", "text")
        # Sort so that a retried task salts the same windows regardless of input row order.
        .sortWithinPartitions("key.rank", "key.version")
        .mapInArrow(extract_windows, "task int, parcel binary")
        .repartitionById(num_partitions, "task")
        .mapInArrow(
            _filter_repeated_windows, f"key {KEY_TYPE}, signature long, place long"
        )
    )


def _pack_windows_by_partition(fields: list[np.ndarray], tasks: int) -> pa.RecordBatch:
    """Pack window fields into one buffer (``parcel``) per non-empty partition (``task``)."""
    signature, _, _, version, is_representative, _ = fields
    salted = np.where(is_representative, signature, signature ^ version)
    partition_ids = (splitmix64(salted.view(np.uint64)) % np.uint64(tasks)).astype(
        np.min_scalar_type(tasks)
    )
    order = np.argsort(partition_ids, kind="stable")
    windows = np.empty(len(order), _WINDOW_DTYPE)
    for name, values in zip(_WINDOW_DTYPE.names, fields):
        windows[name] = values[order]
    sizes = np.bincount(partition_ids)
    nonempty_ids = np.flatnonzero(sizes)
    buffers = binary_array(
        sizes[nonempty_ids] * _WINDOW_DTYPE.itemsize, windows.view(np.uint8)
    )
    return pa.record_batch({"task": nonempty_ids.astype(np.int32), "parcel": buffers})


def _filter_repeated_windows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield distinct windows that are known duplicates or share a signature in this partition."""
    payload = bytearray()
    for batch in batches:
        for buffer in batch["parcel"]:
            payload += buffer.as_py()
    windows = np.frombuffer(payload, _WINDOW_DTYPE)
    if not len(windows):
        return
    representatives = np.flatnonzero(windows["leads"])
    representatives = representatives[np.argsort(windows["signature"][representatives])]
    is_run_start = run_starts(windows["signature"][representatives])
    is_repeated = ~windows["alone"]
    is_repeated[representatives[~(is_run_start & np.roll(is_run_start, -1))]] = True
    names = ("place", "rank", "version", "signature")
    fields = np.stack([windows[name][is_repeated] for name in names])
    fields = fields[:, np.lexsort(fields)]
    packed_position, rank, version, signature = fields[
        :, np.any([*map(run_starts, fields)], axis=0)
    ]
    key = pa.StructArray.from_arrays([rank, version], ["rank", "version"])
    yield pa.record_batch(
        {"key": key, "signature": signature, "place": packed_position}
    )


def _compute_window_signatures(
    words: TokenizedTexts, similarity: Similarity
) -> np.ndarray:
    """Return window text indices, signatures and packed positions for all hashes, in text order."""
    shingles = shingle_hashes(words.hashes(), similarity.shingle_words)
    starts = words.offsets[:-1]
    sizes = words.counts - similarity.shingle_words + 1
    ties = tie_breakers(concat_ranges(0, words.counts))
    width = similarity.width
    windows_per_hash = []
    for hash_index, multiplier in enumerate(similarity.multipliers):
        text_ids, low, center, high = find_compact_windows(
            shingles * multiplier, ties, starts, sizes, width
        )
        signature = (
            shingles.view(np.int64)[starts[text_ids] + center] & ~_FUNCTION_MASK
            | hash_index
        )
        max_offset = np.minimum(center - low, width - 1)
        min_offset = np.maximum(center + width - high, 0)
        packed_position = (
            center << _REACH_BITS | max_offset
        ) << _REACH_BITS | min_offset
        windows_per_hash.append(np.stack([text_ids, signature, packed_position]))
    windows = np.concatenate(windows_per_hash, axis=1)
    return windows.take(np.argsort(windows[0], kind="stable"), axis=1)


def with_first_occurrence(df: DataFrame) -> DataFrame:
    """Add the ``source`` where each ``signature`` first occurs, and the ``shift`` to its center."""
    first_occurrences = df.groupBy("signature").agg(
        F.min(F.struct("key", "center")).alias("holder")
    )
    new_cols = {
        "source": F.col("holder.key"),
        "shift": F.col("holder.center") - F.col("center"),
    }
    return (
        skew_join(df, first_occurrences, "signature")
        .withColumns(new_cols)
        .drop("holder")
    )


def _interval_join(windows: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ranges where enough hashes agree on a ``source``, and ambiguous ones with it null."""

    def join_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["windows"].value_lengths().to_numpy()
            for row_slice in iter_slices(sizes, _WINDOWS_PER_BLOCK):
                yield _build_range_batch(
                    batch[row_slice], segment_ids(sizes[row_slice]), similarity
                )

    window = F.struct("signature", "place", "source", "shift")
    windows_by_document = windows.groupBy("key").agg(
        F.collect_list(window).alias("windows")
    )
    ranges = windows_by_document.mapInArrow(
        join_batches,
        f"key {KEY_TYPE}, source {KEY_TYPE}, shift long, signature long, center long, "
        "first long, last long",
    )
    return merge_ranges_by_tile(ranges, "key", "source", "shift", "signature", "center")


def _build_range_batch(
    block: pa.RecordBatch, row_ids: np.ndarray, similarity: Similarity
) -> pa.RecordBatch:
    windows = block["windows"].flatten()
    signature, packed_position, shift = (
        windows.field(n).to_numpy() for n in ("signature", "place", "shift")
    )
    center = packed_position >> 2 * _REACH_BITS
    first = center - (packed_position >> _REACH_BITS & _REACH_MASK)
    last = center - (packed_position & _REACH_MASK)
    overlaps = join_overlapping_intervals(
        signature & _FUNCTION_MASK,
        row_ids << 32 | first,
        row_ids << 32 | last,
        similarity.hashes,
    )
    overlaps = overlaps[:, (overlaps >= 0).sum(axis=0) >= similarity.agreeing]
    is_present = overlaps >= 0
    source_versions = windows.field("source").field("version").to_numpy()
    sources = source_versions[overlaps]
    votes = sum(
        (sources == source) & has_vote for source, has_vote in zip(sources, is_present)
    )
    matched = np.flatnonzero(
        np.bincount(overlaps[is_present & (votes >= similarity.agreeing)])
    )

    reference = overlaps.max(axis=0)
    is_mismatch = (sources != source_versions[reference]) | (
        shift[overlaps] != shift[reference]
    )
    ambiguous = overlaps[:, (is_present & is_mismatch).any(axis=0)]
    matched_ranges = np.stack(
        [matched, signature[matched], first[matched], last[matched]]
    )
    selected, range_signature, first, last = np.hstack(
        [matched_ranges, *_iter_bands(ambiguous, signature, first, last)]
    )
    is_ambiguous = np.arange(len(selected)) >= len(matched)
    return pa.record_batch(
        {
            "key": block["key"].take(row_ids[selected]),
            "source": windows.field("source").take(
                pa.array(selected, mask=is_ambiguous)
            ),
            "shift": pa.array(shift[selected], mask=is_ambiguous),
            "signature": pa.array(range_signature, mask=~is_ambiguous),
            "center": pa.array(center[selected], mask=~is_ambiguous),
            "first": first,
            "last": last,
        }
    )


def _iter_bands(
    overlaps: np.ndarray, signature: np.ndarray, first: np.ndarray, last: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each complete band's first window, combined signature and interval intersection."""
    pairs = [overlaps[start : start + 2] for start in range(0, len(overlaps) - 1, 2)]
    for band in [*pairs, overlaps]:
        is_run_start = np.any([run_starts(windows) for windows in band], axis=0)
        band = band[:, is_run_start & (band >= 0).all(axis=0)]
        band_signature = np.bitwise_xor.reduce(
            splitmix64(signature.view(np.uint64)[band])
        ).view(np.int64)
        yield np.stack(
            [band[0], band_signature, first[band].max(axis=0), last[band].min(axis=0)]
        )


def merge_ranges_by_tile(ranges: DataFrame, *keys: str) -> DataFrame:
    """Merge ranges that have the same keys and start in the same tile."""
    tile = F.floor(F.col("first") / TILE_WORDS).alias("tile")
    bounds = [F.min("first").alias("first"), F.max("last").alias("last")]
    return ranges.groupBy(*keys, tile).agg(*bounds).drop("tile")
