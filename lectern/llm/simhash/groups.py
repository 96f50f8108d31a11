"""Compute SimHash fingerprints and group near-duplicate documents.

Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
forms a single shingle. Null or blank text has fingerprint zero and is matched like any other.
Fingerprints are deduplicated before indexing. Empty input produces an empty result, and other
columns do not affect grouping.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lectern.llm.arrays import (
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    iter_text_blocks,
)
from lectern.llm.corpus import (
    KEY_TYPE,
    document_key,
    rank_to_id,
    restore_columns,
    nest_extra_columns,
    select_texts,
)
from lectern.llm.simhash.gray_index import find_hamming_links
from lectern.llm.words import WHITESPACE_UNCASED, TokenizedTexts
from lectern.operators.components import connected_components
from lectern.operators.joins import skew_join
from lectern.operators.ranking import first_per_group
from lectern.sources.scratch import discard, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
# Eight one-byte counters are packed into each 64-bit integer.
_LOWEST_BIT_OF_BYTES = np.uint64(0x0101010101010101)
_COUNTER_LIMIT = 255


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, hexadecimal ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable in steps of at most ``max_distance`` bits.
    It is null only if every ID in the group is null. Duplicate rows get identical results.
    """
    members = _assign_components(documents, shingle_words, max_distance)
    return skew_join(members, _select_representatives(members), "component").select(
        rank_to_id(F.col("key.rank")).alias("doc_id"),
        _to_hex("fingerprint").alias("fingerprint"),
        rank_to_id(F.col("leader.rank")).alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the smallest ``doc_id`` per group, preserving all columns."""
    representatives = _select_representatives(
        _assign_components(documents, shingle_words, max_distance)
    ).select("leader.*")
    keyed = (
        nest_extra_columns(documents)
        .withColumn("key", document_key())
        .select("text", "others", "key.*")
    )
    # Only an inner join on plain columns reuses the shuffle from the deduplication step.
    deduplicated = first_per_group(
        keyed, representatives.columns, representatives.columns
    )
    return restore_columns(
        deduplicated.join(representatives, representatives.columns), documents
    )


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its XXH64 shingle hashes."""
    words = TokenizedTexts(texts, WHITESPACE_UNCASED)
    normalized, starts = words.single_spaced()
    shingle_sizes = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(shingle_sizes > 0, words.counts - shingle_sizes + 1, 0)
    first_word = concat_ranges(words.offsets[:-1], shingle_counts)
    stops = starts[first_word + shingle_sizes.repeat(shingle_counts)] - 1
    shingles = map(
        normalized.__getitem__,
        map(slice, memoryview(starts[first_word]), memoryview(stops)),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(first_word)
    )

    chunk_counts = -(-shingle_counts // _COUNTER_LIMIT)
    chunk_starts = (
        sizes_to_offsets(shingle_counts)[segment_ids(chunk_counts)]
        + concat_ranges(0, chunk_counts) * _COUNTER_LIMIT
    )
    partial_counts = np.zeros((len(chunk_starts) + 1, 8, 8), np.int64)
    for bit in range(8):
        packed_counts = np.add.reduceat(
            hashes >> bit & _LOWEST_BIT_OF_BYTES, chunk_starts
        )
        partial_counts[1:, :, bit] = (
            packed_counts.astype("<u8").view(np.uint8).reshape(-1, 8)
        )
    bit_counts = np.diff(
        partial_counts.reshape(-1, 64).cumsum(axis=0)[sizes_to_offsets(chunk_counts)],
        axis=0,
    )
    return np.packbits(
        2 * bit_counts > shingle_counts[:, None], bitorder="little"
    ).view("<i8")


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and connected ``component`` ID."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("Need shingle_words >= 1 and max_distance >= 0")

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            fingerprints = compute_fingerprints(block["text"], shingle_words)
            yield pa.record_batch(
                [block["key"], fingerprints], names=["key", "fingerprint"]
            )

    keyed = select_texts(documents).select(document_key().alias("key"), "text")
    fingerprinted = materialize(
        keyed.mapInArrow(fingerprint_batches, f"key {KEY_TYPE}, fingerprint long")
    )
    links = find_hamming_links(fingerprinted, max_distance)
    components = connected_components(
        links.selectExpr("string(source)", "string(target)")
    )
    discard(links)
    components = components.selectExpr(
        "bigint(node) AS fingerprint", "bigint(component)"
    )
    labelled = materialize(
        skew_join(fingerprinted, components, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
    )
    discard(fingerprinted)
    return labelled


def _select_representatives(members: DataFrame) -> DataFrame:
    return members.groupBy("component").agg(F.min("key").alias("leader"))


def _to_hex(col_name: str) -> Column:
    return F.lpad(F.lower(F.hex(col_name)), 16, "0")
