"""Compare profiles that share a rare token in memory, without materializing all pairs as rows."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.operators.blocks import coalesce_batches

BLOCK_BYTES = 4 * 2**20
# Approximate number of counts a task holds in memory at once, one per (query token, candidate).
CELLS_PER_CHUNK = 2**22

CANDIDATE_PAIR_SCHEMA = (
    "a_profile long, a_size int, b_items array<long>, b_size int, shared long"
)


def match_by_rare_tokens(
    profiles: DataFrame,
    min_overlap: Column,
    num_matches: int,
    jaccard: bool,
    tasks: int,
) -> DataFrame:
    """Return the top ``num_matches`` candidates for each query and each of its rare tokens.

    The result has ``CANDIDATE_PAIR_SCHEMA``. A token is skipped if fewer than ``min_overlap``
    tokens remain from its position on, since it cannot be the rarest in an overlap of that size.
    """

    def match_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_key_aligned_blocks(batches):
            for query_rows, candidate_rows, overlaps in _select_top_candidates(
                block, num_matches, jaccard
            ):
                queries = block.select(["profile", "size"]).take(query_rows)
                candidates = block.select(["items", "size"]).take(candidate_rows)
                column_names = ["a_profile", "a_size", "b_items", "b_size", "shared"]
                yield from pa.table(
                    [*queries.columns, *candidates.columns, overlaps], column_names
                ).to_batches()

    required_overlap = F.greatest(min_overlap, F.lit(1)).cast("int")
    prefix_length = F.size("codes") - F.greatest("common", required_overlap - 1)
    postings = profiles.filter(prefix_length > 0).select(
        F.explode(F.slice("codes", 1, F.greatest(prefix_length, F.lit(0)))).alias(
            "key"
        ),
        *["profile", "items", "size", "codes", "seeks"],
        (F.col("offered") & (F.size("items") > 0)).alias("offered"),
        F.when(F.col("repeats"), F.col("times")).alias("repeats"),
    )
    return (
        postings.repartition(tasks, "key")
        .sortWithinPartitions("key")
        .withColumns(
            {
                "need": required_overlap,
                "first": F.coalesce(F.get("items", 0), F.lit(-1)),
            }
        )
        .mapInArrow(match_partition, CANDIDATE_PAIR_SCHEMA)
    )


def _iter_key_aligned_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by key into blocks so that no key spans two blocks."""
    carryover = []
    for block in coalesce_batches(batches, BLOCK_BYTES):
        block = pa.concat_tables([*carryover, block]).combine_chunks()
        keys = block["key"].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start:
            yield block.slice(0, last_key_start)
        carryover = [block.slice(last_key_start)]
    yield from carryover


def _select_top_candidates(
    block: pa.Table, num_matches: int, jaccard: bool
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (query rows, candidate rows, overlaps) for each query's top matches within its key."""
    key, first_item, size, min_overlap, is_query, is_candidate = (
        block[name].to_numpy()
        for name in ("key", "first", "size", "need", "seeks", "offered")
    )
    key = np.unique(key, return_inverse=True)[1]
    # Assign slots to each key's candidates in tie-break order.
    candidates = np.flatnonzero(is_candidate)
    candidates = candidates[np.lexsort((first_item[candidates], key[candidates]))]
    candidate_counts = np.bincount(key[candidates], minlength=key[-1] + 1)
    key_offsets = np.cumsum(candidate_counts) - candidate_counts
    slot = np.full(len(key), -1)
    slot[candidates] = np.arange(len(candidates)) - key_offsets[key[candidates]]
    # An item with several token lists can occupy several ranks but counts as only one match.
    is_duplicate = (
        (np.diff(key[candidates]) == 0)
        & (np.diff(first_item[candidates]) == 0)
        & (num_matches > 1)
    )
    rank_limits = num_matches + np.bincount(
        key[candidates[1:][is_duplicate]], minlength=len(candidate_counts)
    )

    for rows, overlaps in _count_shared_tokens(
        block, key, slot, np.where(is_query, candidate_counts[key], 0)
    ):
        has_match = overlaps.max(axis=1) >= min_overlap[rows]
        rows = rows[has_match]
        overlaps = overlaps[has_match]
        if jaccard:
            unique_keys, key_indices = np.unique(key[rows], return_inverse=True)
            slots = key_offsets[unique_keys, None] + np.arange(overlaps.shape[1])
            candidate_sizes = size[candidates.take(slots, mode="clip")][key_indices]
            scores = overlaps / np.maximum(
                size[rows, None] + candidate_sizes - overlaps, 1
            )
        else:
            scores = overlaps.copy()
        for rank in range(
            min(rank_limits[key[rows]].max(initial=0), overlaps.shape[1])
        ):
            best = np.arange(len(rows)), scores.argmax(axis=1)
            is_valid = (
                (scores[best] > 0)
                & (overlaps[best] >= min_overlap[rows])
                & (rank < rank_limits[key[rows]])
            )
            matched_rows = candidates[(key_offsets[key[rows]] + best[1])[is_valid]]
            yield rows[is_valid], matched_rows, overlaps[best][is_valid].astype(
                np.int64
            )
            scores[best] = 0


def _count_shared_tokens(
    block: pa.Table, key: np.ndarray, slot: np.ndarray, candidate_counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of query rows, each with a (row, candidate slot) matrix of overlap counts."""
    lengths = pc.list_value_length(block["codes"]).to_numpy().astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    entry_rows = np.repeat(np.arange(len(key)), lengths)
    term_freqs = np.ones(len(entry_rows), np.int64)
    term_freqs[block["repeats"].is_valid().to_numpy()[entry_rows]] = pc.list_flatten(
        block["repeats"]
    )
    term_freqs = term_freqs.astype(
        np.min_scalar_type(np.add.reduceat(term_freqs, starts).max() * term_freqs.max())
    )
    # A term is a (key, token) pair. Its postings are the candidate entries that contain it.
    token_ids = _dictionary_encode(pc.list_flatten(block["codes"]).combine_chunks())
    term_ids = _dictionary_encode(
        pa.array(key[entry_rows] * len(token_ids) + token_ids)
    )
    postings = np.flatnonzero(slot[entry_rows] >= 0)
    postings = postings[np.argsort(term_ids[postings])]
    doc_freqs = np.bincount(term_ids[postings], minlength=term_ids.max() + 1)
    posting_offsets = np.cumsum(doc_freqs) - doc_freqs
    posting_slots = slot[entry_rows[postings]]
    posting_weights = term_freqs[postings]

    for rows in _chunk_rows(candidate_counts, lengths):
        query_entries = _concat_ranges(starts[rows], lengths[rows])
        terms, term_indices = np.unique(term_ids[query_entries], return_inverse=True)
        posting_indices = _concat_ranges(posting_offsets[terms], doc_freqs[terms])
        term_matrix = np.zeros(
            (len(terms), candidate_counts[rows].max()), term_freqs.dtype
        )
        term_matrix[
            np.repeat(np.arange(len(terms)), doc_freqs[terms]),
            posting_slots[posting_indices],
        ] = posting_weights[posting_indices]
        overlaps = np.zeros((len(rows), term_matrix.shape[1]), term_freqs.dtype)
        ends = np.cumsum(lengths[rows])
        cursors = ends - lengths[rows]
        while len(cursors):
            overlaps[: len(cursors)] += (
                term_matrix[term_indices[cursors]]
                * term_freqs[query_entries[cursors], None]
            )
            cursors = cursors[cursors + 1 < ends[: len(cursors)]] + 1
        yield rows, overlaps


def _chunk_rows(
    candidate_counts: np.ndarray, lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the rows that have candidates, in chunks of about ``CELLS_PER_CHUNK`` cells.

    Rows in a chunk have similar candidate counts and are sorted by descending length.
    """
    magnitudes = np.frexp(candidate_counts)[1]
    for magnitude in np.unique(magnitudes[candidate_counts > 0]):
        bucket_rows = np.flatnonzero(magnitudes == magnitude)
        chunk_ids = (
            np.cumsum(candidate_counts[bucket_rows] * lengths[bucket_rows])
            // CELLS_PER_CHUNK
        )
        for rows in np.split(bucket_rows, np.flatnonzero(np.diff(chunk_ids)) + 1):
            yield rows[np.argsort(-lengths[rows], kind="stable")]


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy()


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )
