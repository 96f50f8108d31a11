"""Cosine nearest-neighbour search over sparse vectors, without materializing pairs.

Queries are hash-partitioned into groups of bounded size, and candidates into slices. Each task
holds one group in memory and streams one slice block by block, keeping only the best match so far
for each query.

Within a block, a query probes its dimensions from rarest to most common. Its *suffix norm* at a
dimension is the norm of the vector from that dimension on, an upper bound on what those dimensions
can add to any score. Probing stops once the suffix norm is too small to beat the current best. A
candidate is scored in full only if its partial dot product plus the product of the two suffix norms
could still rank it first.
"""

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.operators.blocks import coalesce_batches
from lectern.operators.ranking import first_per_group

GROUP_ENTRIES = 4_000_000
BLOCK_BYTES = 32 * 2**20
TASKS_PER_CORE = 2
# Round similarities before comparing so that ties do not depend on floating-point summation order.
_ROUNDING_DIGITS = 12
_EPSILON = 1e-9


def find_nearest_by_cosine(
    vectors: DataFrame,
    approx_ratio: float,
    probe_depth: int,
    group_entries: int = GROUP_ENTRIES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the nearest neighbour (``partner``) and its ``similarity`` for each query ``item``.

    Queries are the rows where ``seeks`` is true; those that share no dimension with another item
    are omitted. Vectors must have unit norm and are stored as two parallel arrays: distinct integer
    ``dimensions`` and positive ``weights``.

    The returned similarity is at least ``approx_ratio`` times the item's true best. Each search is
    seeded with the ``probe_depth`` highest-weight postings of each dimension, a tuning parameter
    that does not affect this guarantee.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries_by_cell = {}
        for turn, turn_batches in groupby(
            _split_batches_by_turn(batches), key=lambda batch: batch["turn"][0].as_py()
        ):
            cell, is_candidate = divmod(turn, 2)
            if not is_candidate:
                queries_by_cell = {
                    cell: _SparseVectors(pa.Table.from_batches(turn_batches))
                }
            elif cell in queries_by_cell:
                yield _find_best_neighbours(
                    queries_by_cell[cell],
                    coalesce_batches(turn_batches, block_bytes),
                    approx_ratio,
                    probe_depth,
                )

    num_query_entries = vectors.filter("seeks").agg(F.sum(F.size("weights"))).first()[0]
    num_groups = math.ceil((num_query_entries or 1) / group_entries)
    num_slices = TASKS_PER_CORE * vectors.sparkSession.sparkContext.defaultParallelism

    def replicate_to_cells(df: DataFrame, is_candidate: int) -> DataFrame:
        axis_sizes = {"group": num_groups, "slice": num_slices}
        hash_axis, replicated_axis = (
            ("slice", "group") if is_candidate else ("group", "slice")
        )
        return (
            df.withColumn(
                hash_axis, F.pmod(F.hash("item"), F.lit(axis_sizes[hash_axis]))
            )
            .withColumn(
                replicated_axis,
                F.explode(F.sequence(F.lit(0), F.lit(axis_sizes[replicated_axis] - 1))),
            )
            .withColumn("cell", F.col("group") * num_slices + F.col("slice"))
            .withColumn("turn", 2 * F.col("cell") + is_candidate)
            .select("cell", "turn", "item", "dimensions", "weights")
        )

    matches = (
        replicate_to_cells(vectors.filter("seeks"), 0)
        .union(replicate_to_cells(vectors, 1))
        .repartitionById(num_groups * num_slices, "cell")
        .sortWithinPartitions("turn", "item")
        .mapInArrow(search_partition, "item string, partner string, similarity double")
    )
    return first_per_group(
        matches, ["item"], [F.round("similarity", _ROUNDING_DIGITS).desc(), "partner"]
    )


def _split_batches_by_turn(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, starts, sizes = np.unique(
            batch["turn"], return_index=True, return_counts=True
        )
        yield from map(batch.slice, starts, sizes)


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` into one array."""
    return np.arange(sizes.sum()) + (starts + sizes - sizes.cumsum()).repeat(sizes)


class _SparseVectors:
    """Sparse vectors from an Arrow table, stored in flat CSR-style arrays."""

    def __init__(self, table: pa.Table):
        dimensions, weights = (
            table[name].combine_chunks() for name in ("dimensions", "weights")
        )
        self.items = table["item"].to_pylist()
        self.sizes = weights.value_lengths().to_numpy().astype(np.int64)
        self.starts = self.sizes.cumsum() - self.sizes
        self.dimensions = dimensions.flatten().to_numpy()
        self.weights = weights.flatten().to_numpy()


class _InvertedIndex(_SparseVectors):
    """A block of candidate vectors sorted by item, with a posting list for each dimension."""

    def __init__(self, table: pa.Table):
        super().__init__(table)
        self.known, self.codes, self.counts = np.unique(
            self.dimensions, return_inverse=True, return_counts=True
        )
        self.row_of = {item: row for row, item in enumerate(self.items)}
        entry_rows = np.arange(len(table)).repeat(self.sizes)
        posting_order = np.argsort(self.codes - self.weights / 2)
        self.holders, self.held = entry_rows[posting_order], self.weights[posting_order]
        self.firsts = self.counts.cumsum() - self.counts
        # A candidate's suffix norm at a level covers dimensions with at least 2 ** level postings.
        self.levels = np.log2(self.counts).astype(np.int64)
        squared_norms = np.zeros((self.levels.max() + 1, len(table)))
        np.add.at(squared_norms, (self.levels[self.codes], entry_rows), self.weights**2)
        self.rests = np.sqrt(squared_norms[::-1].cumsum(axis=0))[::-1]
        self.sums, self.query = np.zeros(len(table)), np.zeros(len(self.known))

    def nearest(
        self,
        item: str,
        codes: np.ndarray,
        weights: np.ndarray,
        threshold: float,
        approx_ratio: float,
        probe_depth: int,
    ) -> tuple[float, str | None]:
        """Return the best similarity found and its item, or ``(0.0, None)`` if there is none.

        Candidates that cannot reach ``threshold`` are pruned.
        """
        rarest_first = self.counts[codes].argsort(kind="stable")
        codes = codes[rarest_first]
        weights = weights[rarest_first]
        candidates = np.empty(0, np.int64)
        if not threshold:
            # Read one extra posting, since the list may contain the query item itself.
            rows, dot_products = self._gathered(item, codes, weights, 1 + probe_depth)
            if dot_products.max() <= 0:
                return 0.0, None
            candidates = rows[[dot_products.argmax()]]
            threshold = self._cosines(candidates, codes, weights)[0]

        suffix_norms = np.sqrt((weights[::-1] ** 2).cumsum())[::-1]
        if prefix_length := np.count_nonzero(
            suffix_norms > threshold / approx_ratio - _EPSILON
        ) or int(suffix_norms[0] > threshold):
            rows, dot_products = self._gathered(
                item, codes[:prefix_length], weights[:prefix_length], len(self.items)
            )
            threshold = max(threshold, dot_products.max())
            if prefix_length < len(codes):
                dot_products += (
                    suffix_norms[prefix_length]
                    * self.rests[self.levels[codes[prefix_length]]][rows]
                )
            candidates = np.union1d(
                candidates, rows[dot_products > threshold - _EPSILON]
            )
        if not len(candidates):
            return 0.0, None
        similarities = self._cosines(candidates, codes, weights)
        best_index = similarities.round(_ROUNDING_DIGITS).argmax()
        return float(similarities[best_index]), self.items[candidates[best_index]]

    def _gathered(
        self, item: str, codes: np.ndarray, weights: np.ndarray, max_postings: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows and partial dot products from each dimension's first ``max_postings``."""
        sizes = np.minimum(self.counts[codes], max_postings)
        positions = _concat_ranges(self.firsts[codes], sizes)
        rows = self.holders[positions]
        self.sums[rows] = 0
        if item in self.row_of:
            self.sums[self.row_of[item]] = -np.inf
        np.add.at(self.sums, rows, self.held[positions] * weights.repeat(sizes))
        return rows, self.sums[rows]

    def _cosines(
        self, rows: np.ndarray, codes: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        sizes = self.sizes[rows]
        positions = _concat_ranges(self.starts[rows], sizes)
        self.query[codes] = weights
        products = self.query[self.codes[positions]] * self.weights[positions]
        self.query[codes] = 0
        return np.add.reduceat(products, sizes.cumsum() - sizes)


def _find_best_neighbours(
    queries: _SparseVectors,
    blocks: Iterator[pa.Table],
    approx_ratio: float,
    probe_depth: int,
) -> pa.RecordBatch:
    """Return each query's best match across all blocks, keeping the first in case of a tie."""
    best_scores = [0.0] * len(queries.items)
    best_matches = [None] * len(queries.items)
    query_dimensions, inverse_indices = np.unique(
        queries.dimensions, return_inverse=True
    )
    for block in blocks:
        index = _InvertedIndex(block)
        codes = np.minimum(
            index.known.searchsorted(query_dimensions), len(index.known) - 1
        )[inverse_indices]
        is_indexed = index.known[codes] == queries.dimensions
        codes = codes[is_indexed]
        weights = queries.weights[is_indexed]
        offsets = [0, *is_indexed.cumsum()[queries.starts + queries.sizes - 1]]
        for row in np.flatnonzero(np.diff(offsets)):
            row_slice = slice(offsets[row], offsets[row + 1])
            score, neighbour = index.nearest(
                queries.items[row],
                codes[row_slice],
                weights[row_slice],
                best_scores[row],
                approx_ratio,
                probe_depth,
            )
            if not best_scores[row] or round(score, _ROUNDING_DIGITS) > round(
                best_scores[row], _ROUNDING_DIGITS
            ):
                best_scores[row], best_matches[row] = score, neighbour
        del index
    columns = [
        pa.array(queries.items, pa.string()),
        pa.array(best_matches, pa.string()),
        best_scores,
    ]
    matches = pa.record_batch(columns, names=["item", "partner", "similarity"])
    return matches.filter(np.array(best_scores) > 0)
