"""Pack documents into fixed-length sequences with the Sum-of-Squares bin packing algorithm.

Each chunk is assigned to the fill level that minimizes the sum, over all levels, of the squared
number of partially filled sequences (Csirik et al., "On the Sum-of-Squares algorithm for bin
packing", 2006). This keeps gaps of every size available, so that later chunks fit exactly. The
algorithm is online: each task encodes and packs its documents as a stream, and its only state is
the fill levels.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.arrays import (
    binary_array,
    list_array,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    iter_text_blocks,
)
from lectern.llm.corpus import document_key, select_texts
from lectern.llm.tokens import (
    fastest_encoder,
    get_or_create_per_worker,
    broadcast_vocabulary,
)

CAPACITY = 4096
_BLOCK_BYTES = 4 << 20
_SEQUENCE_BITS = 32
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)


class OpenSequences:
    """Tracks one task's partially filled sequences, indexed by fill level in tokens."""

    def __init__(self, capacity: int, first_sequence_id: int = 0):
        self._capacity = capacity
        self._counts = np.zeros(capacity + 1, np.int32)
        self._sequences: dict[int, list[int]] = defaultdict(list)
        self._next_sequence = first_sequence_id

    def place(self, size: int) -> tuple[int, int]:
        """Assign a chunk to a sequence and return the sequence id and the offset within it."""
        level = self._best_level(size)
        if level:
            sequence_id = self._sequences[level].pop()
            self._counts[level] -= 1
        else:
            sequence_id = self._next_sequence
            self._next_sequence += 1
        if level + size < self._capacity:
            self._sequences[level + size].append(sequence_id)
            self._counts[level + size] += 1
        return sequence_id, level

    def _best_level(self, size: int) -> int:
        """Return the fill level that minimizes the sum of squares; ties go to the highest."""
        max_level = self._capacity - size
        source_counts = self._counts[: max_level + 1]
        target_counts = self._counts[size:]
        delta = np.where(
            source_counts > 0,
            2 * (target_counts - source_counts + 1),
            np.iinfo(np.int32).max,
        )
        # Neither empty nor full sequences count towards the sum.
        delta[0] = 2 * target_counts[0] + 1
        delta[max_level] -= 1
        return max_level - int(delta[::-1].argmin())


def pack_documents(
    documents: DataFrame, vocabulary_file: str, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and pack them into sequences with no shuffle.

    A document is split only if it is longer than a sequence. Returns one row per chunk with
    ``doc_id``, ``start`` and ``length`` within the document, the token ``ids`` as little-endian
    uint32, ``doc_tokens``, ``sequence_id`` and the ``offset`` within that sequence. Sequence ids
    are not consecutive.

    Each partition is packed independently, longest texts first with ties broken by id, so task
    retries are deterministic. A null or empty text yields only the EOS token. Every row is packed,
    including rows with null or duplicate ids. Other columns are ignored, and empty input produces
    empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    vocabulary = broadcast_vocabulary(documents.sparkSession, vocabulary_file)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = OpenSequences(
            capacity, TaskContext.get().partitionId() << _SEQUENCE_BITS
        )
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            ids, sizes = get_or_create_per_worker(vocabulary, fastest_encoder).encode(
                block["text"]
            )
            ids = np.insert(ids, sizes_to_offsets(sizes)[1:], eos_id)
            sizes = sizes + 1
            chunk_counts = -(-sizes // capacity)
            doc_idx = segment_ids(chunk_counts)
            starts = concat_ranges(0, chunk_counts) * capacity
            lengths = np.minimum(sizes[doc_idx] - starts, capacity)
            sequence_ids, offsets = np.array(
                [packer.place(size) for size in lengths.tolist()]
            ).T
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(doc_idx),
                    "start": starts,
                    "length": lengths,
                    "ids": binary_array(lengths, ids),
                    "doc_tokens": sizes[doc_idx],
                    "sequence_id": sequence_ids,
                    "offset": offsets,
                }
            )

    sort_keys = [F.octet_length("text").desc(), document_key()]
    return (
        select_texts(documents)
        .sortWithinPartitions(sort_keys)
        .mapInArrow(pack_partition, _PIECES_SCHEMA)
    )


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` column at the position of ``ids`` and move ``ids`` to the end."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        *[checksum if name == "ids" else name for name in chunks.columns], "ids"
    )


def build_padded_sequences(
    chunks: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Return each sequence's padded ``input_ids`` and its chunks' ``doc_ids`` and ``lengths``."""

    def pad_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.full((len(batch), capacity), pad_id, np.int32)
            for row, packed in zip(ids, batch["ids"].to_pylist()):
                tokens = np.frombuffer(packed, "<u4")
                row[: len(tokens)] = tokens
            input_ids = list_array(np.full(len(batch), capacity), ids.ravel())
            yield batch.drop_columns("ids").append_column("input_ids", input_ids)

    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = chunks.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
    ).mapInArrow(
        pad_batches,
        "sequence_id long, doc_ids array<long>, lengths array<long>, input_ids array<int>",
    )
