"""Match benchmark items against a corpus using per-shard suffix arrays.

Each task splits its input into shards of whole documents and builds a word-level suffix array for
each shard. The benchmark is broadcast, so the corpus is never shuffled. A benchmark larger than
``part_bytes`` is split into parts of that size and searched in one pass per part, which does not
affect the result.

Words are runs of letters and digits, with A-Z lowercased. Null and empty texts have no words and
never match. Each document row is processed independently, regardless of its ``doc_id``. Benchmark
items are deduplicated, and items with a null ID still match. An empty benchmark produces no
matches; an empty corpus produces no rows. Other columns do not affect matching.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from lectern.llm.arrays import BLOCK_BYTES, list_array, struct_array, iter_text_blocks
from lectern.llm.corpus import (
    id_to_rank,
    select_exact,
    restore_columns,
    nest_extra_columns,
    select_texts,
)
from lectern.llm.decontamination.shards import (
    CodedTexts,
    find_longest_match_per_item,
    find_maximal_matches,
)
from lectern.operators.ranking import first_per_group, ordered_scan
from lectern.sources.scratch import discard, materialize, materialize_and_measure

MIN_WORDS = 10
PART_BYTES = 16 << 20
_BYTES_PER_ID = 64


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    min_words: int = MIN_WORDS,
    part_bytes: int = PART_BYTES,
    shard_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find exact benchmark matches of at least ``min_words`` words, or of an entire shorter item.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_hit`` (the number of words
    covered by any match) and the maximal ``matches``. Each match has ``start`` (the offset in the
    document), ``length``, ``item_id`` and ``item_start``. Offsets and lengths are in words.
    """
    matches_df = _with_matches(
        select_texts(documents), benchmark, min_words, part_bytes, shard_bytes
    )
    return matches_df.select(
        "doc_id", "n_words", _count_covered_words("matches").alias("n_hit"), "matches"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_words: int = MIN_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Drop documents that match the benchmark (see ``benchmark_matches``), keeping all columns."""
    matches_df = _with_matches(
        nest_extra_columns(documents), benchmark, min_words, part_bytes, BLOCK_BYTES
    )
    return restore_columns(matches_df.filter(F.size("matches") == 0), documents)


def longest_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    part_bytes: int = PART_BYTES,
    shard_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find each benchmark item's longest exact match in the corpus, with no minimum length.

    Returns ``item_id``, ``item_words``, ``length``, ``item_start``, and the ``doc_id`` and
    ``start`` of the match. Unmatched items are omitted. Ties are broken by the earliest position
    in the item, then in the corpus.
    """

    def find_longest_in_partition(
        part: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        item_ids, items = _load_benchmark_part(part)
        for block in iter_text_blocks(batches, shard_bytes):
            block = block.sort_by("doc_id")
            matches = find_longest_match_per_item(CodedTexts(block["text"]), items)
            row_idx, start, item_idx, item_start, length = matches
            yield pa.record_batch(
                {
                    "item_id": item_ids.take(item_idx),
                    "item_words": items.counts[item_idx],
                    "length": length,
                    "item_start": item_start,
                    "doc_id": block["doc_id"].take(row_idx),
                    "start": start,
                }
            )

    schema = (
        f"item_id {_get_id_type(benchmark)}, item_words long, length long, item_start long, "
        "doc_id long, start long"
    )
    shard_match_dfs = [
        select_texts(documents).mapInArrow(
            functools.partial(find_longest_in_partition, part), schema
        )
        for part in _broadcast_parts(benchmark, part_bytes)
    ]
    order_by = [F.desc("length"), "item_start", id_to_rank(), "start", "item_words"]
    return first_per_group(
        functools.reduce(DataFrame.union, shard_match_dfs), ["item_id"], order_by
    )


def _with_matches(
    df: DataFrame,
    benchmark: DataFrame,
    min_words: int,
    part_bytes: int,
    shard_bytes: int,
) -> DataFrame:
    """Add ``n_words`` and the sorted ``matches`` across all benchmark parts."""
    if min_words < 1:
        raise ValueError("min_words must be at least 1")

    def match_partition(
        part: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        item_ids, items = _load_benchmark_part(part)
        for block in iter_text_blocks(batches, shard_bytes):
            shard = CodedTexts(block["text"])
            row_idx, start, item_idx, item_start, length = find_maximal_matches(
                shard, items, min_words
            )
            matches = struct_array(
                start=start,
                length=length,
                item_id=item_ids.take(item_idx),
                item_start=item_start,
            )
            matches_per_row = list_array(
                np.bincount(row_idx, minlength=len(block)), matches
            )
            block_with_counts = block.append_column("n_words", pa.array(shard.counts))
            yield block_with_counts.append_column("found", matches_per_row)

    matches_type = DataType.fromDDL(
        f"array<struct<start: long, length: long, item_id: {_get_id_type(benchmark)}, "
        "item_start: long>>"
    )
    result_df = df = df.withColumn("matches", F.array().cast(matches_type))
    schema = (
        StructType(list(df.schema)).add("n_words", "long").add("found", matches_type)
    )
    for part_idx, part in enumerate(_broadcast_parts(benchmark, part_bytes)):
        if part_idx:
            previous_df = df
            df = materialize(result_df.drop("n_words"))
            discard(previous_df)
        result_df = (
            df.mapInArrow(functools.partial(match_partition, part), schema)
            .withColumn("matches", F.sort_array(F.concat("matches", "found")))
            .drop("found")
        )
    return result_df


def _broadcast_parts(benchmark: DataFrame, part_bytes: int) -> Iterator[Broadcast]:
    """Broadcast distinct items in one or more parts, each at most ``part_bytes`` plus one item."""
    item_bytes = F.octet_length("text") + _BYTES_PER_ID
    distinct_df = (
        select_exact(benchmark, "item_id", "text").dropna(subset="text").distinct()
    )
    items_df, total_bytes = materialize_and_measure(
        distinct_df, F.coalesce(F.sum(item_bytes), F.lit(0))
    )
    parts = [items_df]
    if total_bytes > part_bytes:
        offsets_df = materialize(
            ordered_scan(items_df, [], ["item_id", "text"], sums={"end": item_bytes})
        )
        part_id_col = F.floor((F.col("end") - item_bytes) / part_bytes)
        part_ids = offsets_df.select(part_id_col).distinct().collect()
        parts = [
            offsets_df.filter(part_id_col == part_id).drop("end")
            for (part_id,) in sorted(part_ids)
        ]
    for part in parts:
        yield benchmark.sparkSession.sparkContext.broadcast(part.toArrow())
    discard(items_df)


def _load_benchmark_part(part: Broadcast) -> tuple[pa.Array, CodedTexts]:
    item_ids, texts = (column.combine_chunks() for column in part.value.columns)
    return item_ids, CodedTexts(texts)


def _get_id_type(benchmark: DataFrame) -> str:
    return select_exact(benchmark, "item_id").dtypes[0][1]


def _count_covered_words(sorted_matches: str) -> Column:
    def merge_match(acc: Column, match: Column) -> Column:
        end = F.greatest(acc.end, match.start + match.length)
        covered = acc.covered + end - F.greatest(acc.end, match.start)
        return F.struct(covered.alias("covered"), end.alias("end"))

    initial_value = F.expr("struct(0L AS covered, 0L AS end)")
    return F.aggregate(
        sorted_matches, initial_value, merge_match, lambda acc: acc.covered
    )
