"""Verify candidate ranges against the texts and remove confirmed near-duplicate passages.

Words are runs of letters and digits, with A-Z lowercased. A passage is repeated if an earlier
document contains a near-duplicate of it. Documents are ordered by ``doc_id`` (nulls last, ties
broken by text hash). The first occurrence is always kept, as are repeats within one document.

Null, empty and short texts have no passages. Duplicate rows count as one document and get the same
result. Other columns are ignored, and empty input produces an empty result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.arrays import (
    binary_array,
    merge_spans,
    splitmix64,
    sizes_to_offsets,
    segment_ids,
    iter_slices,
    iter_text_blocks,
)
from lectern.llm.corpus import (
    KEY_TYPE,
    document_key,
    rank_to_id,
    releasing_shuffles,
    select_texts,
)
from lectern.llm.substrings.candidates import Similarity, find_candidate_ranges
from lectern.llm.substrings.leftovers import find_residual_ranges
from lectern.llm.substrings.spans import WORD_DTYPE, WORDS_PER_BLOCK, spans_to_passages
from lectern.llm.substrings.windows import sliding_jaccard
from lectern.llm.words import ALPHANUMERIC_UNCASED, TokenizedTexts, shingle_hashes
from lectern.operators.joins import skew_join
from lectern.sources.scratch import discard, materialize

_SPAN_FIELDS = ["start", "stop", "match_start", "match_stop"]
_PASSAGE_TYPE = pa.struct(
    dict.fromkeys(["start", "end", "n_words", "source_id"], pa.int64())
)


def remove_repeated_passages(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Remove passages that are near-duplicates of text in an earlier document.

    Returns one row per input row with ``doc_id``, the remaining ``text``, ``n_removed_words`` and
    the removed ``passages``. Each passage has ``start`` and ``end`` (code point offsets into the
    original text), ``n_words``, and the ``source_id`` of the document its first words match.

    Overlapping near-duplicates are merged into one passage, which starts and ends with shingles
    found in the source. The minimum length set by ``similarity`` also counts matching words beyond
    an edit near either end. Those words are too few to form a shingle and are not removed.
    """

    def remove_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            texts = block["text"].to_pylist()
            passages = [[]] * len(block)
            affected_rows = np.flatnonzero(block["spans"].is_valid())
            words = TokenizedTexts(
                block["text"].take(affected_rows), ALPHANUMERIC_UNCASED
            )
            for text_idx, row in enumerate(affected_rows):
                spans = block["spans"][row].values
                texts[row], passages[row] = _remove_spans(
                    words, text_idx, spans, similarity.words
                )
            cleaned = [
                pa.array(texts, pa.string()),
                pa.array(passages, pa.list_(_PASSAGE_TYPE)),
            ]
            yield pa.record_batch(
                [block["doc_id"], *cleaned], names=["doc_id", "text", "passages"]
            )

    texts = select_texts(documents).withColumn("key", document_key())
    with releasing_shuffles(documents.sparkSession):
        spans = _find_repeated_spans(texts, similarity)
    cleaned = skew_join(texts, spans, "key", "left").mapInArrow(
        remove_passages,
        "doc_id long, text string, "
        "passages array<struct<start: long, end: long, n_words: long, source_id: long>>",
    )
    n_removed = F.aggregate(
        "passages.n_words", F.lit(0).cast("long"), lambda acc, n: acc + n
    )
    return cleaned.select(
        "doc_id", "text", n_removed.alias("n_removed_words"), "passages"
    )


def repeated_passages(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return one row per passage removed by ``remove_repeated_passages``, with its ``doc_id``."""
    return remove_repeated_passages(documents, similarity).select(
        "doc_id", F.inline("passages")
    )


def _find_repeated_spans(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Find sorted ``spans`` per ``key`` that match a candidate source or another residual range."""
    candidates = find_candidate_ranges(texts, similarity)
    hashed = materialize(_hash_candidate_words(texts, candidates, similarity))
    verified = materialize(
        _verify_candidates(
            _with_word_hashes(candidates, hashed, similarity), similarity
        )
    )
    residuals = find_residual_ranges(candidates, verified, hashed, similarity)
    residual_spans = _verify_candidates(
        _with_word_hashes(residuals, hashed, similarity), similarity
    )
    sorted_spans = F.sort_array(F.flatten(F.collect_list("spans")))
    spans = materialize(
        verified.unionByName(residual_spans)
        .groupBy("key")
        .agg(sorted_spans.alias("spans"))
    )
    discard(candidates, hashed, verified, residuals)
    return spans


def _hash_candidate_words(
    texts: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compute word ``hashes`` for each document (``holder``) on either side of a candidate pair."""

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words = TokenizedTexts(block["text"], ALPHANUMERIC_UNCASED)
            hashes = binary_array(words.counts, words.hashes().astype(WORD_DTYPE))
            hashed = pa.record_batch([block["key"], hashes], names=["holder", "hashes"])
            yield hashed.filter(words.counts >= similarity.words)

    hashed = texts.select("key", "text").mapInArrow(
        hash_words, f"holder {KEY_TYPE}, hashes binary"
    )
    doc_keys = candidates.select(
        F.explode(F.array("key", "source")).alias("holder")
    ).distinct()
    return skew_join(hashed, doc_keys, "holder", "left_semi").dropDuplicates(["holder"])


def _with_word_hashes(
    candidates: DataFrame, hashed: DataFrame, similarity: Similarity
) -> DataFrame:
    """Add each candidate's word hashes from its document (``own``) and its source (``theirs``).

    Hashes are sliced right after the join, so a heavily copied document is shuffled only once.
    Each slice has a margin of ``similarity.drift`` words, zero-padded before the start of the text.
    """
    clamped_bounds = {
        bound: F.greatest(bound, -F.col("shift")) for bound in ("first", "last")
    }
    candidates = candidates.filter("key <> source").withColumns(clamped_bounds)
    sides = F.array(
        F.struct(F.col("key").alias("holder"), F.col("first").alias("skipped")),
        F.struct(
            F.col("source").alias("holder"), F.expr("first + shift").alias("skipped")
        ),
    )
    start, stop = (
        (word_offset * WORD_DTYPE.itemsize).cast("int")
        for word_offset in (
            F.col("skipped") - similarity.drift,
            F.expr("skipped + last - first") + similarity.words + similarity.drift,
        )
    )
    clamped_start = F.greatest(start, F.lit(0))
    padding = F.rpad(F.lit(b""), clamped_start - start, F.lit(b"\0"))
    words = F.concat(
        padding, F.substring("hashes", clamped_start + 1, stop - clamped_start)
    )
    sliced = skew_join(
        candidates.select("*", F.inline(sides)), hashed, "holder"
    ).select(
        *candidates.columns,
        F.expr("holder = key").alias("is_own"),
        words.alias("words"),
    )
    return sliced.groupBy(candidates.columns).agg(
        F.max(F.when(F.col("is_own"), F.col("words"))).alias("own"),
        F.max(F.when(~F.col("is_own"), F.col("words"))).alias("theirs"),
    )


def _verify_candidates(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the sorted word ``spans`` of confirmed near-duplicates for each document ``key``."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["bytes"].to_numpy() // WORD_DTYPE.itemsize
            for rows in iter_slices(sizes, WORDS_PER_BLOCK):
                block = batch[rows]
                row_idx, *bounds = _find_similar_spans(block, sizes[rows], similarity)
                first = block["first"].to_numpy()[row_idx]
                matches = block.select(["key", "source_id"]).take(row_idx)
                yield pa.record_batch(
                    [*matches.columns, *[first + bound for bound in bounds]],
                    names=["key", "source_id", *_SPAN_FIELDS],
                )

    margin = similarity.drift * WORD_DTYPE.itemsize
    available_bytes = F.greatest(
        F.least(F.length("own"), F.length("theirs")) - margin, F.lit(0)
    )
    requested_bytes = (F.expr("last - first") + similarity.words) * WORD_DTYPE.itemsize
    size = F.least(available_bytes, requested_bytes.cast("int"))
    aligned = candidates.select(
        "key",
        rank_to_id(F.col("source.rank")).alias("source_id"),
        "first",
        size.alias("bytes"),
        *[
            F.rpad(side, size + 2 * margin, F.lit(b"\0")).alias(side)
            for side in ("own", "theirs")
        ],
    )
    span_schema = ", ".join(f"{name} long" for name in _SPAN_FIELDS)
    spans = aligned.mapInArrow(verify, f"key {KEY_TYPE}, source_id long, {span_schema}")
    span = F.struct("start", "stop", "source_id", "match_start", "match_stop")
    sorted_spans = F.sort_array(F.collect_list(span))
    return spans.groupBy("key").agg(sorted_spans.alias("spans"))


def _find_similar_spans(
    block: pa.RecordBatch, sizes: np.ndarray, similarity: Similarity
):
    """Merge each candidate's similar windows into spans; return row indices and ``_SPAN_FIELDS``."""
    row_idx = segment_ids(sizes)
    offsets = sizes_to_offsets(sizes)
    words = [
        np.frombuffer(b"".join(block[n].to_pylist()), WORD_DTYPE)
        for n in ("own", "theirs")
    ]
    inner_idx = np.arange(len(row_idx)) + (2 * row_idx + 1) * similarity.drift
    # Salt by row index so that shingles only match within the same candidate.
    salt = splitmix64(row_idx.view(np.uint64))
    left, right = (
        shingle_hashes(side[inner_idx], similarity.shingle_words) ^ salt
        for side in words
    )
    jaccard, is_shared = sliding_jaccard(left, right, similarity.width)
    is_full_window = np.arange(len(left)) + similarity.words <= offsets[row_idx + 1]
    similar_idx = np.flatnonzero(is_full_window & (jaccard >= similarity.threshold))
    shared_idx = np.flatnonzero(is_shared)
    starts = shared_idx[np.searchsorted(shared_idx, similar_idx)]
    ends = shared_idx[np.searchsorted(shared_idx, similar_idx + similarity.width) - 1]
    is_match = _occurs_nearby(*words, similarity.drift)[inner_idx]
    for offset in range(similarity.shingle_words):
        is_match[starts + offset] = is_match[ends + offset] = True
    match_idx = np.flatnonzero(is_match)
    match_starts = match_idx[np.searchsorted(match_idx, similar_idx)]
    match_stops = (
        match_idx[np.searchsorted(match_idx, similar_idx + similarity.words) - 1] + 1
    )
    first_idx, ends = merge_spans(starts, ends)
    starts, stops = starts[first_idx], ends + similarity.shingle_words
    bounds = (
        starts,
        stops,
        match_starts[first_idx],
        np.maximum.reduceat(match_stops, first_idx),
    )
    return row_idx[starts], *[bound - offsets[row_idx[starts]] for bound in bounds]


def _occurs_nearby(left: np.ndarray, right: np.ndarray, drift: int) -> np.ndarray:
    """Return a mask of the words in ``left`` that occur in ``right`` within ``drift`` positions."""
    has_match = left == right
    for shift in range(1, drift + 1):
        has_match[shift:] |= left[shift:] == right[:-shift]
        has_match[:-shift] |= left[:-shift] == right[shift:]
    return has_match


def _remove_spans(
    words: TokenizedTexts, text_idx: int, spans: pa.StructArray, min_words: int
):
    """Remove passages and their trailing separators; return the remaining text and the passages."""
    word_starts = words.starts[words.offsets[text_idx] : words.offsets[text_idx + 1]]
    byte_offset = words.text_starts[text_idx]
    text_end = words.text_starts[text_idx + 1] - 1
    segments, passages, char_offset = [], [], 0
    for span_idx, start, stop in spans_to_passages(spans, min_words):
        segments.append(words.original[byte_offset : word_starts[start]].decode())
        byte_offset = word_starts[stop] if stop < len(word_starts) else text_end
        char_start = char_offset + len(segments[-1])
        char_offset = char_start + len(
            words.original[word_starts[start] : byte_offset].decode()
        )
        passages.append(
            (
                char_start,
                char_offset,
                stop - start,
                spans[span_idx]["source_id"].as_py(),
            )
        )
    return "".join(segments) + words.original[byte_offset:text_end].decode(), passages
