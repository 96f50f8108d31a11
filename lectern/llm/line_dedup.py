"""Deduplicate runs of lines by winnowing, using only DataFrame functions.

In each sliding window of ``min_run`` lines, the line with the minimum hash is selected as a
fingerprint, so two copies of a run always share a fingerprint at the same offset (Schleimer,
Wilkerson and Aiken, "Winnowing", 2003). Each repeated fingerprint is expanded to all the windows
that selected it. Identical windows are joined to their first occurrence rather than pairwise, which
keeps the work linear without missing matches. Later occurrences are merged into runs and removed.

Winnowing cannot detect duplicates shorter than its window, so each shorter group of lines gets its
own fingerprint. Later occurrences are removed if the group is long, frequent or an entire text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.corpus import document_key, rank_to_id, let, select_texts
from lectern.operators.joins import skew_join
from lectern.sources.scratch import discard, materialize

MIN_RUN_LINES = 3
LONG_REPEAT_WORDS = 8
DOCUMENT_FREQUENCY_THRESHOLD = 5
_WORD_SEPARATOR = r"(?U)\s+|(?<=[\p{IsHan}\p{IsHiragana}\p{IsKatakana}])(?=\S)"
_TRIM_CHARACTERS = " \t\x0b\x0c\r"
_RUNS_TYPE = "array<struct<first_line: int, last_line: int, source_id: long>>"
_BinaryColumnFunction = Callable[[Column, Column], Column]


def remove_repeated_lines(
    documents: DataFrame,
    min_run: int | None = None,
    long_words: int = LONG_REPEAT_WORDS,
    frequent_documents: int = DOCUMENT_FREQUENCY_THRESHOLD,
) -> DataFrame:
    """Remove lines and runs of lines that occurred earlier in the corpus.

    A duplicate is removed if it has at least ``MIN_RUN_LINES`` lines or ``long_words`` words,
    appears in at least ``frequent_documents`` documents, or is an entire text. Only short, rare
    lines within other text are treated as coincidental matches. Words are split on whitespace and
    after each Chinese or Japanese character. If ``min_run`` is set, line count is the only
    criterion: duplicate runs of at least that many lines are removed and shorter ones are kept.

    Texts are split on line feeds, and lines are trimmed and compared by 64-bit hash. Blank lines
    are ignored when matching and are only removed from inside a removed run. Occurrences are
    ordered by ``doc_id`` (nulls last, ties broken by text hash), then by position in the document.

    Returns one row per input row with ``doc_id``, the remaining ``text``, ``n_lines``,
    ``n_removed`` and the removed ``runs``. Each run has its zero-based first and last line, and the
    ``source_id`` of the document where the start of the run first occurred. A null text stays null
    and has no lines. Duplicate rows count as one document and get identical results. Other columns
    are ignored, and empty input produces an empty result.
    """
    window_size = MIN_RUN_LINES if min_run is None else min_run
    if min(window_size, long_words, frequent_documents) < 1:
        raise ValueError(
            "long_words, frequent_documents and min_run must be at least 1"
        )
    short_sizes = range(1, window_size) if min_run is None else []

    def fingerprint_lines(lines: Column) -> Column:
        short_fingerprints = [
            _fingerprint_short_groups(lines, size, long_words) for size in short_sizes
        ]
        return F.flatten(
            F.array_compact(F.array(_winnow(lines, window_size), *short_fingerprints))
        )

    keyed_df = select_texts(documents).withColumn("key", document_key())
    fingerprints = let(_non_blank_lines(F.col("text"), long_words), fingerprint_lines)
    fingerprints_df = materialize(keyed_df.select("key", F.inline(fingerprints)))
    repeated_df = fingerprints_df.groupBy("fingerprint").count().filter("count > 1")
    matched_df = skew_join(fingerprints_df, repeated_df, "fingerprint", "left_semi")
    windows_df = materialize(
        matched_df.select("key", "suffices", F.inline(_expand_to_windows(window_size)))
    )
    runs_df = materialize(_find_duplicate_runs(windows_df, frequent_documents))
    discard(fingerprints_df, windows_df)

    lines = F.split("text", "\n")
    removed_runs = F.coalesce("runs", F.array().cast(_RUNS_TYPE))
    remaining_text = let(
        lines, lambda bound_lines: _remove_runs(bound_lines, F.col("runs"))
    )
    num_removed = F.aggregate(
        removed_runs,
        F.lit(0),
        lambda acc, run: acc + run.last_line - run.first_line + 1,
    )
    # Runs grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting texts.
    return skew_join(keyed_df, runs_df.hint("shuffle_hash"), "key", "left").select(
        "doc_id",
        F.when(F.col("runs").isNull(), F.col("text"))
        .otherwise(remaining_text)
        .alias("text"),
        F.coalesce(F.array_size(lines), F.lit(0)).cast("long").alias("n_lines"),
        num_removed.cast("long").alias("n_removed"),
        removed_runs.alias("runs"),
    )


def _non_blank_lines(text: Column, long_words: int) -> Column:
    """Return each non-blank line's hash, line number and word count (capped at ``long_words``)."""

    def build_line_struct(trimmed_line: Column, line_number: Column) -> Column:
        word_count = F.size(F.split(trimmed_line, _WORD_SEPARATOR, long_words)).alias(
            "words"
        )
        line = F.struct(
            F.xxhash64(trimmed_line).alias("hash"),
            line_number.alias("number"),
            word_count,
        )
        return F.when(trimmed_line != "", line)

    trimmed_lines = F.transform(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_TRIM_CHARACTERS))
    )
    return F.filter(
        F.transform(trimmed_lines, build_line_struct), lambda line: line.isNotNull()
    )


def _fingerprint_short_groups(
    lines: Column, group_size: int, long_words: int
) -> Column:
    """Fingerprint every group of ``group_size`` consecutive lines.

    ``suffices`` is true if a single earlier occurrence is enough to remove the group.
    """

    def build_fingerprint(start: Column) -> Column:
        group = [lines[start + offset] for offset in range(group_size)]
        is_long = sum(line.words for line in group) >= long_words
        return F.struct(
            F.xxhash64(*[line.hash for line in group]).alias("fingerprint"),
            start.alias("position"),
            F.array(*group).alias("lines"),
            (is_long | (F.size(lines) == group_size)).alias("suffices"),
        )

    starts = F.when(
        F.size(lines) >= group_size, F.sequence(F.lit(0), F.size(lines) - group_size)
    )
    return F.transform(starts, build_fingerprint)


def _winnow(lines: Column, window_size: int) -> Column:
    """Return a text's fingerprints, each with the lines of all the windows that selected it."""

    def find_min_positions(hashes: Column) -> Column:
        def window_argmin(start: Column) -> Column:
            window = F.slice(hashes, start + 1, window_size)
            return start + F.array_position(window, F.array_min(window)).cast("int") - 1

        starts = F.when(
            F.size(hashes) >= window_size,
            F.sequence(F.lit(0), F.size(hashes) - window_size),
        )
        return F.transform(starts, window_argmin)

    def select_fingerprints(min_positions: Column) -> Column:
        def build_fingerprint(first: Column, last: Column) -> Column:
            return F.struct(
                lines[min_positions[first]].hash.alias("fingerprint"),
                first.alias("position"),
                F.slice(lines, first + 1, last - first + window_size).alias("lines"),
                F.lit(True).alias("suffices"),
            )

        return _split_into_runs(
            min_positions, lambda prev, curr: prev == curr, build_fingerprint
        )

    return let(let(lines.hash, find_min_positions), select_fingerprints)


def _expand_to_windows(window_size: int) -> Column:
    """Expand a fingerprint into the windows that selected it, ordered by position.

    A group of fewer than ``window_size`` lines produces a single window.
    """
    lines = F.col("lines")
    return F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(lines) - window_size, F.lit(0))),
        lambda start: F.struct(
            F.slice(lines, start + 1, window_size).hash.alias("hashes"),
            (F.col("position") + start).alias("position"),
            F.slice(lines, start + 1, window_size).number.alias("numbers"),
        ),
    )


def _find_duplicate_runs(windows_df: DataFrame, frequent_documents: int) -> DataFrame:
    """Find duplicate windows that qualify for removal and merge them into runs per document."""
    location = F.struct("key", "position")
    first_occurrences_df = windows_df.groupBy("hashes").agg(
        F.min(location).alias("source"),
        F.count("*").alias("n"),
        (F.count_distinct("key.version") >= frequent_documents).alias("frequent"),
    )
    duplicates_df = skew_join(
        windows_df, first_occurrences_df.filter("n > 1"), "hashes"
    ).filter((location != F.col("source")) & (F.col("suffices") | F.col("frequent")))
    # Windows of different sizes can nest, so merge by line. The widest one determines the source.
    line = F.struct(
        (F.col("position") + F.col("offset")).alias("position"),
        (-F.size("hashes")).alias("precedence"),
        "number",
        rank_to_id(F.col("source.key.rank")).alias("source_id"),
    )
    duplicate_lines = F.col("found")
    runs = _split_into_runs(
        duplicate_lines,
        lambda prev, curr: curr.position <= prev.position + 1,
        lambda first, last: F.struct(
            duplicate_lines[first].number,
            duplicate_lines[last].number,
            duplicate_lines[first].source_id,
        ),
    )
    lines_df = duplicates_df.select(
        "*", F.posexplode("numbers").alias("offset", "number")
    )
    grouped_df = lines_df.groupBy("key").agg(
        F.sort_array(F.collect_set(line)).alias("found")
    )
    return grouped_df.select("key", runs.cast(_RUNS_TYPE).alias("runs"))


def _split_into_runs(
    values: Column, is_same_run: _BinaryColumnFunction, build_run: _BinaryColumnFunction
) -> Column:
    """Split an array into runs wherever ``is_same_run`` is false for adjacent elements.

    Returns ``build_run(first_index, last_index)`` for each run.
    """
    last_index = F.size(values) - 1
    indexes = F.transform(values, lambda _, index: index)
    boundaries = F.filter(
        indexes,
        lambda i: F.when(i < last_index, ~is_same_run(values[i], values[i + 1])),
    )
    return let(
        boundaries,
        lambda ends: F.zip_with(
            F.concat(F.array(F.lit(0)), F.transform(ends, lambda end: end + 1)),
            F.concat(ends, F.array(last_index)),
            build_run,
        ),
    )


def _remove_runs(lines: Column, runs: Column) -> Column:
    starts = F.concat(
        F.array(F.lit(0)), F.transform(runs, lambda run: run.last_line + 1)
    )
    stops = F.concat(runs.first_line, F.array(F.size(lines)))
    remaining_segments = F.zip_with(
        starts, stops, lambda start, stop: F.slice(lines, start + 1, stop - start)
    )
    return F.array_join(F.flatten(remaining_segments), "\n")
