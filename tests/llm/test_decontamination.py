import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lectern.llm.decontamination import (
    benchmark_matches,
    drop_contaminated,
    longest_matches,
)
from lectern.llm.decontamination.shards import build_suffix_array
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    lower_ascii,
    generate_words,
)

ITEMS_SCHEMA = "item_id long, text string"
SIZE_OPTIONS = [{}, {"part_bytes": 700, "shard_bytes": 150}]


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def generate_random_texts(seed, count, lengths):
    rng = random.Random(seed)
    pool = ["a ", "A,", "a\n", "b_", "b ", "é ", "É ", "9."]
    texts = ["".join(rng.choices(pool, k=rng.choice(lengths))) for _ in range(count)]
    return list(enumerate([*texts, None, "", "?!"]))


def find_maximal_matches(text, item):
    """Yield ``(start, length, item_start)`` for every match that cannot be extended."""
    doc_words = tokenize_words(text)
    item_words = tokenize_words(item)
    for start in range(len(doc_words)):
        for item_start in range(len(item_words)):
            match_flags = [
                a == b for a, b in zip(doc_words[start:], item_words[item_start:])
            ] + [False]
            extends_left = (
                start
                and item_start
                and doc_words[start - 1] == item_words[item_start - 1]
            )
            if match_flags[0] and not extends_left:
                yield start, match_flags.index(False), item_start


@given(st.lists(st.sampled_from([0, 0, 0, 1, 2**20]), max_size=80))
def test_suffixes_are_sorted(values):
    tokens = [*values, 3]
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert build_suffix_array(np.array(tokens)).tolist() == expected


@pytest.mark.parametrize("sizes", SIZE_OPTIONS)
def test_benchmark_matches_agree_with_brute_force(spark, sizes):
    rows = generate_random_texts(1, 60, [1, 5, 40, 70])
    items = generate_random_texts(2, 12, [4, 7, 10, 30])
    rows += [(100 + item_id, f"b {item} {item}") for item_id, item in items[:12]]
    benchmark = spark.createDataFrame(items * 2, ITEMS_SCHEMA)
    actual = collect_by_doc_id(
        benchmark_matches(create_documents_df(spark, rows), benchmark, **sizes)
    )
    for doc_id, text in rows:
        expected = sorted(
            (start, length, item_id, item_start)
            for item_id, item in items
            for start, length, item_start in find_maximal_matches(text, item)
            if length >= min(len(tokenize_words(item)), 10)
        )
        matched_positions = {
            i for start, length, *_ in expected for i in range(start, start + length)
        }
        assert actual[doc_id] == (
            doc_id,
            len(tokenize_words(text)),
            len(matched_positions),
            expected,
        )
    assert any(match.length > 10 for row in actual.values() for match in row.matches)


@pytest.mark.parametrize("sizes", SIZE_OPTIONS)
def test_finds_longest_match_per_item_across_shards(spark, sizes):
    rows = generate_random_texts(3, 40, [5, 40])
    items = generate_random_texts(4, 12, [1, 8, 30])
    expected = []
    for item_id, item in items[:12]:
        neg_length, *location = min(
            (-length, item_start, doc_id, start)
            for doc_id, text in rows
            for start, length, item_start in find_maximal_matches(text, item)
        )
        expected.append((item_id, len(tokenize_words(item)), -neg_length, *location))
    actual = longest_matches(
        create_documents_df(spark, rows),
        spark.createDataFrame(items, ITEMS_SCHEMA),
        **sizes,
    )
    assert collect_sorted_rows(actual) == expected


def test_drops_only_rows_with_ten_word_benchmark_overlap(spark):
    rng = random.Random(5)
    item = generate_words(rng, 30)
    clean = [(None, None), (1, " ".join(item[:9])), (2, " ".join(item[9:18]))] * 2
    contaminated = [
        (1, " ".join(item[3:13])),
        (None, " ".join(generate_words(rng, 300_000) + item[20:])),
    ]
    df = create_documents_df(spark, clean + contaminated, partitions=1)
    benchmark = spark.createDataFrame(
        [(None, " ".join(item))], "item_id string, text string"
    )
    assert collect_sorted_rows(drop_contaminated(df, benchmark)) == collect_sorted_rows(
        create_documents_df(spark, clean)
    )
    assert drop_contaminated(df, benchmark.limit(0)).count() == 8
