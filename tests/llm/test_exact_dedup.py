import hashlib
import random
from collections import Counter

import pytest

from lectern.llm import exact_dedup
from lectern.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
    find_heavy_hitter_candidates,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import create_documents_df


def remove_whitespace(text):
    return b"".join((text or "").encode().split())


def generate_skewed_rows():
    """Generate rows of which about a third are whitespace variants of the same text.

    A non-breaking space does not count as whitespace.
    """
    rng = random.Random(1)
    pool = ["ab", "a b", "a\tb\n", "a\x0b\x0cb\r"] * 10 + [
        None,
        "",
        " ",
        "a\xa0b",
        "AB",
        "😀 ",
    ] * 3
    pool += [f"text {number}" for number in range(60)] + ["long " * 50_000]
    return [(doc_id, rng.choice(pool)) for doc_id in rng.sample(range(-200, 200), 300)]


@pytest.mark.parametrize("counters", [1, 4, 1024])
def test_dedup_result_is_independent_of_broadcast_fraction(
    spark, as_on_a_cluster, counters
):
    rows = generate_skewed_rows()
    expected = []
    for doc_id, text in rows:
        group = [
            (-len(other_text or ""), other_id)
            for other_id, other_text in rows
            if remove_whitespace(other_text) == remove_whitespace(text)
        ]
        digest = hashlib.sha256(remove_whitespace(text)).hexdigest()
        expected.append(
            (doc_id, min(group)[1], len(group), doc_id == min(group)[1], digest)
        )
    df = create_documents_df(spark, rows)
    assert collect_sorted_rows(find_exact_duplicate_groups(df, counters)) == sorted(
        expected
    )
    retained_rows = [row for row, report in zip(rows, expected) if report[3]]
    assert collect_sorted_rows(drop_exact_duplicates(df, counters)) == sorted(
        retained_rows
    )


@pytest.mark.parametrize("counters", [1, 1024])
def test_keeps_one_row_per_duplicate_group_and_ranks_null_ids_last(spark, counters):
    df = create_documents_df(
        spark, [(None, "a"), (7, "a"), (7, "a"), (None, "b"), (None, "b"), (7, "c")]
    )
    assert collect_sorted_rows(drop_exact_duplicates(df, counters)) == [
        (None, "b"),
        (7, "a"),
        (7, "c"),
    ]
    retained = find_exact_duplicate_groups(df, counters).filter("kept")
    assert collect_sorted_rows(retained.select("keep_id", "group_size")) == [
        (None, 2),
        (7, 1),
        (7, 3),
    ]


def test_merged_summaries_satisfy_misra_gries_bounds(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "ROWS_PER_SUMMARY", 200)
    monkeypatch.setattr(exact_dedup, "SUMMARIES_PER_MERGE", 4)
    rng = random.Random(2)
    values = [int(rng.paretovariate(0.4)) % 10**9 for _ in range(5000)]
    df = spark.createDataFrame(list(enumerate(values)), "row long, value long")
    summary = dict(find_heavy_hitter_candidates(df, len(values), 20).collect())
    assert 0 < len(summary) <= 20
    for value, count in Counter(values).items():
        assert count - len(values) / 21 <= summary.get(value, 0) <= count
