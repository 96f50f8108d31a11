import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lectern.llm.substrings import (
    Similarity,
    remove_repeated_passages,
    repeated_passages,
)
from lectern.llm.substrings.windows import (
    find_compact_windows,
    sliding_jaccard,
    tie_breakers,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import collect_by_doc_id, create_documents_df, generate_words


def run_passage_dedup(spark, texts):
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    return collect_by_doc_id(remove_repeated_passages(create_documents_df(spark, rows)))


@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 6))
def test_each_long_subsequence_maps_to_one_compact_window_with_same_min_hash(
    values, width
):
    hashes = np.array(values, np.uint64) << 32
    tie_break_keys = tie_breakers(np.arange(len(values)))
    windows = find_compact_windows(
        hashes, tie_break_keys, np.array([0]), np.array([len(values)]), width
    )
    for start in range(len(values)):
        for stop in range(start + width, len(values) + 1):
            (center,) = [
                c for _, low, c, high in windows.T if low <= start <= c < stop <= high
            ]
            assert values[center] == min(values[start:stop])


@given(
    st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=5, max_size=30)
)
def test_sliding_jaccard_counts_repeated_tokens_once(pairs):
    left, right = np.array(pairs).T
    jaccard, is_shared = sliding_jaccard(left, right, 5)
    assert is_shared.tolist() == [token in right for token in left]
    for start in range(len(pairs) - 4):
        a = set(left[start : start + 5])
        b = set(right[start : start + 5])
        assert jaccard[start] == len(a & b) / len(a | b)


def test_removed_words_match_brute_force_within_recall_tolerance(
    spark, as_on_a_cluster
):
    rng = random.Random(1)
    texts = [generate_words(rng, 130) for _ in range(6)]
    for _ in range(40):
        start = rng.randrange(40)
        passage = rng.choice(texts[:6])[start : start + rng.randint(40, 90)]
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(passage))
            passage[position : position + rng.randrange(2)] = generate_words(
                rng, rng.randrange(2)
            )
        texts.append(
            generate_words(rng, rng.randrange(9))
            + passage
            + generate_words(rng, rng.randrange(9))
        )

    results = run_passage_dedup(spark, texts)
    seen_windows = []
    missed_count = 0
    expected_count = 0
    for doc_id, words in enumerate(texts):
        shingles = [hash(tuple(words[i : i + 5])) for i in range(len(words) - 4)]
        windows = [set(shingles[i : i + 46]) for i in range(len(words) - 49)]
        repeated_words = set()
        for start, window in enumerate(windows):
            for seen_window in seen_windows:
                if len(intersection := window & seen_window) > 30 and len(
                    intersection
                ) >= 0.8 * len(window | seen_window):
                    shared_positions = [
                        i
                        for i in range(start, start + 46)
                        if shingles[i] in intersection
                    ]
                    repeated_words.update(
                        words[shared_positions[0] : shared_positions[-1] + 5]
                    )
        seen_windows += windows
        removed_words = set(words) - set(results[doc_id].text.split())
        assert removed_words <= repeated_words and results[
            doc_id
        ].n_removed_words == len(removed_words)
        if len(repeated_words) >= 50:
            missed_count = missed_count + len(repeated_words - removed_words)
            expected_count = expected_count + len(repeated_words)
    assert expected_count > 1500 and missed_count <= 0.02 * expected_count


def test_frequent_passage_is_kept_only_in_first_document(spark):
    rng = random.Random(2)
    passage = generate_words(rng, 50)
    contexts = [
        (generate_words(rng, rng.randrange(30)), generate_words(rng, 5))
        for _ in range(300)
    ]
    results = run_passage_dedup(
        spark,
        [prefix + passage + suffix for prefix, suffix in contexts] + [passage[1:]],
    )
    assert results[0].passages == results[300].passages == []
    for doc_id, (prefix, suffix) in enumerate(contexts[1:], 1):
        assert results[doc_id].text == " ".join(prefix + suffix)


def test_detects_duplicates_when_all_shingles_occur_in_earlier_documents(spark):
    rng = random.Random(3)
    passages = [generate_words(rng, 60) for _ in range(30)]
    shingles = [passage[i : i + 5] for passage in passages for i in range(56)]
    rng.shuffle(shingles)
    unrelated = [sum(shingles[start::40], []) for start in range(40)]
    edited = [[*passage[:30], "edit", *passage[31:]] for passage in passages]
    results = run_passage_dedup(spark, unrelated + passages + passages + edited)
    source_ids = [
        [match.source_id for match in results[doc_id].passages] for doc_id in range(130)
    ]
    original_ids = [[doc_id] for doc_id in range(40, 70)]
    assert source_ids[:100] == [[]] * 70 + original_ids
    assert (
        sum(
            actual == expected
            for actual, expected in zip(source_ids[100:], original_ids)
        )
        >= 29
    )


def test_detects_duplicates_despite_earlier_partial_quotes_and_variants(spark):
    rng = random.Random(6)
    passages = [generate_words(rng, 52) for _ in range(80)]

    def make_partial_quote(passage):
        return generate_words(rng, 9) + passage[2:50] + generate_words(rng, 9)

    # The quotes and word substitutions are synthetic test data.
    distractors = [
        make_partial_quote(passage) for passage in passages[:20] + passages[20:40] * 3
    ]
    distractors += [
        [*passage[:15], "x", *passage[16:35], "y", *passage[36:]]
        for passage in passages[40:60]
    ]
    originals = passages[:60] + [
        make_partial_quote(passage) + passage for passage in passages[60:]
    ]
    edited = [[*passage[:25], "edit", *passage[26:]] for passage in passages[:40]]
    results = run_passage_dedup(spark, distractors + originals + passages * 2 + edited)
    removed_counts = [results[doc_id].n_removed_words for doc_id in sorted(results)]
    assert removed_counts == [0] * (len(distractors) + len(originals)) + [52] * 200


def test_matching_words_beyond_an_edit_count_towards_minimum_length(spark):
    rng = random.Random(7)
    originals = []
    copies = []
    expected_remainders = []
    # The word substitutions, insertions and deletions are synthetic test data.
    for length in range(51, 55):
        for inserted_words, num_deleted in [(["edit"], 1), (["edit"], 0), ([], 1)]:
            for step in (1, -1):
                words = generate_words(rng, length)
                originals.append(words[::step])
                copies.append(
                    (words[:3] + inserted_words + words[3 + num_deleted :])[::step]
                )
                expected_remainders.append(
                    " ".join((words[:3] + inserted_words)[::step])
                )
    results = run_passage_dedup(spark, originals + copies)
    texts = [results[doc_id].text.strip() for doc_id in sorted(results)]
    assert texts == [*map(" ".join, originals), *expected_remainders]


def test_matching_ignores_case_and_punctuation_and_reports_code_point_offsets(spark):
    words = [f"wört{i}" for i in range(55)]
    duplicate_text = ", ".join(words).replace("w", "W") + ". "
    df = create_documents_df(
        spark, [(1, " ".join(words)), (2, f"😀 é: {duplicate_text}End")]
    )
    assert collect_sorted_rows(repeated_passages(df)) == [
        (2, 5, 5 + len(duplicate_text), 55, 1)
    ]


def test_removes_long_and_repetitive_duplicates_but_keeps_intra_document_repeats(spark):
    long_passage = generate_words(random.Random(4), 150_000)
    results = run_passage_dedup(
        spark, [long_passage * 2, long_passage, ["la"] * 20_000, ["la"] * 20_000]
    )
    assert [results[n].n_removed_words for n in range(3)] == [0, 150_000, 0]
    assert results[3].n_removed_words >= 19_900


def test_handles_nulls_and_duplicate_rows(spark):
    text = " ".join(generate_words(random.Random(5), 60))
    rows = [(1, text), (1, text), (None, f"own {text}"), (2, None), (3, "")]
    result_df = remove_repeated_passages(create_documents_df(spark, rows)).select(
        "doc_id", "text"
    )
    assert collect_sorted_rows(result_df) == [(None, "own "), *rows[:2], *rows[3:]]


def test_rejects_invalid_similarity_settings():
    with pytest.raises(ValueError, match="agreeing"):
        Similarity(hashes=2, agreeing=3)
