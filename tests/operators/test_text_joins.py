import itertools
import random

import pytest

from lectern.operators.edits import find_single_edit_pairs
from lectern.operators.substrings import find_occurrences
from tests.comparing import collect_sorted_rows

# A mix of word and non-word characters, one to four bytes long in UTF-8.
ALPHABET = "aaab  _-\né€𝒜😀"


@pytest.mark.parametrize("broadcast_needles", [1000, 0])
@pytest.mark.parametrize("whole_word", [False, True])
def test_every_occurrence_is_found_once(
    spark, as_on_a_cluster, whole_word, broadcast_needles
):
    rng = random.Random(5)
    texts = ["".join(rng.choices(ALPHABET, k=rng.randint(0, 60))) for _ in range(40)]
    texts += [None, "a" * 30, "b" * 25_000 + " the end"]
    needles = {text[n : 2 * n + 1] for text in texts[:20] for n in range(12)} | {
        "aa",
        "the end",
    }

    def has_valid_boundaries(text, start, needle):
        adjacent_chars = text[start - 1 : start] + text[start + len(needle) :][:1]
        return not (
            whole_word and any(char.isalnum() or char == "_" for char in adjacent_chars)
        )

    expected = sorted(
        (text_id, needle)
        for needle in needles - {""}
        for text_id, text in enumerate(texts)
        for start in range(len(text or ""))
        if text.startswith(needle, start) and has_valid_boundaries(text, start, needle)
    )
    actual = find_occurrences(
        spark.createDataFrame(
            [(needle,) for needle in needles | {"", None}], "needle string"
        ),
        spark.createDataFrame(list(enumerate(texts)), "text_id int, text string"),
        whole_word,
        broadcast_needles,
    )
    assert collect_sorted_rows(actual) == expected


def test_finds_all_pairs_at_edit_distance_one(spark, as_on_a_cluster):
    rng = random.Random(6)
    texts = sorted(
        {"".join(rng.choices("abé😀", k=rng.randint(0, 5))) for _ in range(200)}
    )
    expected = [
        (a, b)
        for a, b in itertools.combinations(texts, 2)
        if any(
            a[:i] == b[:i] and a[i + skip_a :] == b[i + skip_b :]
            for i in range(6)
            for skip_a, skip_b in [(1, 1), (0, 1), (1, 0)]
        )
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert collect_sorted_rows(find_single_edit_pairs(df)) == expected
