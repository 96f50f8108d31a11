import random
from collections import defaultdict

import pytest

from lectern.llm.line_dedup import remove_repeated_lines
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import collect_by_doc_id, create_documents_df, generate_words


def deduplicate_lines_brute_force(rows, window_size):
    """Deduplicate lines by comparing every sliding window directly, without fingerprints."""
    seen, cleaned_rows = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        non_blank = [
            (index, line.strip()) for index, line in enumerate(lines) if line.strip()
        ]
        for start in range(len(non_blank) - window_size + 1):
            indices, window = zip(*non_blank[start : start + window_size])
            if window in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        for (prev_index, _), (next_index, _) in zip(non_blank, non_blank[1:]):
            if {prev_index, next_index} <= removed_indices:
                removed_indices.update(range(prev_index, next_index))
        retained_lines = [
            line for index, line in enumerate(lines) if index not in removed_indices
        ]
        cleaned_rows.append(
            (doc_id, "\n".join(retained_lines), len(lines), len(removed_indices))
        )
    return cleaned_rows


@pytest.mark.parametrize("size", [1, 3, 5])
def test_winnowing_finds_all_runs_in_low_cardinality_lines(
    spark, as_on_a_cluster, size
):
    rng = random.Random(size)
    pool = ["hot"] * 6 + [" hot\r", "", " ", "a", "b", "c", "é", "Hot"]
    rows = [(n, "\n".join(rng.choices(pool, k=rng.randint(0, 25)))) for n in range(150)]
    actual = remove_repeated_lines(create_documents_df(spark, rows), size)
    assert collect_sorted_rows(actual.drop("runs")) == deduplicate_lines_brute_force(
        rows, size
    )


def test_duplicate_run_extends_in_both_directions_and_reports_source(spark):
    rows = [
        (1, "c\nd\nx\nb\na\ny\ne"),
        (2, "top\na\nb\nc\nd\ne"),
        (3, "z\na\nb\n\nc\nd\ne\nend"),
    ]
    actual = collect_by_doc_id(remove_repeated_lines(create_documents_df(spark, rows)))
    assert [actual[n].text for n in (1, 2, 3)] == [rows[0][1], rows[1][1], "z\nend"]
    assert actual[3].runs == [(1, 6, 2)]


def test_removes_repeated_long_line(spark):
    line = " ".join(generate_words(random.Random(1), 60))
    cjk_line = "山川草木花鳥風月春夏秋冬"
    rows = [
        (1, f"a\n{line}\nb\n{cjk_line}"),
        (2, f"c\n{line}\nd\na"),
        (3, f"e\n{cjk_line}"),
    ]
    actual = collect_by_doc_id(remove_repeated_lines(create_documents_df(spark, rows)))
    assert [actual[n].text for n in (1, 2, 3)] == [rows[0][1], "c\nd\na", "e"]
    assert actual[2].runs == [(1, 1, 1)]


def test_empties_duplicate_documents_of_one_or_two_lines(spark):
    texts = ["a\nb", "a\n\nb", "c", "c", "a\nb\nd"]
    actual = collect_by_doc_id(
        remove_repeated_lines(create_documents_df(spark, enumerate(texts)))
    )
    assert [actual[n].text for n in range(5)] == ["a\nb", "", "c", "", "a\nb\nd"]


def test_keeps_boilerplate_line_only_in_first_document(spark, as_on_a_cluster):
    rows = [(n, f"top {n}\nAdvertisement\nend {n}") for n in range(200)]
    rare_rows = [(200, "x\nrare")] * 9 + [(201, "y\nrare")]
    actual = remove_repeated_lines(create_documents_df(spark, rows + rare_rows)).select(
        "doc_id", "text"
    )
    assert collect_sorted_rows(actual) == [
        rows[0],
        *[(n, f"top {n}\nend {n}") for n in range(1, 200)],
        *rare_rows,
    ]


def test_short_and_long_repeats_match_brute_force(spark, as_on_a_cluster):
    rng = random.Random(2)
    pool = [
        " ".join(generate_words(rng, rng.choice([1, 1, 2, 4, 7, 8])))
        for _ in range(300)
    ]
    texts = []
    occurrences_by_window = defaultdict(list)
    for doc_id in range(150):
        starts = rng.choices(range(len(pool)), k=rng.randint(1, 4))
        texts.append(
            [
                line
                for start in starts
                for line in pool[start : start + rng.randint(1, 4)]
            ]
        )
        for size in (1, 2, 3):
            for start in range(len(texts[-1]) - size + 1):
                occurrences_by_window[tuple(texts[-1][start : start + size])].append(
                    (doc_id, start)
                )
    expected = [list(lines) for lines in texts]
    for window, occurrences in occurrences_by_window.items():
        should_remove = (
            len(window) == 3
            or len(" ".join(window).split()) >= 8
            or len(dict(occurrences)) >= 5
        )
        for doc_id, start in occurrences[1:]:
            if should_remove or len(window) == len(texts[doc_id]):
                expected[doc_id][start : start + len(window)] = [None] * len(window)
    actual = collect_by_doc_id(
        remove_repeated_lines(
            create_documents_df(spark, enumerate(map("\n".join, texts)))
        )
    )
    assert [actual[n].text for n in range(150)] == [
        "\n".join(filter(None, lines)) for lines in expected
    ]


def test_handles_nulls_and_duplicate_rows(spark):
    rows = [(1, "a\nb\nc"), (1, "a\nb\nc"), (None, "a\nb\nc\nd"), (2, None), (3, "")]
    assert collect_sorted_rows(
        remove_repeated_lines(create_documents_df(spark, rows)).drop("runs")
    ) == [
        (None, "d", 4, 3),
        (1, "a\nb\nc", 3, 0),
        (1, "a\nb\nc", 3, 0),
        (2, None, 0, 0),
        (3, "", 1, 0),
    ]


def test_deduplicates_document_with_many_lines(spark):
    half = "\n".join(map(str, range(50_000)))
    (actual,) = remove_repeated_lines(
        create_documents_df(spark, [(1, f"{half}\n{half}")])
    ).collect()
    assert (actual.text, actual.runs) == (half, [(50_000, 99_999, 1)])
