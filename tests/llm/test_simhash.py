import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from lectern.llm.simhash import drop_near_duplicates, near_duplicate_groups
from lectern.llm.simhash.gray_index import gray_rank, find_hamming_links
from lectern.llm.simhash.groups import compute_fingerprints
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import create_documents_df, lower_ascii, generate_words


def simhash(text):
    words = lower_ascii(text).encode().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


@given(
    st.lists(
        st.none() | st.text("abÉA  \t\n\xa0\x1c", max_size=30), min_size=1, max_size=5
    )
)
@example(["a " * 1000, None, " ".join(map(str, range(257)))])
def test_fingerprints_match_reference_simhash(texts):
    actual = compute_fingerprints(pa.array(texts, pa.string()), 3)
    assert actual.tolist() == [to_signed_int64(simhash(text)) for text in texts]


def test_adjacent_values_in_gray_order_differ_by_one_bit(spark):
    ordered = [row.id for row in spark.range(256).orderBy(gray_rank("id")).collect()]
    assert {(a ^ b).bit_count() for a, b in zip(ordered, ordered[1:])} == {1}


@pytest.mark.parametrize(
    "distance, shard_size", [(2, 8), (2, 100), (3, 100_000), (0, 100)]
)
def test_hamming_index_components_match_brute_force(
    spark, as_on_a_cluster, distance, shard_size
):
    rng = random.Random(1)
    values = [0, 2**63, 2**64 - 1] + [rng.getrandbits(64) for _ in range(150)]
    for _ in range(700):
        base_value = values[5] if rng.random() < 0.3 else rng.choice(values)
        values.append(
            base_value
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        )
    near_pairs = [
        pair
        for pair in combinations(values, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    ]

    df = spark.createDataFrame(
        [(to_signed_int64(value),) for value in values], "fingerprint long"
    )
    signed_edges = find_hamming_links(df, distance, shard_size).collect()
    edges = [(a % 2**64, b % 2**64) for a, b in signed_edges]
    assert find_connected_components(values, edges) == find_connected_components(
        values, near_pairs
    )


def test_groups_and_drops_near_duplicates(spark):
    rng = random.Random(2)
    texts = [generate_words(rng, 400) for _ in range(8)]
    for _ in range(50):
        edited = list(rng.choice(texts))
        edited[rng.randrange(400)] = "edit"
        texts.append(edited)
    rows = list(
        zip(rng.sample(range(99), 62), [*map(" ".join, texts), None, "", " \n", "One"])
    )
    fingerprints = {doc_id: simhash(text) for doc_id, text in rows}
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    components = find_connected_components(fingerprints, near_pairs)
    assert any(fingerprints[a] != fingerprints[b] for a, b in near_pairs)

    df = create_documents_df(spark, rows)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(components[doc_id]))
        for doc_id in sorted(fingerprints)
    ]
    assert collect_sorted_rows(near_duplicate_groups(df)) == expected
    canonical_rows = [row for row in rows if row[0] == min(components[row[0]])]
    assert collect_sorted_rows(drop_near_duplicates(df)) == sorted(canonical_rows)


def test_deduplication_shuffles_text_column_once(
    spark, as_on_a_cluster, sample_dir, capsys
):
    drop_near_duplicates(spark.read.parquet(f"{sample_dir}/documents.parquet")).explain(
        "formatted"
    )
    assert len(re.findall(r"\) Exchange\nInput .*text#", capsys.readouterr().out)) == 1


def test_deduplicates_identical_rows_and_rows_with_null_ids(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (None, "A  b"),
        (None, "c"),
        (None, "c"),
        (1, "d " * 200_000),
    ]
    assert collect_sorted_rows(
        drop_near_duplicates(create_documents_df(spark, rows))
    ) == [rows[3], rows[0], rows[5]]
