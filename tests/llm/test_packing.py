import random
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lectern.llm import tokens
from lectern.llm.packing import OpenSequences, pack_documents, build_padded_sequences
from lectern.llm.tokens import (
    TextEncoder,
    WordEncoder,
    fastest_encoder,
    vocabulary_path,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import create_documents_df, generate_words

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
END, PAD = 2, 99_999


def load_tokenizer(name):
    return Tokenizer.from_file(vocabulary_path(name))


def test_chunk_placement_minimizes_sum_of_squares():
    rng = random.Random(1)
    open_sequences = OpenSequences(20)
    fill_levels = Counter()

    def sum_of_squares(sequence, size):
        partial_fills = [
            fill
            for fill in (fill_levels + Counter({sequence: size})).values()
            if fill < 20
        ]
        return sum(count**2 for count in Counter(partial_fills).values())

    for size in rng.choices(range(1, 21), k=300):
        candidates = [
            sequence
            for sequence in [*fill_levels, "new"]
            if fill_levels[sequence] + size <= 20
        ]
        sequence, offset = open_sequences.place(size)
        assert sum_of_squares(sequence, size) == min(
            sum_of_squares(candidate, size) for candidate in candidates
        )
        assert offset == fill_levels[sequence] <= 20 - size
        fill_levels[sequence] += size


@pytest.mark.parametrize("remembered", [0, tokens.REMEMBERED_BYTES])
@pytest.mark.parametrize("vocabulary", [WORDS, BYTES])
def test_word_encoder_matches_text_encoder(monkeypatch, vocabulary, remembered):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", remembered)
    rng = random.Random(2)
    fragments = [
        *"abJIstΣİ😀漢12'.,!|<>    \n\t\0\x1c\x85\xa0\u0301\u030c\u0307",
        "<|endoftext|>",
    ]
    fragments += [
        "<|ENDOFTEXT|>",
        "'re",
        "'LL",
        "|\n|",
        "|\n",
        "é",
        "à",
        "\u2003",
        "\u3000",
    ]
    encoder = fastest_encoder(load_tokenizer(vocabulary))
    reference_encoder = TextEncoder(load_tokenizer(vocabulary))
    assert isinstance(encoder, WordEncoder)
    for _ in range(4):
        texts = pa.array(
            [None, *("".join(rng.choices(fragments, k=n % 40)) for n in range(2000))]
        )
        assert all(
            map(np.array_equal, encoder.encode(texts), reference_encoder.encode(texts))
        )


@pytest.mark.parametrize("vocabulary", [WORDS, BYTES])
def test_sequences_contain_each_token_once_with_low_padding(spark, vocabulary):
    rng = random.Random(3)
    texts = [" ".join(generate_words(rng, rng.randint(1, 30))) for _ in range(600)]
    rows = [
        *enumerate([*texts, None, "", " ".join(generate_words(rng, 5000))]),
        (None, "no id"),
    ]
    chunks_df = pack_documents(
        create_documents_df(spark, rows), vocabulary_path(vocabulary), END, 128
    )
    sequences = {
        row.sequence_id: row
        for row in build_padded_sequences(chunks_df, PAD, 128).collect()
    }

    reconstructed = {doc_id: [] for doc_id, _ in rows}
    for chunk in sorted(chunks_df.collect(), key=lambda chunk: chunk.start):
        token_ids = sequences[chunk.sequence_id].input_ids[
            chunk.offset : chunk.offset + chunk.length
        ]
        assert chunk.start == len(reconstructed[chunk.doc_id])
        assert chunk.ids == np.array(token_ids, "<u4").tobytes()
        assert chunk.length == chunk.doc_tokens or chunk.doc_tokens > 128
        reconstructed[chunk.doc_id] += token_ids
    encode = partial(load_tokenizer(vocabulary).encode, add_special_tokens=False)
    assert reconstructed == {
        doc_id: [*encode(text or "").ids, END] for doc_id, text in rows
    }
    for row in sequences.values():
        assert row.input_ids[sum(row.lengths) :] == [PAD] * (128 - sum(row.lengths))
    assert sum(map(len, reconstructed.values())) >= 0.96 * 128 * len(sequences)


def test_packing_keeps_duplicate_rows_and_is_order_independent(spark):
    def pack_and_collect(rows):
        df = create_documents_df(spark, rows, partitions=1)
        return collect_sorted_rows(pack_documents(df, vocabulary_path(WORDS), END, 8))

    rows = [(n % 20, "a " * (n % 5)) for n in range(30)]
    assert pack_and_collect(rows) == pack_and_collect(rows[::-1])
    assert len(pack_and_collect(rows)) == 30
