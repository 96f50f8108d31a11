"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from lectern.llm.arrays import binary_array, sizes_to_offsets, concat_ranges
from lectern.llm.words import WHITESPACE_CASED, TokenizedTexts

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# A worker clears its cache of encoded words once it exceeds this size, including token ids.
REMEMBERED_BYTES = 64 << 20
_WORDS_PER_CALL = 200
# Delimits words encoded in one call. No word contains whitespace after a visible character.
_WORD_END = "|\n|"
# Covers every kind of whitespace in every position, to test where a text can safely be split.
_SPACING_PROBE = " A reef's  tide,\t12 é.\nkelp .\r\n\x0bAnd\x0cso ? ! on the\n\n way "

# Splits texts into words, returning the words and the index of each text's first word.
_WordSplitter = Callable[[pa.Array], tuple[pa.BinaryArray, np.ndarray]]


def vocabulary_path(name: str) -> str:
    """Return the path of a vocabulary file in the ``TOKENIZER_DIR`` directory."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"Give the path of a vocabulary file, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file (a few megabytes) to the executors."""
    return spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )


def get_or_create_per_worker(
    vocabulary: Broadcast, factory: Callable[[Tokenizer], Any]
) -> Any:
    """Return ``factory(tokenizer)`` for a broadcast vocabulary, with truncation and padding off.

    The result is cached in the worker's copy of the broadcast value, so it is reused across tasks.
    """
    if "made" not in vocabulary.value:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(vocabulary.value["definition"])
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary.value["made"] = factory(tokenizer)
    return vocabulary.value["made"]


def fastest_encoder(tokenizer: Tokenizer) -> "TextEncoder | WordEncoder":
    """Return a ``WordEncoder`` if per-word encoding gives the same ids, else a ``TextEncoder``."""
    for splitter in (_split_words, _split_words_with_leading_space):
        words = splitter(pa.array([_SPACING_PROBE]))[0].cast(pa.string()).to_pylist()
        expected_ids, *ids_per_word = _encode_batch(tokenizer, [_SPACING_PROBE, *words])
        if expected_ids == [token_id for ids in ids_per_word for token_id in ids]:
            return WordEncoder(tokenizer, splitter)
    return TextEncoder(tokenizer)


class TextEncoder:
    """Encodes whole texts. Works with any tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        encoded = _encode_batch(self._tokenizer, texts.fill_null("").to_pylist())
        ids = np.fromiter(chain.from_iterable(encoded), "<u4")
        return ids, np.fromiter(map(len, encoded), np.int64)


class WordEncoder:
    """Encodes each distinct word once and caches its ids. Tokens must not span word boundaries."""

    def __init__(self, tokenizer: Tokenizer, splitter: _WordSplitter):
        tokenizer.add_tokens([AddedToken(_WORD_END, normalized=False)])
        self._tokenizer, self._cut = tokenizer, splitter
        self._word_end = tokenizer.token_to_id(_WORD_END)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if (
            self._known.nbytes + self._ids.nbytes + self._offsets.nbytes
            > REMEMBERED_BYTES
        ):
            self._forget()
        words, text_offsets = self._cut(texts)
        dict_encoded = words.dictionary_encode()
        cache_idx = self._look_up(dict_encoded.dictionary)
        codes = dict_encoded.indices.to_numpy()
        starts = self._offsets[cache_idx]
        sizes = (self._offsets[cache_idx + 1] - starts)[codes]
        return self._ids[concat_ranges(starts[codes], sizes)], np.diff(
            sizes_to_offsets(sizes)[text_offsets]
        )

    def _look_up(self, words: pa.BinaryArray) -> np.ndarray:
        """Return the cache indices of the given distinct words, encoding and caching any misses."""
        cache_idx = np.full(len(words) + 1, -1)
        positions = pc.index_in(self._known, words).fill_null(len(words)).to_numpy()
        cache_idx[positions] = np.arange(len(self._known))
        cache_idx = cache_idx[:-1]
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._known) + np.arange(len(misses))
        self._learn(words.take(misses))
        return cache_idx

    def _learn(self, words: pa.BinaryArray) -> None:
        word_strings = words.cast(pa.string()).to_pylist()
        encoded = [np.empty(0, "<u4")]
        for start in range(0, len(word_strings), _WORDS_PER_CALL):
            joined = (
                _WORD_END.join(word_strings[start : start + _WORDS_PER_CALL])
                + _WORD_END
            )
            encoded.append(np.array(_encode_batch(self._tokenizer, [joined])[0], "<u4"))
        ids = np.concatenate(encoded)
        ends = np.flatnonzero(ids == self._word_end)
        self._offsets = np.append(
            self._offsets, len(self._ids) + ends - np.arange(len(ends))
        )
        self._ids = np.append(self._ids, np.delete(ids, ends))
        self._known = pa.concat_arrays([self._known, words])

    def _forget(self) -> None:
        self._known = pa.array([], pa.binary())
        self._ids = np.empty(0, "<u4")
        self._offsets = np.zeros(1, np.int64)


def _encode_batch(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _split_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    words = TokenizedTexts(texts, WHITESPACE_CASED)
    return words.strings(), words.offsets


def _split_words_with_leading_space(
    texts: pa.Array,
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split into words with leading whitespace, never splitting after a possible non-ASCII space."""
    words = TokenizedTexts(texts, WHITESPACE_CASED)
    data = np.frombuffer(words.original, np.uint8, words.text_starts[-1])
    last_byte = data[words.stops - 1]
    prev_byte = data[words.stops - 2]
    can_split = (last_byte < 0x80) | (prev_byte > 0xC2) & (prev_byte < 0xE0)
    # Offsets exclude the space inserted before each text.
    padding = np.arange(1, len(texts) + 2)
    text_starts = words.text_starts - padding
    is_boundary = np.zeros(text_starts[-1] + 1, bool)
    is_boundary[text_starts] = is_boundary[
        (words.stops - padding[:-1].repeat(words.counts))[can_split]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    prefixed_words = binary_array(
        np.diff(boundaries), np.delete(data, words.text_starts - 1)
    )
    return prefixed_words, np.searchsorted(boundaries, text_starts)
