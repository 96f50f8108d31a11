"""Tokenize a block of texts into words without creating a Python object per word."""

import string

import numpy as np
import pyarrow as pa

from lectern.llm.arrays import binary_array, splitmix64, sizes_to_offsets, concat_ranges

_SPACE = ord(" ")
_LANE_BYTES = 8
# Bit masks that select the first 0 to 8 bytes of a little-endian integer.
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(separators: str, lower: bool = True) -> bytes:
    """Build a byte translation table that maps separators to spaces and, optionally, A-Z to a-z."""
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower else table


# Split on ASCII whitespace, either preserving case or lowercasing A-Z.
WHITESPACE_CASED = _build_translation_table(string.whitespace, lower=False)
WHITESPACE_UNCASED = _build_translation_table(string.whitespace)
# Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
ALPHANUMERIC_UNCASED = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)


class TokenizedTexts:
    """A block of texts split into words, indexed consecutively. Null texts have no words.

    ``original`` holds the UTF-8 texts, each preceded by a space, and ``data`` holds the same bytes
    mapped through ``translation_table``. Word ``i`` spans ``starts[i]`` to ``stops[i]`` in both.
    Text ``j`` starts at byte ``text_starts[j]`` and word ``offsets[j]``, and has ``counts[j]`` words.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.original = b" ".join([b"", *encoded, b" " * _LANE_BYTES])
        self.data = np.frombuffer(self.original.translate(translation_table), np.uint8)
        in_word = self.data != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[::2] + 1
        self.stops = boundaries[1::2] + 1
        self.text_starts = (
            sizes_to_offsets(np.fromiter(map(len, encoded), np.int64) + 1) + 1
        )
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self) -> pa.BinaryArray:
        """Return the bytes of each word."""
        return binary_array(self.stops - self.starts, self.data[self.data != _SPACE])

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words, each followed by one space, and their start offsets plus the end."""
        keep_mask = self.data != _SPACE
        keep_mask[self.stops] = True
        return self.data[keep_mask].tobytes(), sizes_to_offsets(
            self.stops - self.starts + 1
        )

    def hashes(self) -> np.ndarray:
        """Compute an unsigned 64-bit hash of each full word, reading eight bytes at a time."""
        lanes = np.ndarray(
            len(self.data) - _LANE_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        sizes = self.stops - self.starts
        sums = lanes[self.starts] & _LANE_MASKS[np.minimum(sizes, _LANE_BYTES)]
        sums += sizes.view(np.uint64) * _HASH_MULTIPLIER

        long_words = np.flatnonzero(sizes > _LANE_BYTES)
        n_extra_lanes = (sizes[long_words] - 1) // _LANE_BYTES
        word_idx = np.repeat(long_words, n_extra_lanes)
        offsets = concat_ranges(1, n_extra_lanes) * _LANE_BYTES
        masks = _LANE_MASKS[np.minimum(sizes[word_idx] - offsets, _LANE_BYTES)]
        extra_lanes = (lanes[self.starts[word_idx] + offsets] & masks) + offsets.view(
            np.uint64
        ) * _HASH_MULTIPLIER
        np.add.at(sums, word_idx, splitmix64(extra_lanes))
        return splitmix64(sums)


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the ``size``-word shingle starting at each word.

    Callers must ignore shingles that extend past the end of a text.
    """
    sums = word_hashes.astype(np.uint64)
    for step in range(1, size):
        sums *= _HASH_MULTIPLIER
        sums[:-step] += word_hashes[step:]
    return splitmix64(sums)
