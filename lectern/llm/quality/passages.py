"""Split texts into passages and extract character, word and repetition features."""

import string

import numpy as np
import pyarrow as pa

from lectern.llm.arrays import (
    splitmix64,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_starts,
)
from lectern.llm.words import WHITESPACE_UNCASED, TokenizedTexts, shingle_hashes

PASSAGE_WORDS = 64
_MAX_WORD_LENGTH = 16
_WORD_BUCKETS = 64

# Classes for the byte histogram. All unlisted bytes share one additional class.
_BYTE_CLASSES = [
    b"aeiou",
    b"bcdfghjklmnpqrstvwxyz",
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n",
    bytes(range(0x80, 0xC0)),
    bytes(range(0xC0, 0x100)),
    *[char.encode() for char in string.punctuation],
]
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES, 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
NUM_FEATURES = len(_BYTE_CLASSES) + 1 + _MAX_WORD_LENGTH + _WORD_BUCKETS + 6


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of ``NUM_FEATURES`` values in [0, 1] per passage, and passage counts per text.

    Each text is split into the fewest evenly sized passages of at most ``PASSAGE_WORDS`` words.
    A text with no words yields one empty passage. Features are computed independently per text.
    """
    words = TokenizedTexts(texts, WHITESPACE_UNCASED)
    passage_counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    text_ids = segment_ids(passage_counts)
    passage_positions = concat_ranges(0, passage_counts)
    first_word = (
        words.offsets[text_ids]
        + passage_positions * words.counts[text_ids] // passage_counts[text_ids]
    )
    word_counts = np.diff(first_word, append=len(words))
    passage_ids = segment_ids(word_counts)

    # A passage's bytes extend to the start of the next passage; each text has one leading space.
    first_byte = np.append(words.starts, 0)[first_word]
    first_byte[sizes_to_offsets(passage_counts)[:-1]] = words.text_starts[:-1] - 1
    byte_counts = np.diff(first_byte, append=words.text_starts[-1] - 1)
    byte_classes = np.frombuffer(
        words.original.translate(_BYTE_TO_CLASS), np.uint8, byte_counts.sum()
    )

    hashes = words.hashes()
    word_text_ids = text_ids[passage_ids]
    salted_hashes = splitmix64(hashes + word_text_ids.view(np.uint64))
    trigram_hashes = shingle_hashes(salted_hashes, 3)
    repetition_masks = [
        ~run_starts(salted_hashes),
        _duplicate_mask(hashes + passage_ids.view(np.uint64)),
        _duplicate_mask(salted_hashes),
        _duplicate_mask(trigram_hashes),
    ]
    word_lengths = np.minimum(words.stops - words.starts, _MAX_WORD_LENGTH)
    word_feature_counts = np.column_stack(
        [
            _histogram(word_counts, word_lengths - 1, _MAX_WORD_LENGTH),
            _histogram(
                word_counts, hashes.view(np.int64) % _WORD_BUCKETS, _WORD_BUCKETS
            ),
            *[
                np.bincount(passage_ids[mask], minlength=len(text_ids))
                for mask in repetition_masks
            ],
        ]
    )
    features = [
        _histogram(byte_counts, byte_classes, len(_BYTE_CLASSES) + 1)
        / byte_counts[:, None],
        word_feature_counts / np.maximum(word_counts, 1)[:, None],
        word_counts / PASSAGE_WORDS,
        1 / (passage_positions + 1),
    ]
    return np.sqrt(np.column_stack(features), dtype=np.float32), passage_counts


def _histogram(sizes: np.ndarray, values: np.ndarray, bins: int) -> np.ndarray:
    """Compute a histogram of ``values`` for each consecutive passage of the given sizes."""
    bin_indices = np.arange(0, len(sizes) * bins, bins).repeat(sizes)
    bin_indices += values
    return np.bincount(bin_indices, minlength=len(sizes) * bins).reshape(-1, bins)


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    is_duplicate = np.ones(len(values), bool)
    is_duplicate[
        np.minimum.reduceat(order, np.flatnonzero(run_starts(values[order])))
    ] = False
    return is_duplicate
