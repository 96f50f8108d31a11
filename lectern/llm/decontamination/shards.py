"""Build a suffix array over a shard of training documents and search it for benchmark suffixes."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lectern.llm.arrays import (
    segment_ids,
    concat_ranges,
    reduce_ranges,
    run_starts,
    iter_slices,
)
from lectern.llm.words import ALPHANUMERIC_UNCASED, TokenizedTexts

# Sentinel for the end of a benchmark item and for words missing from the shard's vocabulary.
_NO_WORD = -1


class CodedTexts:
    """Texts dictionary-encoded as one token ID array, each ending in a unique terminator."""

    def __init__(self, texts: pa.Array):
        words = TokenizedTexts(texts, ALPHANUMERIC_UNCASED)
        encoded = words.strings().dictionary_encode()
        self.vocabulary = encoded.dictionary
        terminators = len(self.vocabulary) + np.arange(len(texts))
        self.tokens = np.insert(
            encoded.indices.to_numpy(), words.offsets[1:], terminators
        )
        self.counts = words.counts
        self.starts = words.offsets[:-1] + np.arange(len(texts))

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each token position to its text index and its word offset within that text."""
        text_idx = np.searchsorted(self.starts, positions, "right") - 1
        return text_idx, positions - self.starts[text_idx]

    def in_words_of(self, other: "CodedTexts") -> np.ndarray:
        """Re-encode the tokens using the vocabulary of ``other``."""
        id_mapping = (
            pc.index_in(self.vocabulary, other.vocabulary)
            .fill_null(_NO_WORD)
            .to_numpy()
        )
        return np.append(id_mapping, np.full(len(self.counts), _NO_WORD))[self.tokens]


@dataclass
class SuffixMatchRanges:
    """Query suffixes and the suffix array ranges that match their first ``length`` words.

    The subrange ``[inner_low, inner_high)`` also matches the next word.
    """

    length: int
    suffixes: np.ndarray
    low: np.ndarray
    inner_low: np.ndarray
    inner_high: np.ndarray
    high: np.ndarray


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The last token must be unique."""
    num_tokens = len(tokens)
    bits_per_token = max(int(tokens.max()).bit_length(), 1)
    prefix_length = 63 // bits_per_token
    keys = np.zeros(num_tokens, np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_token
        keys[: max(num_tokens - offset, 0)] |= tokens[offset:]

    suffix_array, rank = np.empty((2, num_tokens), np.int64)
    slots = suffixes = np.arange(num_tokens)
    while len(slots):
        sort_order = np.argsort(keys)
        suffix_array[slots] = suffixes = suffixes[sort_order]
        is_group_start = run_starts(keys[sort_order])
        rank[suffixes] = np.maximum.accumulate(slots * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = rank[suffixes] * num_tokens + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def search(
    tokens: np.ndarray, suffix_array: np.ndarray, query_tokens: np.ndarray
) -> Iterator[SuffixMatchRanges]:
    """Binary-search the suffix array for every query suffix, extending matches word by word."""
    sorted_tokens = tokens[suffix_array]
    low, high = (
        np.searchsorted(sorted_tokens, query_tokens, side) for side in ("left", "right")
    )
    suffixes, length = np.arange(len(query_tokens)), 1
    while (has_match := low < high).any():
        suffixes = suffixes[has_match]
        low = low[has_match]
        high = high[has_match]
        next_tokens = query_tokens[suffixes + length]
        inner_low = _lower_bound(tokens[length:], suffix_array, next_tokens, low, high)
        inner_high = _lower_bound(
            tokens[length:], suffix_array, next_tokens + 1, inner_low, high
        )
        yield SuffixMatchRanges(length, suffixes, low, inner_low, inner_high, high)
        low = inner_low
        high = inner_high
        length = length + 1


def find_maximal_matches(
    shard: CodedTexts, items: CodedTexts, min_words: int
) -> np.ndarray:
    """Find all maximal exact matches that span at least ``min_words`` words or an entire item.

    A match is maximal if it cannot be extended in either direction. Returns an array with one
    column per match and five rows: document index, word offset in the document, item index, word
    offset in the item, and length. Matches are sorted by the first two.
    """
    query_tokens = items.in_words_of(shard)
    suffix_array = build_suffix_array(shard.tokens)
    min_lengths = np.minimum(items.counts, min_words).repeat(items.counts + 1)
    match_chunks = [np.empty((3, 0), np.int64)]
    for ranges in search(shard.tokens, suffix_array, query_tokens):
        meets_min_length = min_lengths[ranges.suffixes] <= ranges.length
        for low, high in (
            (ranges.low, ranges.inner_low),
            (ranges.inner_high, ranges.high),
        ):
            right_maximal_idx = np.flatnonzero(meets_min_length & (low < high))
            sizes = (high - low)[right_maximal_idx]
            for chunk in iter_slices(sizes, len(suffix_array)):
                query_pos = ranges.suffixes[right_maximal_idx[chunk]].repeat(
                    sizes[chunk]
                )
                shard_pos = suffix_array[
                    concat_ranges(low[right_maximal_idx[chunk]], sizes[chunk])
                ]
                is_left_maximal = (
                    query_tokens[query_pos - 1] != shard.tokens[shard_pos - 1]
                )
                lengths = np.full(is_left_maximal.sum(), ranges.length)
                match_chunks.append(
                    np.stack(
                        [
                            shard_pos[is_left_maximal],
                            query_pos[is_left_maximal],
                            lengths,
                        ]
                    )
                )
    matches = np.concatenate(match_chunks, axis=1)
    shard_pos, query_pos, length = matches[:, np.lexsort(matches[::-1])]
    return np.stack([*shard.locate(shard_pos), *items.locate(query_pos), length])


def find_longest_match_per_item(shard: CodedTexts, items: CodedTexts) -> np.ndarray:
    """Return each item's longest match (earliest on ties) in ``find_maximal_matches`` format."""
    query_tokens = items.in_words_of(shard)
    suffix_array = build_suffix_array(shard.tokens)
    length, low, high = np.zeros((3, len(query_tokens)), np.int64)
    for ranges in search(shard.tokens, suffix_array, query_tokens):
        length[ranges.suffixes] = ranges.length
        low[ranges.suffixes], high[ranges.suffixes] = ranges.low, ranges.high
    longest_idx = np.lexsort([-length, segment_ids(items.counts + 1)])[items.starts]
    longest_idx = longest_idx[length[longest_idx] > 0]
    shard_pos = reduce_ranges(
        np.minimum, suffix_array, low[longest_idx], high[longest_idx]
    )
    return np.stack(
        [*shard.locate(shard_pos), *items.locate(longest_idx), length[longest_idx]]
    )


def _lower_bound(
    tokens: np.ndarray,
    suffix_array: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Return the first suffix array index in each range whose token is at least the target."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) >> 1
        below_target = tokens[suffix_array[middle]] < targets[active]
        low[active[below_target]] = middle[below_target] + 1
        high[active[~below_target]] = middle[~below_target]
        active = active[low[active] < high[active]]
    return low
