"""Small NumPy and Arrow helpers for code that runs inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20


def iter_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size exceeds ``limit`` by at most one item."""
    slice_starts = np.flatnonzero(run_starts(sizes_to_offsets(sizes)[:-1] // limit))
    for start, stop in pairwise([*slice_starts.tolist(), len(sizes)]):
        yield slice(start, stop)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks with about ``block_bytes`` of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in iter_slices(sizes, block_bytes):
            yield batch[row_slice]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of contiguous segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def interleave(evens: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """Interleave two arrays of equal length."""
    return np.stack([evens, odds], axis=1).ravel()


def reduce_ranges(
    ufunc: np.ufunc, values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Reduce each ``values[start:stop]`` with ``ufunc``; requires ``start < stop < len(values)``."""
    return ufunc.reduceat(values, interleave(starts, stops))[::2]


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted spans that overlap or are adjacent.

    Returns the index of the first input span and the end offset for each merged span.
    """
    max_stops = np.maximum.accumulate(stops)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > max_stops[:-1]
    return np.flatnonzero(is_start), max_stops[np.roll(is_start, -1)]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def list_array(sizes: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from list sizes and flattened values."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def binary_array(sizes: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the bytes of ``values``, with ``sizes[i]`` values in row i."""
    offsets = (sizes_to_offsets(sizes) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
