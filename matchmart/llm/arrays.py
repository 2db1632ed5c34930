"""Vectorized executor-side helpers to tokenize, shingle and hash texts in a flat byte buffer.

A ragged array is stored as flat ``values`` and offsets in ``bounds``, with list ``i`` at
``values[bounds[i]:bounds[i + 1]]``. All hashes are 64-bit and deterministic across machines.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text processed at a time. Bounds task memory regardless of Spark's batch size.
CHUNK_BYTES = 1 << 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)

Texts = pa.Array | pa.ChunkedArray


class RaggedArray(NamedTuple):
    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def at(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def sums(self) -> np.ndarray:
        """Sum each list. Hash sums wrap on overflow, and an empty list sums to 0."""
        return np.diff(
            np.cumulative_sum(self.values, include_initial=True)[self.bounds]
        )


class Spans(NamedTuple):
    """Byte ranges in ``data``, grouped by source text using the offsets in ``bounds``."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    def prefixes(self, sizes: Iterable[int]) -> Iterator[np.ndarray]:
        """Yield span prefixes of each size (up to 8 bytes) as integers, or 0 for shorter spans."""
        heads = sliding_uint64(self.data)[self.starts]
        lengths = self.stops - self.starts
        return ((heads & _LOW_BYTE_MASKS[size]) * (lengths >= size) for size in sizes)

    def hashes(self) -> RaggedArray:
        windows = sliding_uint64(self.data)
        lengths = self.stops - self.starts
        hashes = mix64(windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_idx = np.flatnonzero(lengths > 8)
        n_tail_parts = (lengths[long_idx] - 1) // 8
        span_idx = np.repeat(long_idx, n_tail_parts)
        offsets = 8 * concat_ranges(1, n_tail_parts)
        part_sizes = np.minimum(lengths[span_idx] - offsets, 8)
        parts = mix64(
            windows[self.starts[span_idx] + offsets] & _LOW_BYTE_MASKS[part_sizes]
        )
        hashes[long_idx] += RaggedArray(
            hash_combine(parts, offsets), sizes_to_offsets(n_tail_parts)
        ).sums()
        return RaggedArray(hash_combine(hashes, lengths), self.bounds)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def hash_combine(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine each pair of integers into a single hash."""
    return mix64(
        first.astype(np.uint64, copy=False) * HASH_MULTIPLIER + np.uint64(second)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def find_in_sorted(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(queries.shape, -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == queries, indices, -1)


def as_bytes(texts: Texts) -> RaggedArray:
    """Return the bytes of each UTF-8 string or binary value. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    combined = (
        filled.combine_chunks() if isinstance(filled, pa.ChunkedArray) else filled
    )
    _, offset_buffer, data = combined.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[combined.offset :][
        : len(combined) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(lists: RaggedArray) -> pa.Array:
    """Serialize each list as one binary value containing the raw bytes of its elements."""
    values = np.ascontiguousarray(lists.values)
    buffers = [None, pa.py_buffer(lists.bounds * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(lists.sizes), buffers).cast(
        pa.binary()
    )


def rows_as_binary(matrix: np.ndarray) -> pa.Array:
    return as_binary(
        RaggedArray(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
    )


def binary_as_rows(values: Texts) -> np.ndarray:
    """Deserialize the output of ``rows_as_binary`` into a uint64 matrix."""
    return as_bytes(values).values.copy().view(np.uint64).reshape(len(values), -1)


def sliding_uint64(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end of the data."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, "<u8", padded, strides=(1,))


def chunks(texts: Texts, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices covering about ``chunk_bytes`` of text each, without splitting any text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(sizes_to_offsets(lengths)[:-1] // chunk_bytes).tolist()
        )
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``chunk_bytes`` in the ``text`` column."""
    for batch in batches:
        # Workers are reused, and Arrow's pool would retain memory freed by earlier batches and tasks.
        pa.default_memory_pool().release_unused()
        yield from (batch[chunk] for chunk in chunks(batch["text"], chunk_bytes))


def spans_from_mask(texts: RaggedArray, mask: np.ndarray) -> Spans:
    """Return the maximal runs of bytes selected by ``mask``, split at text boundaries."""
    is_start, is_end = mask.copy(), mask.copy()
    is_start[1:] &= ~mask[:-1]
    is_end[:-1] &= ~mask[1:]
    boundaries = texts.bounds[(texts.bounds > 0) & (texts.bounds < len(mask))]
    is_start[boundaries], is_end[boundaries - 1] = (
        mask[boundaries],
        mask[boundaries - 1],
    )
    starts = np.flatnonzero(is_start)
    stops = np.flatnonzero(is_end) + 1
    return Spans(texts.values, starts, stops, np.searchsorted(starts, texts.bounds))


def whitespace_token_spans(texts: Texts) -> Spans:
    """Tokenize on ASCII whitespace, keeping punctuation in the tokens."""
    encoded = as_bytes(texts)
    return spans_from_mask(
        encoded, (encoded.values != ord(" ")) & ~between(encoded.values, "\t", "\r")
    )


def word_spans(texts: Texts) -> Spans:
    """Tokenize into runs of ASCII alphanumerics and non-ASCII characters.

    Latin-1 and general punctuation are treated as separators.
    """
    encoded = as_bytes(texts)
    data = encoded.values
    is_word = between(data | 0x20, "a", "z") | between(data, "0", "9") | (data >= 0x80)
    # In UTF-8, U+0080 to U+00BF begin with C2, and U+2000 to U+203F with E2 80.
    latin_idx = np.flatnonzero(data[:-1] == 0xC2)
    general_idx = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    is_word[
        np.concatenate(
            [latin_idx, latin_idx + 1, general_idx, general_idx + 1, general_idx + 2]
        )
    ] = False
    return spans_from_mask(encoded, is_word)


def between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    return (data >= ord(low)) & (data <= ord(high))


def shingles(words: RaggedArray, width: int, short_as_one: bool = False) -> RaggedArray:
    """Hash every window of ``width`` consecutive words in each text, in order.

    Shorter texts produce no shingles, or one shingle of all their words if ``short_as_one`` is set.
    """
    sizes = words.sizes
    starts = sizes_to_offsets(sizes + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], sizes)] = words.values
    hashes = padded[:-width].copy()
    for shift in range(1, width):
        hashes *= HASH_MULTIPLIER
        hashes += padded[shift : shift - width]
    counts = np.maximum(sizes - width + 1, (sizes > 0) & short_as_one)
    return RaggedArray(
        mix64(hashes[concat_ranges(starts[:-1], counts)]), sizes_to_offsets(counts)
    )


def sort_and_deduplicate(lists: RaggedArray) -> RaggedArray:
    """Sort each list and remove its duplicates."""
    values = lists.values.copy()
    for start, stop in pairwise(lists.bounds.tolist()):
        values[start:stop].sort()
    run_starts = run_offsets(values, lists.owners)[:-1]
    return RaggedArray(values[run_starts], np.searchsorted(run_starts, lists.bounds))
