"""Vectorized helpers for processing a batch of texts: byte buffers, tokenization and hashing.

Nested lists are stored as flat arrays with ``offsets``, as in Arrow: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\v\f\r"

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for every start and size pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets. Inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def extract_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Return the bytes of each span as a binary array. Spans may overlap."""
    raw_bytes = data.tobytes()
    bounds = zip(starts.tolist(), (starts + sizes).tolist())
    return pa.array([raw_bytes[start:end] for start, end in bounds], pa.binary())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_list_array(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return values and offsets, treating null lists as empty. Inverse of ``to_list_array``."""
    return lists.flatten(), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    mixed = values.astype(np.uint64) + _GOLDEN_RATIO
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def chain(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return earlier * _GOLDEN_RATIO + later


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset, including ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of the bytes in each span."""
    lane_counts = np.maximum((sizes + 7) >> 3, 1)
    offsets = sizes_to_offsets(lane_counts)
    lane_indices = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lane_counts)
    values = uint64_windows(data)[np.repeat(starts, lane_counts) + 8 * lane_indices]
    values[offsets[1:] - 1] &= _LOW_BYTE_MASKS[sizes - 8 * (lane_counts - 1)]
    sums = np.add.reduceat(
        mix64(chain(lane_indices.view(np.uint64), values)), offsets[:-1]
    )
    return chain(sizes.astype(np.uint64), sums)


class Words:
    """A batch of texts, ASCII-lowercased and split into words on the ``separators`` bytes."""

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE):
        data, text_offsets = to_byte_buffer(texts)
        self._lowered = data.tobytes().lower()
        self._separators = separators
        is_word_byte = np.ones(256, bool)
        is_word_byte[list(separators)] = False
        in_word = np.frombuffer(self._lowered.translate(is_word_byte.tobytes()), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        self._starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self._sizes = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - self._starts
        self.offsets = np.searchsorted(self._starts, text_offsets)

    def hashes(self) -> np.ndarray:
        return hash_spans(
            np.frombuffer(self._lowered, np.uint8), self._starts, self._sizes
        )

    def binaries(self) -> pa.Array:
        word_bytes = self._lowered.translate(None, self._separators)
        return to_binary_array(word_bytes, sizes_to_offsets(self._sizes))


def shingles(
    words: np.ndarray,
    offsets: np.ndarray,
    size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray] = chain,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one combined value per shingle of ``size`` words, and the offsets for each text.

    ``words`` must be nonzero numbers. A non-empty text with fewer words yields a single shingle.
    """
    word_counts = np.diff(offsets)
    starts = offsets[:-1] + (size - 1) * np.arange(len(word_counts))
    padded = np.zeros(len(words) + (size - 1) * (len(word_counts) + 1), words.dtype)
    padded[concat_ranges(starts, word_counts)] = words
    n_windows = len(padded) - size + 1
    combined = reduce(
        combine, (padded[shift : shift + n_windows] for shift in range(size))
    )
    shingle_counts = np.maximum(word_counts - size + 1, np.minimum(word_counts, 1))
    return combined[concat_ranges(starts, shingle_counts)], sizes_to_offsets(
        shingle_counts
    )
