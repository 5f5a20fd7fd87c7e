"""Sort the windows of a batch of texts using the suffix arrays of their dictionary and parse.

The *dictionary* holds the distinct phrases in sorted order, and the *parse* encodes the texts as
phrase ranks. A window is a phrase suffix followed by a parse suffix. Phrase suffixes are
prefix-free, so two different ones fully determine the order of their windows, and ties are broken
by the order of the parse suffixes. The suffixes of the original texts are never sorted, and
correctness does not depend on hashing.
"""

from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from threatlens.llm.prefix_free import PrefixFreeParser
from threatlens.llm.texts import uint64_windows, concat_ranges, extract_spans


class Windows(NamedTuple):
    """Window start offsets and keys in sort order. Windows are equal iff their keys are equal."""

    starts: np.ndarray
    keys: np.ndarray


class ParsedTexts:
    """The ``dictionary`` and ``parse`` of the texts in ``data``.

    The last phrase of a text ends at the end of the text, not at a trigger. No window starts in it.
    """

    def __init__(self, parser: PrefixFreeParser, data: np.ndarray, offsets: np.ndarray):
        self._parser = parser
        self._padded = np.pad(data, parser.depth)
        offsets = np.unique(offsets)
        triggers = parser.triggers(data)
        text_ends = offsets[np.searchsorted(offsets, triggers, "right")]
        triggers = triggers[triggers + parser.width <= text_ends]
        self.starts = np.sort(np.concatenate([offsets[:-1], triggers + 1]))
        self._ends = np.sort(np.concatenate([offsets[1:], triggers + parser.width]))
        self._text_ends = offsets[np.searchsorted(offsets, self.starts, "right")]

        phrases = extract_spans(
            data, self.starts, self._ends - self.starts
        ).dictionary_encode()
        order = pc.sort_indices(phrases.dictionary).to_numpy()
        self.dictionary = phrases.dictionary.take(order)
        self.parse = np.argsort(order)[phrases.indices.to_numpy()]

    def parse_suffix_array(self) -> np.ndarray:
        """Build the parse's suffix array by prefix doubling. Suffixes stop at text boundaries."""
        suffix_lengths = np.searchsorted(self.starts, self._text_ends) - np.arange(
            len(self.parse)
        )
        ranks, prefix_length = self.parse + 1, 1
        while prefix_length < suffix_lengths.max(initial=0):
            next_ranks = np.where(
                prefix_length < suffix_lengths, np.roll(ranks, -prefix_length), 0
            )
            ranks = np.unique(ranks << 32 | next_ranks, return_inverse=True)[1] + 1
            prefix_length *= 2
        return np.argsort(ranks, kind="stable")

    def sorted_windows(self) -> Windows:
        """Return all windows of the texts, sorted by phrase suffix and then by parse suffix."""
        triggers = self._ends - self._parser.width
        last_starts = np.minimum(triggers, self._text_ends - self._parser.depth)
        used_positions = np.flatnonzero(last_starts >= self.starts)
        if not len(used_positions):
            return Windows(used_positions, used_positions)
        window_counts = last_starts[used_positions] - self.starts[used_positions] + 1
        starts = concat_ranges(self.starts[used_positions], window_counts)
        parse_positions = np.repeat(used_positions, window_counts)
        trigger_distances = triggers[parse_positions] - starts
        keys = (
            self._phrase_suffix_ranks(
                used_positions, parse_positions, trigger_distances
            )
            << 32
        )
        keys |= self._parse_suffix_ranks(
            used_positions + 1, parse_positions + 1, trigger_distances
        )
        order = np.argsort(keys)
        return Windows(starts[order], keys[order])

    def _phrase_suffix_ranks(
        self,
        used_positions: np.ndarray,
        parse_positions: np.ndarray,
        trigger_distances: np.ndarray,
    ) -> np.ndarray:
        """Return the rank of each window's phrase suffix in the dictionary's suffix array.

        A phrase suffix is ``trigger_distances`` bytes followed by the trigger. Sorting the reversed
        phrases makes those with a common suffix adjacent. This deduplicates the suffixes, so only
        the distinct ones are sorted lexicographically.
        """
        depth = self._parser.depth
        width = self._parser.width
        phrase_ids, first_indices = np.unique(
            self.parse[used_positions], return_index=True
        )
        ends = self._ends[used_positions[first_indices]]
        reversed_phrases = np.ascontiguousarray(
            sliding_window_view(self._padded, depth)[ends, ::-1]
        )
        order = np.argsort(reversed_phrases.view(f"S{depth}").ravel())
        is_new = (
            _common_prefix_lengths(reversed_phrases[order])
            < np.arange(width, depth + 1)[:, None]
        )
        suffix_id_table = np.cumsum(is_new, dtype=np.int32).reshape(is_new.shape) - 1
        columns = np.empty(len(self.dictionary), np.intp)
        columns[phrase_ids[order]] = np.arange(len(order))
        suffix_ids = suffix_id_table[
            trigger_distances, columns[self.parse[parse_positions]]
        ]

        distinct_ids = np.flatnonzero(np.bincount(suffix_ids))
        distance, column = np.divmod(np.flatnonzero(is_new)[distinct_ids], len(order))
        suffix_array = _argsort_prefix_free(
            self._padded, depth + ends[order[column]] - width - distance
        )
        ranks = np.empty(distinct_ids[-1] + 1, np.int64)
        ranks[distinct_ids[suffix_array]] = np.arange(len(distinct_ids))
        return ranks[suffix_ids]

    def _parse_suffix_ranks(
        self,
        used_positions: np.ndarray,
        parse_positions: np.ndarray,
        trigger_distances: np.ndarray,
    ) -> np.ndarray:
        """Return the rank of each parse suffix, comparing only the bytes that its window covers."""
        depth = self._parser.depth
        width = self._parser.width
        suffix_array = self.parse_suffix_array()
        suffix_array = suffix_array[np.isin(suffix_array, used_positions)]
        prefixes = sliding_window_view(self._padded, depth - 1)[
            depth + self.starts[suffix_array]
        ]
        is_new = (
            _common_prefix_lengths(prefixes)
            < np.arange(depth - 1, width - 2, -1)[:, None]
        )
        columns = np.empty(len(self.parse), np.intp)
        columns[suffix_array] = np.arange(len(suffix_array))
        return np.cumsum(is_new, axis=1, dtype=np.int32)[
            trigger_distances, columns[parse_positions]
        ]


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return each row's longest common prefix length with the previous row (0 for the first)."""
    differs = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=differs[1:, :-1])
    return differs.argmax(axis=1)


def _argsort_prefix_free(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Argsort a prefix-free set of strings, comparing a few bytes per pass until no ties remain."""
    words = uint64_windows(data).view(">u8")
    order = np.arange(len(starts))
    tied = np.arange(len(starts))
    group_ids = np.zeros(len(starts), "u8")
    step = (64 - len(starts).bit_length()) // 8
    bytes_compared = 0
    while len(tied):
        keys = (
            group_ids << 8 * step
            | words[starts[order[tied]] + bytes_compared] >> 64 - 8 * step
        )
        key_order = np.argsort(keys)
        order[tied], keys = order[tied][key_order], keys[key_order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        still_tied = ~(is_group_start[:-1] & is_group_start[1:])
        tied = tied[still_tied]
        group_ids = np.cumsum(is_group_start[:-1][still_tied], dtype="u8")
        bytes_compared += step
    return order
