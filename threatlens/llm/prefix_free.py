"""Prefix-free parsing: split texts into phrases at content-defined boundaries.

See Boucher et al., "Prefix-free parsing for building big BWTs", 2019. A *trigger* is a fixed-width
string selected by a rolling hash of its content alone. A *phrase* runs from just after the start of
one trigger to the end of the next, so no phrase suffix that contains this trigger is a prefix of
another.

Only the first ``depth`` bytes of a suffix, its *window*, are ever compared. Triggers are closed
syncmers (Edgar, 2021): strings whose minimum rolling hash is at either end. Every window contains
one, so identical windows always contain the same trigger at the same offset.
"""

from typing import NamedTuple

import numpy as np

from threatlens.llm.texts import uint64_windows


class Phrases(NamedTuple):
    """Each phrase's ``start`` offset, window count (``size``) and trigger offset (``lead``)."""

    start: np.ndarray
    size: np.ndarray
    lead: np.ndarray


class PrefixFreeParser:
    """Parses texts into phrases so that suffixes can be compared on their first ``depth`` bytes."""

    def __init__(self, depth: int):
        if depth < 4:
            raise ValueError("Windows have to be at least four bytes long.")
        self.depth = depth
        self.gram = min(8, depth // 4)
        self.width = (depth + self.gram + 1) // 2
        self.flank = depth - self.width

    def triggers(self, data: np.ndarray) -> np.ndarray:
        """Return the start offsets of all triggers in ``data``."""
        ngrams = uint64_windows(data)[: max(len(data) - self.gram + 1, 0)]
        multiplier = np.uint64((0xD6E8FEB86659FD93 << 8 * (8 - self.gram)) % 2**64)
        hashes = (ngrams * multiplier >> 32).astype(np.uint32)
        span = self.width - self.gram + 1
        rolling_min, covered = hashes, 1
        while covered < span:
            step = min(covered, span - covered)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            covered = covered + step
        return np.flatnonzero(
            (rolling_min == hashes[: len(rolling_min)])
            | (rolling_min == hashes[span - 1 :])
        )

    def parse(self, data: np.ndarray, offsets: np.ndarray) -> Phrases:
        """Split the texts in ``data`` into phrases. Each window starts in exactly one phrase."""
        triggers = self.triggers(data)
        text_index = np.searchsorted(offsets, triggers, "right") - 1
        start = np.maximum(
            np.concatenate([[0], triggers + 1])[:-1], offsets[text_index]
        )
        size = np.minimum(triggers, offsets[text_index + 1] - self.depth) - start + 1
        has_windows = size > 0
        return Phrases(
            start[has_windows], size[has_windows], (triggers - start)[has_windows]
        )
