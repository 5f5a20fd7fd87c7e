"""Align two tokenizations of the same bytes, with a monoid for merging partial alignments.

A *shared boundary* is a byte offset at which a token of A and a token of B both end, and a *group*
is the tokens between two consecutive shared boundaries. A *script* encodes tokens as one array: for
each group, its A ids followed by its B ids as ``~id``, which is negative.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from threatlens.llm.texts import sizes_to_offsets

_NO_TOKENS = np.empty(0, np.int32)
_ENDS_A, _ENDS_B = 1, 2


class Fragment(NamedTuple):
    """The tokens that end within a byte range, encoded as scripts.

    ``prefix`` runs up to the first shared boundary and may continue a group from the previous
    range, ``closed`` holds the complete groups between the first and last shared boundaries, and
    ``suffix`` starts a group that may continue in the next range. A range without a shared boundary
    has only a prefix, and its ``closed`` is None. ``Fragment()`` is the identity element.
    ``faithful`` is True if both tokenizations decode to the original bytes.
    """

    prefix: np.ndarray = _NO_TOKENS
    closed: np.ndarray | None = None
    suffix: np.ndarray = _NO_TOKENS
    faithful: bool = True

    def then(self, other: "Fragment") -> "Fragment":
        """Merge this fragment with that of the next byte range. This operation is associative."""
        if not (self.faithful and other.faithful):
            return Fragment(faithful=False)
        if self.closed is None:
            return other._replace(prefix=_merge_groups(self.prefix, other.prefix))
        merged_group = _merge_groups(self.suffix, other.prefix)
        if other.closed is None:
            return self._replace(suffix=merged_group)
        closed = np.concatenate([self.closed, merged_group, other.closed])
        return Fragment(self.prefix, closed, other.suffix)

    def script(self) -> np.ndarray:
        """Return the script of a whole-text fragment, whose start and end are shared boundaries."""
        return (
            self.prefix
            if self.closed is None
            else np.concatenate([self.prefix, self.closed])
        )


class Tokens(NamedTuple):
    """Token ids and the byte offset at which each token ends. Tokens are never empty."""

    ids: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, sizes_by_id: np.ndarray) -> "Tokens":
        return cls(ids, np.cumsum(sizes_by_id[ids]))


def fragments(
    a: Tokens, b: Tokens, begins: np.ndarray, ends: np.ndarray
) -> Iterator[Fragment]:
    """Yield a fragment for each byte range, holding the tokens that end in ``(begin, end]``."""
    is_boundary = _mark_token_ends(a, b) == _ENDS_A | _ENDS_B
    a_offsets, b_offsets = (
        np.append(0, np.flatnonzero(is_boundary[side.ends]) + 1) for side in (a, b)
    )
    boundaries = np.append(0, a.ends[a_offsets[1:] - 1])
    run_lengths = np.column_stack([np.diff(a_offsets), np.diff(b_offsets)])
    from_b = np.repeat(np.tile([False, True], len(run_lengths)), run_lengths.ravel())
    script = np.empty(len(from_b), np.int32)
    script[~from_b], script[from_b] = a.ids, ~b.ids

    def count_tokens_up_to(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
        """Count the tokens of A and of B that end at or before each byte offset."""
        return zip(
            *(np.searchsorted(side.ends, offsets, "right").tolist() for side in (a, b))
        )

    def encode_partial_group(
        start: tuple[int, int], stop: tuple[int, int]
    ) -> np.ndarray:
        return np.concatenate([a.ids[start[0] : stop[0]], ~b.ids[start[1] : stop[1]]])

    first_boundaries = boundaries.take(
        np.searchsorted(boundaries, begins, "right"), mode="clip"
    )
    last_boundaries = boundaries[np.searchsorted(boundaries, ends, "right") - 1]
    token_bounds = map(
        count_tokens_up_to, (begins, first_boundaries, last_boundaries, ends)
    )
    for has_boundary, begin, first, last, end in zip(
        last_boundaries > begins, *token_bounds
    ):
        if has_boundary:
            closed = script[sum(first) : sum(last)]
            yield Fragment(
                encode_partial_group(begin, first),
                closed,
                encode_partial_group(last, end),
            )
        else:
            yield Fragment(encode_partial_group(begin, end))


def links(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices in A and in B of all overlapping token pairs, ordered by byte offset.

    Each token end offset terminates exactly one such pair.
    """
    end_flags = _mark_token_ends(a, b)
    end_flags = end_flags[end_flags > 0]
    return (
        sizes_to_offsets(end_flags & _ENDS_A)[:-1],
        sizes_to_offsets(end_flags >= _ENDS_B)[:-1],
    )


def _mark_token_ends(a: Tokens, b: Tokens) -> np.ndarray:
    end_flags = np.zeros(a.ends[-1] + 1 if len(a.ends) else 1, np.uint8)
    end_flags[a.ends] = _ENDS_A
    end_flags[b.ends] |= _ENDS_B
    return end_flags


def _merge_groups(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = np.concatenate([left, right])
    return np.concatenate([combined[combined >= 0], combined[combined < 0]])
