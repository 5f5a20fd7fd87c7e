r"""Byte-level BPE pre-tokenization, vectorized over a batch of UTF-8 bytes.

Equivalent to splitting out special tokens and then matching this pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Collection
from functools import cache

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Replace

from threatlens.llm.texts import concat_ranges

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


@cache
def character_classes() -> np.ndarray:
    """Build a lookup table from code point to class, using the ``tokenizers`` regex engine.

    Each Unicode version adds letters and digits, so another source would yield different token ids.
    """
    code_points = np.r_[:0xD800, 0xE000:0x110000].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    classes = np.full(0x110000, _OTHER, np.uint8)
    for char_class, negated_pattern in {
        _LETTER: r"\P{L}+",
        _NUMBER: r"\P{N}+",
        _SPACE: r"\S+",
    }.items():
        class_chars = Replace(Regex(negated_pattern), "").normalize_str(all_chars)
        classes[np.frombuffer(class_chars.encode("utf-32-le"), "<u4")] = char_class
    return classes


def find_piece_offsets(
    data: np.ndarray,
    offsets: np.ndarray,
    special_tokens: Collection[bytes],
    class_table: np.ndarray,
) -> np.ndarray:
    """Return the boundary offsets of the pre-tokenized pieces of the texts in ``data``.

    ``class_table`` comes from ``character_classes``. Each special token is kept as a single piece.
    """
    raw = data.tobytes()
    starts, ends = _find_special_token_spans(raw, offsets, special_tokens)
    hard_boundaries = np.zeros(len(data) + 1, bool)
    hard_boundaries[offsets] = hard_boundaries[starts] = hard_boundaries[ends] = True

    classes = _classify_bytes(data, raw, class_table)
    boundaries = hard_boundaries.copy()
    boundaries[1:-1] |= (classes[1:] != classes[:-1]) & (data[:-1] != ord(" "))

    # Split off the last whitespace character before a word. A plain space is attached to the word.
    is_space = classes == _SPACE
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~hard_boundaries[1:-1])
    for _ in range(2):
        last_spaces -= data[last_spaces] >> 6 == 2
    boundaries[last_spaces] = True

    for start in np.flatnonzero((data == ord("'")) & boundaries[:-1]).tolist():
        match = _CONTRACTION.match(raw, start)
        if match and not hard_boundaries[start + 1 : match.end()].any():
            boundaries[start + 1], boundaries[match.end()] = False, True

    boundaries[concat_ranges(starts + 1, ends - starts - 1)] = False
    return np.flatnonzero(boundaries)


def _find_special_token_spans(
    raw: bytes, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    present_tokens = sorted(
        (token for token in special_tokens if token in raw), key=len, reverse=True
    )
    pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
    bounds = zip(offsets[:-1], offsets[1:]) if present_tokens else ()
    spans = [
        match.span()
        for start, end in bounds
        for match in pattern.finditer(raw, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2).T


def _classify_bytes(
    data: np.ndarray, raw: bytes, class_table: np.ndarray
) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    classes = np.frombuffer(
        bytearray(raw.translate(class_table[:256].tobytes())), np.uint8
    )
    non_ascii_offsets = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii_offsets]
    code_points = np.frombuffer(
        non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    classes[non_ascii_offsets] = class_table[code_points][
        np.cumsum(non_ascii_bytes >= 0xC0) - 1
    ]
    return classes
