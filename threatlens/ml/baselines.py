"""Baseline models that require no pretrained weights.

They implement the same interfaces as the neural models, so they serve both as a baseline for
comparison and as a fallback for running inference jobs when no neural model is installed.
"""

import re
import zlib
from collections.abc import Sequence

import numpy as np

_CONTENT_WORD = re.compile(r"[^\W\d]{4,}")
_SUFFIX = re.compile(r"(?:ing|ed|e?s|e)\b")


class WordOverlapModel:
    """Scores entailment by the fraction of hypothesis stems that also occur in the premise."""

    classifier_type = "word_overlap"

    # Intercept and slope of the entailment logit as a function of the overlap fraction.
    _PRIOR, _GAIN = -2.0, 6.0

    def logits(self, premises: Sequence[str], hypotheses: Sequence[str]) -> np.ndarray:
        stems = {text: set(_extract_stems(text)) for text in {*premises, *hypotheses}}
        overlap = np.array(
            [
                len(stems[p] & stems[h]) / max(len(stems[h]), 1)
                for p, h in zip(premises, hypotheses)
            ]
        )
        return np.column_stack(
            [self._PRIOR + self._GAIN * overlap, np.zeros(len(overlap))]
        )


class HashingEncoder:
    """Embeds each token window as an L2-normalized bag-of-words vector using feature hashing."""

    classifier_type = "hashed_words"

    def __init__(self, dimensions: int = 768):
        self.dimensions = dimensions

    def windows(self, text: str, max_tokens: int) -> list[list[int]]:
        ids = [
            zlib.crc32(stem.encode()) % self.dimensions for stem in _extract_stems(text)
        ]
        return [
            ids[start : start + max_tokens]
            for start in range(0, max(len(ids), 1), max_tokens)
        ]

    def encode(self, windows: Sequence[list[int]]) -> np.ndarray:
        window_counts = [
            np.bincount(np.array(ids, int), minlength=self.dimensions)
            for ids in windows
        ]
        counts = np.array(window_counts)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _extract_stems(text: str) -> list[str]:
    return _SUFFIX.sub("", " ".join(_CONTENT_WORD.findall(text.lower()))).split()
