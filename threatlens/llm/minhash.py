"""MinHash signatures and a sequential Bayesian test that prunes pairs before verification.

The test is BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012) applied to 8-bit MinHash values.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from threatlens.llm.texts import Words, mix64, shingles

_HASH_COLLISION_PROB = 1 / 256


class MinHash:
    """Computes MinHash signatures and finds near-duplicate texts.

    Two texts are linked if the Jaccard similarity of their sets of ``shingle_words``-word shingles
    is at least ``threshold``. Links are verified exactly, so there are no false positives.
    ``miss_probability`` is split evenly between the two sources of false negatives: half bounds the
    probability that a pair at the threshold shares no LSH band, and half bounds the posterior
    probability that a pruned pair is a true link, summed over all pruning steps.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold: float = 0.8,
        miss_probability: float = 1e-6,
        batches: int = 10,
        batch_size: int = 32,
        seed: int = 0,
    ):
        if shingle_words < 1 or not 0 < threshold <= 1 or not 0 < miss_probability < 1:
            raise ValueError(
                "Shingles need a word, and both shares must lie between 0 and 1."
            )
        self.shingle_words = shingle_words
        self.threshold = Fraction(str(threshold))
        self.batch_size = batch_size
        self.size = batches * batch_size
        self.bands, self.band_size = _choose_lsh_bands(
            threshold, miss_probability / 2, self.size
        )
        self.min_agreements = [
            _min_agreements(n_compared, threshold, miss_probability / 2 / batches)
            for n_compared in range(batch_size, self.size + 1, batch_size)
        ]
        self._multipliers = (
            mix64(np.arange(self.size) + seed * self.size).astype(np.uint32) | 1
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct 64-bit shingle hashes of each text."""
        return _deduplicate_per_text(*self._shingle_hashes(texts))

    def sketch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle count and its signature as a row of bytes."""
        hashes, offsets = self._shingle_hashes(texts)
        set_sizes = np.array(list(map(len, _deduplicate_per_text(hashes, offsets))))
        non_empty = np.flatnonzero(set_sizes)
        starts = offsets[non_empty]
        values = mix64(hashes).astype(np.uint32)
        permuted = np.empty_like(values)
        min_hashes = np.empty((self.size, len(non_empty)), np.uint32)
        for multiplier, row in zip(self._multipliers, min_hashes):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        signatures = np.zeros((len(texts), self.size), np.uint8)
        signatures[non_empty] = mix64(min_hashes).astype(np.uint8).T
        return set_sizes, signatures

    def promising(
        self, signatures: np.ndarray, set_sizes: np.ndarray, components: np.ndarray
    ) -> np.ndarray:
        """Return a mask of texts with a candidate match in another component after pruning."""
        has_candidate = np.zeros(len(set_sizes), bool)
        for text_index, candidates in self._partners(signatures, set_sizes, components):
            has_candidate[text_index] = has_candidate[candidates] = True
        return has_candidate

    def links(
        self,
        texts: pa.Array,
        signatures: np.ndarray,
        set_sizes: np.ndarray,
        components: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield verified index pairs that span the connected components of near-duplicate texts.

        Texts already connected through ``components`` or earlier links are not compared, so there
        are fewer links than texts.
        """
        components, shingle_sets = components.copy(), None
        for text_index, candidates in self._partners(signatures, set_sizes, components):
            shingle_sets = shingle_sets or _ShingleSets(texts, self.shingle_words)
            shingle_sets.focus(text_index)
            while len(candidates):
                candidate = candidates[0]
                candidates = candidates[1:]
                if shingle_sets.reaches(candidate, self.threshold):
                    yield text_index, candidate
                    components[components == components[text_index]] = components[
                        candidate
                    ]
                    candidates = candidates[
                        components[candidates] != components[candidate]
                    ]

    def survivors(
        self, signature: np.ndarray, signatures: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidates that pass every pruning step, most matching hashes first."""
        match_counts = np.zeros(len(candidates), np.int64)
        for step, min_matches in enumerate(self.min_agreements):
            if not len(candidates):
                break
            batch = slice(step * self.batch_size, (step + 1) * self.batch_size)
            match_counts += (signatures[candidates, batch] == signature[batch]).sum(
                axis=1
            )
            keep_mask = match_counts >= min_matches
            candidates = candidates[keep_mask]
            match_counts = match_counts[keep_mask]
        return candidates[np.argsort(-match_counts)]

    def _partners(
        self, signatures: np.ndarray, set_sizes: np.ndarray, components: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each text with the earlier texts that pass the size, band and Bayesian filters."""
        band_keys = self._band_keys(signatures)
        min_sizes = np.floor(set_sizes * float(self.threshold))
        for i in range(1, len(set_sizes)):
            size_mask = (set_sizes[:i] >= min_sizes[i]) & (
                set_sizes[i] >= min_sizes[:i]
            )
            unconnected = np.flatnonzero(size_mask & (components[:i] != components[i]))
            candidates = unconnected[
                (band_keys[unconnected] == band_keys[i]).any(axis=1)
            ]
            if len(remaining := self.survivors(signatures[i], signatures, candidates)):
                yield i, remaining

    def _shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts)
        return shingles(words.hashes(), words.offsets, self.shingle_words)

    def _band_keys(self, signatures: np.ndarray) -> np.ndarray:
        banded = signatures[:, : self.bands * self.band_size]
        return banded.reshape(-1, self.bands, self.band_size) @ mix64(
            np.arange(self.band_size)
        )


def link_posterior(n_matches: int, n_compared: int, threshold: float) -> float:
    """Return P(similarity >= ``threshold``), given that ``n_matches`` of ``n_compared`` match.

    Under a uniform prior, the hash match rate follows a beta distribution, whose upper tail is a
    binomial sum.
    """
    match_rate = threshold + (1 - threshold) * _HASH_COLLISION_PROB
    if match_rate == 1:
        return float(n_matches == n_compared)
    counts = np.arange(n_matches + 1)
    log_binomials = np.concatenate(
        [[0], np.cumsum(np.log((n_compared + 2 - counts[1:]) / counts[1:]))]
    )
    log_probs = counts * math.log(match_rate) + (n_compared + 1 - counts) * math.log1p(
        -match_rate
    )
    return float(np.exp(log_binomials + log_probs).sum())


def _min_agreements(n_compared: int, threshold: float, miss_probability: float) -> int:
    passing_counts = (
        n
        for n in range(n_compared)
        if link_posterior(n, n_compared, threshold) >= miss_probability
    )
    return next(passing_counts, n_compared)


def _choose_lsh_bands(
    threshold: float, miss_probability: float, n_hashes: int
) -> tuple[int, int]:
    """Return the band count and the largest band size that stay within ``miss_probability``."""
    for band_size in range(n_hashes, 0, -1):
        for n_bands in range(1, n_hashes // band_size + 1):
            if (1 - threshold**band_size) ** n_bands <= miss_probability:
                return n_bands, band_size
    raise ValueError(
        f"{n_hashes} hashes are too few for this threshold and miss probability."
    )


def _deduplicate_per_text(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    parts = map(np.sort, np.split(values, offsets[1:-1]))
    return [
        np.concatenate([part[:1], part[1:][part[1:] != part[:-1]]]) for part in parts
    ]


class _ShingleSets:
    """Exact shingle sets for a batch of texts, dictionary-encoded rather than hashed."""

    def __init__(self, texts: pa.Array, size: int):
        def encode_ids(values: pa.Array) -> np.ndarray:
            return values.dictionary_encode().indices.to_numpy().astype(np.int64) + 1

        def extend_prefixes(prefix_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
            return encode_ids(pa.array(prefix_ids << 32 | word_ids))

        words = Words(texts)
        shingle_ids, offsets = shingles(
            encode_ids(words.binaries()), words.offsets, size, extend_prefixes
        )
        self._sets = _deduplicate_per_text(shingle_ids, offsets)
        self._in_focus = np.zeros(shingle_ids.max() + 1, bool)
        self._focus = shingle_ids[:0]

    def focus(self, text_index: int) -> None:
        """Set the query text that ``reaches`` compares other texts against."""
        self._in_focus[self._focus] = False
        self._focus = self._sets[text_index]
        self._in_focus[self._focus] = True

    def reaches(self, other_index: int, threshold: Fraction) -> bool:
        intersection = int(np.count_nonzero(self._in_focus[self._sets[other_index]]))
        union = len(self._focus) + len(self._sets[other_index]) - intersection
        return intersection * threshold.denominator >= union * threshold.numerator
