"""Scaled forward-backward algorithm for hidden Markov models, vectorized across sequences.

See Rabiner, "A tutorial on hidden Markov models", 1989. A model is a single matrix with one row per
state, holding its start, transition and emission probabilities. Expected counts use the same
layout, so counts from different partitions can simply be summed.

Sequences are processed in lockstep, so long ones are split into *segments* that are batched the
same way. Splitting is exact: each segment is first reduced to a transfer matrix, and a short
recursion over these matrices gives the forward and backward vectors at the segment boundaries.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from threatlens.llm.texts import mix64, sizes_to_offsets, concat_ranges

SEGMENT_TOKENS = 1024

_STEPS_PER_RESCALING = 8
_INITIAL_SELF_TRANSITION_PROB = 0.95
_TRANSITION_PSEUDOCOUNT = 0.1
_EMISSION_PSEUDOCOUNT_PER_SYMBOL = 0.1


class ExpectedCounts(NamedTuple):
    """E-step result: the expected ``counts`` and total log-likelihood of a batch of sequences."""

    counts: np.ndarray
    log10_likelihood: float


class ScratchBuffer:
    """Reusable buffer for forward vectors, since allocating new pages costs as much as the math."""

    def __init__(self):
        self._memory = np.empty(0)

    def matrix(self, rows: int, columns: int) -> np.ndarray:
        if len(self._memory) < rows * columns:
            self._memory = np.empty(1 << (rows * columns - 1).bit_length())
        return self._memory[: rows * columns].reshape(rows, columns)


def parts(model: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return views of the start vector, the transition matrix and the emission matrix."""
    n_states = len(model)
    return model[:, 0], model[:, 1 : n_states + 1], model[:, n_states + 1 :]


def initialize_model(frequencies: np.ndarray, states: int, seed: int) -> np.ndarray:
    """Build a model with likely self-transitions and randomly perturbed symbol ``frequencies``."""
    n_cells = states * len(frequencies)
    noise = mix64(np.arange(n_cells) + seed * n_cells).reshape(states, -1) / 2.0**64
    transitions = (
        _INITIAL_SELF_TRANSITION_PROB * np.eye(states)
        + (1 - _INITIAL_SELF_TRANSITION_PROB) / states
    )
    return _normalize_model(np.ones(states), transitions, frequencies * (0.1 + noise))


def reestimate(counts: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """Estimate a model from expected counts (M-step), smoothed to avoid zero probabilities."""
    starts, transitions, emissions = parts(counts)
    prior = _EMISSION_PSEUDOCOUNT_PER_SYMBOL * len(frequencies) * frequencies
    return _normalize_model(
        starts + _TRANSITION_PSEUDOCOUNT,
        transitions + _TRANSITION_PSEUDOCOUNT,
        emissions + prior,
    )


def train(
    frequencies: np.ndarray,
    tolerance: float,
    max_passes: int | None,
    model: np.ndarray,
    expect: Callable[[np.ndarray], ExpectedCounts],
) -> tuple[np.ndarray, tuple[float, ...]]:
    """Run EM until convergence or ``max_passes``.

    Return the fitted model and the mean log10-likelihood per symbol before each pass.
    """
    history = []
    while len(history) != max_passes:
        counts, log10_likelihood = expect(model)
        model = reestimate(counts, frequencies)
        history.append(float(log10_likelihood / max(parts(counts)[2].sum(), 1)))
        gains = np.diff(history[-3:]).clip(0)
        if len(gains) == 2 and gains[1] <= gains[0] < math.log10(1 + tolerance):
            break
    return model, tuple(history)


def log10_likelihoods(
    model: np.ndarray,
    symbols: np.ndarray,
    offsets: np.ndarray,
    segment_tokens: int = SEGMENT_TOKENS,
) -> np.ndarray:
    """Return the exact log10-likelihood of each sequence, marginalized over all state paths."""
    segments = _Segments(model, symbols, offsets, segment_tokens)
    totals = np.zeros(len(segments.sequence))
    for scale in segments.forward():
        totals[: len(scale)] += np.log10(scale)
    return np.bincount(segments.sequence, totals, len(offsets) - 1)


def compute_expected_counts(
    model: np.ndarray,
    symbols: np.ndarray,
    offsets: np.ndarray,
    segment_tokens: int = SEGMENT_TOKENS,
    scratch: ScratchBuffer | None = None,
) -> ExpectedCounts:
    """Compute the expected start, transition and emission counts of the sequences (E-step)."""
    segments = _Segments(model, symbols, offsets, segment_tokens)
    counts = np.zeros(model.shape)
    start_counts, transition_counts, emission_counts = parts(counts)
    transitions = segments.moves
    state_probs = (scratch or ScratchBuffer()).matrix(len(model), len(symbols))
    log10_likelihood = np.log10(
        np.concatenate(list(segments.forward(state_probs)))
    ).sum()

    # Backward pass: convert each forward vector to state posteriors in place.
    next_posteriors = state_probs[:, :0]
    for step in reversed(segments.steps):
        forward = state_probs[:, step]
        continuing = slice(next_posteriors.shape[1])
        backward = segments.beyond[:, : forward.shape[1]]
        np.divide(
            next_posteriors,
            transitions.T @ forward[:, continuing],
            out=backward[:, continuing],
        )
        transition_counts += forward @ backward.T
        forward *= transitions @ backward
        next_posteriors = forward

    # Subtract the extra transition that the loop counted after the last symbol of each sequence.
    transition_counts -= state_probs[:, segments.last_columns].sum(
        axis=1, keepdims=True
    )
    transition_counts *= transitions
    start_counts += state_probs[:, segments.first_columns].sum(axis=1)
    for posteriors, row in zip(state_probs, emission_counts):
        row += np.bincount(segments.seen, posteriors, len(row))
    return ExpectedCounts(counts, log10_likelihood)


class _Segments:
    """The segments of all non-empty sequences, sorted by descending length.

    ``seen`` holds the observed symbols in time-major order; ``steps`` has one slice per time step.
    ``entering`` holds the distribution of each segment's first state, given all preceding symbols.
    ``beyond`` holds the likelihood ratio of all symbols after each segment, given the next state.
    """

    def __init__(
        self, model: np.ndarray, symbols: np.ndarray, offsets: np.ndarray, size: int
    ):
        start_probs, self.moves, emissions = map(np.ascontiguousarray, parts(model))
        self._arrivals = self.moves.T.copy()
        self._by_symbol = emissions.T.copy()
        segment_counts = -(-np.diff(offsets) // size)
        sequence_ids = np.repeat(np.arange(len(segment_counts)), segment_counts)
        positions = concat_ranges(np.zeros_like(segment_counts), segment_counts)
        starts = offsets[sequence_ids] + positions * size
        lengths = np.minimum(offsets[sequence_ids + 1] - starts, size)
        order = np.argsort(-lengths, kind="stable")

        entry_probs = np.tile(start_probs, (len(order), 1))
        backward = np.ones((len(order), len(model)))
        if len(split_idx := order[segment_counts[sequence_ids[order]] > 1]):
            transfers = np.empty((len(order), *self.moves.shape))
            transfers[split_idx] = self._transfers(
                *_pack_time_major(symbols, starts[split_idx], lengths[split_idx])
            )
            by_position = np.argsort(positions, kind="stable")
            position_groups = np.split(
                by_position, np.cumsum(np.bincount(positions))[:-1]
            )[1:]
            for idx in position_groups:
                alpha = np.einsum(
                    "si,sij->sj", entry_probs[idx - 1], transfers[idx - 1]
                )
                entry_probs[idx] = alpha / alpha.sum(axis=1, keepdims=True)
            for idx in reversed(position_groups):
                beta = np.einsum("sij,sj->si", transfers[idx], backward[idx])
                backward[idx - 1] = beta / (beta * entry_probs[idx]).sum(
                    axis=1, keepdims=True
                )

        self.seen, self.steps = _pack_time_major(symbols, starts[order], lengths[order])
        self.sequence = sequence_ids[order]
        self.entering = entry_probs[order].T
        self.beyond = backward[order].T.copy()
        self.first_columns = np.flatnonzero(positions[order] == 0)
        last_segments = np.flatnonzero(
            positions[order] == segment_counts[self.sequence] - 1
        )
        step_starts = np.array([step.start for step in self.steps])
        self.last_columns = (
            step_starts[lengths[order[last_segments]] - 1] + last_segments
        )

    def forward(self, vectors: np.ndarray | None = None) -> Iterator[np.ndarray]:
        """Yield each step's scale factors: the probability of each symbol given the earlier ones.

        If ``vectors`` is given, the forward vectors are written to its columns, normalized by these
        factors to sum to 1.
        """
        predicted = self.entering
        ones = np.ones(len(self.moves))
        for step in self.steps:
            forward = self._emitted(self.seen[step])
            forward *= predicted[:, : forward.shape[1]]
            scale = ones @ forward
            scaled = forward if vectors is None else vectors[:, step]
            predicted = self._arrivals @ np.multiply(forward, 1 / scale, out=scaled)
            yield scale

    def _emitted(self, observations: np.ndarray) -> np.ndarray:
        return self._by_symbol.take(observations, axis=0).T.copy()

    def _transfers(self, observations: np.ndarray, steps: list[slice]) -> np.ndarray:
        """Compute each segment's transfer matrix, up to a scale factor.

        The matrix maps the segment's first state to the state following its last symbol.
        """
        n_states = len(self.moves)
        product = np.repeat(np.eye(n_states)[:, :, None], steps[0].stop, axis=2)
        transfers = np.empty_like(product)
        for step_idx, step in enumerate(steps):
            if (n_active := step.stop - step.start) < product.shape[2]:
                transfers[:, :, n_active : product.shape[2]] = product[:, :, n_active:]
                product = product[:, :, :n_active].copy()
            emission_probs = self._emitted(observations[step])
            if step_idx % _STEPS_PER_RESCALING == 0:
                emission_probs /= product.sum(axis=(0, 1))
            product *= emission_probs[:, None]
            product = (self._arrivals @ product.reshape(n_states, -1)).reshape(
                product.shape
            )
        transfers[:, :, : product.shape[2]] = product
        return transfers.T


def _pack_time_major(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, list[slice]]:
    """Return the symbols in time-major order and a slice per step. ``lengths`` must descend."""
    batch_sizes = np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()
    packed = np.concatenate(
        [symbols[step:].take(starts[:n]) for step, n in enumerate(batch_sizes)]
    )
    step_offsets = sizes_to_offsets(batch_sizes).tolist()
    return packed.astype(np.intp), list(map(slice, step_offsets, step_offsets[1:]))


def _normalize_model(
    starts: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
) -> np.ndarray:
    normalized = [
        matrix / matrix.sum(axis=1, keepdims=True)
        for matrix in (transitions, emissions)
    ]
    return np.column_stack([starts / starts.sum(), *normalized])
