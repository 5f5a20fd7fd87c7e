"""A small byte-level convolutional network for text classification, with backpropagation.

Each text is split into chunks that overlap by the filter width, so every filter window falls within
a chunk. Bytes are embedded, convolved and max-pooled to give one feature per filter and chunk. The
mean, maximum and minimum of each feature across chunks feed a single hidden layer, from which the
logit is computed.

The filters are too narrow to detect repeated words, so bytes that repeat a recent sequence are
replaced with a dedicated ``ECHO`` symbol before the convolution.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from threatlens.llm.texts import (
    uint64_windows,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    to_byte_buffer,
)

CHUNK_STRIDE = 256
FILTER_WIDTH = 8
REPEAT_LOOKBACK_BYTES = 32
# Repeat and padding markers. Neither byte occurs in valid UTF-8.
ECHO, PADDING = 0xFE, 0xFF

_CHUNKS_PER_BATCH = 64
_INITIAL_MAX_ACTIVATION = 1.4


class Chunks(NamedTuple):
    """Chunked texts: one row of ``symbols`` per chunk, and the chunk ``offsets`` of each text."""

    symbols: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Chunks":
        """Split texts into chunks, shifting each text's last chunk back so that it is full.

        Only texts shorter than a chunk, including empty ones, are padded to the chunk length.
        """
        data, byte_offsets = to_byte_buffer(texts)
        lengths = np.diff(byte_offsets)
        padded_lengths = np.maximum(lengths, CHUNK_STRIDE)
        padded_offsets = sizes_to_offsets(padded_lengths + REPEAT_LOOKBACK_BYTES)
        padded = np.full(padded_offsets[-1], PADDING, np.uint8)
        padded[concat_ranges(padded_offsets[:-1], lengths)] = data
        padded[_flag_repeats(padded) & (padded != PADDING)] = ECHO
        offsets = sizes_to_offsets(-(-padded_lengths // CHUNK_STRIDE))
        text_idx = parent_indices(offsets)
        relative_starts = (np.arange(len(text_idx)) - offsets[text_idx]) * CHUNK_STRIDE
        starts = padded_offsets[text_idx] + np.minimum(
            relative_starts, padded_lengths[text_idx] - CHUNK_STRIDE
        )
        return cls(
            sliding_window_view(padded, CHUNK_STRIDE + FILTER_WIDTH)[starts], offsets
        )


class ByteNetwork(NamedTuple):
    """Network weights or their gradients. ``filters`` has shape (width * embedding, n_filters)."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, seed: int, filters: int = 32, embedding: int = 8, hidden: int = 16
    ) -> "ByteNetwork":
        """Initialize random weights with a zero output layer, so every text scores 0.5."""
        rng = np.random.default_rng(seed)

        def init_layer(
            n_inputs: int, n_outputs: int, bias: float = 0
        ) -> list[np.ndarray]:
            return [
                rng.normal(0, n_inputs**-0.5, (n_inputs, n_outputs)),
                np.full(n_outputs, bias),
            ]

        weights = [
            rng.normal(0, 0.5, (256, embedding)),
            *init_layer(FILTER_WIDTH * embedding, filters, -_INITIAL_MAX_ACTIVATION),
            *init_layer(3 * filters, hidden),
            np.zeros(hidden),
            np.zeros(1),
        ]
        return cls(*(param.astype(np.float32) for param in weights))

    def flat(self) -> np.ndarray:
        return np.concatenate([param.ravel() for param in self])

    def with_weights(self, flat_weights: np.ndarray) -> "ByteNetwork":
        """Return a network of the same shape whose weights are views of ``flat_weights``."""
        parts = np.split(
            flat_weights, sizes_to_offsets([param.size for param in self])[1:-1]
        )
        return ByteNetwork(
            *(part.reshape(param.shape) for part, param in zip(parts, self))
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        chunks = Chunks.of(texts)
        max_responses = [
            responses.max(axis=0).max(axis=1) for responses in self._responses(chunks)
        ]
        return self._combine(np.concatenate(max_responses), chunks.offsets)[-1]

    def gradient(
        self, texts: pa.Array, labels: np.ndarray
    ) -> tuple[float, "ByteNetwork"]:
        """Return the mean cross-entropy loss on the labeled texts and its gradient."""
        chunks = Chunks.of(texts)
        max_responses, max_positions = map(
            np.concatenate, zip(*map(_max_pool, self._responses(chunks)))
        )
        features, pooled, activations, probs = self._combine(
            max_responses, chunks.offsets
        )
        clipped_probs = probs.clip(1e-12, 1 - 1e-12)
        loss = -np.mean(
            labels * np.log(clipped_probs) + (1 - labels) * np.log1p(-clipped_probs)
        )

        d_logits = (probs - labels) / len(labels)
        d_hidden = np.outer(d_logits, self.output) * (activations > 0)
        d_mean, *d_extremes = np.split(d_hidden @ self.hidden.T, 3, axis=1)
        text_idx = parent_indices(chunks.offsets)
        d_features = (d_mean / np.diff(chunks.offsets)[:, None])[text_idx]
        for extreme, d_extreme in zip(np.split(pooled, 3, axis=1)[1:], d_extremes):
            is_extreme = features == extreme[text_idx]
            n_ties = np.add.reduceat(is_extreme, chunks.offsets[:-1], dtype=np.int64)
            d_features += is_extreme * (d_extreme / n_ties)[text_idx]

        # Each max depends on a single window, so sum its gradient by position, symbol and filter.
        n_filters = len(self.filter_bias)
        grad_by_symbol = np.empty((FILTER_WIDTH, len(self.embedding), n_filters))
        for shift, grad_sums in enumerate(grad_by_symbol):
            symbols = np.take_along_axis(
                chunks.symbols, max_positions + shift, axis=1
            ).astype(np.intp)
            flat_indices = symbols * n_filters + np.arange(n_filters)
            grad_sums.flat = np.bincount(
                flat_indices.ravel(), d_features.ravel(), grad_sums.size
            )
        filters_by_position = self.filters.reshape(FILTER_WIDTH, -1, n_filters)
        return float(loss), ByteNetwork(
            embedding=(grad_by_symbol @ filters_by_position.transpose(0, 2, 1)).sum(
                axis=0
            ),
            filters=(self.embedding.T @ grad_by_symbol).reshape(self.filters.shape),
            filter_bias=d_features.sum(axis=0),
            hidden=pooled.T @ d_hidden,
            hidden_bias=d_hidden.sum(axis=0),
            output=activations.T @ d_logits,
            output_bias=d_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: Chunks) -> Iterator[np.ndarray]:
        """Yield filter responses per batch of chunks, with shape (phase, chunk, step, filter).

        Within a phase, the windows starting at ``step * FILTER_WIDTH + phase`` are contiguous, so
        they can be multiplied by the filters without a copy.
        """
        for start in range(0, len(chunks.symbols), _CHUNKS_PER_BATCH):
            embedded = self.embedding.take(
                chunks.symbols[start : start + _CHUNKS_PER_BATCH], axis=0
            )
            shape = len(embedded), CHUNK_STRIDE // FILTER_WIDTH
            responses = np.empty(
                (FILTER_WIDTH, *shape, len(self.filter_bias)), embedded.dtype
            )
            for phase, phase_responses in enumerate(responses):
                windows = embedded[:, phase : phase + CHUNK_STRIDE].reshape(*shape, -1)
                np.matmul(windows, self.filters, out=phase_responses)
            yield responses

    def _combine(
        self, max_responses: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return chunk features and per-text pooled features, activations and probabilities."""
        features = max_responses.astype(np.float64) + self.filter_bias
        means = np.add.reduceat(features, offsets[:-1]) / np.diff(offsets)[:, None]
        extremes = [
            ufunc.reduceat(features, offsets[:-1]) for ufunc in (np.maximum, np.minimum)
        ]
        pooled = np.hstack([means, *extremes])
        activations = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        logits = activations @ self.output + self.output_bias
        return features, pooled, activations, (1 + np.tanh(logits / 2)) / 2


def _flag_repeats(data: np.ndarray) -> np.ndarray:
    """Flag positions whose 8-byte window also starts up to ``REPEAT_LOOKBACK_BYTES`` earlier."""
    windows = uint64_windows(data)[:-1].copy()
    is_repeat = np.zeros(len(data), bool)
    for lag in range(1, REPEAT_LOOKBACK_BYTES + 1):
        is_repeat[lag:] |= windows[lag:] == windows[:-lag]
    return is_repeat


def _max_pool(responses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each filter's maximum response per chunk and the position of that window."""
    by_position = responses.transpose(1, 3, 2, 0).reshape(
        responses.shape[1], -1, CHUNK_STRIDE
    )
    max_positions = by_position.argmax(axis=2)
    return (
        np.take_along_axis(by_position, max_positions[..., None], axis=2)[..., 0],
        max_positions,
    )
