"""A small byte-level convolutional network, trained by gradient descent.

Each text is split into overlapping chunks. Filters are convolved over each chunk and max-pooled
per half. A hidden layer maps each filter's overall maximum, and the absolute difference between
the halves, to the chunk's logit: the maxima capture content and the differences capture repetition.
The mean of the chunk logits, weighted by byte count, gives the text's probability at any length.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CHUNK_BYTES = 131
CHUNK_OVERLAP = 8
FILTER_WIDTH = 4
FILTERS = 24
HIDDEN_UNITS = 16
PADDING = 256

_STRIDE = CHUNK_BYTES - CHUNK_OVERLAP
_POSITIONS = CHUNK_BYTES - FILTER_WIDTH + 1
_HALF_POSITIONS = _POSITIONS // 2
# Sized so that a batch's filter responses fit in the CPU cache.
_CHUNK_BATCH_SIZE = 24

_TEXTS_PER_STEP = 48
_CHUNKS_PER_SAMPLE = 3
_AUGMENTED_TEXTS_PER_STEP = 16
_FILTER_INIT_SCALE = 0.5
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.05


def split_into_chunks(text: bytes) -> np.ndarray:
    """Split text into overlapping rows of byte values, padding the last row."""
    num_chunks = max(1, -(-(len(text) - CHUNK_OVERLAP) // _STRIDE))
    padded = np.full(num_chunks * _STRIDE + CHUNK_OVERLAP, PADDING, np.uint16)
    padded[: len(text)] = np.frombuffer(text, np.uint8)
    return sliding_window_view(padded, CHUNK_BYTES)[::_STRIDE]


class ByteNetwork(NamedTuple):
    """Network weights. ``filters[offset, byte]`` is a byte's contribution to each filter output."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteNetwork:
        """Initialize a network that predicts 0.5 for every text."""
        weights = (
            rng.normal(0, _FILTER_INIT_SCALE, (FILTER_WIDTH, PADDING + 1, FILTERS)),
            rng.normal(0, 0.1, (2 * FILTERS + 1, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.zeros(1),
        )
        return cls(*(param.astype(np.float32) for param in weights))

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict one probability per text, independently of the other texts in the batch."""
        if not texts:
            return np.empty(0)
        chunked_texts = [split_into_chunks(text) for text in texts]
        chunks = np.concatenate(chunked_texts)
        batches = np.split(
            chunks, range(_CHUNK_BATCH_SIZE, len(chunks), _CHUNK_BATCH_SIZE)
        )
        pooled = np.concatenate(
            [self.responses(batch).max(axis=1) for batch in batches], axis=1
        )
        weights = _fill_ratio(chunks).astype(np.float64)
        logits = self.head(pooled, chunks)[-1]
        starts = np.cumsum([0, *map(len, chunked_texts[:-1])])
        return _sigmoid(
            np.add.reduceat(logits * weights, starts) / np.add.reduceat(weights, starts)
        )

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Compute the convolution output, with axes (half, position, chunk, filter)."""
        by_position = np.ascontiguousarray(chunks.T, np.intp)
        total = self.filters[0].take(by_position[:_POSITIONS], axis=0)
        for offset in range(1, FILTER_WIDTH):
            total += self.filters[offset].take(
                by_position[offset : offset + _POSITIONS], axis=0
            )
        return total.reshape(2, _HALF_POSITIONS, len(chunks), FILTERS)

    def head(self, pooled: np.ndarray, chunks: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the hidden-layer inputs, hidden activations and logit for each chunk."""
        inputs = np.column_stack(
            [pooled.max(axis=0), np.abs(pooled[0] - pooled[1]), _fill_ratio(chunks)]
        )
        activations = np.tanh(
            np.einsum("ci,iu->cu", inputs, self.hidden) + self.hidden_bias
        )
        return (
            inputs,
            activations,
            np.einsum("cu,u->c", activations, self.output) + self.output_bias,
        )

    def gradient(self, batch: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Compute the gradient of the mean log loss. ``batch`` has axes (text, chunk, byte)."""
        num_texts, chunks_per_text, _ = batch.shape
        chunks = batch.reshape(-1, CHUNK_BYTES)
        responses = self.responses(chunks)
        pooled = responses.max(axis=1)
        max_positions = (responses == pooled[:, None]).argmax(axis=1)
        inputs, activations, logits = self.head(pooled, chunks)

        errors = (
            _sigmoid(logits.reshape(num_texts, chunks_per_text).mean(axis=1)) - labels
        )
        d_logits = np.repeat(errors, chunks_per_text) / len(chunks)
        d_hidden = np.outer(d_logits, self.output) * (1 - activations**2)
        d_max, d_diff = np.split(
            np.einsum("cu,iu->ci", d_hidden, self.hidden[:-1]), 2, axis=1
        )
        d_filters = np.zeros(self.filters.shape)
        for half in range(2):
            d_pooled = np.where(pooled.argmax(axis=0) == half, d_max + d_diff, -d_diff)
            for offset in range(FILTER_WIDTH):
                input_bytes = np.take_along_axis(
                    chunks,
                    half * _HALF_POSITIONS + max_positions[half] + offset,
                    axis=1,
                )
                np.add.at(
                    d_filters[offset], (input_bytes, np.arange(FILTERS)), d_pooled
                )
        return ByteNetwork(
            d_filters,
            np.einsum("ci,cu->iu", inputs, d_hidden),
            d_hidden.sum(axis=0),
            np.einsum("c,cu->u", d_logits, activations),
            d_logits.sum(keepdims=True),
        )


def train(
    texts: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Fit a network to the chunks of labelled texts, using Adam with decoupled weight decay.

    Each step samples a few chunks per text, weighted by byte count. Some texts are augmented by
    permuting the alphabet, so rare kinds of text are learned by structure, not just vocabulary.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    if not texts:
        return network
    chunks = np.concatenate(texts)
    cumulative_weights = np.cumsum(_fill_ratio(chunks), dtype=np.float64)
    ends = cumulative_weights[np.cumsum([len(text) for text in texts]) - 1]
    starts = np.append(0, ends[:-1])
    first_moments = [np.zeros(param.shape) for param in network]
    second_moments = [np.zeros(param.shape) for param in network]
    for step in range(1, steps + 1):
        indices = rng.integers(len(texts), size=(_TEXTS_PER_STEP, 1))
        offsets = rng.uniform(
            starts[indices], ends[indices], (_TEXTS_PER_STEP, _CHUNKS_PER_SAMPLE)
        )
        batch = chunks[np.searchsorted(cumulative_weights, offsets)]
        for text in batch[:_AUGMENTED_TEXTS_PER_STEP]:
            text[:] = _random_letter_permutation(rng)[text]
        grads = network.gradient(batch, labels[indices[:, 0]])
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
        for param, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            param -= learning_rate * (update + _WEIGHT_DECAY * param)
    return network


def _random_letter_permutation(rng: np.random.Generator) -> np.ndarray:
    """Build a byte lookup table that permutes the letters a to z, preserving case."""
    table = np.arange(PADDING + 1)
    permutation = rng.permutation(26)
    for base in b"aA":
        table[base : base + 26] = base + permutation
    return table


def _fill_ratio(chunks: np.ndarray) -> np.ndarray:
    """Return each chunk's non-padding fraction, floored at one byte to avoid a zero weight."""
    return (
        np.maximum((chunks != PADDING).sum(axis=1), 1).astype(np.float32) / CHUNK_BYTES
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
