"""A small byte-level convolutional network and its training loop, implemented in NumPy.

Each text is split into overlapping chunks. A chunk passes through a byte embedding, convolution,
max pooling and a hidden layer to produce a logit. The text's logit is the mean over its chunks,
so neither text length nor a single outlier passage dominates the score.

The filters are too narrow to detect repeated words, so each byte's embedding also includes the
repetition rate of the preceding text as an input feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

EMBEDDING = 8
FILTER_WIDTH = 4
FILTERS = 32
HIDDEN = 24
POSITIONS = 256
CHUNK_BYTES = POSITIONS + FILTER_WIDTH - 1
CHUNK_STRIDE = 240
# Pads short texts to a full chunk. This byte never occurs in UTF-8.
PADDING = b"\xff"
# Inference batch size, chosen to keep the working set in the CPU cache.
_CHUNKS_PER_BATCH = 32
# Repetition lookback and rolling window size, in bytes. The window size must be a power of two.
_ECHO_REACH, _ECHO_SPAN = 24, 32


def chunk_text(text: str, max_chunks: int | None = None) -> np.ndarray:
    """Split text into overlapping byte chunks, or sample ``max_chunks`` evenly spaced ones."""
    data = text.encode().ljust(CHUNK_BYTES, PADDING)
    last_start = len(data) - CHUNK_BYTES
    num_chunks = -(-last_start // CHUNK_STRIDE) + 1
    num_chunks = min(num_chunks, max_chunks or num_chunks)
    starts = (i * last_start // max(num_chunks - 1, 1) for i in range(num_chunks))
    chunks = b"".join(data[start : start + CHUNK_BYTES] for start in starts)
    return np.frombuffer(chunks, np.uint8).reshape(num_chunks, CHUNK_BYTES)


def compute_repetition_rates(chunks: np.ndarray) -> np.ndarray:
    """Return, for each byte, the rolling fraction of byte 4-grams that repeat a recent 4-gram."""
    # Transpose to one row per position so shifted comparisons run over contiguous memory.
    by_position = np.ascontiguousarray(chunks.T, np.uint32)
    bigrams = by_position[:-1] << 8 | by_position[1:]
    fourgrams = bigrams[:-2] << 16 | bigrams[2:]
    is_repeat = np.zeros(by_position.shape, bool)
    for lag in range(1, _ECHO_REACH + 1):
        is_repeat[3 + lag :] |= fourgrams[lag:] == fourgrams[:-lag]
    counts = (is_repeat & (by_position != PADDING[0])).view(np.uint8)
    span = 1
    while span < _ECHO_SPAN:
        counts[span:] = counts[span:] + counts[:-span]
        span *= 2
    return counts.T / np.float32(_ECHO_SPAN)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _segment_means(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return (
        np.add.reduceat(values.astype(np.float64), np.cumsum(counts) - counts) / counts
    )


class ByteNetwork(NamedTuple):
    """Model weights: about 4,000 parameters, regardless of corpus size."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, seed: int = 0) -> ByteNetwork:
        """Initialize random weights with a zeroed output layer, so every text scores 0.5."""
        normal = np.random.default_rng(seed).normal
        fan_in = FILTER_WIDTH * EMBEDDING
        weights = (
            normal(0, 1, (256, EMBEDDING)),
            normal(0, fan_in**-0.5, (fan_in, FILTERS)),
            # Center the max-pooled activations, which start about two standard deviations high.
            np.full(FILTERS, -2.0),
            normal(0, FILTERS**-0.5, (FILTERS, HIDDEN)),
            np.zeros(HIDDEN),
            np.zeros(HIDDEN),
            np.zeros(1),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def probabilities(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Predict the probability of label 1 for each chunked text."""
        chunks = np.concatenate(texts)
        logits = [
            self._head(self._pooled(chunks[start : start + _CHUNKS_PER_BATCH]))[1]
            for start in range(0, len(chunks), _CHUNKS_PER_BATCH)
        ]
        return _sigmoid(
            _segment_means(np.concatenate(logits), np.array([len(t) for t in texts]))
        )

    def _embedded(self, chunks: np.ndarray) -> np.ndarray:
        embedded = self.embedding.take(chunks, axis=0)
        embedded[..., 0] += EMBEDDING * compute_repetition_rates(chunks)
        return embedded

    def _pooled(self, chunks: np.ndarray) -> np.ndarray:
        # Windows that start FILTER_WIDTH apart are contiguous in memory, so each offset takes a
        # single matrix multiplication and no window is copied.
        embedded = self._embedded(chunks)
        shape = (len(chunks), POSITIONS // FILTER_WIDTH, -1)
        pooled = embedded[:, :POSITIONS].reshape(shape) @ self.filters
        for offset in range(1, FILTER_WIDTH):
            windows = embedded[:, offset : offset + POSITIONS].reshape(shape)
            np.maximum(pooled, windows @ self.filters, out=pooled)
        # A pairwise tree reduction is faster than reducing along a middle axis.
        while half := pooled.shape[1] // 2:
            pooled = np.maximum(pooled[:, :-half], pooled[:, half:])
        return pooled[:, 0] + self.filter_bias

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Multiply each chunk separately so rounding does not depend on batch composition.
        hidden = np.maximum((pooled[:, None] @ self.hidden)[:, 0] + self.hidden_bias, 0)
        return hidden, (hidden * self.output).sum(axis=1) + self.output_bias

    def gradient(self, texts: Sequence[np.ndarray], labels: np.ndarray) -> ByteNetwork:
        """Compute the gradient of the mean cross-entropy loss for a batch of chunked texts."""
        chunks = np.concatenate(texts)
        counts = np.array([len(t) for t in texts])
        window_bytes = sliding_window_view(chunks, FILTER_WIDTH, axis=1)
        windows = sliding_window_view(
            self._embedded(chunks), (FILTER_WIDTH, EMBEDDING), (1, 2)
        )
        windows = windows.copy().reshape(len(chunks), POSITIONS, -1)
        activations = self.filters.T @ windows.transpose(0, 2, 1)
        max_idx = (np.arange(len(chunks))[:, None], activations.argmax(axis=2))
        pooled = activations.max(axis=2) + self.filter_bias
        hidden, logits = self._head(pooled)

        errors = (_sigmoid(_segment_means(logits, counts)) - labels) / len(texts)
        grad_logits = np.repeat(errors / counts, counts).astype(hidden.dtype)
        grad_hidden = np.outer(grad_logits, self.output) * (hidden > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        # Max pooling propagates the gradient only to each filter's argmax window.
        grad_window = grad_pooled[:, :, None] * self.filters.T
        flat_idx = window_bytes[max_idx].astype(int)[..., None] * EMBEDDING + np.arange(
            EMBEDDING
        )
        grad_embedding = np.bincount(
            flat_idx.ravel(), grad_window.ravel(), self.embedding.size
        )
        return ByteNetwork(
            embedding=grad_embedding.reshape(self.embedding.shape),
            filters=np.einsum("cfi,cf->if", windows[max_idx], grad_pooled),
            filter_bias=grad_pooled.sum(axis=0),
            hidden=pooled.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=hidden.T @ grad_logits,
            output_bias=grad_logits.sum(keepdims=True),
        )


def train(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    steps: int,
    seed: int = 0,
    batch_size: int = 48,
    learning_rate: float = 0.02,
    weight_decay: float = 0.25,
) -> ByteNetwork:
    """Train all weights using AdamW, linear learning rate decay and class-balanced sampling."""
    network = ByteNetwork.untrained(seed)
    rng = np.random.default_rng(seed)
    if not texts:
        return network
    sample_weights = 1 / np.bincount(labels)[labels]
    first_moments = [np.zeros_like(weight) for weight in network]
    second_moments = [np.zeros_like(weight) for weight in network]
    for step in range(1, steps + 1):
        batch = rng.choice(
            len(texts), batch_size, p=sample_weights / sample_weights.sum()
        )
        grads = network.gradient(
            [rng.choice(texts[i], 2) for i in batch], labels[batch]
        )
        lr = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weight -= lr * (m / (np.sqrt(v) + 1e-6) + weight_decay * weight)
    return network
