"""A small byte-level convolutional neural network, implemented in NumPy.

Each text is split into overlapping chunks. A 1D convolution runs over each chunk's byte embeddings,
followed by global max pooling. A hidden layer maps the pooled features to a chunk logit, and the
mean logit over all chunks gives the text's probability.

The filters are too narrow to detect repetition within a chunk, so a learned ``echo`` vector is
added to the embedding of each byte that ends an 8-gram seen earlier in the same chunk.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from policylake.llm.words import concat_ranges, group_offsets, utf8_bytes

CHUNK_BYTES = 128
CHUNK_OVERLAP = 16
FILTER_BYTES = 6
EMBEDDING_SIZE = 8
FILTERS = 24
HIDDEN_UNITS = 16

TEXTS_PER_STEP = 32
CHUNKS_PER_TEXT_AND_STEP = 3
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.01

# Vocabulary layout: the 256 byte values and padding, followed by their repeat-flagged variants.
_PADDING = 256
_REPEAT_OFFSET = _PADDING + 1
# Small batches keep the intermediate arrays in the CPU cache.
_CHUNKS_PER_PRODUCT = 16
_CHUNKS_PER_SORT = 256


class Network(NamedTuple):
    """Model weights. The same structure also holds their gradients."""

    embedding: np.ndarray
    echo: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncating it."""
        chunks, counts = chunk_texts(texts)
        batches = _split_batches(chunks, _CHUNKS_PER_PRODUCT)
        pooled = np.concatenate(
            [self.responses(batch)[1].max(axis=0) for batch in batches]
        )
        chunk_logits = self.activations(pooled.astype(np.float64)) @ self.output
        return _sigmoid(
            np.add.reduceat(chunk_logits, group_offsets(counts)) / counts
            + self.output_bias
        )

    def responses(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded windows and filter responses, both indexed by (position, chunk)."""
        embedding_table = np.concatenate([self.embedding, self.embedding + self.echo])
        embedded = embedding_table.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING_SIZE
        ]
        windows = np.ascontiguousarray(windows.swapaxes(0, 1))
        responses = windows.reshape(-1, len(self.filters)) @ self.filters
        return windows, responses.reshape(len(windows), len(chunks), -1)

    def activations(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias)

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> Network:
        """Compute the gradients of the mean log loss over a batch of texts.

        Each text must contribute the same number of consecutive ``chunks``.
        """
        windows, responses = self.responses(chunks)
        max_positions = responses.argmax(axis=0)
        rows = np.arange(len(chunks))[:, None]
        pooled = responses.max(axis=0)
        activations = self.activations(pooled)
        logits = (activations @ self.output).reshape(len(labels), -1).mean(axis=1)
        errors = _sigmoid(logits + self.output_bias) - labels

        grad_logits = np.repeat(errors, len(chunks) // len(labels)) / len(chunks)
        grad_hidden = grad_logits[:, None] * self.output * (1 - activations**2)
        grad_pooled = grad_hidden @ self.hidden.T
        grad_windows = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        symbols = sliding_window_view(chunks, FILTER_BYTES, axis=1)[
            rows, max_positions
        ].ravel()
        grad_table = np.column_stack(
            [np.bincount(symbols, grad, 2 * _REPEAT_OFFSET) for grad in grad_windows.T]
        )
        return Network(
            embedding=grad_table[:_REPEAT_OFFSET] + grad_table[_REPEAT_OFFSET:],
            echo=grad_table[_REPEAT_OFFSET:].sum(axis=0),
            filters=np.einsum("cfw,cf->wf", windows[max_positions, rows], grad_pooled),
            hidden=pooled.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=grad_logits @ activations,
            output_bias=grad_logits.sum(keepdims=True),
        )


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into overlapping chunks, returning the chunks and the chunk count per text.

    The last chunk is aligned to the end of its text. Texts shorter than a chunk, including empty
    ones, are padded.
    """
    data, offsets = utf8_bytes(texts)
    lengths = np.diff(offsets)
    stride = CHUNK_BYTES - CHUNK_OVERLAP
    last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = -(-last_starts // stride) + 1
    text_indices = np.repeat(np.arange(len(texts)), counts)
    starts = offsets[text_indices] + np.minimum(
        concat_ranges(counts) * stride, last_starts[text_indices]
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[starts]
    is_padding = np.arange(CHUNK_BYTES) >= lengths[text_indices, None]
    is_repeat = np.concatenate(
        list(map(_repeat_mask, _split_batches(chunks, _CHUNKS_PER_SORT)))
    )
    return (
        np.where(is_padding, _PADDING, chunks + np.int16(_REPEAT_OFFSET) * is_repeat),
        counts,
    )


def _split_batches(chunks: np.ndarray, batch_size: int) -> list[np.ndarray]:
    return np.split(chunks, range(batch_size, len(chunks), batch_size))


def _repeat_mask(chunks: np.ndarray) -> np.ndarray:
    """Flag each position that ends a byte 8-gram seen earlier in the same chunk."""
    ngrams = sliding_window_view(chunks, 8, axis=1).view(np.uint64)[:, :, 0]
    # Store the position in the hash's low byte so an n-gram sorts just after earlier occurrences.
    hashes = ngrams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(8) << np.uint64(8)
    keys = np.sort(hashes | np.arange(7, CHUNK_BYTES, dtype=np.uint64), axis=1)
    rows, prev_indices = np.nonzero((keys[:, 1:] ^ keys[:, :-1]) < 256)
    is_repeat = np.zeros(chunks.shape, bool)
    is_repeat[rows, keys[rows, prev_indices + 1].astype(np.uint8)] = True
    return is_repeat


def train(
    chunks_by_text: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int
) -> Network:
    """Train on chunked texts with Adam. If either class is missing, fit only the class prior.

    Batches are class-balanced so that the minority class also influences the filters. The prior
    log-odds are added to the output bias afterwards to correct for the resampling.
    """
    rng = np.random.default_rng(seed)
    network = _init_network(rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1 if all(map(len, class_indices)) else 0):
        batch = np.concatenate(
            [rng.choice(indices, TEXTS_PER_STEP // 2) for indices in class_indices]
        )
        fractions = rng.random((len(batch), CHUNKS_PER_TEXT_AND_STEP))
        chunks = [
            chunks_by_text[i][(frac * len(chunks_by_text[i])).astype(int)]
            for i, frac in zip(batch, fractions)
        ]
        gradients = network.gradients(
            np.concatenate(chunks), labels[batch].astype(np.float32)
        )
        learning_rate = LEARNING_RATE * (1 - (step - 1) / steps)
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            weights -= learning_rate * (update + WEIGHT_DECAY * weights)
    network.output_bias[:] += np.log(
        (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
    )
    return network


def _init_network(rng: np.random.Generator) -> Network:
    def sample_normal(rows: int, columns: int, scale: float) -> np.ndarray:
        return (scale * rng.standard_normal((rows, columns))).astype(np.float32)

    fan_in = FILTER_BYTES * EMBEDDING_SIZE
    return Network(
        embedding=sample_normal(_REPEAT_OFFSET, EMBEDDING_SIZE, 0.1),
        echo=sample_normal(1, EMBEDDING_SIZE, 0.3)[0],
        filters=sample_normal(fan_in, FILTERS, fan_in**-0.5),
        hidden=sample_normal(FILTERS, HIDDEN_UNITS, FILTERS**-0.5),
        hidden_bias=np.zeros(HIDDEN_UNITS, np.float32),
        output=np.zeros(HIDDEN_UNITS, np.float32),
        output_bias=np.zeros(1, np.float32),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
