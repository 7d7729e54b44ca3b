"""Vectorized tokenization and n-gram hashing on flat NumPy arrays, for use inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Texts are processed in chunks of about this many bytes to bound each task's memory usage.
RUN_BYTES = 1 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens: ``counts`` per text, and ``codes`` that index into ``hashes``."""

    counts: np.ndarray
    codes: np.ndarray
    hashes: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def places(self) -> np.ndarray:
        """Return each token's zero-based position within its text."""
        return concat_ranges(self.counts)

    def ngrams(self, max_n: int) -> Iterator[np.ndarray]:
        """Yield the 64-bit hashes of the n-grams ending at each token, for n from 1 to ``max_n``.

        Near the start of a text, the hash covers only the available tokens.
        """
        token_hashes = self.hashes[self.codes]
        text_starts = group_offsets(self.counts)[self.counts > 0]
        ngram_hashes = token_hashes
        yield ngram_hashes
        for _ in range(max_n - 1):
            prefix_hashes = np.roll(ngram_hashes, 1)
            prefix_hashes[text_starts] = 0
            ngram_hashes = mix64(prefix_hashes) + token_hashes
            yield ngram_hashes


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. The input must not contain nulls."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_nonempty = pc.greater(pc.binary_length(tokens), 0)
    text_indices = pc.list_parent_indices(token_lists).filter(is_nonempty).to_numpy()
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return TokenizedTexts(
        np.bincount(text_indices, minlength=len(texts)),
        encoded.indices.to_numpy(),
        hashes,
    )


def slice_by_bytes(texts: pa.Array, max_bytes: int = RUN_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole texts up to ``max_bytes``. A longer text gets its own."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        limit = max_bytes + (end_offsets[start - 1] if start else 0)
        stop = max(int(np.searchsorted(end_offsets, limit, side="right")), start + 1)
        yield slice(start, stop)
        start = stop


def split_batches_by_bytes(
    batches: Iterator[pa.RecordBatch], max_bytes: int = RUN_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the byte size of their ``text`` column."""
    for batch in batches:
        yield from (batch[chunk] for chunk in slice_by_bytes(batch["text"], max_bytes))
    # Spark reuses Python workers, which would otherwise retain their peak memory while idle.
    pa.default_memory_pool().release_unused()


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, including the end offset."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit values that maps 0 to 0."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def group_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups with the given sizes."""
    return np.cumsum(counts, dtype=np.int64) - counts


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(count)`` for each value in ``counts``."""
    return np.arange(counts.sum()) - np.repeat(group_offsets(counts), counts)


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and the length of each list."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )
