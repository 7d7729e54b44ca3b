"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Each document is split into as many full sequences as possible, and its remainder is added to a
pool. Each further sequence starts with the longest piece in the pool. A subset-sum solver, which
tracks reachable sums in an integer bitset, then selects the pieces that minimise unused capacity.

Spark partitions are packed independently. A pool of a few thousand pieces already fills sequences
exactly, so a corpus-wide pool would shuffle every token for no benefit.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from policylake.llm.documents import doc_id, limit_arrow_batch_size, text_or_empty
from policylake.llm.tokens import ID_TYPE, CachingEncoder, load_tokenizer
from policylake.llm.words import split_batches_by_bytes

CAPACITY = 1024
MAX_SLACK = 4
POOL_SEQUENCES = 4096

_RUN_BYTES = 5 << 20
_PIECES_PER_BATCH = 2048
_SEQUENCE_BITS = 33
_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")


class Piece(NamedTuple):
    """A contiguous slice of a document's token ``ids``, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, end: int | None = None) -> Piece:
        return Piece(
            self.doc_id, self.doc_tokens, self.start + start, self.ids[start:end].copy()
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    capacity: int = CAPACITY,
    max_slack: int = MAX_SLACK,
    pool_sequences: int = POOL_SEQUENCES,
) -> DataFrame:
    """Tokenize documents, append ``eos_token_id`` to each, and pack them into sequences.

    Returns one row per piece with its ``doc_id``, its ``start`` and ``length`` within the
    document's ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence, and its
    ``ids`` as little-endian 32-bit integers. If no combination of whole pieces leaves at most
    ``max_slack`` tokens unused, a piece is split to fill the sequence, so only the last sequence
    of a partition can exceed that limit. Sequence ids are unique but not consecutive.

    Texts are never truncated; a null or empty text yields only ``eos_token_id``. Document ids are
    passed through and may be null, and duplicate rows are packed separately. Ties in length are
    broken by id and text. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("A sequence needs room for at least one token.")
    limit_arrow_batch_size(docs.sparkSession)
    # Python workers reuse broadcast values, so the segment cache persists across tasks.
    encoder_broadcast = docs.sparkSession.sparkContext.broadcast(
        (load_tokenizer(tokenizer_file), {})
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = CachingEncoder(*encoder_broadcast.value)
        eos = np.array([eos_token_id], ID_TYPE)
        for batch in batches:
            for document_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                yield Piece(document_id, len(ids) + 1, 0, np.concatenate([ids, eos]))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = split_batches_by_bytes(batches, _RUN_BYTES)
        if (first_batch := next(sub_batches, None)) is not None:
            documents = tokenize_batches(chain([first_batch], sub_batches))
            sequences = pack(documents, capacity, max_slack, pool_sequences * capacity)
            yield from _to_record_batches(
                sequences, first_batch["partition"][0].as_py() << _SEQUENCE_BITS
            )

    # Sort so that a retried task builds the same sequences regardless of shuffle row order.
    texts = docs.select(doc_id(), text_or_empty().alias("text")).sortWithinPartitions(
        "doc_id", "text"
    )
    schema = ", ".join([*(f"`{name}` long" for name in _NUMERIC_COLUMNS), "ids binary"])
    return texts.withColumn("partition", spark_partition_id()).mapInArrow(
        pack_partition, schema
    )


def pack(
    documents: Iterable[Piece], capacity: int, max_slack: int, max_pool_tokens: int
) -> Iterator[list[Piece]]:
    """Pack a stream of documents into sequences, buffering up to about ``max_pool_tokens``."""
    pool = _PiecePool()
    for document in documents:
        remainder_start = document.doc_tokens - document.doc_tokens % capacity
        yield from (
            [document.part(start, start + capacity)]
            for start in range(0, remainder_start, capacity)
        )
        if remainder_start < document.doc_tokens:
            pool.add(document.part(remainder_start))
        if pool.tokens >= max_pool_tokens:
            while pool.tokens >= capacity:
                yield pool.next_sequence(capacity, max_slack)
    while pool.tokens:
        yield pool.next_sequence(capacity, max_slack)


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], target: int
) -> list[int]:
    """Select lengths from ``(length, count)`` pairs with the largest sum not exceeding ``target``.

    Earlier lengths are preferred, and iteration stops as soon as ``target`` is reachable exactly.
    """
    reachable = 1
    target_mask = (2 << target) - 1
    steps = []
    for length, count in length_counts:
        steps.append((length, reachable))
        for _ in range(min(count, target // length)):
            reachable |= reachable << length & target_mask
        if reachable >> target:
            break
    total, selected = reachable.bit_length() - 1, []
    for length, prev_reachable in reversed(steps):
        while not prev_reachable >> total & 1:
            selected.append(length)
            total -= length
    return selected


class _PiecePool:
    """A buffer of pieces not yet assigned to a sequence, indexed by length."""

    def __init__(self) -> None:
        self.tokens = 0
        self._pieces: dict[int, list[Piece]] = {}
        self._lengths: list[int] = []

    def add(self, piece: Piece) -> None:
        length = len(piece.ids)
        if length not in self._pieces:
            insort(self._lengths, length)
        self._pieces.setdefault(length, []).append(piece)
        self.tokens += length

    def next_sequence(self, capacity: int, max_slack: int) -> list[Piece]:
        pieces = [self._take(self._lengths[-1])]
        remaining = capacity - len(pieces[0].ids)
        candidates = reversed(self._lengths[: bisect_right(self._lengths, remaining)])
        selected = solve_subset_sum(
            ((length, len(self._pieces[length])) for length in candidates), remaining
        )
        pieces += map(self._take, selected)
        slack = remaining - sum(selected)
        if slack > max_slack and self.tokens:
            longest = self._take(self._lengths[-1])
            pieces.append(longest.part(0, slack))
            self.add(longest.part(slack))
        return pieces

    def _take(self, length: int) -> Piece:
        piece = self._pieces[length].pop()
        if not self._pieces[length]:
            del self._pieces[length]
            self._lengths.remove(length)
        self.tokens -= length
        return piece


def _to_record_batches(
    sequences: Iterable[list[Piece]], first_sequence_id: int
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for sequence_id, pieces in enumerate(sequences, first_sequence_id):
            offset = 0
            for document_id, doc_tokens, start, ids in pieces:
                yield document_id, start, len(
                    ids
                ), doc_tokens, sequence_id, offset, ids.tobytes()
                offset += len(ids)

    schema = pa.schema(
        dict.fromkeys(_NUMERIC_COLUMNS, pa.int64()) | {"ids": pa.binary()}
    )
    for rows in batched(iter_rows(), _PIECES_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)
