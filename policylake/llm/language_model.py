"""Stupid Backoff scoring (Brants et al., 2007) from corpus-wide n-gram counts.

A word's score is ``count(n-gram) / count(context)`` for the longest observed n-gram ending in that
word, multiplied by ``backoff`` for each longer, unseen n-gram.

The computation is relational, with each row holding a packed column of values:

1. Explode blocks of documents into n-grams and hash-partition them.
2. Aggregate the n-grams by partition to build the count table.
3. Join the exploded n-grams to the count table, partition by partition.
4. Join the resulting counts back to their blocks and sum the log scores per document.

N-grams are pre-aggregated within each block, so frequent words and passages cause no skew. Counts
are never pruned, and the table is never broadcast or collected. The n-grams are larger than their
source texts, so the first three steps process the partitions in rounds that reuse disk space.

The numbers of blocks and partitions both grow with the corpus, so one row per (block, partition)
pair would scale quadratically. Each shuffle hop therefore splits n-grams into a bounded number of
hash ranges. If more partitions are needed, intermediate groups (relays) merge one range from
several senders and split it again, and the counts return along the same path. This keeps row and
group sizes independent of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from policylake.llm.documents import doc_id, limit_arrow_batch_size, text_or_empty
from policylake.llm.words import (
    TokenizedTexts,
    to_list_array,
    split_batches_by_bytes,
    split_words,
)
from policylake.operators.merge import union_by_name
from policylake.scratch import materialize

NGRAM_ORDER = 3
BACKOFF = 0.4
BLOCK_BYTES = 8 << 20
PARTITION_WORDS = 1_000_000
ROUNDS = 3
FAN_OUT = 512

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BLOCKS_SCHEMA = (
    "doc_ids array<long>, n_words long, counts binary, codes binary, hashes binary"
)
_COUNT_TABLE_SCHEMA = "part long, key_gaps binary, counts binary"
_NGRAMS_SCHEMA = f"sender long, {_COUNT_TABLE_SCHEMA}"
_LOOKUP_RESULT_SCHEMA = "sender long, part long, counts binary"
_SCORES_SCHEMA = (
    "doc_id long, n_words long, log10_score double, n_backoffs long, n_unknown long"
)


class ShufflePlan(NamedTuple):
    """A shuffle of ``parts`` equal hash ranges, split ``fan_out`` ways at each of its ``hops``."""

    parts: int
    fan_out: int
    hops: int

    @classmethod
    def to_reach(
        cls, num_partitions: int, rounds: int, most_fan_out: int
    ) -> ShufflePlan:
        """Plan the fewest hops, from one range per round. Hops use disk space, so they add rounds."""
        hops = 1
        while rounds * hops * most_fan_out**hops < num_partitions:
            hops += 1
        return cls(
            rounds * hops,
            math.ceil((num_partitions / (rounds * hops)) ** (1 / hops)),
            hops,
        )

    def onward(self) -> ShufflePlan:
        """Return the remaining plan after one hop."""
        return ShufflePlan(self.parts * self.fan_out, self.fan_out, self.hops - 1)

    def bounds(self, part: int) -> tuple[int, int]:
        """Return the inclusive lower and upper hash bounds of a partition."""
        return part * 2**64 // self.parts, (part + 1) * 2**64 // self.parts - 1


def score_documents(
    docs: DataFrame,
    order: int = NGRAM_ORDER,
    backoff: float = BACKOFF,
    corpus: DataFrame | None = None,
    block_bytes: int = BLOCK_BYTES,
    partition_words: int = PARTITION_WORDS,
    rounds: int = ROUNDS,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the total ``log10_score`` and ``perplexity`` for each row.

    N-gram counts come from ``corpus``. The default is leave-one-out scoring against ``docs``, since
    counting a document's own n-grams would mask outliers. Words are split on ASCII whitespace, only
    A-Z are lowercased, and n-grams are compared by 64-bit hash.

    ``n_backoffs`` counts backoffs to a shorter n-gram. ``n_unknown`` counts out-of-vocabulary words;
    each backs off once more, to ``1 / (N + 1)`` for a reference corpus of N words.
    ``block_bytes`` and ``partition_words`` limit task memory, ``rounds`` limits disk usage, and
    ``fan_out`` limits the rows a block or relay emits per round. None of them affects the scores.

    Texts are never truncated. Null and empty texts have no words, a score of 0 and a null
    perplexity. Ids are passed through and may be null, and duplicate rows count as separate
    documents. Other columns are ignored, and empty input returns no rows.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("The order must be at least 1, and the backoff in (0, 1].")
    if rounds < 1 or fan_out < 2:
        raise ValueError("At least one round and a fan-out of two are needed.")
    spark = docs.sparkSession
    leave_one_out = corpus is None
    limit_arrow_batch_size(spark)
    blocks = _build_word_blocks(docs, block_bytes)
    sides = (
        [blocks] if leave_one_out else [blocks, _build_word_blocks(corpus, block_bytes)]
    )
    word_totals = [side.agg(F.sum("n_words")).first()[0] or 0 for side in sides]
    num_corpus_words = word_totals[-1]
    num_partitions = math.ceil(max(word_totals) / partition_words)
    num_partitions = max(
        num_partitions, rounds * min(spark.sparkContext.defaultParallelism, fan_out)
    )
    route = ShufflePlan.to_reach(num_partitions, rounds, fan_out)

    def run_lookup_round(part: int) -> DataFrame:
        emit_ngrams = partial(_emit_ngram_counts, order, route, part)
        ngrams = [side.mapInArrow(emit_ngrams, _NGRAMS_SCHEMA) for side in sides]
        with _eager_shuffle_cleanup(spark):
            return materialize(_looked_up(ngrams, route))

    def score_block(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        words = _decode_block_words(block, 0)
        counts = _counts_by_word(words, lookup_results, order, leave_one_out)
        corpus_sizes = num_corpus_words - leave_one_out * words.counts
        metrics = _compute_document_scores(words, counts, corpus_sizes, order, backoff)
        return pa.table({"doc_id": block["doc_ids"][0].values, **metrics})

    lookup_results = union_by_name(map(run_lookup_round, range(route.parts)))
    scores = (
        blocks.groupBy("block")
        .cogroup(lookup_results.groupBy("sender"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -try_divide("log10_score", "n_words"))
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when each query ends instead of at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _compress_uints(values: np.ndarray) -> bytes:
    """Compress unsigned integers by byte plane, so that small values compress well."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    blocks = [
        compressor.compress(plane.tobytes()) + compressor.flush(flush_mode)
        for plane in planes
    ]
    return b"".join([*blocks, compressor.flush()])


def _decompress_uints(packed: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed.as_buffer()), np.uint8).reshape(
        8, -1
    )
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _encode_count_columns(
    entries: list[tuple[np.ndarray, np.ndarray]],
) -> dict[str, pa.Array]:
    """Compress each (sorted hashes, counts) pair into one row, delta-encoding the hashes."""
    deltas = [
        _compress_uints(np.diff(keys, prepend=np.uint64(0))) for keys, _ in entries
    ]
    counts = [_compress_uints(counts) for _, counts in entries]
    return {
        "key_gaps": pa.array(deltas, pa.binary()),
        "counts": pa.array(counts, pa.binary()),
    }


def _decode_keys(table: pa.Table) -> Iterator[np.ndarray]:
    return (np.cumsum(_decompress_uints(deltas)) for deltas in table["key_gaps"])


def _build_word_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Tokenize documents and pack them into blocks of whole documents, one block per row."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, block_bytes):
            words = split_words(pc.ascii_lower(batch["text"]))
            row = {
                "doc_ids": to_list_array(batch["doc_id"], [len(batch)]),
                "n_words": [len(words.codes)],
            }
            yield pa.record_batch(
                row
                | {name: [_compress_uints(v)] for name, v in words._asdict().items()}
            )

    blocks = docs.select(doc_id(), text_or_empty().alias("text")).mapInArrow(
        encode_blocks, _BLOCKS_SCHEMA
    )
    # Counts are matched back to n-grams by position, so blocks must be stable across task retries.
    return materialize(blocks.withColumn("block", monotonically_increasing_id()))


def _decode_block_words(
    blocks: pa.Table | pa.RecordBatch, row_index: int
) -> TokenizedTexts:
    counts, codes, hashes = (
        _decompress_uints(blocks[name][row_index]) for name in TokenizedTexts._fields
    )
    return TokenizedTexts(counts.astype(np.int64), codes.astype(np.int32), hashes)


def _hash_all_ngrams(words: TokenizedTexts, order: int) -> np.ndarray:
    """Return the hashes of a block's n-grams of every length up to ``order``."""
    positions = words.places()
    return np.concatenate(
        [hashes[positions >= n] for n, hashes in enumerate(words.ngrams(order))]
    )


def _emit_ngram_counts(
    order: int, route: ShufflePlan, part: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct n-grams and counts in ``part``, partitioned for the first hop."""
    min_hash, max_hash = route.bounds(part)
    for batch in batches:
        for row_index in np.flatnonzero(batch["n_words"]):
            hashes = _hash_all_ngrams(_decode_block_words(batch, row_index), order)
            entries = np.unique(
                hashes[(hashes >= min_hash) & (hashes <= max_hash)], return_counts=True
            )
            yield from _partition_ngrams(
                route, batch["block"][row_index], part, *entries
            ).to_batches()


def _partition_ngrams(
    route: ShufflePlan,
    sender: pa.Scalar,
    part: int,
    keys: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    """Split the sorted n-grams of ``part`` into one row per non-empty subpartition."""
    subpartitions = range(part * route.fan_out, (part + 1) * route.fan_out)
    min_hashes, max_hashes = np.array(
        list(map(route.onward().bounds, subpartitions)), np.uint64
    ).T
    starts = np.searchsorted(keys, min_hashes)
    stops = np.searchsorted(keys, max_hashes, side="right")
    non_empty = np.flatnonzero(starts < stops)
    key_slices = map(slice, starts[non_empty], stops[non_empty])
    columns = _encode_count_columns(
        [(keys[key_slice], counts[key_slice]) for key_slice in key_slices]
    )
    senders = pa.repeat(sender, len(non_empty))
    return pa.table(
        {"sender": senders, "part": subpartitions.start + non_empty, **columns}
    )


def _looked_up(sides: list[DataFrame], route: ShufflePlan) -> DataFrame:
    """Look up each row of n-grams in ``sides[0]`` in the counts aggregated over ``sides[-1]``."""
    route = route.onward()
    if not route.hops:
        count_table = (
            sides[-1]
            .groupBy("part")
            .applyInArrow(_build_count_partition, _COUNT_TABLE_SCHEMA)
            .groupBy("part")
        )
        return (
            sides[0]
            .groupBy("part")
            .cogroup(count_table)
            .applyInArrow(_join_count_table, _LOOKUP_RESULT_SCHEMA)
        )

    def forward_ngrams(ngrams: pa.Table) -> pa.Table:
        return _partition_ngrams(
            route,
            ngrams["relay"][0],
            ngrams["part"][0].as_py(),
            *_merge_ngram_counts(ngrams),
        )

    def map_counts_to_senders(ngrams: pa.Table, results: pa.Table) -> pa.Table:
        return _lookup_counts(
            ngrams, _merge_ngram_counts(ngrams)[0], _concat_counts_in_key_order(results)
        )

    relay_id = pmod(xxhash64("sender"), lit(route.fan_out**route.hops))
    relays = [
        side.withColumn("relay", relay_id).groupBy("part", "relay") for side in sides
    ]
    results = _looked_up(
        [side.applyInArrow(forward_ngrams, _NGRAMS_SCHEMA) for side in relays], route
    )
    results = results.withColumn("coarser", expr(f"part div {route.fan_out}"))
    return (
        relays[0]
        .cogroup(results.groupBy("coarser", "sender"))
        .applyInArrow(map_counts_to_senders, _LOOKUP_RESULT_SCHEMA)
    )


def _merge_ngram_counts(ngrams: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Merge rows of n-grams into sorted, distinct hashes and their total counts."""
    keys, key_indices = np.unique(
        np.concatenate(list(_decode_keys(ngrams))), return_inverse=True
    )
    return keys, np.bincount(
        key_indices, np.concatenate(list(map(_decompress_uints, ngrams["counts"])))
    )


def _build_count_partition(ngrams: pa.Table) -> pa.Table:
    """Aggregate n-grams into one partition of the count table."""
    return pa.table(
        {
            "part": ngrams["part"][:1],
            **_encode_count_columns([_merge_ngram_counts(ngrams)]),
        }
    )


def _join_count_table(ngrams: pa.Table, count_table: pa.Table) -> pa.Table:
    keys = next(_decode_keys(count_table), np.zeros(1, np.uint64))
    counts = next(map(_decompress_uints, count_table["counts"]), np.zeros(1, np.uint64))
    return _lookup_counts(ngrams, keys, counts)


def _lookup_counts(ngrams: pa.Table, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
    """Return each sender's n-gram counts in input order, with 0 for hashes not in ``keys``."""
    encoded_counts = []
    for probe_keys in _decode_keys(ngrams):
        indices = np.minimum(np.searchsorted(keys, probe_keys), len(keys) - 1)
        encoded_counts.append(
            _compress_uints(counts[indices] * (keys[indices] == probe_keys))
        )
    return ngrams.select(["sender", "part"]).append_column(
        "counts", pa.array(encoded_counts, pa.binary())
    )


def _concat_counts_in_key_order(lookup_results: pa.Table) -> np.ndarray:
    """Concatenate the counts returned to one sender, in ascending hash order."""
    return np.concatenate(
        [np.zeros(0), *map(_decompress_uints, lookup_results.sort_by("part")["counts"])]
    )


def _counts_by_word(
    words: TokenizedTexts, lookup_results: pa.Table, order: int, leave_one_out: bool
) -> Iterator[np.ndarray]:
    """For each n, yield the counts of the n-grams ending at each word in a block."""
    positions = words.places()
    doc_indices = words.owners()
    keys, _ = np.unique(_hash_all_ngrams(words, order), return_counts=True)
    counts_by_key = _concat_counts_in_key_order(lookup_results)
    for n, hashes in enumerate(words.ngrams(order)):
        valid_indices = np.flatnonzero(positions >= n)
        valid_indices = valid_indices[np.argsort(hashes[valid_indices])]
        key_indices = np.searchsorted(keys, hashes[valid_indices])
        counts = np.zeros(len(hashes))
        counts[valid_indices] = counts_by_key[key_indices]
        if leave_one_out:
            ngram_doc_keys = (
                key_indices * len(words.counts) + doc_indices[valid_indices]
            )
            _, inverse, in_doc_counts = np.unique(
                ngram_doc_keys, return_inverse=True, return_counts=True
            )
            counts[valid_indices] -= in_doc_counts[inverse]
        yield counts


def _compute_document_scores(
    words: TokenizedTexts,
    counts_by_order: Iterator[np.ndarray],
    corpus_sizes: np.ndarray,
    order: int,
    backoff: float,
) -> dict[str, np.ndarray]:
    """Compute each document's metrics, given the size of its reference corpus in words."""
    doc_indices = words.owners()
    context_counts = corpus_sizes[doc_indices]
    frequency = 1 / (context_counts + 1)
    matched_order = np.zeros(len(doc_indices), np.int16)
    for counts in counts_by_order:
        is_observed = (counts > 0) & (context_counts > 0)
        np.divide(counts, context_counts, out=frequency, where=is_observed)
        matched_order += is_observed
        context_counts = np.roll(counts, 1)
    backoffs = np.minimum(words.places() + 1, order) - matched_order
    sum_by_document = partial(np.bincount, doc_indices, minlength=len(words.counts))
    log_scores = np.log10(frequency) + backoffs * math.log10(backoff)
    return {
        "n_words": words.counts,
        "log10_score": sum_by_document(log_scores).astype(np.float64),
        "n_backoffs": sum_by_document(backoffs).astype(np.int64),
        "n_unknown": sum_by_document(matched_order == 0).astype(np.int64),
    }
