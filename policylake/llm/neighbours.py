"""Exact inner-product nearest-neighbour search using a block matrix join on int8-quantised vectors.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks forms a tile. Each
tile multiplies the int8 codes to estimate every score within a known error bound. A pair is pruned
if its upper bound is below the query's k-th largest lower bound. The few remaining pairs are
rescored in double precision, and the per-tile top-k lists are combined with a heap merge.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    size,
    xxhash64,
)

from policylake.llm.expressions import index_range
from policylake.llm.words import to_list_array, concat_ranges

BLOCK_ROWS = 32_768
BLOCK_COMPONENTS = 4 << 20
# Approximate number of inner products computed at once. Tiles are batched by whole queries.
STRIP_PRODUCTS = 1 << 20
OUTPUT_ROWS = 10_000

_TILE_COLUMNS = ["width", "query_block", "candidate_block"]
_TOP_K_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"
_NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = BLOCK_ROWS,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an array ``embedding``; other columns are ignored.
    Each query is compared with all candidates of the same dimension, except those with the same id.
    Ties go to the smaller id. Rows are skipped if the id is null or the vector is null, empty, all
    zeros or has a null or non-finite component. Duplicate rows count once, and different queries
    with the same id share one result list. If either input is empty, no rows are returned.

    A block holds about ``block_rows`` vectors, or fewer if their total size exceeds
    ``block_components``. Larger blocks shuffle less and use more memory, but never change results.
    """
    if k < 1:
        raise ValueError("Ask for at least one neighbour.")
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)

    def count_blocks(df: DataFrame, min_blocks: float) -> int:
        n_rows, n_components = df.agg(count("*"), F.sum("width")).first()
        return math.ceil(
            max(n_rows / block_rows, (n_components or 0) / block_components, min_blocks)
        )

    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    block_counts = {"query_block": count_blocks(queries, 1)}
    block_counts["candidate_block"] = count_blocks(
        candidates, parallelism / block_counts["query_block"]
    )

    def group_by_tile(
        df: DataFrame, block_column: str, other_column: str
    ) -> GroupedData:
        # Avoid skew: neither duplicate rows nor vectors sharing an id may concentrate in one block.
        block = pmod(
            xxhash64("vec_id", "embedding"), lit(block_counts[block_column])
        ).cast("int")
        df = df.distinct().withColumn(block_column, block)
        return df.withColumn(
            other_column, explode(index_range(lit(block_counts[other_column])))
        ).groupBy(*_TILE_COLUMNS)

    def search_tile(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _search_tile(query_rows, candidate_rows, k)

    tiles = group_by_tile(queries, "query_block", "candidate_block").cogroup(
        group_by_tile(candidates, "candidate_block", "query_block")
    )
    top_k_lists = tiles.applyInArrow(search_tile, _TOP_K_SCHEMA).repartition("query_id")
    return top_k_lists.sortWithinPartitions("query_id").mapInArrow(
        partial(_merge_top_k, k), _NEIGHBOURS_SCHEMA
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    is_nonzero = exists(vector, lambda x: x != 0)
    return vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero).select(
        col("vec_id").cast("long").alias("vec_id"),
        vector.alias("embedding"),
        size(vector).alias("width"),
    )


class QuantisedBlock(NamedTuple):
    """Vectors and their int8 ``codes``, with ``errors`` and ``norms`` in units of ``scales``."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray
    norms: np.ndarray


def quantise_vectors(rows: pa.Table) -> QuantisedBlock:
    """Quantise each vector to int8, scaling its largest absolute component to 127."""
    ids = rows["vec_id"].to_numpy()
    vectors = (
        rows["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    )
    vectors = vectors.astype(np.float64).reshape(len(ids), -1)
    max_abs = np.abs(vectors).max(axis=1)
    scaled = vectors / max_abs[:, None] * 127
    codes = np.rint(scaled).astype(np.int8)
    norms = np.linalg.norm(scaled, axis=1)
    # The margin covers floating-point summation error when the quantisation itself is exact.
    errors = np.linalg.norm(scaled - codes, axis=1) + 1e-9 * norms
    return QuantisedBlock(ids, vectors, codes, max_abs / 127, errors, norms)


def _search_tile(query_rows: pa.Table, candidate_rows: pa.Table, k: int) -> pa.Table:
    if not len(query_rows) or not len(candidate_rows):
        empty = np.zeros(0, np.int64)
        return _build_top_k_lists(empty, empty, empty, np.zeros(0), k)
    queries = quantise_vectors(query_rows)
    candidates = quantise_vectors(candidate_rows)
    # BLAS has no integer matmul, but floats represent these sums of int8 products exactly.
    exact_dtype = (
        np.float32 if candidates.codes.shape[1] * 127**2 < 2**24 else np.float64
    )
    codes = candidates.codes.T.astype(exact_dtype)
    components = np.ascontiguousarray(candidates.vectors.T)
    top_k_lists = []
    batch_size = math.ceil(STRIP_PRODUCTS / len(candidates.ids))
    for start in range(0, len(queries.ids), batch_size):
        batch = QuantisedBlock(
            *(field[start : start + batch_size] for field in queries)
        )
        rows, columns = prune_candidate_pairs(
            batch, candidates, batch.codes.astype(exact_dtype) @ codes, k
        )
        # Sum one component at a time so identical vectors get identical scores in every tile.
        scores = np.zeros(len(rows))
        for query_values, candidate_values in zip(batch.vectors.T, components):
            scores += query_values[rows] * candidate_values[columns]
        top_k_lists.append(
            _build_top_k_lists(batch.ids, rows, candidates.ids[columns], scores, k)
        )
    return pa.concat_tables(top_k_lists)


def prune_candidate_pairs(
    queries: QuantisedBlock, candidates: QuantisedBlock, products: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of pairs that could be in a query's top ``k`` given the error bounds."""
    # By Cauchy-Schwarz, |dot(q, x) - dot(code(q), code(x))| <= |error(q)| |x| + |code(q)| |error(x)|.
    error_bounds = np.column_stack([queries.errors, queries.norms + queries.errors]) @ (
        np.stack([candidates.norms, candidates.errors]) * candidates.scales
    )
    estimates = products * candidates.scales
    is_self_match = queries.ids[:, None] == candidates.ids
    lower_bounds = np.where(is_self_match, -np.inf, estimates - error_bounds)
    kth_index = max(len(candidates.ids) - k, 0)
    thresholds = np.partition(lower_bounds, kth_index, axis=1)[:, [kth_index]]
    return np.nonzero(~(is_self_match | (estimates + error_bounds < thresholds)))


def _build_top_k_lists(
    query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.Table:
    counts = np.bincount(rows, minlength=len(query_ids))
    top_k_indices = np.lexsort((ids, -scores, rows))[concat_ranges(counts) < k]
    top_k_lists = [
        to_list_array(values[top_k_indices], np.minimum(counts, k))
        for values in (ids, scores)
    ]
    return pa.table([query_ids, *top_k_lists], ["query_id", "vec_ids", "scores"])


def _merge_top_k(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each query's per-tile lists in one streaming pass, keeping only a running top ``k``."""

    def iter_neighbours() -> Iterator[tuple]:
        top_k_lists = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        for query_id, query_lists in groupby(top_k_lists, itemgetter(0)):
            top_k = []
            for _, ids, scores in query_lists:
                top_k = list(
                    islice(heapq.merge(top_k, zip((-s for s in scores), ids)), k)
                )
            for rank, (negated_score, vec_id) in enumerate(top_k, start=1):
                yield query_id, rank, vec_id, -negated_score

    types = dict(
        query_id=pa.int64(), rank=pa.int32(), vec_id=pa.int64(), score=pa.float64()
    )
    rows = iter_neighbours()
    while chunk := list(islice(rows, OUTPUT_ROWS)):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=pa.schema(types))
