"""Near-duplicate detection using LSH on min-max signatures, verified against full shingle sets.

No step enumerates all pairs in a bucket, and no task holds more than two slices of documents.

1. Documents with identical shingle sets are linked to the one with the smallest id, which
   represents them in later steps.
2. Each bucket's pivot is the member with the most collisions overall, which among edited copies is
   the original. The union of a pivot's buckets is its neighbourhood, so a group of duplicates is
   compared roughly once instead of once per band.
3. Each neighbourhood is split into bounded slices, with the pivot replicated to each. A task finds
   all similarity edges in a slice and returns only a star graph per component.
4. This resolves a neighbourhood unless it has multiple slices and members still disconnected from
   the pivot. Only those members are compared with the rest, one pair of slices at a time.

Any two documents that share a bucket are therefore either compared or connected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    first,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from policylake.llm.documents import (
    doc_id,
    document_key,
    salted_join,
    limit_arrow_batch_size,
    text_or_empty,
    join_document_results,
)
from policylake.llm.expressions import index_range
from policylake.llm.minmax import (
    Banding,
    compute_band_keys,
    compute_shingle_sets,
    compute_signatures,
)
from policylake.llm.stars import EDGE_SCHEMA, find_component_roots, build_star_edges
from policylake.llm.words import to_list_array, split_batches_by_bytes
from policylake.operators.salting import sample_for_skew, salted_lookup_join
from policylake.scratch import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
MISS_PROBABILITY = 1e-5
BAND_ROWS = 6
SLICE_DOCUMENTS = 256
# First-pass slices replicate only the pivot, so they can be this much smaller to balance the load.
FIRST_SLICES_PER_SLICE = 2
# A document uses one slot in a slice per this many shingles, capped at the slice size.
SHINGLES_PER_PLACE = 1024

_SHINGLES_PER_BATCH = 2048
_SHINGLES_PER_PARTITION = 2_000_000
_SIGNATURE_SCHEMA = "doc_id long, content long, n_shingles long, fingerprint binary, buckets array<long>"


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    miss_probability: float = MISS_PROBABILITY,
    slice_documents: int = SLICE_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag per row.

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``similarity``.
    A pair exactly at the threshold is missed with ``miss_probability``, and more similar pairs far
    less often. Each connected component is identified by its smallest id, and that document is
    kept. Words are split on ASCII whitespace, with A to Z lowercased, and shingles are compared by
    64-bit hashes.

    Texts are never truncated. A text with too few words forms a single shingle; null and empty
    texts have no shingles and are never linked. Rows with a null id are never linked either, and
    are kept with a null component. Rows with the same id belong to the same component. Other
    columns are ignored, and empty input returns no rows.
    """
    flagged = _flag_near_duplicates(
        docs, shingle_words, similarity, miss_probability, slice_documents
    )
    return flagged.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """Return one row, with all columns, for each document that ``find_near_duplicates`` keeps."""
    flagged = _flag_near_duplicates(
        docs, shingle_words, similarity, MISS_PROBABILITY, SLICE_DOCUMENTS
    )
    duplicate_keys = flagged.filter(~col("kept")).select(
        struct("doc_id", "content").alias("doc_key")
    )
    rows = join_document_results(docs, materialize(duplicate_keys), "left_anti")
    return rows.dropDuplicates(["doc_key"]).select("row.*")


def _flag_near_duplicates(
    docs: DataFrame,
    shingle_words: int,
    similarity: float,
    miss_probability: float,
    slice_size: int,
) -> DataFrame:
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "A shingle needs at least one word, and the similarity must be in (0, 1]."
        )
    limit_arrow_batch_size(docs.sparkSession)
    signature_fn = partial(
        _compute_signature_batches,
        shingle_words,
        Banding.to_find(similarity, miss_probability, BAND_ROWS),
    )
    texts = docs.select(document_key(), text_or_empty().alias("text")).select(
        "doc_key.*", "text"
    )
    signatures = materialize(texts.mapInArrow(signature_fn, _SIGNATURE_SCHEMA))
    distinct_sets, duplicate_edges = _group_identical_sets(signatures)
    members = materialize(_build_neighbourhoods(distinct_sets))
    shingle_sets = materialize(_recompute_shingle_sets(docs, members, shingle_words))

    threshold = Fraction(str(similarity))
    n_slices = _slice_count(lit(True), math.ceil(slice_size / FIRST_SLICES_PER_SLICE))
    slice_counts = materialize(members.groupBy("pivot").agg(n_slices.alias("slices")))
    members = salted_lookup_join(members, slice_counts, ["pivot"], salt_by=["node"])
    edges = materialize(
        _find_similarity_edges(_build_pivot_tiles(members), shingle_sets, threshold)
    )
    parents = find_component_roots(edges.union(duplicate_edges))
    unresolved = materialize(
        _find_unresolved_neighbourhoods(members.filter("slices > 1"), parents)
    )
    if total_shingles := unresolved.agg(F.sum("n_shingles")).first()[0]:
        candidates = materialize(
            _prune_candidates(unresolved, shingle_sets, total_shingles, threshold)
        )
        cross_slice_edges = materialize(
            _find_similarity_edges(
                _across_slices(candidates, slice_size), shingle_sets, threshold
            )
        )
        if not cross_slice_edges.isEmpty():
            parents = find_component_roots(parents.union(cross_slice_edges))

    rows = salted_join(
        signatures, parents.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    result_columns = {
        "component_id": coalesce("parent", "doc_id"),
        "kept": col("parent").isNull(),
    }
    return rows.withColumns(result_columns)


def _compute_signature_batches(
    shingle_words: int, banding: Banding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        shingles, sizes = compute_shingle_sets(batch["text"], shingle_words)
        keys = compute_band_keys(
            compute_signatures(shingles, sizes, banding.permutations), banding.rows
        )
        shingle_sets = np.split(shingles, np.cumsum(sizes)[:-1])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "content": batch["content"],
                "n_shingles": sizes,
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingle_set.tobytes())
                    for shingle_set in shingle_sets
                ],
                "buckets": to_list_array(
                    keys.ravel(), np.full(len(keys), keys.shape[1])
                ),
            }
        )


def _group_identical_sets(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one representative ``node`` per distinct shingle set, and edges from its duplicates."""
    eligible = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    set_attributes = [first(name).alias(name) for name in ("n_shingles", "buckets")]
    id_bounds = [F.min("doc_id").alias("node"), F.max("doc_id").alias("last")]
    distinct_sets = materialize(
        eligible.groupBy("fingerprint").agg(*id_bounds, *set_attributes)
    )
    duplicated_sets = distinct_sets.filter("node < last").select(
        "fingerprint", col("node").alias("parent")
    )
    rows = eligible.select(col("doc_id").alias("node"), "fingerprint")
    duplicate_edges = salted_lookup_join(
        rows, duplicated_sets, ["fingerprint"], "inner", salt_by=["node"]
    )
    return distinct_sets, duplicate_edges.select("node", "parent")


def _build_neighbourhoods(distinct_sets: DataFrame) -> DataFrame:
    """Pair each ``pivot`` with every ``node`` in its buckets, including itself."""
    entries = distinct_sets.select(
        "node", "n_shingles", explode("buckets").alias("bucket")
    )
    shared_buckets = materialize(entries.groupBy("bucket").count().filter("count > 1"))
    entries = materialize(
        salted_lookup_join(
            entries, shared_buckets, ["bucket"], "inner", salt_by=["node"]
        )
    )
    collisions = F.sum(col("count") - 1).over(Window.partitionBy("node"))
    sort_key = struct((-col("collisions")).alias("fewer"), "node")
    pivots = entries.withColumn("collisions", collisions).groupBy("bucket")
    pivots = pivots.agg(F.min(sort_key)["node"].alias("pivot"))
    members = salted_lookup_join(entries, pivots, ["bucket"], salt_by=["node"])
    return members.select("pivot", "node", "n_shingles").distinct()


def _recompute_shingle_sets(
    docs: DataFrame, members: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute ``shingles`` for neighbourhood members only.

    Storing them for every document would take more space than the texts themselves.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            shingles, sizes = compute_shingle_sets(batch["text"], shingle_words)
            shingle_lists = to_list_array(shingles.view(np.int64), sizes)
            yield pa.record_batch(
                {"node": batch["node"], "shingles": shingle_lists}
            ).filter(sizes > 0)

    texts = docs.select(doc_id().alias("node"), text_or_empty().alias("text"))
    member_texts = salted_join(
        texts, members.select("node"), "node", "left_semi"
    ).distinct()
    return member_texts.mapInArrow(shingle_batches, "node long, shingles array<long>")


def _slice_count(condition: Column, slice_size: int) -> Column:
    """Count the slices needed for the neighbourhood members matching ``condition``."""
    slots = least(ceil(col("n_shingles") / SHINGLES_PER_PLACE), lit(slice_size))
    return ceil(F.sum(when(condition, slots).otherwise(0)) / slice_size).cast("int")


def _assign_slice(slice_count_column: str) -> Column:
    return pmod(xxhash64("node"), slice_count_column).cast("int")


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per neighbourhood slice, replicating the pivot to each."""
    member_tiles = array(_assign_slice("slices"))
    tiles = when(col("node") == col("pivot"), index_range(col("slices"))).otherwise(
        member_tiles
    )
    label = col("node").alias("label")
    return members.select("pivot", explode(tiles).alias("tile"), "node", label)


def _find_unresolved_neighbourhoods(
    members: DataFrame, parents: DataFrame
) -> DataFrame:
    """Return neighbourhoods with members outside the pivot's component, flagging those ``apart``."""
    labelled = members.join(parents, "node", "left")
    labelled = labelled.withColumn("label", coalesce("parent", "node"))
    pivot_label = F.max(when(col("node") == col("pivot"), col("label"))).alias(
        "of_pivot"
    )
    has_multiple_components = (F.min("label") < F.max("label")).alias("divided")
    pivots = (
        labelled.groupBy("pivot")
        .agg(pivot_label, has_multiple_components)
        .filter("divided")
    )
    rows = salted_lookup_join(
        labelled,
        pivots,
        ["pivot"],
        "inner",
        salt_by=["node"],
        sample=sample_for_skew(members),
    )
    is_disconnected = (col("label") != col("of_pivot")).alias("apart")
    return rows.select("pivot", "node", "n_shingles", "label", is_disconnected)


def _prune_candidates(
    members: DataFrame, shingle_sets: DataFrame, shingles: int, threshold: Fraction
) -> DataFrame:
    """Drop members with too many exclusive shingles to reach the similarity threshold.

    This prunes, in linear time, the large neighbourhoods that form around a shared passage.
    """
    member_sets = shingle_sets.join(members.select("node"), "node", "left_semi")
    parallelism = shingle_sets.sparkSession.sparkContext.defaultParallelism
    exclusive_counts = _count_exclusive_shingles(
        member_sets,
        parts=max(math.ceil(shingles / _SHINGLES_PER_PARTITION), parallelism),
    )
    # An id has multiple shingle sets if rows with different texts share it.
    size = F.size("shingles").cast("long")
    sizes = member_sets.groupBy("node").agg(
        F.sum(size).alias("all"), F.min(size).alias("least")
    )
    max_overlap = col("all") - coalesce("own", lit(0))
    can_match = (
        max_overlap * threshold.denominator >= col("least") * threshold.numerator
    )
    return members.join(
        sizes.join(exclusive_counts, "node", "left").filter(can_match),
        "node",
        "left_semi",
    )


def _count_exclusive_shingles(shingle_sets: DataFrame, parts: int) -> DataFrame:
    """Count, per ``node``, the shingles that appear in no other set.

    Shingles are deduplicated within each batch before the shuffle.
    """

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node_ids = (
                batch["node"].take(pc.list_parent_indices(batch["shingles"])).to_numpy()
            )
            shingles = batch["shingles"].flatten().to_numpy()
            shingles, first_indices, counts = np.unique(
                shingles, return_index=True, return_counts=True
            )
            partition_order = np.argsort(shingles % parts)
            partition_ids, sizes = np.unique(shingles % parts, return_counts=True)
            columns = {
                "shingles": shingles,
                "holders": node_ids[first_indices],
                "alone": counts == 1,
            }
            list_columns = {
                name: to_list_array(values[partition_order], sizes)
                for name, values in columns.items()
            }
            yield pa.record_batch({"part": partition_ids, **list_columns})

    def count_exclusive(partition: pa.Table) -> pa.Table:
        shingles, node_ids, unique_in_batch = (
            pc.list_flatten(column).to_numpy() for column in partition.columns[1:]
        )
        _, inverse, batch_counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        nodes, exclusive_counts = np.unique(
            node_ids[unique_in_batch & (batch_counts[inverse] == 1)], return_counts=True
        )
        return pa.table({"node": nodes, "own": exclusive_counts})

    schema = (
        "part long, shingles array<long>, holders array<long>, alone array<boolean>"
    )
    partitions = shingle_sets.mapInArrow(partition_shingles, schema).groupBy("part")
    partial_counts = partitions.applyInArrow(count_exclusive, "node long, own long")
    return partial_counts.groupBy("node").agg(F.sum("own").alias("own"))


def _across_slices(members: DataFrame, slice_size: int) -> DataFrame:
    """Build a tile for each slice pair where at least one slice is disconnected from the pivot."""
    is_disconnected = col("apart")
    slice_counts = members.groupBy("pivot").agg(
        _slice_count(is_disconnected, slice_size).alias("outer"),
        _slice_count(~is_disconnected, slice_size).alias("inner"),
    )
    members = salted_lookup_join(members, slice_counts, ["pivot"], salt_by=["node"])
    disconnected_slices = col("outer")
    connected_slices = col("inner")
    slice_id = when(is_disconnected, _assign_slice("outer")).otherwise(
        disconnected_slices + _assign_slice("inner")
    )
    replicated = members.withColumn(
        "other",
        explode(
            index_range(
                disconnected_slices
                + when(is_disconnected, connected_slices).otherwise(0)
            )
        ),
    )
    return replicated.select(
        "pivot", sort_array(array(slice_id, "other")).alias("tile"), "node", "label"
    )


def _find_similarity_edges(
    tiles: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return star edges connecting the ``label`` values of similar members within each tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        shingle_lists = tile["shingles"].combine_chunks()
        labels = tile["label"].to_numpy()
        sizes = shingle_lists.value_lengths().to_numpy().astype(np.int64)
        intersection_sizes = _count_intersections(
            shingle_lists.flatten().to_numpy(), sizes
        )
        union_sizes = sizes[:, None] + sizes - intersection_sizes
        is_similar = (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )
        left, right = np.nonzero(is_similar & (labels[:, None] < labels))
        return build_star_edges(labels[left], labels[right])

    return (
        tiles.join(shingle_sets, "node")
        .groupBy("pivot", "tile")
        .applyInArrow(verify_tile, EDGE_SCHEMA)
    )


def _count_intersections(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose.

    Shingles are ordered by the first set that contains them, so each batch involves few sets.
    """
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    _, first_indices, inverse, counts = np.unique(
        shingles, return_index=True, return_inverse=True, return_counts=True
    )
    is_shared = counts[inverse] > 1
    _, columns = np.unique(first_indices[inverse[is_shared]], return_inverse=True)
    column_order = np.argsort(columns)
    set_ids = set_ids[is_shared][column_order]
    columns = columns[column_order]
    boundaries = np.flatnonzero(np.diff(columns // _SHINGLES_PER_BATCH)) + 1
    intersection_sizes = np.zeros((len(sizes), len(sizes)), np.int64)
    for batch_set_ids, batch_columns in zip(
        np.split(set_ids, boundaries), np.split(columns, boundaries)
    ):
        active_sets, rows = np.unique(batch_set_ids, return_inverse=True)
        batch_columns = batch_columns % _SHINGLES_PER_BATCH
        incidence = np.zeros(
            (len(active_sets), batch_columns.max(initial=0) + 1), np.float32
        )
        incidence[rows, batch_columns] = 1
        intersection_sizes[np.ix_(active_sets, active_sets)] += (
            incidence @ incidence.T
        ).astype(np.int64)
    return intersection_sizes
