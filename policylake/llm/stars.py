"""Connected components of integer ids, computed by rewiring edges into stars rooted at the min id.

Graphs of duplicate documents are already close to stars, so task-local union-find converges in one
or two iterations. Each iteration shortens a long chain by a constant factor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, xxhash64

from policylake.operators.salting import salted_lookup_join
from policylake.scratch import materialize

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_BATCH = 1_000_000


def find_component_roots(
    edges: DataFrame, links_at_once: int = EDGES_PER_BATCH
) -> DataFrame:
    """Return each non-root ``node`` with the minimum id in its component as ``parent``.

    Each iteration merges edges that share a node, then points each node at its grandparent (pointer
    jumping). Edges are also merged before the shuffle, so each task emits only one edge for a
    high-degree node.
    """
    merge_edges = partial(_merge_edge_batches, links_at_once)
    for iteration in count():
        partition_key = xxhash64("node", lit(iteration))
        shuffled = (
            edges.mapInArrow(merge_edges, EDGE_SCHEMA)
            .repartition(partition_key)
            .sortWithinPartitions(partition_key)
        )
        edges = materialize(shuffled.mapInArrow(merge_edges, EDGE_SCHEMA))
        parents = edges.groupBy("node").agg(F.min("parent"), F.count("*"))
        parents = parents.toDF("parent", "grandparent", "links")
        with_grandparents = salted_lookup_join(
            edges, parents, ["parent"], salt_by=["node"]
        )
        non_root_parents = with_grandparents.filter("links > 0").select("parent")
        if (
            non_root_parents.union(parents.filter("links > 1").select("parent")).count()
            == 0
        ):
            return edges
        edges = with_grandparents.select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )


def build_star_edges(src_ids: np.ndarray, dst_ids: np.ndarray) -> pa.Table:
    """Return an edge from each non-root node to the minimum id in its connected component."""
    ids, endpoints = np.unique(np.concatenate([src_ids, dst_ids]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    is_non_root = ids != ids[roots]
    return pa.table({"node": ids[is_non_root], "parent": ids[roots[is_non_root]]})


def _merge_edge_batches(
    links_at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = np.zeros((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, np.stack(batch.columns)])
        while buffer.shape[1] >= links_at_once:
            yield from build_star_edges(*buffer[:, :links_at_once]).to_batches()
            buffer = buffer[:, links_at_once:]
    yield from build_star_edges(*buffer).to_batches()
