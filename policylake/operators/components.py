"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from policylake.operators.salting import sample_for_skew, salted_lookup_join
from policylake.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its component ``least_node`` and ``size``.

    Each iteration merges every node into its minimum-hash neighbour and drops the resulting
    self-loops. The graph shrinks by a constant fraction each time, so even a long chain takes only
    O(log n) iterations, and fully contracted components need no further work.
    """
    edges = materialize(_symmetrize_edges(edge_list.toDF("node", "other")))
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_find_merge_targets(edges, seed=len(mappings))))
        edges = materialize(_contract_edges(edges, mappings[-1]))

    roots = mappings.pop()
    for mapping in reversed(mappings):
        joined = salted_lookup_join(
            mapping, roots.toDF("into", "root"), ["into"], salt_by=["node"]
        )
        roots = materialize(
            joined.select("node", coalesce("root", "into").alias("into"))
        )
    components = roots.groupBy("into").agg(
        F.min("node").alias("least_node"), count("*").alias("size")
    )
    return salted_lookup_join(roots, components, ["into"], salt_by=["node"]).drop(
        "into"
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = struct(col("other").alias("node"), col("node").alias("other"))
    return edges.select(inline(array(struct("node", "other"), reverse_edge))).distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's merge target as ``into``. The target may be the node itself."""
    hashed_endpoints = [
        struct(xxhash64(endpoint, lit(seed)).alias("hash"), col(endpoint).alias("end"))
        for endpoint in ("node", "other")
    ]
    return edges.groupBy("node").agg(
        F.min(least(*hashed_endpoints))["end"].alias("into")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map both endpoints to their merge targets, then drop self-loops and duplicate edges."""
    endpoints = ["node", "other"]
    sample = sample_for_skew(edges)
    for endpoint in endpoints:
        targets = mapping.toDF(endpoint, f"{endpoint}_into")
        edges = salted_lookup_join(
            edges, targets, [endpoint], salt_by=endpoints, sample=sample
        )
    return (
        edges.select("node_into", "other_into")
        .toDF(*endpoints)
        .filter("node != other")
        .distinct()
    )
