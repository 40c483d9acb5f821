"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration assigns every node to the cluster of its lowest-hashed neighbour, and the clusters
become the nodes of a smaller graph. The graph shrinks by a constant factor regardless of topology,
so even a single long chain takes a logarithmic number of iterations.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    xxhash64,
)

from bestiary.operators.joins import lookup
from bestiary.schemas import struct
from bestiary.settings import get_rows_per_slice
from bestiary.sources.scratch import checkpoint, checkpoint_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``a``-``b``, label each connected ``node`` with the smallest node in its ``component``."""
    graph, n_edges = checkpoint_with_count(_deduplicate_edges(edges))
    assignments = []
    while n_edges > get_rows_per_slice(edges.sparkSession):
        assignments.append(_assign_clusters(graph, seed=len(assignments)))
        graph, n_edges = checkpoint_with_count(_contract(graph, assignments[-1]))

    # The remaining edges fit in one slice, so finish in a single task to avoid many tiny iterations.
    node_type = edges.schema["a"].dataType
    labels = graph.coalesce(1).mapInArrow(
        _union_find, struct(node=node_type, component=node_type)
    )
    if not assignments:
        return labels

    for clusters in reversed(assignments):
        joined = lookup(
            clusters, labels.withColumnRenamed("node", "cluster"), ["cluster"], "left"
        )
        labels = checkpoint(
            joined.select("node", coalesce("component", "cluster").alias("component"))
        )
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return lookup(labels, min_nodes, ["component"]).select(
        "node", col("smallest").alias("component")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _assign_clusters(graph: DataFrame, seed: int) -> DataFrame:
    """Assign each ``node`` a ``cluster``: the lowest-hashed node among itself and its neighbours."""
    endpoints = [
        F.struct(
            xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node")
        )
        for endpoint in "ab"
    ]
    candidates = graph.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("offer")
    )
    return checkpoint(
        candidates.groupBy("node").agg(F.min("offer")["node"].alias("cluster"))
    )


def _contract(graph: DataFrame, clusters: DataFrame) -> DataFrame:
    """Contract each cluster to a single node and return the edges between clusters."""

    def relabel(edges: DataFrame, endpoint: str) -> DataFrame:
        joined = lookup(edges, clusters.withColumnRenamed("node", endpoint), [endpoint])
        return joined.withColumn(endpoint, col("cluster")).drop("cluster")

    return _deduplicate_edges(relabel(checkpoint(relabel(graph, "a")), "b"))


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        node_type = batch["a"].type
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parent[max_root] = min_root
    if parent:
        columns = {
            "node": list(parent),
            "component": [find_root(node) for node in parent],
        }
        yield pa.record_batch(
            {name: pa.array(values, node_type) for name, values in columns.items()}
        )
