"""Resolve chains of linked nodes to their terminal nodes using pointer doubling.

Most links point to a nearby node id, so nodes are partitioned into bounded blocks and each block
resolves its internal links in a single task. Only the few nodes where paths enter a block take part
in the subsequent pointer-doubling joins.

A path is represented by ``reached`` (the last node known to exist), ``n_hops`` (the distance to
that node) and ``pending`` (the next link to follow from it).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from bestiary.operators.joins import lookup
from bestiary.schemas import BOOLEAN, LONG, struct
from bestiary.settings import get_rows_per_slice
from bestiary.sources.scratch import checkpoint

# Node ids are sparse (page offsets increase by the page size), so a block's id range spans many slices.
_SLICES_PER_BLOCK = 64
_IS_OPEN = "pending IS NOT NULL AND NOT circles"


def follow_links(nodes: DataFrame) -> DataFrame:
    """Follow ``link`` from each ``node`` in each ``graph`` until there is no next node.

    Nodes must be bigints, unique within their graph. Returns ``graph``, ``node``, ``end``, ``n_hops``
    and ``loops``. If a path enters a cycle, ``loops`` is true and ``end`` and ``n_hops`` are null.
    """
    block_width = get_rows_per_slice(nodes.sparkSession) * _SLICES_PER_BLOCK
    path_schema = struct(
        graph=nodes.schema["graph"].dataType,
        node=LONG,
        reached=LONG,
        n_hops=LONG,
        pending=LONG,
        circles=BOOLEAN,
    )
    blocks = nodes.withColumn("block", expr(f"node div {block_width}")).groupBy(
        "graph", "block"
    )
    paths = checkpoint(blocks.applyInArrow(_traverse_block, path_schema))

    open_paths = paths.filter(_IS_OPEN)
    if not open_paths.isEmpty():
        targets = open_paths.select("graph", col("pending").alias("node")).distinct()
        paths = _extend_paths(
            paths,
            _resolve_paths(checkpoint(paths.join(targets, ["graph", "node"], "semi"))),
        )

    is_terminated = col("pending").isNull()
    return paths.select(
        "graph",
        "node",
        when(is_terminated, col("reached")).alias("end"),
        when(is_terminated, col("n_hops")).alias("n_hops"),
        (~is_terminated).alias("loops"),
    )


def _resolve_paths(paths: DataFrame) -> DataFrame:
    """Apply pointer doubling until an iteration resolves no paths. Any still open must lead to a cycle."""
    n_open = paths.filter(_IS_OPEN).count()
    prev_n_open = None
    while n_open and n_open != prev_n_open:
        paths = checkpoint(_extend_paths(paths, paths))
        n_open, prev_n_open = paths.filter(_IS_OPEN).count(), n_open
    return paths


def _extend_paths(paths: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Extend each open path with the suffix that starts at its pending link, if there is one."""
    suffix = F.struct("reached", "n_hops", "pending", "circles").alias("rest")
    suffix_lookup = suffixes.select("graph", col("node").alias("pending"), suffix)
    return lookup(paths, suffix_lookup, ["graph", "pending"], "left").selectExpr(
        "graph",
        "node",
        "coalesce(rest.reached, reached) AS reached",
        "coalesce(try_add(n_hops, try_add(rest.n_hops, 1)), n_hops) AS n_hops",
        "if(circles, pending, rest.pending) AS pending",
        "circles OR coalesce(rest.circles, false) AS circles",
    )


def _traverse_block(block: pa.Table) -> pa.Table:
    """Resolve the links within one block. A node that links outside the block points to itself."""
    target = pc.index_in(block["link"], block["node"]).fill_null(-1).to_numpy()
    is_internal = target >= 0
    reached = np.where(is_internal, target, np.arange(len(block)))
    n_hops = is_internal.astype(np.int64)
    for _ in range(len(block).bit_length()):
        n_hops = n_hops + n_hops[reached]
        reached = reached[reached]
    return pa.table(
        {
            "graph": block["graph"],
            "node": block["node"],
            "reached": block["node"].take(reached),
            "n_hops": n_hops,
            "pending": block["link"].take(reached),
            "circles": is_internal[reached],
        }
    )
