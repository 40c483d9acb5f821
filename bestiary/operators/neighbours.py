"""Approximate nearest neighbour search for low-dimensional data using space-filling curves.

Points are sorted along several randomly rotated and shifted Z-order curves (based on Zhang, Li and
Jestes, EDBT 2012). Each curve is split into equal-sized blocks, each block is searched exhaustively,
and the nearest candidates across all curves are kept. Blocks are partitioned by rank rather than by
region, so dense areas and duplicate points cannot cause skew, and the cost per point stays constant.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    posexplode,
    sort_array,
)

from bestiary.operators.running import with_row_numbers
from bestiary.sources.scratch import checkpoint_with_count

# Bytes per coordinate in a Z-order key, enough for rotated and shifted 32-bit values.
_KEY_BYTES = 5
# A double represents every integer up to this value exactly.
_MAX_EXACT_DOUBLE_INT = 2**53
_NEIGHBOURS_SCHEMA = (
    "id long, finds array<struct<sq_distance:double, neighbour_id:long>>"
)


def find_nearest_neighbours(
    df: DataFrame,
    dimensions: Sequence[str],
    k: int,
    *,
    n_curves: int = 8,
    block_size: int = 512,
) -> DataFrame:
    """Find the approximate k nearest neighbours of each unique bigint ``id`` over non-null int columns.

    Returns ``id``, ``place`` (1-based rank), ``neighbour_id`` and the exact ``sq_distance``. More curves
    or larger blocks improve recall.
    """
    if block_size <= k:
        raise ValueError("a block must hold more than k points")
    points, n_points = checkpoint_with_count(
        df.select("id", array(*dimensions).alias("point"))
    )
    n_blocks = max(n_points // block_size, 1)

    curves = lit(list(range(n_curves if n_blocks > 1 else 1)))
    replicated = points.select("*", explode(curves).alias("curve"))
    keyed = replicated.withColumn(
        "key", arrow_udf(_compute_z_order_keys, "binary")("curve", "point")
    )
    numbered = with_row_numbers(keyed, "rank", order=["curve", "key", "id"])
    block_id = expr(
        f"least((rank - curve * {n_points}L) div {block_size}, {n_blocks - 1})"
    )
    blocks = numbered.select("curve", block_id.alias("block"), "id", "point").groupBy(
        "curve", "block"
    )
    candidates = blocks.applyInArrow(
        lambda block: _search_block(block, k), _NEIGHBOURS_SCHEMA
    )

    # Each point has one row of candidates per curve.
    top_k = F.slice(sort_array(array_distinct(flatten(collect_list("finds")))), 1, k)
    ranked = (
        candidates.groupBy("id")
        .agg(top_k.alias("best"))
        .select("id", posexplode("best"))
    )
    return ranked.select(
        "id", (col("pos") + 1).alias("place"), "col.neighbour_id", "col.sq_distance"
    )


def _to_matrix(points: pa.Array) -> np.ndarray:
    return points.flatten().to_numpy().reshape(len(points), -1).astype(np.float64)


def _compute_z_order_keys(curves: pa.Array, points: pa.Array) -> pa.Array:
    """Compute each point's Z-order key by interleaving the bits of its rotated and shifted coordinates."""
    curve_ids = curves.to_numpy()
    coords = _to_matrix(points)
    n_rows, n_dimensions = coords.shape
    for curve_id in np.unique(curve_ids):
        rng = np.random.default_rng(curve_id)
        rotation, _ = np.linalg.qr(rng.normal(size=(n_dimensions, n_dimensions)))
        shift = rng.uniform(0.25, 0.75, n_dimensions) * 256.0**_KEY_BYTES
        coords[curve_ids == curve_id] = coords[curve_ids == curve_id] @ rotation + shift
    coord_bytes = (
        coords.astype(">u8")
        .view(np.uint8)
        .reshape(n_rows, n_dimensions, 8)[:, :, -_KEY_BYTES:]
    )
    bits = np.unpackbits(coord_bytes, axis=2).transpose(0, 2, 1).reshape(n_rows, -1)
    keys = pa.py_buffer(np.packbits(bits, axis=1))
    return pa.Array.from_buffers(
        pa.binary(n_dimensions * _KEY_BYTES), n_rows, [None, keys]
    ).cast(pa.binary())


def _search_block(block: pa.Table, k: int) -> pa.Table:
    """Find each point's k nearest neighbours within the block, breaking ties by smallest ID."""
    block = block.sort_by("id")
    ids = block["id"].to_numpy()
    distances = _compute_squared_distances(_to_matrix(block["point"].combine_chunks()))
    np.fill_diagonal(distances, np.inf)

    row_indices = np.arange(len(ids))
    k = min(k, len(ids) - 1)
    knn_indices = np.empty((len(ids), k), np.int64)
    knn_distances = np.empty((len(ids), k))
    for rank in range(k):
        knn_indices[:, rank] = distances.argmin(axis=1)
        knn_distances[:, rank] = distances[row_indices, knn_indices[:, rank]]
        distances[row_indices, knn_indices[:, rank]] = np.inf
    knn = pa.StructArray.from_arrays(
        [knn_distances.ravel(), ids[knn_indices].ravel()],
        ["sq_distance", "neighbour_id"],
    )
    return pa.table(
        {"id": ids, "finds": pa.ListArray.from_arrays(np.arange(len(ids) + 1) * k, knn)}
    )


def _compute_squared_distances(points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances, using one matrix product unless large values would lose precision."""
    sq_norms = (points**2).sum(axis=1)
    if 4 * sq_norms.max() > _MAX_EXACT_DOUBLE_INT:
        return sum(np.subtract.outer(values, values) ** 2 for values in points.T)
    ones = np.ones(len(points))
    return (
        np.column_stack([-2 * points, sq_norms, ones])
        @ np.column_stack([points, ones, sq_norms]).T
    )
