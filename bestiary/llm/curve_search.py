"""Approximate nearest neighbours along shifted space-filling curves (Liao, Lopez and Leutenegger, ICDE 2001).

Vectors are sorted along several Hilbert curves. Each query scans a window of neighbouring keys on
every curve, and the candidates are merged and ranked by exact inner product. The number of curves
that justifies the shuffle cost and the required window size both depend on the data, so they are
calibrated against a brute-force baseline before the search.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    xxhash64,
)

from bestiary.llm.arrays import (
    Batches,
    column_to_matrix,
    concat_ranges,
    runs,
    column_to_numpy,
)
from bestiary.llm.cells import (
    by_cell,
    cell_bounds,
    partition_into_cells,
    rebatch_by_cell,
)
from bestiary.llm.hilbert import Curve
from bestiary.llm.vectors import (
    common_dimension,
    norm,
    rowwise_dot,
    normalise_rows,
    usable_vectors,
)
from bestiary.operators.running import with_running_sum
from bestiary.settings import get_task_count
from bestiary.sources.scratch import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
    eager_shuffle_cleanup,
    staged,
)

log = logging.getLogger(__name__)

_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"

# Curves are split into tiles, which are the units of work. Search windows are rounded up to whole tiles.
_TILES_PER_RADIUS = 2
_MIN_TILE, _MAX_TILE = 32, 4096
_QUERIES_PER_CHUNK = 256

# Shuffling a vector to its tile costs about as much as this many inner products in a matrix product.
_PRODUCTS_PER_SHUFFLE = 400

# Every curve maps some neighbours far apart, and calibration may miss them. Additional shifted curves compensate.
_MIN_CURVES = 3


@dataclass(frozen=True)
class _Index:
    """The fitted curves and the maximum norm of the indexed vectors."""

    curves: list[Curve]
    max_norm: float


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.95,
    n_curves: int = 8,
    n_axes: int = 10,
    fit_sample: int = 4096,
    trial_queries: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k`` by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns, and a query never matches its own id. Scores are
    exact, in double precision, with ties broken by the smaller id. The curves are fitted on ``fit_sample``
    vectors and then index every vector. Up to ``trial_queries`` queries are first run by brute force to
    find the smallest windows that achieve the target ``recall``. Each additional curve narrows the windows
    but shuffles all vectors again, so the number searched, at most ``n_curves``, is chosen to minimise
    the estimated cost. Clustered vectors need only narrow windows. Unstructured vectors need a fixed
    fraction of the table, which makes the search as expensive as brute force.

    Rows are excluded if their id is null, or their vector is null, zero, has a null or non-finite
    component or does not have the most common dimension. Rows are deduplicated by id, keeping the
    greatest vector. A query with fewer than ``k`` candidates returns all of them. Other columns are
    ignored, and empty input returns no rows.
    """
    spark = embeddings.sparkSession
    dimension = common_dimension(embeddings)
    with eager_shuffle_cleanup(spark):
        items = _deduplicate_by_id(embeddings, dimension)
        items, metrics = checkpoint_with_metrics(
            items, n_rows=count("*"), max_norm=F.max(norm("vector"))
        )
        unique_queries, n_queries = checkpoint_with_count(
            _deduplicate_by_id(queries, dimension)
        )
        n_items = metrics["n_rows"]
        if not n_items or not n_queries:
            return _rank_top_k(spark.createDataFrame([], _CANDIDATE_SCHEMA), k)

        sample = _project_to_sphere(
            column_to_matrix(_sample(items, fit_sample), "vector"), metrics["max_norm"]
        )
        rng = np.random.default_rng(seed)
        index = _Index(
            [Curve.fit(sample, n_axes, rng) for _ in range(n_curves)],
            metrics["max_norm"],
        )
        vectors = items.withColumn("is_probe", lit(False)).union(
            unique_queries.withColumn("is_probe", lit(True))
        )
        positions = _compute_curve_positions(vectors, index, n_items)

        exact_matches = items.mapInArrow(
            partial(_brute_force_search, _sample(unique_queries, trial_queries), k),
            _CANDIDATE_SCHEMA,
        )
        radii = _estimate_search_radii(
            positions, _rank_top_k(exact_matches, k), recall, n_curves
        ).clip(min=k + 1)
        n_searched = choose_curve_count(radii, n_items, n_queries)
        radius = int(radii[n_searched - 1])
        log.info(
            "windows reach %d of %d vectors to either side on %d curves",
            radius,
            n_items,
            n_searched,
        )
        tiles = _assign_tiles(
            positions.filter(col("curve") < n_searched), radius, n_items, n_searched
        )

    tiled_vectors = tiles.join(vectors.hint("merge"), ["member", "is_probe"])
    return _rank_top_k(
        by_cell(tiled_vectors).mapInArrow(partial(_search_tiles, k), _CANDIDATE_SCHEMA),
        k,
    )


def choose_curve_count(radii: Sequence[int], n_items: int, n_queries: int) -> int:
    """Return the curve count with the lowest estimated cost, where ``n`` curves need a radius of ``radii[n - 1]``."""

    def estimate_cost(n_curves: int) -> int:
        window_size = min(2 * int(radii[n_curves - 1]), n_items)
        return n_curves * (_PRODUCTS_PER_SHUFFLE * n_items + window_size * n_queries)

    return min(range(min(_MIN_CURVES, len(radii)), len(radii) + 1), key=estimate_cost)


def _deduplicate_by_id(embeddings: DataFrame, dimension: int) -> DataFrame:
    valid_rows = (
        usable_vectors(embeddings, dimension)
        .dropna()
        .withColumnRenamed("vec_id", "member")
    )
    deduplicated = valid_rows.groupBy("member").agg(F.max("vector").alias("vector"))
    return deduplicated.repartition(get_task_count(embeddings.sparkSession), "member")


def _sample(vectors: DataFrame, n_rows: int) -> pa.Table:
    return vectors.orderBy(xxhash64("member")).limit(n_rows).toArrow()


def _project_to_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Scale rows and add a component for unit norm, reducing maximum inner product to nearest neighbour search."""
    scaled = vectors.astype(float) / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _compute_curve_positions(
    vectors: DataFrame, index: _Index, n_items: int
) -> DataFrame:
    """Compute each vector's position (``place``) on each ``curve``: the number of indexed vectors before it."""
    keys = vectors.mapInArrow(
        partial(_curve_keys, index),
        "curve long, key long, is_probe boolean, member long",
    )
    # Sort queries before indexed vectors with the same key, so they are next to the duplicates with the smallest ids.
    with staged(
        keys.withColumn("counts", (~col("is_probe")).cast("long"))
    ) as staged_keys:
        running_counts = with_running_sum(
            staged_keys,
            "counts",
            "n_so_far",
            order=["curve", "key", "counts", "member"],
        )
        position = col("n_so_far") - col("counts") - col("curve") * n_items
        return checkpoint(
            running_counts.select(
                "curve", "is_probe", "member", position.alias("place")
            )
        )


def _estimate_search_radii(
    positions: DataFrame, ground_truth: DataFrame, recall: float, n_curves: int
) -> np.ndarray:
    """Estimate the search radius needed to achieve ``recall`` for each curve count from 1 to ``n_curves``."""
    query_positions = positions.filter("is_probe").select(
        "curve", col("member").alias("query_id"), col("place").alias("at")
    )
    pairs = checkpoint(query_positions.join(broadcast(ground_truth), "query_id"))
    item_positions = positions.filter("NOT is_probe").withColumnRenamed(
        "member", "vec_id"
    )
    joined = item_positions.join(broadcast(pairs), ["curve", "vec_id"])
    gaps = joined.select(
        "query_id", "vec_id", "curve", F.abs(col("place") - col("at")).alias("gap")
    ).toArrow()
    if not gaps.num_rows:
        return np.zeros(n_curves, np.int64)
    gaps_by_pair = column_to_numpy(
        gaps.sort_by([(name, "ascending") for name in gaps.column_names]), "gap"
    ).reshape(-1, n_curves)
    return np.quantile(
        np.minimum.accumulate(gaps_by_pair, axis=1), recall, axis=0, method="higher"
    )


def _assign_tiles(
    positions: DataFrame, radius: int, n_items: int, n_curves: int
) -> DataFrame:
    """Assign each indexed vector to one tile per curve, and each query to every tile its window overlaps."""
    tile_size = min(max(math.ceil(radius / _TILES_PER_RADIUS), _MIN_TILE), _MAX_TILE)
    position = col("place")
    window_start = greatest(position - radius, lit(0))
    window_end = least(position + radius, lit(n_items - 1))
    entries = positions.filter("NOT is_probe").withColumn(
        "tile", floor(position / tile_size)
    )
    overlapping_tiles = sequence(
        floor(window_start / tile_size), floor(window_end / tile_size)
    )
    probes = positions.filter("is_probe").withColumn("tile", explode(overlapping_tiles))
    bucket = (col("tile") * n_curves + col("curve")).alias("bucket")
    return partition_into_cells(
        entries.select(bucket, "member"),
        probes.select(bucket, "member"),
        max(tile_size, _QUERIES_PER_CHUNK),
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` candidates per query, deduplicating those found on multiple curves."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
        .distinct()
    )


def _curve_keys(index: _Index, batches: Batches) -> Batches:
    for batch in batches:
        vectors = column_to_matrix(batch, "vector")
        is_query = column_to_numpy(batch, "is_probe")
        points = np.zeros((len(vectors), vectors.shape[1] + 1))
        points[is_query, :-1] = normalise_rows(vectors[is_query])
        points[~is_query] = _project_to_sphere(vectors[~is_query], index.max_norm)
        for curve_id, curve in enumerate(index.curves):
            keys = {"curve": np.full(len(points), curve_id), "key": curve.keys(points)}
            yield pa.record_batch(
                keys | {"is_probe": batch["is_probe"], "member": batch["member"]}
            )


def _brute_force_search(queries: pa.Table, k: int, batches: Batches) -> Batches:
    for items in batches:
        yield from _find_top_k(queries, items, k)


def _search_tiles(k: int, batches: Batches) -> Batches:
    for batch in rebatch_by_cell(batches):
        for start, n_items, n_queries in zip(*cell_bounds(batch)):
            if n_items and n_queries:
                yield from _find_top_k(
                    batch.slice(start + n_items, n_queries),
                    batch.slice(start, n_items),
                    k,
                )


def _find_top_k(
    queries: pa.Table | pa.RecordBatch, items: pa.RecordBatch, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` items per query, selecting candidates by matrix product and then rescoring them exactly."""
    item_ids, item_vectors = _prune_duplicate_vectors(
        column_to_numpy(items, "member"),
        column_to_matrix(items, "vector").astype(float),
        k + 1,
    )
    for start in range(0, queries.num_rows, _QUERIES_PER_CHUNK):
        chunk = queries.slice(start, _QUERIES_PER_CHUNK)
        query_ids = column_to_numpy(chunk, "member")
        query_vectors = column_to_matrix(chunk, "vector").astype(float)
        approx_scores = query_vectors @ item_vectors.T
        cutoff_idx = max(len(item_ids) - k - 1, 0)
        tolerance = (
            1e-12 * np.abs(query_vectors).sum(axis=1) * np.abs(item_vectors).max()
        )
        query_idx, item_idx = np.nonzero(
            approx_scores
            >= (
                np.partition(approx_scores, cutoff_idx, axis=1)[:, cutoff_idx]
                - tolerance
            )[:, None]
        )
        ids_differ = query_ids[query_idx] != item_ids[item_idx]
        query_idx = query_idx[ids_differ]
        item_idx = item_idx[ids_differ]

        scores = rowwise_dot(query_vectors[query_idx], item_vectors[item_idx])
        order = np.lexsort((item_ids[item_idx], -scores, query_idx))
        top_k = order[concat_ranges(0, runs(query_idx)[1]) < k]
        yield pa.record_batch(
            {
                "query_id": query_ids[query_idx[top_k]],
                "vec_id": item_ids[item_idx[top_k]],
                "score": scores[top_k],
            }
        )


def _prune_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the ``max_copies`` smallest ids per distinct vector. The rest lose the tie-break and cannot make the top k."""
    _, group_ids = np.unique(
        vectors.view(f"V{vectors.shape[1] * vectors.itemsize}").ravel(),
        return_inverse=True,
    )
    order = np.lexsort((ids, group_ids))
    keep_idx = order[concat_ranges(0, runs(group_ids[order])[1]) < max_copies]
    return ids[keep_idx], vectors[keep_idx]
