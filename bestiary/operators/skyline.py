"""Compute the skyline (Pareto frontier): the points not dominated by any other point.

A point can only be dominated by one with a larger coordinate sum. Each pass therefore broadcasts a
bounded number of pivots, the remaining points with the largest sums, and every task drops the points
they dominate. Non-dominated pivots belong to the skyline. The first few hundred pivots prune nearly
all points, and no task has to hold the full skyline in memory, regardless of its size.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, desc, expr, lit

from bestiary.sources.scratch import checkpoint

_INITIAL_PIVOTS = 256
_PIVOTS_PER_STEP = 32


def skyline(
    df: DataFrame, dimensions: Sequence[str], max_pivots: int = 32_768
) -> DataFrame:
    """Return the distinct skyline points over non-null integer columns, where higher values are better."""
    total = expr(" + ".join(f"bigint(`{name}`)" for name in dimensions)).alias("_total")
    remaining = checkpoint(df.select(total, *dimensions).distinct())
    sort_cols = remaining.columns
    skyline_parts = []
    n_pivots = min(_INITIAL_PIVOTS, max_pivots)
    while True:
        pivots = remaining.orderBy(*map(desc, sort_cols)).limit(n_pivots).collect()
        prune_batches = partial(_drop_dominated, np.array(pivots, dtype=np.int64))
        candidates = checkpoint(remaining.mapInArrow(prune_batches, remaining.schema))
        if len(pivots) < n_pivots:
            return reduce(DataFrame.union, skyline_parts, candidates).drop("_total")
        is_pivot = array(*sort_cols) >= lit(list(pivots[-1])).cast("array<bigint>")
        skyline_parts.append(candidates.filter(is_pivot))
        remaining = candidates.filter(~is_pivot)
        n_pivots = min(8 * n_pivots, max_pivots)


def _drop_dominated(
    leaders: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Drop points dominated by any pivot in ``leaders``. The first column of both inputs is the coordinate sum."""
    for batch in batches:
        thresholds = np.column_stack(batch.columns).astype(np.int64)
        # Require a strictly larger sum so that a point cannot dominate itself.
        thresholds[:, 0] += 1
        keep_indices = np.arange(len(batch))
        for start in range(0, len(leaders), _PIVOTS_PER_STEP):
            pivot_chunk = leaders[start : start + _PIVOTS_PER_STEP, None, :]
            keep_indices = keep_indices[
                ~(pivot_chunk >= thresholds[keep_indices]).all(axis=2).any(axis=0)
            ]
        yield batch.take(keep_indices)
