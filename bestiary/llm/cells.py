"""Match probes with the index entries in their buckets, even when bucket sizes are heavily skewed.

Each bucket is split into a grid of cells. An entry is replicated across one grid row and a probe
across one grid column, so each pair shares exactly one cell. Tasks compare within cells and keep
only the results they need; the pairs are never materialised as rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from bestiary.llm.arrays import (
    Batches,
    lengths_to_offsets,
    concat_ranges,
    runs,
    column_to_numpy,
)
from bestiary.settings import get_task_count
from bestiary.sources.scratch import checkpoint


def partition_into_cells(
    entries: DataFrame, probes: DataFrame, rows_per_side: int
) -> DataFrame:
    """Union entries and probes and assign them to grid cells, adding ``is_probe`` and ``cell``.

    A cell holds up to roughly ``rows_per_side`` rows from each input. Both inputs must have the same
    narrow schema, including the integer columns ``bucket`` and ``member``. Rows that would match
    nothing, or only their own member, are dropped.
    """
    sole_member = when(count("*") == 1, F.min("member")).alias("sole_member")
    height = ceil(count("*") / rows_per_side).alias("height")
    # AQE splits a skewed bucket in a join only if the other side is materialised, not an aggregate.
    bucket_stats = checkpoint(entries.groupBy("bucket").agg(height, sole_member))
    joined_probes = probes.join(bucket_stats.hint("merge"), "bucket").filter(
        ~col("member").eqNullSafe(col("sole_member"))
    )
    matched_probes = checkpoint(joined_probes.drop("sole_member"))
    grids = checkpoint(
        matched_probes.groupBy("bucket", "height").agg(
            ceil(count("*") / rows_per_side).alias("width")
        )
    )

    is_probe = col("is_probe")
    combined = entries.withColumn("is_probe", lit(False))
    combined = combined.unionByName(
        matched_probes.drop("height").withColumn("is_probe", lit(True))
    )
    salt = pmod(
        xxhash64("member"), when(is_probe, col("width")).otherwise(col("height"))
    )
    n_replicas = when(is_probe, col("height")).otherwise(col("width"))
    replicated = combined.join(grids.hint("merge"), "bucket")
    replicated = replicated.withColumn(
        "crossed", explode(sequence(lit(0), n_replicas - 1))
    )
    cell = when(is_probe, col("crossed") * col("width") + salt).otherwise(
        salt * col("width") + col("crossed")
    )
    return replicated.select(*combined.columns, cell.alias("cell"))


def by_cell(rows: DataFrame) -> DataFrame:
    """Repartition and sort so that each cell's rows are contiguous in one partition, entries first."""
    repartitioned = rows.repartition(
        get_task_count(rows.sparkSession), "bucket", "cell"
    )
    return repartitioned.sortWithinPartitions("bucket", "cell", "is_probe")


def rebatch_by_cell(batches: Batches) -> Batches:
    """Regroup a partition's rows so that no cell is split across batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_start = cell_bounds(rows)[0][-1]
        if last_start:
            yield rows.slice(0, last_start)
        pending = [rows.slice(last_start)]
    yield from pending


def cell_bounds(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each cell's start index, entry count and probe count."""
    starts, sizes = runs(column_to_numpy(rows, "bucket"), column_to_numpy(rows, "cell"))
    n_probes = np.add.reduceat(
        column_to_numpy(rows, "is_probe"), starts, dtype=np.int64
    )
    return starts, sizes - n_probes, n_probes


def iter_candidate_pairs(
    rows: pa.RecordBatch, chunk_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of all probe-entry pairs within each cell, about ``chunk_size`` pairs at a time."""
    starts, n_entries, n_probes = cell_bounds(rows)
    probe_indices = concat_ranges(starts + n_entries, n_probes)
    entry_starts = np.repeat(starts, n_probes)
    n_candidates = np.repeat(n_entries, n_probes)
    for start, length in zip(
        *runs(lengths_to_offsets(n_candidates)[:-1] // chunk_size)
    ):
        chunk = slice(start, start + length)
        yield np.repeat(probe_indices[chunk], n_candidates[chunk]), concat_ranges(
            entry_starts[chunk], n_candidates[chunk]
        )


class SpanningForest:
    """Union-find that tracks connected components of a batch's members. Stores one edge per member, not per link."""

    def __init__(self, rows: pa.RecordBatch):
        self.members, self.node_of_row = np.unique(
            column_to_numpy(rows, "member"), return_inverse=True
        )
        self._root = np.arange(len(self.members))

    def link(self, rows: np.ndarray, other_rows: np.ndarray) -> None:
        """Merge the components of the members at each pair of row indices."""
        a = self.node_of_row[rows]
        b = self.node_of_row[other_rows]
        while len(a):
            a, b = self._root[a], self._root[b]
            a, b = a[a != b], b[a != b]
            np.minimum.at(self._root, np.maximum(a, b), np.minimum(a, b))
            while ((grandparents := self._root[self._root]) != self._root).any():
                self._root = grandparents

    def roots(self) -> np.ndarray:
        """Return, for each of ``members``, the smallest member of its connected component."""
        return self.members[self._root]
