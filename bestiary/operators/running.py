"""Skew-resistant running aggregates.

A standard window sorts each group in a single task, which is fine for typical groups. Hot keys and
ungrouped tables are range-partitioned instead: each partition computes its own window, then combines
it with the aggregate of the preceding partitions. ``order`` must break any ties that affect the result.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from bestiary.operators.joins import find_hot_keys
from bestiary.settings import get_task_count
from bestiary.sources.scratch import checkpoint

Aggregate = Callable[[str], Column]
Order = Sequence[Column | str]


def with_running_sum(
    df: DataFrame, value_col: str, name: str, *, order: Order, by: Sequence[str] = ()
) -> DataFrame:
    """Add the running sum of ``value_col`` within each group, including the current row."""
    partials = _aggregate_preceding(df, F.sum, value_col, order, by)
    running_sum = col(value_col) + zeroifnull("_in_slice") + zeroifnull("_carried")
    return partials.select(*df.columns, running_sum.alias(name))


def with_preceding_max(
    df: DataFrame, value_col: str, name: str, *, order: Order, by: Sequence[str] = ()
) -> DataFrame:
    """Add the maximum of ``value_col`` over the group's preceding rows, or null if there are none.

    For a struct that starts with the ordering columns, this is the previous non-null value.
    """
    partials = _aggregate_preceding(df, F.max, value_col, order, by)
    return partials.select(*df.columns, greatest("_in_slice", "_carried").alias(name))


def with_row_numbers(df: DataFrame, name: str, *, order: Order) -> DataFrame:
    """Add a global 0-based row number using a single shuffle."""
    # Checkpoints are read back in stored order, so the generated IDs are stable across task retries.
    partitioned = _range_partition(df, order).withColumn(
        "_serial", monotonically_increasing_id()
    )
    stats = partitioned.groupBy("_slice").agg(
        count("*").alias("n_rows"), F.min("_serial").alias("first_serial")
    )
    n_preceding = zeroifnull(
        F.sum("n_rows").over(_preceding_rows_window([], ["_slice"]))
    )
    offsets = broadcast(
        stats.select("_slice", (n_preceding - col("first_serial")).alias("_shift"))
    )
    return partitioned.join(offsets, "_slice").select(
        *df.columns, (col("_serial") + col("_shift")).alias(name)
    )


def _aggregate_preceding(
    df: DataFrame, agg_fn: Aggregate, value_col: str, order: Order, by: Sequence[str]
) -> DataFrame:
    """Add partial aggregates of preceding rows: ``_in_slice`` (same partition) and ``_carried`` (earlier ones)."""
    if not by:
        return _aggregate_preceding_by_slice(df, agg_fn, value_col, order, by)

    df = checkpoint(df)
    window_cols = {
        "_in_slice": agg_fn(value_col).over(_preceding_rows_window(by, order)),
        "_carried": lit(None),
    }
    hot_keys = find_hot_keys(df, by)
    if not hot_keys:
        return df.withColumns(window_cols)
    is_hot = xxhash64(*by).isin(*hot_keys)
    hot_partials = _aggregate_preceding_by_slice(
        df.filter(is_hot), agg_fn, value_col, order, by
    )
    return df.filter(~is_hot).withColumns(window_cols).unionByName(hot_partials)


def _aggregate_preceding_by_slice(
    df: DataFrame, agg_fn: Aggregate, value_col: str, order: Order, by: Sequence[str]
) -> DataFrame:
    partitioned = _range_partition(df, [*by, *order])
    repartitioned = partitioned.repartitionById(
        get_task_count(df.sparkSession), "_slice"
    )
    windowed = repartitioned.withColumn(
        "_in_slice",
        agg_fn(value_col).over(_preceding_rows_window(["_slice", *by], order)),
    )

    totals = partitioned.groupBy("_slice", *by).agg(agg_fn(value_col).alias(value_col))
    join_key = struct("_slice", *by).alias("_part")
    # Only a partition's first group can start in an earlier partition, so this has at most one row per partition.
    carryover = totals.select(
        join_key,
        agg_fn(value_col)
        .over(_preceding_rows_window(by, ["_slice"]))
        .alias("_carried"),
    ).dropna()
    return (
        windowed.select("*", join_key)
        .join(broadcast(carryover), "_part", "left")
        .drop("_part", "_slice")
    )


def _range_partition(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition and sort the rows, adding the partition ID as ``_slice``.

    Range boundaries are non-deterministic, so the result is checkpointed before being read twice.
    """
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return checkpoint(partitioned.withColumn("_slice", spark_partition_id()))


def _preceding_rows_window(by: Sequence[str], order: Order) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
