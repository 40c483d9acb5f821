"""Restore duplicate rows after processing their deduplicated form."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from bestiary.settings import get_rows_per_slice, get_task_count


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row by the count in ``count_col``, adding a zero-based ``copy_no``.

    A task generates at most one slice of a row's copies at a time. The input is read twice, so it
    should be materialised.
    """
    return explode_first_slice(df, count_col).unionByName(
        explode_remaining_slices(df, count_col)
    )


def explode_first_slice(df: DataFrame, count_col: str) -> DataFrame:
    """Generate the first slice of each row's copies without a shuffle. Most rows need only this slice."""
    return _explode_slice(
        df.filter(col(count_col) > 0).withColumn("_first_copy", lit(0)), count_col
    )


def explode_remaining_slices(df: DataFrame, count_col: str) -> DataFrame:
    """Generate the copies beyond the first slice, repartitioning the slices across tasks."""
    slice_size = get_rows_per_slice(df.sparkSession)
    starts = explode(sequence(lit(slice_size), col(count_col) - 1, lit(slice_size)))
    slices = df.filter(col(count_col) > slice_size).withColumn("_first_copy", starts)
    return _explode_slice(
        slices.repartition(get_task_count(df.sparkSession), *slices.columns), count_col
    )


def _explode_slice(slices: DataFrame, count_col: str) -> DataFrame:
    start = col("_first_copy")
    end = least(start + get_rows_per_slice(slices.sparkSession), col(count_col))
    return slices.withColumn("copy_no", explode(sequence(start, end - 1))).drop(
        "_first_copy"
    )
