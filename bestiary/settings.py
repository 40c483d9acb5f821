"""Library settings, read from the Spark session configuration."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.bestiary.broadcastBytes"
FILTER_WORDS = "spark.bestiary.filterWords"
ROWS_PER_SLICE = "spark.bestiary.rowsPerSlice"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STREAM_PARTS = "spark.bestiary.streamParts"
TABLE_FORMAT = "spark.bestiary.tableFormat"


def get_table_format(spark: SparkSession) -> str:
    """Return the storage format for lake tables: ``parquet``, ``orc`` or ``delta``."""
    return spark.conf.get(TABLE_FORMAT, "parquet")


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the measured size in bytes below which a join side may be broadcast. 0 disables broadcasting."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 1024**2)))


def get_bloom_filter_words(spark: SparkSession) -> int:
    """Return a broadcast Bloom filter's maximum size in 64-bit words. It is effective up to about 8 keys per word."""
    return int(spark.conf.get(FILTER_WORDS, str(8 * 1024**2)))


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split into slices."""
    return int(spark.conf.get(ROWS_PER_SLICE, "10000"))


def get_stream_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a new streaming upsert table. Each batch rewrites the affected partitions."""
    return int(spark.conf.get(STREAM_PARTS, "8"))


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for a compute-heavy stage with a small input.

    Adaptive query execution sizes tasks by input bytes, so it would coalesce such a stage into one task.
    """
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to about 2 MB within a ``with`` block. Larger rows are not split.

    By default a batch grows with the task's input to 10,000 rows or 64 MB, in each of an executor's Python workers.
    """
    return overridden(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": 2 * 1024**2}
    )


@contextmanager
def overridden(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
