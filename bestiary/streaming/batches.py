"""Micro-batch helpers for deduplication and idempotent writes."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod

from bestiary.operators.joins import prefilter
from bestiary.settings import get_stream_partition_count
from bestiary.sources.tables import Table

# The partition column of the tables that streams update in place.
PARTITION_COLUMN = "part"

_BATCH_ID_COLUMN = "_batch_id"


def filter_new_keys(
    table: Table, df: DataFrame, keys: Sequence[str], among: Column | None = None
) -> DataFrame:
    """Return one row for each key that is not already in the table.

    Only the table's key columns are read, and they are prefiltered by the batch's keys before any shuffle.
    ``among`` enables file skipping; it must be a predicate that all stored duplicates satisfy, such as an ID range.
    """
    deduplicated = df.dropDuplicates(list(keys))
    if not table.exists():
        return deduplicated
    existing = table.read() if among is None else table.read().filter(among)
    return deduplicated.join(
        prefilter(existing.select(*keys), df.select(*keys)), list(keys), "anti"
    )


def build_id_range_filter(responses: DataFrame) -> Column:
    """Build a filter on the batch's ID range. IDs increase with arrival order, so it prunes most stored files."""
    return col("response_id").between(
        *responses.agg(F.min("response_id"), F.max("response_id")).first()
    )


def deduplicate_across_batches(
    seen_table: Table, events: DataFrame, batch_id: int
) -> DataFrame:
    """Return one narrow event row per ``response_id`` not seen in earlier batches, and record it in ``seen_table``."""
    with cached(events):
        new_events = filter_new_keys(
            seen_table, events, ["response_id"], among=build_id_range_filter(events)
        )
        tagged_events = new_events.withColumn(
            _BATCH_ID_COLUMN, lit(batch_id).cast("long")
        )
        seen_table.append(tagged_events, batch_id=batch_id)
    return (
        seen_table.read(tagged_events.schema)
        .filter(col(_BATCH_ID_COLUMN) == batch_id)
        .select(events.columns)
    )


def upsert(
    table: Table,
    changes: DataFrame,
    partition_key: Column,
    merge_fn: Callable[[DataFrame], DataFrame],
    batch_id: int,
    changed_keys: DataFrame | None = None,
) -> None:
    """Rewrite the affected partitions by applying ``merge_fn`` to the union of their rows and the changes.

    The table is hash-partitioned by ``partition_key``, which all rows that ``merge_fn`` combines must share.
    Each row records the ID of the batch that wrote it, so a replay skips partitions it has already updated.

    The changes are read twice: to find the affected partitions, then to merge. If they are expensive to
    compute, pass a cheaper DataFrame with the same keys as ``changed_keys`` to use for the first read.
    """
    partition_id = pmod(F.hash(partition_key), lit(_get_partition_count(table)))
    keys_df = changes if changed_keys is None else changed_keys
    merge_input = changes
    affected_partitions = set(keys_df.agg(collect_set(partition_id)).first()[0])
    if table.exists():
        existing = table.read().filter(col(PARTITION_COLUMN).isin(affected_partitions))
        affected_partitions -= set(
            existing.filter(col(_BATCH_ID_COLUMN) >= batch_id)
            .agg(collect_set(PARTITION_COLUMN))
            .first()[0]
        )
        merge_input = changes.unionByName(
            existing.drop(PARTITION_COLUMN, _BATCH_ID_COLUMN), allowMissingColumns=True
        ).filter(partition_id.isin(affected_partitions))
    elif not affected_partitions:
        # An empty first batch still creates the table, with one empty partition.
        affected_partitions = {0}
    if affected_partitions:
        merged = merge_fn(merge_input).withColumns(
            {
                _BATCH_ID_COLUMN: lit(batch_id).cast("long"),
                PARTITION_COLUMN: partition_id,
            }
        )
        table.replace_partitions(
            merged.hint("rebalance", PARTITION_COLUMN),
            PARTITION_COLUMN,
            affected_partitions,
        )


def read_upserted_rows(table: Table) -> DataFrame:
    """Read a table written by ``upsert``, dropping the partition and batch ID columns."""
    return table.read().drop(PARTITION_COLUMN, _BATCH_ID_COLUMN)


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for reuse within the block. Lineage is kept, so it can be recomputed from its source files."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def _get_partition_count(table: Table) -> int:
    """Return the partition count, recorded on first use. Changing it would hash keys to the wrong partitions."""
    marker_folder = table.work_folder / "parts"
    if not marker_folder.names():
        (marker_folder / str(get_stream_partition_count(table.spark))).make()
    return int(marker_folder.names()[0])
