"""Skew-resistant equi-joins.

Adaptive query execution does not split a skewed partition when the other side is aggregated by the
join key, only detects a small side after shuffling the large one, and cannot predict row explosion
from a small input. These joins therefore collect statistics first. Counting requires an extra scan
of the key columns, so inputs should be materialized or checkpointed.

Only the ``MAX_HOT_KEYS`` heaviest keys are salted. Any other key uses a regular shuffle and accounts
for less than 0.1% of the work. The result is always identical to that of a plain join.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from bestiary.operators.literals import create_literal_df
from bestiary.schemas import LONG, struct
from bestiary.settings import (
    get_broadcast_bytes,
    get_bloom_filter_words,
    get_rows_per_slice,
    get_task_count,
)
from bestiary.sources.scratch import checkpoint_with_metrics

MAX_HOT_KEYS = 1000
MAX_SALT_BUCKETS = 4096

# Per-row overhead in a broadcast hash table.
_BYTES_PER_ROW = 64

# Each Bloom filter block is eight 64-bit words. A key sets one bit in each word of a single block.
_BLOCK_WORDS = 8
_KEYS_PER_BLOCK = 32


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return row counts, keyed by ``xxhash64``, for the most frequent keys above the rows-per-slice limit."""
    key_counts = rows.groupBy(xxhash64(*keys)).count()
    hot_keys = key_counts.filter(col("count") > get_rows_per_slice(rows.sparkSession))
    return dict(hot_keys.orderBy(desc("count")).limit(MAX_HOT_KEYS).collect())


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a narrow lookup table with few rows per key. ``how`` is inner, left, semi or anti.

    The table is checkpointed and, if small enough, broadcast to avoid shuffling ``rows``. Otherwise
    hot keys are salted by source partition ID, which is stable across task retries, and the table's
    rows for those keys are replicated to every salt bucket.
    """
    _validate_join_key_types(rows, table, keys)
    table, can_broadcast = _checkpoint_and_check_size(table)
    if can_broadcast:
        return rows.join(broadcast(table), list(keys), how)
    salted, replicated, join_keys = _salt_hot_keys(rows, table, keys)
    return salted.join(replicated.hint("merge"), join_keys, how).drop("_slice")


def fetch(
    rows: DataFrame, source: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join narrow rows to a wide source, deduplicating the source by key. ``how`` is inner or left.

    Source rows that share a key must be duplicates. The source is scanned and shuffled once; apply
    ``prefilter`` first if few of its rows are needed. Hot keys are salted as in ``lookup``.
    """
    salted, replicated, join_keys = _salt_hot_keys(rows, source, [key])
    return salted.join(
        replicated.dropDuplicates(join_keys).hint("merge"), join_keys, how
    ).drop("_slice")


def prefilter(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop most rows whose key is not in ``keys_df``, without shuffling ``rows``.

    False positives are possible, so an exact join must follow. The keys are counted and broadcast as a blocked
    Bloom filter of two bytes per key. Once the filter reaches its size limit, more keys mean more false positives.
    """
    _validate_join_key_types(rows, keys_df, keys_df.columns)
    max_blocks = get_bloom_filter_words(rows.sparkSession) // _BLOCK_WORDS
    n_blocks = max(min(math.ceil(keys_df.count() / _KEYS_PER_BLOCK), max_blocks), 1)
    key_hash = xxhash64(*keys_df.columns)
    block_sql = f"pmod(xxhash64(_hash), {n_blocks})"
    bits = {
        f"_word{n}": f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
        for n in range(_BLOCK_WORDS)
    }

    by_block = keys_df.select(key_hash.alias("_hash")).groupBy(
        expr(block_sql).alias("_block")
    )
    blocks = by_block.agg(
        *[expr(f"bit_or({bit}) AS {word}") for word, bit in bits.items()]
    )
    is_hit = " AND ".join(
        [
            f"{block_sql} = _block",
            *[f"({word} & {bit}) != 0" for word, bit in bits.items()],
        ]
    )
    return (
        rows.withColumn("_hash", key_hash)
        .join(broadcast(blocks), expr(is_hit), "semi")
        .drop("_hash")
    )


def match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join.

    Hot keys are salted on a 2D grid: each left row is assigned to one grid row, each right row to one
    grid column, and the cells are distributed across tasks. Each matching pair is joined in exactly one cell.
    """
    _validate_join_key_types(left, right, keys)
    grids = _plan_salt_grids(left, right, keys)
    if not grids:
        # Force a sort-merge join: duplicate rows compress so well that Spark could broadcast a large side.
        return left.join(right.hint("merge"), list(keys))
    join_keys = [*keys, "_row", "_column"]

    def add_salts(df: DataFrame, salt_axis: str, replica_axis: str) -> DataFrame:
        # Row IDs distinguish exact duplicates. Sorting keeps them deterministic across task retries.
        numbered = df.sortWithinPartitions(*df.columns).withColumn(
            "_serial", monotonically_increasing_id()
        )
        salted = _with_salt_counts(numbered, keys, grids).select(
            *df.columns,
            pmod(F.hash("_serial"), col(f"_n{salt_axis}s")).alias(salt_axis),
            _explode_salts(f"_n{replica_axis}s").alias(replica_axis),
        )
        return salted.repartition(get_task_count(df.sparkSession), *join_keys)

    joined = add_salts(left, "_row", "_column").join(
        add_salts(right, "_column", "_row").hint("merge"), join_keys
    )
    return joined.drop("_row", "_column")


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides and their join keys, adding the ``_slice`` salt column if ``rows`` has hot keys."""
    hot_keys = find_hot_keys(rows, keys)
    if not hot_keys:
        return rows, table, list(keys)
    limit = get_rows_per_slice(rows.sparkSession)
    counts = [
        {"_key": key, "_n_slices": min(math.ceil(n / limit), MAX_SALT_BUCKETS)}
        for key, n in hot_keys.items()
    ]
    salt = spark_partition_id() % col("_n_slices")
    salted = _with_salt_counts(rows, keys, counts).select(
        *rows.columns, salt.alias("_slice")
    )
    replicated = _with_salt_counts(table, keys, counts).select(
        *table.columns, _explode_salts("_n_slices").alias("_slice")
    )
    return salted, replicated, [*keys, "_slice"]


def _checkpoint_and_check_size(table: DataFrame) -> tuple[DataFrame, bool]:
    """Return the checkpointed table and whether it is small enough to broadcast."""
    row_bytes = octet_length(F.struct("*").cast("string")) + _BYTES_PER_ROW
    checkpointed, metrics = checkpoint_with_metrics(table, n_bytes=F.sum(row_bytes))
    return checkpointed, (metrics["n_bytes"] or 0) < get_broadcast_bytes(
        table.sparkSession
    )


def _plan_salt_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[dict[str, int]]:
    """Size a salt grid for each key with too many rows or matches for one bucket. Square cells minimize replication."""
    limit = get_rows_per_slice(left.sparkSession)
    left_keys, right_keys = (
        df.dropna(subset=list(keys)).select(
            xxhash64(*keys).alias("key"), lit(is_left).alias("is_left")
        )
        for df, is_left in [(left, True), (right, False)]
    )
    by_key = left_keys.union(right_keys).groupBy("key")
    key_counts = by_key.agg(
        expr("greatest(count_if(is_left), 1) AS n_left"),
        expr("greatest(count_if(NOT is_left), 1) AS n_right"),
    )
    n_matches = col("n_left").cast("double") * col("n_right")

    grids = []
    for hot_key in (
        key_counts.filter(n_matches > limit)
        .orderBy(n_matches.desc())
        .limit(MAX_HOT_KEYS)
        .collect()
    ):
        n_cells = min(
            math.ceil(hot_key.n_left * hot_key.n_right / limit), MAX_SALT_BUCKETS
        )
        n_rows = min(
            math.ceil(math.sqrt(n_cells * hot_key.n_left / hot_key.n_right)), n_cells
        )
        grids.append(
            {
                "_key": hot_key.key,
                "_n_rows": n_rows,
                "_n_columns": math.ceil(n_cells / n_rows),
            }
        )
    return grids


def _with_salt_counts(
    df: DataFrame, keys: Sequence[str], hot: list[dict[str, int]]
) -> DataFrame:
    """Broadcast-join the hot keys' salt bucket counts (at most ``MAX_HOT_KEYS`` rows). Other keys default to 1."""
    salt_counts = create_literal_df(
        df.sparkSession, hot, struct(**dict.fromkeys(hot[0], LONG))
    )
    joined = df.withColumn("_key", xxhash64(*keys)).join(
        broadcast(salt_counts), "_key", "left"
    )
    return joined.fillna(1, salt_counts.columns[1:])


def _explode_salts(count: str) -> Column:
    return explode(sequence(lit(0), col(count) - 1))


def _validate_join_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    """Reject mismatched join key types, since equal values would hash differently and miss their salt buckets."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"join key {key} is {left_types[key]} and {right_types[key]}"
            )
