"""Pack documents into training sequences of several allowed lengths, splitting only oversized documents.

This is best-fit-decreasing packing (Ding et al., "Fewer Truncations Improve Language Modeling",
ICML 2024) with bins of different sizes and costs (Crainic et al., Computers & OR, 2011).
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    explode,
    least,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from bestiary.llm.columns import document_key, word_count, words
from bestiary.operators.joins import fetch
from bestiary.settings import get_task_count
from bestiary.sources.scratch import checkpoint, checkpoint_with_count

_PLACEMENT_COLUMNS = {"sequence_id": "long", "capacity": "long", "position": "long"}


def training_costs(
    lengths: Iterable[int], *, overhead: float = 128, model_width: int = 4096
) -> dict[int, float]:
    """Return the compute cost of each sequence length, in token equivalents.

    The fixed ``overhead`` penalises short sequences, and attention penalises long ones.
    """
    return {
        length: overhead + length * (1 + length / (6 * model_width))
        for length in lengths
    }


def pack(
    items: DataFrame,
    costs: Mapping[int, float],
    *,
    key: str = "doc_id",
    shard_pieces: int = 20_000,
) -> DataFrame:
    """Bin-pack items by ``n_tokens`` into sequences whose allowed lengths are the keys of ``costs``.

    Only items over the maximum length are split, into full-length chunks and a remainder. Chunks are
    hash-partitioned into shards of about ``shard_pieces`` rows, and ``best_fit`` packs each shard.
    The result has one row per chunk: the item's ``key``, ``start`` (zero-based token offset),
    ``n_tokens``, ``sequence_id``, that sequence's ``capacity``, and the chunk's ``position`` in it.

    Items with a null, zero or negative length are dropped. Null keys and duplicate rows are packed
    normally. Ties in length are broken by key. Other columns are ignored, and empty input returns
    no rows.
    """
    if not costs or min(costs) < 1:
        raise ValueError("give the cost of at least one positive sequence length")
    max_length = max(costs)
    lengths = items.select(col(key).alias("item"), col("n_tokens").cast("long")).filter(
        "n_tokens > 0"
    )
    chunk_starts = lengths.withColumn(
        "start", explode(sequence(lit(0), col("n_tokens") - 1, lit(max_length)))
    )
    chunks = chunk_starts.select(
        "item",
        "start",
        least(col("n_tokens") - col("start"), lit(max_length)).alias("n_tokens"),
    )

    # Salt duplicate chunks with a copy number to spread them across shards deterministically.
    chunk_counts = chunks.groupBy(*chunks.columns).count()
    copy_ranges = chunk_counts.withColumn(
        "run", explode(sequence(lit(1), "count", lit(shard_pieces)))
    )
    copy_number = explode(
        sequence("run", least(col("run") + shard_pieces - 1, col("count")))
    )
    salted, n_chunks = checkpoint_with_count(
        copy_ranges.select(*chunks.columns, copy_number.alias("copy"))
    )
    shard = pmod(
        xxhash64("item", "start", "copy"),
        lit(max(math.ceil(n_chunks / shard_pieces), 1)),
    )
    shards = (
        salted.withColumn("shard", shard)
        .repartition(get_task_count(items.sparkSession), "shard")
        .groupBy("shard")
    )

    def pack_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [("n_tokens", "descending"), ("item", "ascending"), ("start", "ascending")]
        )
        bins, positions, capacities = best_fit(table["n_tokens"].to_pylist(), costs)
        placement = [
            (table["shard"][0].as_py() << 32) + bins,
            capacities[bins],
            positions,
        ]
        chunk_columns = {name: table[name] for name in ("item", "start", "n_tokens")}
        return pa.table(chunk_columns | dict(zip(_PLACEMENT_COLUMNS, placement)))

    output_template = chunks.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in _PLACEMENT_COLUMNS.items()}
    )
    return shards.applyInArrow(pack_shard, output_template.schema).withColumnRenamed(
        "item", key
    )


def best_fit(
    sizes: list[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Given sizes in descending order, return each item's bin and offset, and each bin's capacity.

    Each item goes to the open bin, of any capacity, with the least free space that fits it. If none
    fits, a new bin is opened with the lowest cost per token, given the tokens left to pack. Finally,
    each bin shrinks to the cheapest capacity that holds its contents.
    """
    bins, positions, loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    remaining_tokens = sum(sizes)
    for size in sizes:
        best_index = bisect_left(open_bins, (size, 0))
        if best_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_index)
        else:
            free_space = _choose_capacity(costs, size, remaining_tokens)
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        positions.append(loads[bin_id])
        loads[bin_id] += size
        remaining_tokens -= size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return (
        np.array(bins),
        np.array(positions),
        np.array([_choose_capacity(costs, load, load) for load in loads]),
    )


def _choose_capacity(
    costs: Mapping[int, float], min_capacity: int, n_tokens: int
) -> int:
    """Return the capacity with the lowest cost per token when holding up to ``n_tokens``. Ties go to the smaller."""
    return min(
        (cost / min(size, n_tokens), size)
        for size, cost in costs.items()
        if size >= min_capacity
    )[1]


def pack_texts(
    docs: DataFrame, costs: Mapping[int, float], *, shard_pieces: int = 20_000
) -> DataFrame:
    """Build packed sequences with ``sequence_id``, ``capacity``, ``n_tokens``, ``doc_ids`` and ``pieces``.

    A document's tokens are the words of its ``text`` plus an end-of-text token. Each chunk in ``pieces``
    has ``position``, ``doc_id``, ``start``, ``n_tokens`` and ``text`` (words joined by single spaces).
    A null or empty text has only the end-of-text token. Otherwise rows are handled as in ``pack``.
    """
    texts = docs.select(document_key().alias("key"), "text")
    lengths = texts.select("key", (word_count("text") + 1).alias("n_tokens"))
    placements = pack(lengths, costs, key="key", shard_pieces=shard_pieces).withColumn(
        "piece", struct("key", "start")
    )

    max_length = max(costs)
    tokenised = texts.select("key", words("text").alias("words"))
    starts = sequence(lit(0), F.size("words"), lit(max_length))
    chunks = transform(
        starts, lambda start: array_join(F.slice("words", start + 1, max_length), " ")
    )
    chunks = tokenised.select("key", posexplode_outer(chunks).alias("number", "text"))
    chunk_key = struct("key", (col("number").cast("long") * max_length).alias("start"))
    with_text = fetch(
        checkpoint(placements), chunks.select(chunk_key.alias("piece"), "text"), "piece"
    )

    sorted_chunks = sort_array(
        collect_list(struct("position", "key.doc_id", "start", "n_tokens", "text"))
    )
    by_sequence = with_text.repartition("sequence_id").groupBy(
        "sequence_id", "capacity"
    )
    sequences = by_sequence.agg(
        F.sum("n_tokens").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "capacity",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        "pieces",
    )
