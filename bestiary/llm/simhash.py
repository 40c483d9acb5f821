"""Detect near-duplicate texts with SimHash and multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012)."""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from bestiary.llm.arrays import (
    Batches,
    concat_ranges,
    rebatch_by_text_size,
    configure_arrow_batch_size,
    column_to_numpy,
)
from bestiary.llm.cells import (
    SpanningForest,
    by_cell,
    partition_into_cells,
    iter_candidate_pairs,
    rebatch_by_cell,
)
from bestiary.llm.columns import wrap_row, document_key, unwrap_row
from bestiary.llm.words import Words
from bestiary.operators.components import connected_components
from bestiary.settings import get_task_count
from bestiary.sources.scratch import checkpoint, checkpoint_with_count

_SEED = 42
_BLOCK_BYTES = 1024**2
_PAIRS_PER_CHUNK = 500_000
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)

# Shuffling a probe costs about as much as comparing it with this many fingerprints.
_COMPARISONS_PER_PROBE = 100


def near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for each row of ``doc_id`` and ``text``.

    A fingerprint bit is set if it is set in over half of the XXH64 hashes of the text's
    ASCII-lowercased shingles. Fingerprints match if their Hamming distance is at most ``max_distance``,
    and ``component_id`` is the smallest ``doc_id`` in the resulting connected component.

    A text shorter than the shingle size forms a single shingle. Null, empty and blank texts have
    fingerprint zero, which matches normally, and long texts are not truncated. Tied bits are 0.
    Duplicate rows each produce a result. Rows with a null id can match but never supply the component
    id. Other columns are ignored, and empty input returns no rows.
    """
    groups = _assign_groups(docs, shingle_words, max_distance)
    component_ids = checkpoint(
        groups.groupBy("group").agg(F.min("key.doc_id").alias("component_id"))
    )
    return groups.join(component_ids.hint("merge"), "group").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per ``near_duplicates`` component, preserving all columns.

    The row with the smallest ``doc_id`` is kept. Null ids sort last, and ties are broken by row content.
    """
    min_key = F.min(struct(col("key.doc_id").isNull(), "key"))["key"]
    keys_to_keep = (
        _assign_groups(docs, shingle_words, max_distance)
        .groupBy("group")
        .agg(min_key.alias("key"))
        .select("key")
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(xxhash64(col("row").cast("string")))
    )
    deduplicated = (
        wrap_row(docs, key=document_key())
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return unwrap_row(deduplicated.join(keys_to_keep.hint("merge"), "key", "semi"))


def fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    segments: int | None = None,
    cell_side: int = 256,
) -> DataFrame:
    """Map each distinct ``fingerprint`` that has a match to ``component``, its component's smallest fingerprint.

    The search is exact. Each fingerprint is indexed by its ``segments`` and probes every value in a
    small Hamming ball around each one; candidates are verified on all 64 bits. The segment count
    affects only performance, and by default is chosen from the number of fingerprints.
    """
    if segments is not None and segments < 2:
        raise ValueError("a fingerprint needs at least two segments")
    distinct = fingerprints.select(col("fingerprint").alias("member")).distinct()
    distinct, n_distinct = checkpoint_with_count(
        distinct.repartition(get_task_count(fingerprints.sparkSession), "member")
    )
    layout = _plan_segments(
        segments or _choose_segment_count(n_distinct, max_distance), max_distance
    )
    entries = distinct.select(
        "member", _probe_buckets([(start, width, 0) for start, width, _ in layout])
    )
    probes = distinct.select("member", _probe_buckets(layout))
    edges = by_cell(partition_into_cells(entries, probes, cell_side)).mapInArrow(
        partial(_link_fingerprints, max_distance), "a long, b long"
    )
    return checkpoint(connected_components(edges)).withColumnRenamed(
        "node", "fingerprint"
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each document's ``key``, ``fingerprint`` and ``group`` (the smallest fingerprint in its component)."""
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(document_key().alias("key"), "text")
    schema = texts.select("key", lit(None).cast("long").alias("fingerprint")).schema
    fingerprints = checkpoint(
        texts.mapInArrow(partial(_fingerprint_blocks, shingle_words), schema)
    )
    with_components = fingerprints.join(
        fingerprint_components(fingerprints, max_distance).hint("merge"),
        "fingerprint",
        "left",
    )
    return with_components.select(
        "key", "fingerprint", coalesce("component", "fingerprint").alias("group")
    )


def _plan_segments(n_segments: int, max_distance: int) -> list[tuple[int, int, int]]:
    """Return the start bit, width and search radius of each segment to search.

    The sum of ``radius + 1`` exceeds ``max_distance``, so every match is within at least one segment's radius.
    """
    bounds = [
        64 - 64 * (n_segments - index) // n_segments for index in range(n_segments + 1)
    ]
    radii = [
        (max_distance - index) // n_segments
        for index in range(min(n_segments, max_distance + 1))
    ]
    return [
        (start, stop - start, radius)
        for start, stop, radius in zip(bounds, bounds[1:], radii)
    ]


def _choose_segment_count(n_fingerprints: int, max_distance: int) -> int:
    """Choose the cheapest segment count: wide segments need more probes, narrow ones give more false positives."""

    def estimate_cost(n_segments: int) -> float:
        return sum(
            len(_hamming_ball_masks(width, radius))
            * (_COMPARISONS_PER_PROBE + n_fingerprints / 2**width)
            for _, width, radius in _plan_segments(n_segments, max_distance)
        )

    segments_for_radius_two = max(max_distance // 3 + 1, 2)
    segments_for_radius_one = max(max_distance // 2 + 1, 2)
    return min(
        range(segments_for_radius_two, segments_for_radius_one + 1), key=estimate_cost
    )


def _hamming_ball_masks(width: int, radius: int) -> list[int]:
    """Return all masks that flip at most ``radius`` of ``width`` bits."""
    return [
        sum(1 << bit for bit in bits)
        for size in range(radius + 1)
        for bits in combinations(range(width), size)
    ]


def _probe_buckets(layout: list[tuple[int, int, int]]) -> Column:
    """Emit a ``bucket`` per value in each segment's Hamming ball. In each pair, only the larger value probes the other."""

    def build_segment_probes(start: int, width: int, radius: int) -> Column:
        segment_key = shiftrightunsigned("member", start).bitwiseAND(
            (1 << width) - 1
        ) + (start << 32)
        masks = expr(
            f"array({', '.join(f'{mask}L' for mask in _hamming_ball_masks(width, radius))})"
        )
        return F.filter(
            transform(masks, lambda mask: segment_key.bitwiseXOR(mask)),
            lambda value: value <= segment_key,
        )

    return explode(
        concat(*[build_segment_probes(*segment) for segment in layout])
    ).alias("bucket")


def _fingerprint_blocks(shingle_words: int, batches: Batches) -> Batches:
    for block in rebatch_by_text_size(batches, _BLOCK_BYTES):
        fingerprints = _compute_fingerprints(
            Words.of(block["text"], lower=True), shingle_words
        )
        yield pa.record_batch({"key": block["key"], "fingerprint": fingerprints})


def _compute_fingerprints(words: Words, shingle_words: int) -> np.ndarray:
    n_texts = len(words.counts)
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indices = np.repeat(np.arange(n_texts), n_shingles)
    starts = concat_ranges(words.first[:-1], n_shingles)
    stops = np.minimum(starts + shingle_words, words.first[text_indices + 1])
    shingles = words.between(words.bounds[starts], words.bounds[stops] - 1)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(starts)
    )

    # Counting each byte's values per text takes eight passes over the hashes instead of 64.
    bit_counts = [
        np.bincount(text_indices * 256 + byte_values, minlength=n_texts * 256).reshape(
            n_texts, 256
        )
        @ _BITS_OF_BYTE
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def _link_fingerprints(max_distance: int, batches: Batches) -> Batches:
    for batch in rebatch_by_cell(batches):
        fingerprints = column_to_numpy(batch, "member").view(np.uint64)
        forest = SpanningForest(batch)
        for probe, entry in iter_candidate_pairs(batch, _PAIRS_PER_CHUNK):
            is_match = (
                np.bitwise_count(fingerprints[probe] ^ fingerprints[entry])
                <= max_distance
            )
            forest.link(probe[is_match], entry[is_match])
        yield pa.record_batch({"a": forest.members, "b": forest.roots()}).filter(
            forest.members != forest.roots()
        )
