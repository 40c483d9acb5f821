"""Exact Jaccard similarity join. Two filters prune candidate pairs without false negatives.

**Signatures.** Only sets that share a signature become candidates. Signatures must stay selective as
the number of sets (creatures) grows over a fixed vocabulary (moves), or the candidate count would
grow quadratically. The smaller set in a pair determines which signature scheme is used.

*Small sets* use prefix filtering (Wang, Li and Feng, SIGMOD 2012). Sort each set by ascending item
frequency. A set of n items has at most ``slack = n - ceil(threshold * n)`` items missing from a similar
set, so their first four shared items lie among its first ``slack + 4``. Each combination of four items
from that prefix is a signature. Sets whose minimum overlap is below four use that many items instead.

*Large sets* would have too many prefix signatures, so they use covering LSH (Pagh, "Locality-sensitive
hashing without false negatives", SODA 2016). Partition the vocabulary into enough parts that similar sets
differ by at most r items in some part. Assign each item a vector of r + 1 bits, and let each non-zero mask
select the items whose vector shares an odd number of set bits with it. For any r items, some mask selects
none of them. The items a mask selects in a part therefore form a signature. The radius r grows with the
number of large sets to keep false positives rare.

**Bitmaps** (Sandes, Teodoro and Melo, Information Systems 2020). Each item flips one bit in its set's
bitmap, so the Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
difference. This prunes nearly all false positives inside the join, before they are shuffled.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    count,
    count_if,
    explode,
    expr,
    sort_array,
    struct,
    xxhash64,
)

from bestiary.operators.joins import lookup, match
from bestiary.settings import get_task_count
from bestiary.sources.scratch import checkpoint, checkpoint_with_metrics

_MAX_WIDTH = 4
_MAX_SLACK = 6
_MIN_RADIUS = 4
_BITMAP_WORDS = [f"bits{index}" for index in range(4)]

# Part counts are rounded up to powers of this factor, so each set needs few vocabulary splits to cover its matches.
_PARTS_GROWTH_FACTOR = 1.125


def similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs of sets with a Jaccard similarity of at least ``threshold``.

    Expects materialized rows with a unique ``set_id`` and ``items``, a non-empty array of distinct values.
    Returns ``set_a`` < ``set_b``, ``n_shared`` (intersection size) and ``n_either`` (union size). The result is exact.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    numerator, denominator = threshold.as_integer_ratio()

    is_large = expr(_is_large_sql("size", threshold))
    summaries, metrics = checkpoint_with_metrics(
        _summarize_sets(sets), n_large=count_if(is_large)
    )
    signatures = _build_prefix_signatures(summaries, threshold)
    if metrics["n_large"]:
        radius = max(math.ceil(math.log10(metrics["n_large"])) + 1, _MIN_RADIUS)
        large_sets = summaries.filter(is_large).repartition(
            get_task_count(sets.sparkSession), "set_id"
        )
        signatures = signatures.unionByName(
            _build_covering_signatures(large_sets, threshold, radius)
        )

    candidates = _find_candidate_pairs(checkpoint(signatures), threshold)
    for side in "ab":
        candidates = candidates.join(
            sets.select("set_id", "items").toDF(f"set_{side}", side), f"set_{side}"
        )
    overlaps = candidates.selectExpr(
        "set_a",
        "set_b",
        "size(array_intersect(a, b)) AS n_shared",
        "size(a) + size(b) - size(array_intersect(a, b)) AS n_either",
    )
    return overlaps.filter(f"n_shared * {denominator}L >= n_either * {numerator}L")


def _summarize_sets(sets: DataFrame) -> DataFrame:
    """Compute ``tokens`` (item hashes by ascending frequency), ``size`` and the bitmap for each ``set_id``."""
    set_tokens = sets.select("set_id", explode("items").alias("item")).select(
        "set_id", xxhash64("item").alias("token")
    )
    with_frequencies = lookup(
        set_tokens, set_tokens.groupBy("token").count(), ["token"]
    )
    # A token's lowest six bits select the bit within a word, and the remaining bits select the word.
    bitmap_words = [
        expr(
            f"bit_xor(if(pmod(token >> 6, {len(_BITMAP_WORDS)}) = {index}, 1L << int(token & 63), 0L)) AS {word}"
        )
        for index, word in enumerate(_BITMAP_WORDS)
    ]
    tokens = sort_array(collect_list(struct("count", "token")))["token"].alias("tokens")
    return with_frequencies.groupBy("set_id").agg(
        tokens, count("*").cast("int").alias("size"), *bitmap_words
    )


def _min_overlap_sql(size: str, threshold: Fraction) -> str:
    numerator, denominator = threshold.as_integer_ratio()
    return f"int(({size} * {numerator}L + {denominator - 1}) div {denominator})"


def _is_large_sql(size: str, threshold: Fraction) -> str:
    return f"({size} - {_min_overlap_sql(size, threshold)} > {_MAX_SLACK})"


def _explode_over_smaller_sizes_sql(value_sql: str, threshold: Fraction) -> str:
    """Build SQL that explodes distinct non-null ``value_sql`` results over matching set sizes ``n <= size``."""
    sizes = f"sequence({_min_overlap_sql('size', threshold)}, size)"
    return (
        f"explode(array_distinct(array_compact(transform({sizes}, n -> {value_sql}))))"
    )


def _build_prefix_signatures(summaries: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each prefix ``signature`` with its ``set``, ``size``, bitmap and ``reach`` (overlap upper bound)."""
    width = f"if({_is_large_sql('n', threshold)}, null, least({_min_overlap_sql('n', threshold)}, {_MAX_WIDTH}))"
    signatures = summaries.selectExpr(
        "*",
        f"size - {_min_overlap_sql('size', threshold)} AS slack",
        f"{_explode_over_smaller_sizes_sql(width, threshold)} AS width",
        "0L AS signature",
        "-1 AS position",
    )
    # Each step extends every incomplete signature with one item from a later position.
    for step in range(_MAX_WIDTH):
        next_positions = f"if({step} < width, sequence(position + 1, slack + {step}), array(position))"
        next_signature = (
            f"if({step} < width, xxhash64(signature, tokens[position]), signature)"
        )
        signatures = signatures.withColumn("position", explode(expr(next_positions)))
        signatures = signatures.withColumn("signature", expr(next_signature))
    max_overlap = "size - (position + 1 - width) AS reach"
    return signatures.selectExpr(
        "signature", "set_id AS set", "size", *_BITMAP_WORDS, max_overlap
    )


def _build_covering_signatures(
    summaries: DataFrame, threshold: Fraction, radius: int
) -> DataFrame:
    """Build one signature per large set, vocabulary split, part and mask, in the same schema as prefix signatures."""
    numerator, denominator = threshold.as_integer_ratio()
    min_parts = (
        f"((n * {denominator - numerator}L div {numerator}) div {radius + 1} + 1)"
    )
    rounded = f"int(ceil(pow({_PARTS_GROWTH_FACTOR}D, ceil(log({_PARTS_GROWTH_FACTOR}D, {min_parts})))))"
    n_parts = _explode_over_smaller_sizes_sql(
        f"if({_is_large_sql('n', threshold)}, {rounded}, null)", threshold
    )
    splits = summaries.selectExpr("*", f"{n_parts} AS n_parts")

    by_part = "transform(sequence(0, n_parts - 1), part -> filter(tokens, token -> pmod(token >> 32, n_parts) = part))"
    parts = splits.selectExpr("*", f"posexplode({by_part}) AS (part, members)")
    n_masks = 2 ** (radius + 1) - 1
    masks = parts.selectExpr("*", f"explode(sequence(1, {n_masks})) AS mask")
    is_selected = f"bit_count((pmod(token, {n_masks}) + 1) & mask) % 2 = 1"
    selected_xor = f"aggregate(members, 0L, (so_far, token) -> if({is_selected}, so_far ^ token, so_far))"
    signature = f"xxhash64(n_parts, part, mask, {selected_xor}) AS signature"
    return masks.selectExpr(
        signature, "set_id AS set", "size", *_BITMAP_WORDS, "size AS reach"
    )


def _find_candidate_pairs(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct pairs that share a signature and pass the positional and bitmap filters."""
    numerator, denominator = threshold.as_integer_ratio()
    a, b = (
        signatures.toDF(
            "signature", *[f"{name}_{side}" for name in signatures.columns[1:]]
        )
        for side in "ab"
    )
    hamming_distance = " + ".join(
        f"bit_count({word}_a ^ {word}_b)" for word in _BITMAP_WORDS
    )
    max_overlap = (
        f"least(reach_a, reach_b, (size_a + size_b - ({hamming_distance})) div 2)"
    )
    is_candidate = f"set_a < set_b AND {max_overlap} * {numerator + denominator}L >= (size_a + size_b) * {numerator}L"
    return (
        match(a, b, ["signature"])
        .filter(is_candidate)
        .select("set_a", "set_b")
        .distinct()
    )
