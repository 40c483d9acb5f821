"""Detect dense clusters of near-duplicates with one comparison per vector instead of one per pair.

Vectors within half the threshold angle of a centroid are within the full angle of each other, so
they form a clique. Its members need no pairwise comparison, but are still compared with non-members.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    isnull,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from bestiary.functions.nested import let
from bestiary.llm.vectors import norm
from bestiary.operators.joins import lookup
from bestiary.sources.scratch import checkpoint

# Far larger than the floating-point error of a cosine, so rounding cannot add a pair to a clique.
_MARGIN = 1e-9


def find_cliques(
    vectors: DataFrame, entries: DataFrame, threshold: float, min_bucket_size: int
) -> DataFrame:
    """Return ``member``, ``n_copies`` and ``clique`` for vectors that match all others in their clique.

    The ``entries`` in buckets of at least ``min_bucket_size`` are grouped by the smallest member they
    share such a bucket with. Each group's centroid is its mean direction.
    """
    bucket_cliques = entries.groupBy("bucket").agg(
        when(count("*") >= min_bucket_size, F.min("member")).alias("clique")
    )
    assignments = (
        lookup(entries, bucket_cliques.dropna(), ["bucket"])
        .groupBy("member")
        .agg(F.min("clique").alias("clique"))
    )
    direction = let(
        norm("vector"),
        lambda magnitude: transform("vector", lambda component: component / magnitude),
    )
    candidates = lookup(vectors, assignments, ["member"]).select(
        "member", "n_copies", "clique", direction.alias("direction")
    )
    candidates = checkpoint(candidates)

    norm_product = sqrt(_dot("direction", "direction") * _dot("centre", "centre"))
    is_near_centroid = (
        try_divide(_dot("direction", "centre"), norm_product)
        >= math.sqrt((1 + threshold) / 2) + _MARGIN
    )
    clique_members = lookup(
        candidates, _compute_centroids(candidates), ["clique"]
    ).filter(is_near_centroid)
    return checkpoint(clique_members.select("member", "n_copies", "clique"))


def count_clique_links(cliques: DataFrame) -> DataFrame:
    """Return each ``member`` with its ``n_links`` to the rest of its clique and the clique's smallest member as ``root``."""
    totals = cliques.groupBy("clique").agg(
        F.sum("n_copies").alias("n_rows"), F.min("member").alias("root")
    )
    n_links = col("n_rows") - col("n_copies")
    return lookup(cliques, totals, ["clique"]).select(
        "member", n_links.alias("n_links"), "root"
    )


def split_clique_buckets(
    bucket_probes: DataFrame, is_entry: Column
) -> tuple[DataFrame, DataFrame]:
    """Return entries and probes with the same candidate pairs as ``bucket_probes``, minus those within a ``clique``.

    A clique's entries move from each ``bucket`` to a sub-bucket that only non-members probe.
    """
    entries = bucket_probes.filter(is_entry)
    sub_buckets = (
        entries.select("bucket", col("clique").alias("owner")).dropna().distinct()
    )
    non_member_probes = lookup(bucket_probes, sub_buckets, ["bucket"]).filter(
        ~col("owner").eqNullSafe(col("clique"))
    )
    probes = bucket_probes.unionByName(
        non_member_probes.withColumn("bucket", xxhash64("bucket", "owner")).drop(
            "owner"
        )
    )
    entry_bucket = when(isnull("clique"), col("bucket")).otherwise(
        xxhash64("bucket", "clique")
    )
    return entries.withColumn("bucket", entry_bucket).drop("clique"), probes.drop(
        "clique"
    )


def _compute_centroids(candidates: DataFrame) -> DataFrame:
    components = candidates.select(
        "clique", posexplode("direction").alias("axis", "component")
    )
    sums = components.groupBy("clique", "axis").agg(F.sum("component").alias("total"))
    return sums.groupBy("clique").agg(
        sort_array(collect_list(struct("axis", "total")))["total"].alias("centre")
    )


def _dot(left: str, right: str) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )
