"""Near-duplicate detection for embeddings using cross-polytope LSH, with every candidate pair verified."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    posexplode,
    zeroifnull,
)

from bestiary.llm.arrays import Batches, column_to_matrix, column_to_numpy
from bestiary.llm.cells import (
    SpanningForest,
    by_cell,
    partition_into_cells,
    iter_candidate_pairs,
    rebatch_by_cell,
)
from bestiary.llm.cliques import find_cliques, count_clique_links, split_clique_buckets
from bestiary.llm.cross_polytope import CrossPolytope, probes_contain_bucket
from bestiary.llm.vectors import common_dimension, normalise_rows, usable_vectors
from bestiary.operators.components import connected_components
from bestiary.operators.joins import lookup, prefilter
from bestiary.settings import get_task_count
from bestiary.sources.scratch import (
    checkpoint,
    checkpoint_with_count,
    eager_shuffle_cleanup,
    staged,
)

_VALUES_PER_CHUNK = 2_000_000


def near_duplicate_vectors(
    embeddings: DataFrame,
    *,
    threshold: float = 0.95,
    miss_rate: float = 1e-4,
    n_probes: int = 4,
    cell_side: int = 256,
    dense_bucket_size: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    The input needs ``vec_id`` and ``embedding`` columns. Two rows are linked if they collide in a bucket
    and their cosine similarity, in double precision, is at least ``threshold``. The false negative rate
    is about ``miss_rate`` at the threshold and far lower for more similar pairs. ``n_links`` counts the
    other rows linked directly. ``component_id`` is the smallest id in the connected component, and the
    row with that id is marked as kept.

    Identical vectors are hashed once and weighted by their count. In buckets with at least
    ``dense_bucket_size`` vectors, those close enough to their centre are verified against it, which
    proves they form a clique without pairwise comparisons. Every other pair is counted only at its first
    collision, so links are aggregated within tasks and the full edge list is never materialised.

    A row has no links and is kept if its id is null, or its vector is null, zero, has a null or non-finite
    component or does not have the most common dimension. Duplicate rows each get a result and are
    linked to each other. Other columns are ignored, and empty input returns no rows.
    """
    dimension = common_dimension(embeddings)
    rows = usable_vectors(embeddings, dimension)
    unique_vectors = (
        rows.dropna()
        .groupBy("vector")
        .agg(count("*").alias("n_copies"), F.min("vec_id").alias("first_id"))
    )
    unique_vectors = unique_vectors.repartition(
        get_task_count(embeddings.sparkSession), "first_id"
    )
    with eager_shuffle_cleanup(embeddings.sparkSession):
        unique_vectors, n_unique = checkpoint_with_count(
            unique_vectors.withColumn("member", monotonically_increasing_id())
        )
        hash_family = CrossPolytope.design(
            dimension, n_unique, threshold, miss_rate, n_probes, seed
        )
        duplicates = _linked_vectors(
            unique_vectors,
            _verified_links(
                unique_vectors, hash_family, threshold, cell_side, dense_bucket_size
            ),
        )

    labelled = lookup(rows.dropna(), duplicates, ["vector"], "left")
    labelled = labelled.unionByName(
        rows.filter("vec_id IS NULL OR vector IS NULL"), allowMissingColumns=True
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        coalesce("component_id", "vec_id").alias("component_id"),
    )
    return labelled.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _linked_vectors(unique_vectors: DataFrame, partial_links: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each ``vector`` that has a near or exact duplicate."""
    link_counts = partial_links.groupBy("member").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(
        partial_links.select(col("member").alias("a"), col("root").alias("b"))
    )
    linked = lookup(
        unique_vectors,
        link_counts.join(components.withColumnRenamed("node", "member"), "member"),
        ["member"],
        "left",
    )
    linked = linked.withColumn(
        "n_links", zeroifnull("n_links") + col("n_copies") - 1
    ).filter("n_links > 0")
    linked = checkpoint(linked.withColumn("component", coalesce("component", "member")))
    component_ids = linked.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup(linked, component_ids, ["component"]).select(
        "vector", "n_links", "component_id"
    )


def _verified_links(
    unique_vectors: DataFrame,
    hash_family: CrossPolytope,
    threshold: float,
    cell_side: int,
    dense_bucket_size: int,
) -> DataFrame:
    """Return partial ``n_links`` counts per ``member``, each with a ``root`` in the same connected component."""

    @arrow_udf("array<long>")
    def compute_bucket_keys(vectors: pa.Array) -> pa.Array:
        keys = hash_family.buckets(
            column_to_matrix(pa.table({"vector": vectors}), "vector")
        )
        return pa.FixedSizeListArray.from_arrays(keys.ravel(), keys[0].size).cast(
            pa.list_(pa.int64())
        )

    # The keys are larger than the vectors, so drop them early and recompute them for the few rows that need them.
    is_entry = col("visit") % hash_family.n_probes == 0
    with staged(
        unique_vectors.select("member", compute_bucket_keys("vector").alias("keys"))
    ) as hashed:
        probes = _filter_candidate_buckets(
            hashed.select("member", posexplode("keys").alias("visit", "bucket")),
            is_entry,
        )
    cliques = find_cliques(
        unique_vectors, probes.filter(is_entry), threshold, dense_bucket_size
    )
    probes_with_cliques = lookup(probes, cliques.drop("n_copies"), ["member"], "left")

    # Shuffle only the few vectors that belong to a candidate pair.
    cell_assignments = checkpoint(
        partition_into_cells(
            *split_clique_buckets(probes_with_cliques, is_entry), cell_side
        )
    )
    candidates = prefilter(
        unique_vectors.drop("first_id"), cell_assignments.select("member")
    ).withColumn("keys", compute_bucket_keys("vector"))
    cell_vectors = by_cell(cell_assignments.join(candidates.hint("merge"), "member"))
    verified = cell_vectors.mapInArrow(
        partial(_verify_candidates, hash_family.n_probes, threshold),
        "member long, n_links long, root long",
    )
    return checkpoint(verified.union(count_clique_links(cliques)))


def _filter_candidate_buckets(probes: DataFrame, is_entry: Column) -> DataFrame:
    """Keep probes of buckets that have an entry and at least one other probe. This eliminates most buckets."""
    counts = probes.groupBy("bucket").agg(
        count("*").alias("n_visits"), bool_or(is_entry).alias("has_entry")
    )
    return checkpoint(
        lookup(
            probes,
            counts.filter("has_entry AND n_visits > 1").select("bucket"),
            ["bucket"],
            "semi",
        )
    )


def _verify_candidates(n_probes: int, threshold: float, batches: Batches) -> Batches:
    for batch in rebatch_by_cell(batches):
        vectors = normalise_rows(column_to_matrix(batch, "vector"))
        n_copies = column_to_numpy(batch, "n_copies")
        keys = (
            column_to_matrix(batch, "keys")
            .reshape(batch.num_rows, -1, n_probes)
            .swapaxes(0, 1)
            .copy()
        )
        tables = column_to_numpy(batch, "visit") // n_probes
        forest = SpanningForest(batch)
        n_links = np.zeros(len(forest.members), np.int64)
        for pairs in iter_candidate_pairs(
            batch, max(_VALUES_PER_CHUNK // vectors.shape[1], 1)
        ):
            probe, entry = _deduplicate_pairs(*pairs, keys, tables, forest.node_of_row)
            is_similar = (
                np.einsum("ij,ij->i", vectors[probe], vectors[entry]) >= threshold
            )
            probe = probe[is_similar]
            entry = entry[is_similar]
            forest.link(probe, entry)
            np.add.at(n_links, forest.node_of_row[probe], n_copies[entry])
            np.add.at(n_links, forest.node_of_row[entry], n_copies[probe])
        partial_links = pa.record_batch(
            {"member": forest.members, "n_links": n_links, "root": forest.roots()}
        )
        yield partial_links.filter(n_links > 0)


def _deduplicate_pairs(
    probe: np.ndarray,
    entry: np.ndarray,
    keys: np.ndarray,
    tables: np.ndarray,
    members: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that collided in an earlier hash table. For mutual probes, keep only the smaller member's probe."""
    for table, table_keys in enumerate(keys[: tables[probe].max(initial=0)]):
        collided = probes_contain_bucket(
            table_keys[probe], table_keys[entry, 0]
        ) | probes_contain_bucket(table_keys[entry], table_keys[probe, 0])
        is_new = ~collided | (tables[probe] <= table)
        probe, entry = probe[is_new], entry[is_new]
    is_mutual = probes_contain_bucket(
        keys[tables[probe], entry], keys[tables[probe], probe, 0]
    )
    keep_mask = ~is_mutual | (members[probe] < members[entry])
    return probe[keep_mask], entry[keep_mask]
