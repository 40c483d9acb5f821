from unittest.mock import patch

import numpy as np
import pytest

from bestiary.llm import embedding_dedup
from bestiary.llm.cells import by_cell
from bestiary.llm.cross_polytope import CrossPolytope, rotate
from bestiary.llm.embedding_dedup import near_duplicate_vectors
from bestiary.llm.vectors import normalise_rows
from bestiary.settings import BROADCAST_BYTES, ROWS_PER_SLICE, overridden
from tests.llm.corpus import (
    label_connected_components,
    make_invalid_vectors,
    make_vectors_df,
)
from tests.llm.frames import with_extra_columns
from tests.support import assert_same_rows


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalise_rows(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def deduplicate_by_brute_force(vectors: np.ndarray) -> list[tuple]:
    adjacency = normalise_rows(vectors) @ normalise_rows(vectors).T >= 0.95
    labels = label_connected_components(len(vectors), np.argwhere(adjacency).tolist())
    return [
        (n, int(adjacency[n].sum()) - 1, label, n == label)
        for n, label in enumerate(labels)
    ]


def test_rotation_matches_hadamard_for_one_round_and_preserves_angles():
    hadamard = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    assert np.allclose(rotate(np.eye(16), np.ones((1, 16))), hadamard)
    rotation = rotate(np.eye(16), np.random.default_rng(1).choice([-1.0, 1.0], (3, 16)))
    assert np.allclose(rotation @ rotation.T, np.eye(16))


@pytest.mark.parametrize("n_vectors", [1000, 10**9])
def test_multiprobe_lsh_meets_recall_at_threshold_with_fewer_tables(n_vectors):
    rng = np.random.default_rng(5)
    vectors = normalise_rows(rng.standard_normal((1000, 48)))
    multi_probe, single_probe = (
        CrossPolytope.design(48, n_vectors, 0.95, 0.01, n_probes, seed=0)
        for n_probes in (4, 1)
    )
    a = multi_probe.buckets(vectors)
    b = multi_probe.buckets(make_vectors_at_cosine(vectors, 0.95, rng))
    assert ((a == b[:, :, :1]) | (b == a[:, :, :1])).any(axis=(1, 2)).mean() > 0.975
    assert (a == np.roll(a, 1, axis=0)[:, :, :1]).any(axis=(1, 2)).mean() < 0.02
    assert 2 * len(multi_probe.signs) <= len(single_probe.signs)


@pytest.mark.parametrize("dimension", [3, 48])
def test_links_and_components_match_brute_force(spark, dimension):
    rng = np.random.default_rng(dimension)
    bases = normalise_rows(rng.standard_normal((60, dimension)))
    neighbours = make_vectors_at_cosine(bases, 0.9501, rng)
    cluster = make_vectors_at_cosine(np.repeat(bases[:1], 100, axis=0), 0.975, rng)
    parts = [
        bases,
        7 * neighbours,
        make_vectors_at_cosine(neighbours[:20], 0.96, rng),
        make_vectors_at_cosine(bases, 0.9499, rng),
    ]
    parts += [cluster, cluster[[0] * 9]]
    vectors = rng.permutation(np.vstack(parts)).astype(np.float32)

    result_df = near_duplicate_vectors(
        make_vectors_df(spark, list(enumerate(vectors))), miss_rate=1e-8, cell_side=16
    )
    assert_same_rows(result_df, deduplicate_by_brute_force(vectors))


def test_dense_clusters_keep_links_to_duplicates_border_points_and_other_clusters(
    spark,
):
    rng = np.random.default_rng(7)
    centre = normalise_rows(rng.standard_normal((1, 48)))
    nearby_centre = make_vectors_at_cosine(centre, 0.93, rng)
    cluster_specs = [
        (centre, 150, 0.998),
        (centre, 40, 0.9875),
        (centre, 40, 0.953),
        (nearby_centre, 60, 0.99),
    ]
    parts = [
        make_vectors_at_cosine(np.repeat(base, size, axis=0), cosine, rng)
        for base, size, cosine in cluster_specs
    ]
    vectors = rng.permutation(
        np.vstack(
            [*parts, parts[0][[0, 0, 1]], 1e200 * parts[0][:2], 1e-200 * parts[0][:2]]
        )
    )
    result_df = near_duplicate_vectors(
        make_vectors_df(spark, list(enumerate(vectors)), "double"), miss_rate=1e-8
    )
    assert_same_rows(result_df, deduplicate_by_brute_force(vectors))


def test_large_dense_cluster_avoids_pairwise_comparison(spark):
    rng = np.random.default_rng(8)
    bases = normalise_rows(rng.standard_normal((1001, 64)))
    vectors = np.vstack(
        [
            make_vectors_at_cosine(np.repeat(bases[:1], 500, axis=0), 0.995, rng),
            bases[1:],
        ]
    ).astype(np.float32)
    with patch.object(embedding_dedup, "by_cell", wraps=by_cell) as by_cell_spy:
        result_df = near_duplicate_vectors(
            make_vectors_df(spark, list(enumerate(vectors)))
        )
    assert_same_rows(
        result_df,
        [(n, 499, 0, n == 0) if n < 500 else (n, 0, n, True) for n in range(1500)],
    )

    cell_counts_df = (
        by_cell_spy.call_args.args[0]
        .groupBy("bucket", "cell")
        .pivot("is_probe", [False, True])
        .count()
        .fillna(0)
    )
    assert sum(
        n_entries * n_probes for _, _, n_entries, n_probes in cell_counts_df.collect()
    ) < 5 * len(vectors)


def test_handles_skewed_duplicates_and_clusters_without_broadcast(spark):
    rng = np.random.default_rng(9)
    bases = normalise_rows(rng.standard_normal((20, 48)))
    cluster = make_vectors_at_cosine(np.repeat(bases[:1], 40, axis=0), 0.987, rng)
    vectors = np.vstack([bases, cluster, cluster[[3] * 300]]).astype(np.float32)
    with overridden(spark, {BROADCAST_BYTES: 0, ROWS_PER_SLICE: 200}):
        result_df = near_duplicate_vectors(
            make_vectors_df(spark, list(enumerate(vectors))), miss_rate=1e-8
        )
        assert_same_rows(result_df, deduplicate_by_brute_force(vectors))


def test_invalid_rows_are_singletons_and_duplicate_rows_are_linked(spark):
    rows = [
        (1, [1e200, 0, 0]),
        (1, [1e200, 0, 0]),
        (2, [1e-200, 0, 0]),
        (3, [-1.0, 0, 0]),
        (None, [1e200, 0, 0]),
    ]
    invalid_rows = list(enumerate(make_invalid_vectors(3) * 2, 10))
    df = with_extra_columns(
        make_vectors_df(spark, rows + invalid_rows, "double"),
        "vector",
        "member",
        "n_links",
        "keys",
    )
    expected = [
        (1, 2, 1, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 0, 3, True),
        (None, 0, None, True),
    ]
    assert_same_rows(
        near_duplicate_vectors(df),
        expected + [(n, 0, n, True) for n, _ in invalid_rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(make_vectors_df(spark, [])).count() == 0


def test_bucket_keys_are_independent_of_batching():
    vectors = np.random.default_rng(7).standard_normal((1500, 48)).astype(np.float32)
    vectors[::2] = np.sign(vectors[::2])
    hash_family = CrossPolytope.design(
        48, len(vectors), threshold=0.95, miss_rate=1e-4, n_probes=4, seed=0
    )
    expected = hash_family.buckets(vectors)
    for batch_slice in (slice(0, 1), slice(3, 10), slice(1, None, 3)):
        assert (
            hash_family.buckets(vectors[batch_slice].copy()) == expected[batch_slice]
        ).all()
