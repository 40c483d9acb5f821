import logging
import re
from itertools import product

import numpy as np
import pytest

from bestiary.llm.curve_search import choose_curve_count, nearest_neighbours
from bestiary.llm.hilbert import hilbert_keys
from tests.llm.corpus import make_invalid_vectors, make_vectors_df
from tests.llm.frames import with_extra_columns
from tests.support import assert_same_rows


def compute_recall(
    results: list, vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Return recall@k, asserting that the ranks and scores of all returned neighbours are correct."""
    scores = vectors.astype(float) @ vectors.astype(float).T
    n_hits = 0
    np.fill_diagonal(scores, -np.inf)
    for query_id in query_ids:
        rows = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: (-row.score, row.vec_id),
        )
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert [row.score for row in rows] == pytest.approx(
            [scores[query_id, row.vec_id] for row in rows], rel=1e-12
        )
        n_hits += len(
            {row.vec_id for row in rows}.intersection(
                np.argsort(-scores[query_id])[:k].tolist()
            )
        )
    return n_hits / (k * len(query_ids))


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_point_in_unit_steps(n_axes, bits):
    points = np.array(list(product(range(2**bits), repeat=n_axes)))
    keys = hilbert_keys(points, bits)
    assert sorted(keys) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("kind", ["clustered", "shapeless", "uneven norms"])
def test_recall_generalises_beyond_trial_queries(spark, caplog, kind):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 32))
    if kind == "clustered":
        vectors = (
            rng.standard_normal((100, 32))[rng.integers(100, size=3000)] + 0.1 * vectors
        )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if kind == "uneven norms":
        vectors *= rng.lognormal(0, 0.5, (3000, 1))
    vectors = vectors.astype(np.float32)

    df = make_vectors_df(spark, list(enumerate(vectors)))
    with caplog.at_level(logging.INFO, "bestiary"):
        results = nearest_neighbours(
            df, df.filter("vec_id % 10 = 0"), 10, trial_queries=60
        ).collect()
    assert compute_recall(results, vectors, range(0, 3000, 10), 10) >= 0.93
    if kind == "clustered":
        assert int(re.search(r"windows reach (\d+)", caplog.text)[1]) < 30


def test_adds_curves_only_when_savings_exceed_shuffle_cost():
    window_radii = [400_000, 100_000, 30_000, 8000, 2000, 500, 480, 470]
    assert choose_curve_count(window_radii, n_items=1_000_000, n_queries=100) == 3
    assert choose_curve_count(window_radii, n_items=1_000_000, n_queries=1_000_000) == 6
    assert choose_curve_count(window_radii[:2], n_items=1_000_000, n_queries=100) == 2


def test_breaks_ties_by_smallest_id_among_many_duplicates(spark):
    other_vectors = np.random.default_rng(2).uniform(-0.4, 0.4, (600, 4))
    df = make_vectors_df(
        spark, [(n, other_vectors[n // 2] if n % 2 else [1.0] * 4) for n in range(1200)]
    )
    result_df = nearest_neighbours(df, df.filter("vec_id % 2 = 0"), 2)
    expected = {
        query: [vec_id for vec_id in (0, 2, 4) if vec_id != query][:2]
        for query in range(0, 1200, 2)
    }
    assert_same_rows(
        result_df,
        [
            (query, rank, vec_id, 4.0)
            for query in expected
            for rank, vec_id in enumerate(expected[query], 1)
        ],
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (1, [1.0, 0, 0]),
        (1, [1.0, 0, 0]),
        (2, [-2.0, 1, 0]),
        (3, [0.0, 1, 0]),
        (3, [3.0, 0, 0]),
    ]
    rows.append((None, [9.0, 9, 9]))
    df = make_vectors_df(
        spark, rows + list(enumerate(make_invalid_vectors(3), 10)), "double"
    )
    df = with_extra_columns(df, "vector", "member", "score", "rank")
    result_df = nearest_neighbours(df, df.filter("vec_id NOT IN (2, 3)"), 20)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert_same_rows(result_df, [(1, 1, 3, 3.0), (1, 2, 2, -2.0)])


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0, 2.0])]], ids=["no rows", "only the query"]
)
def test_returns_no_rows_without_candidates(spark, rows):
    df = make_vectors_df(spark, rows)
    assert nearest_neighbours(df, df, 5).count() == 0
