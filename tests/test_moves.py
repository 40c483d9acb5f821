"""Tests for the move set analytics on inputs that could cause a combinatorial explosion."""

from itertools import combinations

from bestiary.analytics.moves import (
    compute_cooccurrence,
    assign_families,
    find_similar_creatures,
)
from tests.support import assert_same_rows, creature


def make_move_names(numbers):
    return [f"move-{number:06d}" for number in numbers]


def test_cooccurrence_counts_all_pairs_when_sets_span_multiple_stripes(lake_of):
    moves = make_move_names(range(150))
    rows = [creature(key, moves=moves) for key in range(3)] + [
        creature(3, moves=["other"])
    ]
    expected = [(*pair, 3, 3, 3, 4 / 3) for pair in combinations(moves, 2)]
    assert_same_rows(
        compute_cooccurrence(lake_of(typed_creatures=rows).creatures()), expected
    )


def test_cooccurrence_avoids_quadratic_cost_for_singleton_moves(lake_of):
    outlier = creature(0, moves=["a", "b", *make_move_names(range(100_000))])
    rows = [outlier, creature(1, moves="ab"), creature(2, moves="ab")]
    assert_same_rows(
        compute_cooccurrence(lake_of(typed_creatures=rows).creatures()),
        [("a", "b", 3, 3, 3, 1.0)],
    )


def test_family_includes_transitive_matches_and_many_duplicate_move_sets(lake_of):
    chain = [
        creature(step, moves=make_move_names(range(step, step + 9)))
        for step in range(12)
    ]
    duplicates = [
        creature(key, moves=make_move_names(range(11, 20)))
        for key in range(100, 20_100)
    ]
    singletons = [creature(-1, moves="abcd"), creature(-2, moves="abcd"), creature(-3)]
    result = assign_families(
        lake_of(typed_creatures=chain + duplicates + singletons).creatures()
    )
    expected = [(0, 20_012, 20_012), (-1, 1, 1), (-2, 1, 1), (-3, 1, 1)]
    assert_same_rows(result.groupBy("family_id", "family_size").count(), expected)


def test_identical_move_sets_pair_with_each_other_and_with_similar_sets(lake_of):
    rows = [
        creature(3, moves="abcdefgh"),
        creature(1, moves="hgfedcba"),
        creature(2, moves="abcdefghij"),
    ]
    rows.append(creature(4, moves="abcdefghxyz"))
    expected = [(1, 3, 8, 8), (1, 2, 8, 10), (2, 3, 8, 10)]
    assert_same_rows(
        find_similar_creatures(lake_of(typed_creatures=rows).creatures()), expected
    )
