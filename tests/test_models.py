"""Tests for the models against exact solutions and held-out data."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from bestiary.analytics import queries
from bestiary.analytics.creatures import get_move_sets
from bestiary.analytics.models import (
    cluster_stat_profiles,
    impute_base_experience,
    predict_primary_type,
)
from bestiary.analytics.suggestions import suggest_moves
from bestiary.sources.lake import TYPED_TABLE, Lake
from tests import brute_force
from tests.support import (
    assert_same_rows,
    creature,
    link,
    read_table_rows,
    collect_sorted_tuples,
)


def test_base_experience_model_matches_least_squares_fit(spark, sample_dir):
    typed_rows = read_table_rows(sample_dir, TYPED_TABLE)
    stats = brute_force.stats_by_id(typed_rows)
    labels = {}
    for row in typed_rows:
        if row["id"] in stats and row["base_experience"] is not None:
            labels[row["id"]] = max(row["base_experience"], labels.get(row["id"], 0))
    weights = np.linalg.lstsq(
        [[1, *stats[key]] for key in labels], list(labels.values())
    )[0]
    fitted = {key: float(weights @ [1, *values]) for key, values in stats.items()}
    expected = [
        (key, labels.get(key), value, float(labels.get(key, value)))
        for key, value in fitted.items()
    ]
    assert len(labels) < len(stats)
    assert_same_rows(queries.base_experience_model(spark, sample_dir), expected)


def test_imputation_is_numerically_stable_for_large_stats(lake_of):
    rng = Random(1)
    stats = [[2**31 - 1 - rng.randrange(1000) for _ in range(6)] for _ in range(20)]
    rows = [
        creature(n, x, base_experience=x[0] - x[1] + 5 if n else None)
        for n, x in enumerate(stats)
    ]
    imputed = impute_base_experience(lake_of(typed_creatures=rows * 2).creatures())
    assert_same_rows(
        imputed.select("id", "filled_value"),
        [(n, x[0] - x[1] + 5.0) for n, x in enumerate(stats)],
    )


@pytest.mark.parametrize("n_known", [0, 5, 20])
def test_imputation_predicts_null_when_fit_is_rank_deficient(lake_of, n_known):
    rng = Random(2)
    stats = [[rng.randrange(100) for _ in range(5)] for _ in range(21)]
    rows = [
        creature(n, [*x, sum(x)], base_experience=n if n < n_known else None)
        for n, x in enumerate(stats)
    ]
    imputed = impute_base_experience(lake_of(typed_creatures=rows).creatures())
    assert_same_rows(
        imputed,
        [
            (row["id"], row["base_experience"], None, row["base_experience"])
            for row in rows
        ],
    )


def test_classifier_beats_majority_baseline_on_holdout_without_label_leakage(
    spark, sample_dir
):
    predictions = queries.primary_type_classifier(spark, sample_dir).collect()
    assert all(
        row.is_training == (row.actual_type is not None and row.id % 5 != 0)
        for row in predictions
    )
    held_out = [row for row in predictions if row.actual_type and not row.is_training]
    n_correct = sum(row.predicted_type == row.actual_type for row in held_out)
    assert n_correct - max(
        Counter(row.actual_type for row in held_out).values()
    ) > 0.4 * len(held_out)

    masked = (
        Lake(spark, sample_dir)
        .creatures()
        .withColumn("types", expr("if(id % 5 != 0, types, null)"))
    )
    expected = [(row.id, row.predicted_type) for row in predictions]
    assert_same_rows(
        predict_primary_type(masked).select("id", "predicted_type"), expected
    )


@pytest.mark.parametrize(("labelled_id", "predicted"), [(-1, "only"), (-5, None)])
def test_classifier_handles_one_or_zero_training_labels(
    lake_of, labelled_id, predicted
):
    labelled = creature(labelled_id, types=[None, {"slot": 1, "type": link("only")}])
    rows = [labelled, creature(2, moves=[None]), {"id": 3}, {}]
    predictions = predict_primary_type(lake_of(typed_creatures=rows).creatures())
    assert_same_rows(
        predictions.select("id", "predicted_type"),
        [(key, predicted) for key in (labelled_id, 2, 3)],
    )


def test_archetype_clusters_are_compact_and_converged(spark, sample_dir):
    stats = brute_force.stats_by_id(read_table_rows(sample_dir, TYPED_TABLE))
    ids, clusters, distances = map(
        np.array,
        zip(*collect_sorted_tuples(queries.stat_archetypes(spark, sample_dir))),
    )
    assert sorted(ids) == sorted(stats) and set(clusters) == set(range(6))
    profiles = np.array([np.divide(stats[key], sum(stats[key])) for key in ids])
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(6)]
    )
    centroid_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert distances == pytest.approx(centroid_distances[np.arange(len(ids)), clusters])
    assert (centroid_distances.argmin(axis=1) == clusters).mean() >= 0.98
    assert distances.sum() <= ((profiles - profiles.mean(axis=0)) ** 2).sum() / 2


@pytest.mark.parametrize("n_shapes", [0, 1, 6])
def test_up_to_k_profiles_get_one_cluster_each_regardless_of_scale(lake_of, n_shapes):
    profiles = [
        [100_000 + (stat_index == profile_id) for stat_index in range(6)]
        for profile_id in range(n_shapes)
    ]
    cluster_sizes = [300, 1, 1, 2, 1, 1]
    rows = [
        creature(1000 * profile_id + scale, [scale * value for value in profile])
        for profile_id, profile in enumerate(profiles)
        for scale in range(1, cluster_sizes[profile_id] + 1)
    ]
    invalid_rows = [
        creature(-1, [0] * 6),
        creature(-2, [-9, 1, 1, 1, 1, 1]),
        creature(-3, [1] * 5),
    ]
    result = collect_sorted_tuples(
        cluster_stat_profiles(lake_of(typed_creatures=rows + invalid_rows).creatures())
    )
    assert sorted(key for key, _, _ in result) == [row["id"] for row in rows]
    assert len({(key // 1000, cluster) for key, cluster, _ in result}) == n_shapes
    assert {cluster for _, cluster, _ in result} == set(range(n_shapes))
    assert all(distance < 1e-20 for _, _, distance in result)


def test_approx_nearest_by_stats_is_exact_on_small_data(any_lake):
    stats = brute_force.stats_by_id(read_table_rows(any_lake.folder, TYPED_TABLE))
    expected = []
    for key, vector in stats.items():
        distances = sorted(
            sum((a - b) ** 2 for a, b in zip(vector, other)) for other in stats.values()
        )
        expected += [(key, rank, float(distances[rank])) for rank in range(1, 6)]
    assert_same_rows(
        queries.approx_nearest_by_stats(any_lake.spark, any_lake.folder).drop(
            "neighbour_id"
        ),
        expected,
    )


def test_suggestions_beat_popularity_baseline_on_held_out_moves(
    spark, sample_dir, lake_of
):
    rng = Random(3)
    move_sets = dict(
        collect_sorted_tuples(
            get_move_sets(
                Lake(spark, sample_dir.replace("sf0.01", "sf0.1")).creatures()
            )
        )
    )
    held_out = {
        key: rng.choice(moves)
        for key, moves in move_sets.items()
        if len(moves) > 1 and rng.random() < 0.2
    }
    train_sets = {
        key: set(moves) - {held_out.get(key)} for key, moves in move_sets.items()
    }
    lake = lake_of(
        typed_creatures=[
            creature(key, moves=moves) for key, moves in train_sets.items()
        ]
    )

    suggested = defaultdict(list)
    for row in queries.missing_move_suggestions(spark, lake.folder).collect():
        suggested[row.id].append(row.move_name)
    assert all(len(set(suggested[key]) - train_sets[key]) == 5 for key in held_out)
    popular = [
        move
        for move, _ in Counter(
            move for moves in train_sets.values() for move in moves
        ).most_common()
    ]
    baseline_hits = sum(
        move in [m for m in popular if m not in train_sets[key]][:5]
        for key, move in held_out.items()
    )
    assert (
        sum(move in suggested[key] for key, move in held_out.items())
        > 1.3 * baseline_hits
    )


def test_suggestions_match_brute_force_scoring(any_lake):
    move_sets = {
        key: moves
        for key, moves in collect_sorted_tuples(get_move_sets(any_lake.creatures()))
        if moves
    }
    cooccurrence = defaultdict(Counter)
    for moves in move_sets.values():
        for move in moves:
            cooccurrence[move].update(moves)

    def get_top_n(scores, n):
        return sorted(scores.items(), key=lambda item: (-item[1], item[0]))[:n]

    weights = {
        move: [
            (other, -(-n * 10**6 // (counts[move] + 5)))
            for other, n in counts.items()
            if other != move
        ]
        for move, counts in cooccurrence.items()
    }
    expected = []
    for key, moves in move_sets.items():
        scores = sum(
            (
                Counter({name: n for name, n in weights[move] if name not in moves})
                for move in moves
            ),
            Counter(),
        )
        ranked = enumerate(get_top_n(scores, 5), 1)
        expected += [
            (key, rank, name, n / len(moves) / 10**6) for rank, (name, n) in ranked
        ]
    suggested = collect_sorted_tuples(suggest_moves(any_lake.creatures()))
    assert_same_rows([row for row in suggested if row[0] in move_sets], expected)


def test_suggests_low_cooccurrence_moves_when_creature_has_all_top_candidates(lake_of):
    common = [f"common-{n}" for n in range(100)]
    rows = [
        creature(1, moves=common),
        creature(2, moves=common),
        creature(3, moves=[*common, "rare", "arcane"]),
    ]
    expected_moves = [(1, "arcane", 1 / 8), (2, "rare", 1 / 8)]
    suggested = suggest_moves(lake_of(typed_creatures=rows).creatures())
    assert_same_rows(
        suggested,
        [(key, *suggestion) for key in (1, 2) for suggestion in expected_moves],
    )


def test_suggests_most_popular_moves_for_creature_without_moves(lake_of):
    rows = [
        creature(1, moves="abc"),
        creature(2, moves="cd"),
        creature(3),
        creature(4, moves=[None]),
    ]
    suggested = suggest_moves(lake_of(typed_creatures=rows).creatures(), k=2).filter(
        "id > 2"
    )
    assert_same_rows(
        suggested,
        [
            (key, *suggestion)
            for key in (3, 4)
            for suggestion in [(1, "c", 1.0), (2, "a", 0.5)]
        ],
    )
