"""Tests for the generic operators against brute-force results, covering the default and hot-key code paths."""

import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, spark_partition_id

from bestiary.operators import joins
from bestiary.operators.chains import follow_links
from bestiary.operators.components import connected_components
from bestiary.operators.copies import repeat_rows
from bestiary.operators.joins import fetch, lookup, match, prefilter
from bestiary.operators.neighbours import find_nearest_neighbours
from bestiary.operators.running import (
    with_preceding_max,
    with_row_numbers,
    with_running_sum,
)
from bestiary.operators.similar_sets import similar_sets
from bestiary.operators.skyline import skyline
from bestiary.settings import BROADCAST_BYTES, FILTER_WORDS, ROWS_PER_SLICE, overridden
from tests.support import assert_same_rows, collect_sorted_tuples

SKEWED_ROWS = (
    [("hot", 0)] * 20
    + [("hot", n) for n in range(10)]
    + [(None, 1)] * 9
    + [("a", 1), ("b", 2), ("b", None)]
)


@pytest.fixture
def shuffling_spark(spark):
    """Return a session with broadcast joins and partition coalescing disabled, to mimic plans for large tables."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_SLICE, "50")
    session.conf.set(BROADCAST_BYTES, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def get_largest_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_equals_builtin_join(either_spark, how):
    df = either_spark.createDataFrame(SKEWED_ROWS, "key string, value int")
    notes = [("hot", "x"), (None, "y"), ("a", None), ("c", "z")]
    lookup_table = either_spark.createDataFrame(notes, "key string, note string")
    assert_same_rows(
        lookup(df, lookup_table, ["key"], how), df.join(lookup_table, "key", how)
    )


@pytest.mark.parametrize("max_hot_keys", [1, joins.MAX_HOT_KEYS])
def test_match_equals_builtin_join_regardless_of_hot_key_limit(
    either_spark, monkeypatch, max_hot_keys
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", max_hot_keys)
    left = either_spark.createDataFrame(SKEWED_ROWS * 2, "key string, a int")
    right = either_spark.createDataFrame(SKEWED_ROWS[15:], "key string, b int")
    assert_same_rows(match(left, right, ["key"]), left.join(right, "key"))


@pytest.mark.parametrize(("n_wanted", "is_broadcast"), [(5, True), (50, False)])
def test_lookup_broadcasts_only_below_size_threshold(
    shuffling_spark, capsys, n_wanted, is_broadcast
):
    shuffling_spark.conf.set(BROADCAST_BYTES, "1000")
    df = shuffling_spark.range(100)
    lookup_table = shuffling_spark.range(n_wanted)
    joined = lookup(df, lookup_table, ["id"])
    joined.explain()
    assert ("BroadcastExchange" in capsys.readouterr().out) == is_broadcast
    assert joined.count() == n_wanted


@pytest.mark.parametrize(("n_words", "most_kept"), [(1, 20_000), (250, 1300)])
def test_prefilter_keeps_all_matches_and_limits_false_positives_until_saturated(
    spark, n_words, most_kept
):
    with overridden(spark, {FILTER_WORDS: n_words}):
        filtered = prefilter(spark.range(20_000), spark.range(1000))
    assert (
        filtered.filter("id < 1000").count() == 1000 and filtered.count() <= most_kept
    )


def test_prefilter_packs_many_keys_per_broadcast_row(spark, capsys):
    filtered = prefilter(spark.range(100_000), spark.range(32_000))
    assert filtered.columns == ["id"] and 32_000 <= len(filtered.collect()) < 32_300
    filtered.explain("formatted")
    assert (
        float(
            re.search(
                r"BroadcastQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
            )[1]
        )
        <= 1000
    )


def test_prefilter_returns_no_rows_for_empty_key_set(spark):
    assert prefilter(spark.range(100), spark.range(0)).count() == 0


@pytest.mark.parametrize("how", ["inner", "left"])
def test_fetch_equals_join_with_deduplicated_source(either_spark, how):
    df = either_spark.createDataFrame(SKEWED_ROWS, "key string, a int")
    source = either_spark.createDataFrame(
        [("hot", 1), ("b", 2), ("unwanted", 3), (None, 4)] * 3, "key string, b int"
    )
    assert_same_rows(
        fetch(df, source, "key", how), df.join(source.distinct(), "key", how)
    )


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        lookup(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


def test_single_hot_key_is_spread_across_partitions(shuffling_spark):
    skewed = shuffling_spark.range(0, 4000, numPartitions=40).selectExpr(
        "id div 4000 AS key", "id"
    )
    duplicates = shuffling_spark.range(0, 200, numPartitions=1).selectExpr(
        "id div 200 AS key"
    )
    single_row = shuffling_spark.range(1).selectExpr("id AS key", "4000 AS times")
    assert get_largest_partition_fraction(lookup(skewed, single_row, ["key"])) < 0.3
    assert get_largest_partition_fraction(match(duplicates, duplicates, ["key"])) < 0.3
    assert get_largest_partition_fraction(repeat_rows(single_row, "times")) < 0.3
    assert (
        get_largest_partition_fraction(
            with_running_sum(skewed, "id", "total", by=["key"], order=["id"]).filter(
                "total >= 0"
            )
        )
        < 0.3
    )


def test_match_partitioning_is_deterministic_regardless_of_input_order(shuffling_spark):
    def join_with_partition_ids(value_expr):
        df = shuffling_spark.range(200, numPartitions=1).selectExpr(
            "id div 200 AS key", f"{value_expr} AS value"
        )
        joined = match(
            df.toDF("key", "a"), df.filter("value < 20").toDF("key", "b"), ["key"]
        )
        return joined.withColumn("task", spark_partition_id())

    assert_same_rows(join_with_partition_ids("id"), join_with_partition_ids("199 - id"))


def test_repeat_rows_numbers_each_copy(either_spark):
    counts = [
        ("none", 0),
        ("null", None),
        ("one", 1),
        ("four", 4),
        ("five", 5),
        (None, 13),
    ]
    repeated = repeat_rows(
        either_spark.createDataFrame(counts, "name string, times long"), "times"
    )
    assert_same_rows(
        repeated,
        [(name, times, copy) for name, times in counts for copy in range(times or 0)],
    )


def test_running_aggregates_equal_builtin_window_functions(either_spark):
    rng = Random(3)
    rows = [
        (rng.choice(["hot"] * 4 + ["a", "z", None]), n, rng.randint(-9, 9))
        for n in range(120)
    ]
    df = either_spark.createDataFrame(
        rows, "key string, place int, value int"
    ).selectExpr("*", "if(value > 7, struct(place, value), null) AS rare")
    window = Window.partitionBy("key").orderBy("place")
    assert_same_rows(
        with_running_sum(df, "value", "total", by=["key"], order=["place"]),
        df.withColumn("total", F.sum("value").over(window)),
    )
    assert_same_rows(
        with_preceding_max(df, "rare", "before", by=["key"], order=["place"]),
        df.withColumn("before", lag(F.max("rare").over(window)).over(window)),
    )
    global_totals = with_running_sum(df, "value", "total", order=["place"]).select(
        "place", "total"
    )
    assert_same_rows(
        global_totals, list(enumerate(accumulate(value for _, _, value in rows)))
    )


def test_row_numbers_are_consecutive_across_partitions(shuffling_spark):
    df = shuffling_spark.range(0, 500, numPartitions=3).selectExpr(
        "id % 7 AS key", "id"
    )
    sorted_rows = sorted((number % 7, number) for number in range(500))
    numbered = with_row_numbers(df, "place", order=["key", "id"])
    assert_same_rows(
        numbered, [(*row, row_number) for row_number, row in enumerate(sorted_rows)]
    )
    assert get_largest_partition_fraction(numbered) < 0.3


def test_connected_components_on_path_star_and_cycle_graphs(either_spark):
    path = Random(5).sample(range(100, 160), 60)
    star = [(299, leaf) for leaf in range(200, 230)]
    cycle = [(1, 2), (2, 3), (3, 1), (2, 1)]
    edges = [*zip(path, path[1:]), *star, *cycle, (7, 7), (8, None)]
    expected = (
        [(n, 100) for n in path]
        + [(n, 200) for n in [*range(200, 230), 299]]
        + [(1, 1), (2, 1), (3, 1)]
    )
    assert_same_rows(
        connected_components(either_spark.createDataFrame(edges, "a long, b long")),
        expected,
    )


def test_follow_links_finds_terminal_nodes_and_detects_cycles(either_spark):
    rng = Random(7)
    graphs = {
        "chain": {60 * n: 60 * (n + 1) for n in range(70)}
        | {-60: 0, 10**17 + 1: None, 5: 10**17 + 1},
        "ring": {60 * n: 60 * ((n + 1) % 23) for n in range(30)},
        "random": {
            60 * n: rng.choice([None, 0, 60 * n, *[60 * rng.randrange(90)] * 9])
            for n in range(80)
        },
    }

    def traverse(links, node):
        for n_hops in range(len(links)):
            if links[node] not in links:
                return node, n_hops, False
            node = links[node]
        return None, None, True

    rows = [
        (graph, node, link)
        for graph, links in graphs.items()
        for node, link in links.items()
    ]
    result = follow_links(
        either_spark.createDataFrame(rows, "graph string, node long, link long")
    )
    assert_same_rows(
        result,
        [(graph, node, *traverse(graphs[graph], node)) for graph, node, _ in rows],
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1)])
def test_similar_sets_finds_all_pairs_across_set_sizes(spark, threshold):
    rng, sets = Random(11), []
    for size in [1, 2, 3, 4, 5, 8, 10, 15, 30, 34, 38, 48, 52, 100, 112, 200]:
        base = rng.sample(range(300), size)
        for _ in range(12):
            subset = rng.sample(base, size - rng.randint(0, size // 5))
            sets.append(
                {*subset, *rng.sample(range(300), rng.randint(0, 1 + size // 8))}
            )
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    assert any(
        intersection_size == threshold * union_size
        for _, _, intersection_size, union_size in expected
    )
    df = spark.createDataFrame(
        list(enumerate(map(list, sets))), "set_id long, items array<int>"
    )
    assert_same_rows(similar_sets(df, threshold), expected)


@pytest.mark.parametrize("size", [100, 300])
def test_candidate_pairs_scale_roughly_linearly_with_number_of_large_sets(
    spark, monkeypatch, size
):
    candidate_counts = []

    def join_and_count_candidates(left, right, keys):
        candidate_counts.append(
            left.groupBy(keys).count().selectExpr("sum(count * count)").first()[0]
        )
        return left.join(right, keys)

    monkeypatch.setattr(
        "bestiary.operators.similar_sets.match", join_and_count_candidates
    )
    items_expr = f"slice(sort_array(transform(sequence(1, 800), n -> struct(xxhash64(id, n), n))).n, 1, {size}) AS items"
    for n_sets in (1001, 4004):
        similar_sets(
            spark.range(n_sets).selectExpr("id AS set_id", items_expr), Fraction(4, 5)
        )
    assert candidate_counts[1] < 4.5 * candidate_counts[0]


@pytest.mark.parametrize("max_leaders", [8, 1000])
def test_skyline_is_exact_even_when_larger_than_max_leaders(spark, max_leaders):
    points = [point for point in product(range(6), repeat=3) if sum(point) <= 6] * 2
    points += [(2**31 - 1, -(2**31), 2**31 - 1), (2**31 - 1, -(2**31), 0), (-5, 9, -5)]
    expected = {
        p
        for p in points
        if not any(q != p and all(a >= b for a, b in zip(q, p)) for q in points)
    }
    df = spark.createDataFrame(points, "x int, y int, z int")
    assert_same_rows(skyline(df, ["x", "y", "z"], max_leaders), list(expected))


def test_nearest_neighbours_have_high_recall(spark):
    rng = np.random.default_rng(2)
    random_points = rng.integers(0, 200, (4000, 6))
    duplicate_points = np.full((2000, 6), 50)
    points = np.vstack(
        [random_points, duplicate_points, [[2**31 - 1] * 6, [-(2**31)] * 6]]
    )
    feature_cols = list("abcdef")
    df = spark.createDataFrame(
        [(n, *point) for n, point in enumerate(points.tolist())], ["id", *feature_cols]
    )
    result = sorted(collect_sorted_tuples(find_nearest_neighbours(df, feature_cols, 5)))
    assert [row[:2] for row in result] == list(product(range(len(points)), range(1, 6)))

    in_top_k = Counter()
    for point_id, point in enumerate(points):
        distances = ((points - point).astype(float) ** 2).sum(axis=1)
        neighbours = [
            (distance, other)
            for _, _, other, distance in result[5 * point_id : 5 * point_id + 5]
        ]
        assert neighbours == sorted(set(neighbours))
        assert all(
            other != point_id and distance == pytest.approx(distances[other], 1e-12)
            for distance, other in neighbours
        )
        in_top_k.update(
            distance <= np.partition(distances, 5)[5]
            for distance, _ in neighbours
            if point_id < len(random_points)
        )
    assert in_top_k[True] / in_top_k.total() > 0.95


@pytest.mark.parametrize("n_points", [0, 1, 3])
def test_nearest_neighbours_include_all_other_points_when_fewer_than_k(spark, n_points):
    result = find_nearest_neighbours(
        spark.range(n_points).selectExpr("id", "int(id) AS x"), ["x"], 5
    )
    expected = [
        (a, b, float((a - b) ** 2))
        for a, b in product(range(n_points), repeat=2)
        if a != b
    ]
    assert_same_rows(result.drop("place"), expected)
