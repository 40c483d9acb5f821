import random
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from bestiary.llm.packing import best_fit, pack, pack_texts, training_costs
from tests.llm.corpus import generate_text, make_texts_df, words_of
from tests.llm.frames import make_df, with_extra_columns
from tests.support import assert_same_rows

COST_BY_CAPACITY = {8: 12, 16: 18, 32: 40}
ITEM_SCHEMA = "doc_id long, n_tokens long"


def pack_best_fit_by_brute_force(sizes: list[int]) -> tuple[list[int], list[int]]:
    capacities, loads, bins = [], [], []
    for item_index, size in enumerate(sizes):
        free_space = [
            (capacity - load, bin_index)
            for bin_index, (capacity, load) in enumerate(zip(capacities, loads))
        ]
        if max(free_space, default=(0,))[0] < size:
            candidates = [capacity for capacity in COST_BY_CAPACITY if capacity >= size]
            capacities.append(
                min(
                    candidates,
                    key=lambda capacity: COST_BY_CAPACITY[capacity]
                    / min(capacity, sum(sizes[item_index:])),
                )
            )
            loads.append(0)
            free_space = [(size, len(loads) - 1)]
        bins.append(min(entry for entry in free_space if entry[0] >= size)[1])
        loads[bins[-1]] += size
    return bins, [
        min(capacity for capacity in COST_BY_CAPACITY if capacity >= load)
        for load in loads
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 32), min_size=1, max_size=60))
def test_best_fit_matches_brute_force(sizes):
    sizes.sort(reverse=True)
    bins, _, capacities = best_fit(sizes, COST_BY_CAPACITY)
    assert (bins.tolist(), capacities.tolist()) == pack_best_fit_by_brute_force(sizes)


def test_best_fit_selects_cheapest_capacity_and_shrinks_bins_to_fit():
    bins, positions, capacities = best_fit([30, 9, 9, 9, 2], {10: 15, 16: 17, 32: 40})
    assert (bins.tolist(), positions.tolist()) == ([0, 1, 2, 3, 0], [0, 0, 0, 0, 30])
    assert capacities.tolist() == [32, 10, 10, 10]


def test_packs_every_token_once_with_little_padding(spark):
    rng = random.Random(1)
    costs = training_costs([128, 512, 2048])
    lengths = [
        (doc_id, int(rng.lognormvariate(5.5, 1.2)) + 1) for doc_id in range(3000)
    ]
    packed_df = pack(make_df(spark, lengths, ITEM_SCHEMA), costs, shard_pieces=700)
    expected = [
        (doc_id, start, min(n - start, 2048))
        for doc_id, n in lengths
        for start in range(0, n, 2048)
    ]
    assert_same_rows(packed_df.select("doc_id", "start", "n_tokens"), expected)

    loads, capacities = defaultdict(int), {}
    for row in packed_df.sort("position").collect():
        assert row.position == loads[row.sequence_id]
        assert row.capacity == capacities.setdefault(row.sequence_id, row.capacity)
        loads[row.sequence_id] += row.n_tokens
    assert all(
        capacities[sequence_id] == min(size for size in costs if size >= load)
        for sequence_id, load in loads.items()
    )
    assert sum(loads.values()) > 0.99 * sum(capacities.values())
    assert_same_rows(
        pack(make_df(spark, lengths[::-1], ITEM_SCHEMA), costs, shard_pieces=700),
        packed_df,
    )


def test_skips_invalid_token_counts_and_distributes_duplicates_across_shards(spark):
    rows = [(1, None), (2, 0), (3, -4), (None, 5), *[(4, 3)] * 100]
    packed_df = pack(
        with_extra_columns(make_df(spark, rows, ITEM_SCHEMA), "start", "shard", "item"),
        COST_BY_CAPACITY,
        shard_pieces=30,
    )
    assert_same_rows(packed_df.select("doc_id", "n_tokens"), rows[3:])
    assert (
        packed_df.selectExpr("count(DISTINCT shiftright(sequence_id, 32))").first()[0]
        == 4
    )


def test_packed_sequences_preserve_all_texts(spark):
    rows = [(n, generate_text(n, n)) for n in (1, 5, 31, 32, 33, 64, 5000)]
    rows += [(6, None), (7, ""), (None, "a\n b"), (5, "other"), rows[0]]
    sequences = pack_texts(
        with_extra_columns(make_texts_df(spark, rows), "words", "piece"),
        COST_BY_CAPACITY,
    ).collect()
    assert all(
        row.n_tokens == sum(piece.n_tokens for piece in row.pieces) <= row.capacity
        for row in sequences
    )
    assert all(
        row.doc_ids == [piece.doc_id for piece in row.pieces] for row in sequences
    )
    expected = [
        (doc_id, start, " ".join(words_of(text)[start : start + 32]))
        for doc_id, text in rows
        for start in range(0, len(words_of(text)) + 1, 32)
    ]
    assert_same_rows(
        [
            (piece.doc_id, piece.start, piece.text)
            for row in sequences
            for piece in row.pieces
        ],
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert pack(make_df(spark, [], ITEM_SCHEMA), COST_BY_CAPACITY).count() == 0
