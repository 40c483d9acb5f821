import random
from itertools import combinations

import pytest
import xxhash

from bestiary.llm.simhash import (
    drop_near_duplicates,
    fingerprint_components,
    near_duplicates,
)
from tests.llm.corpus import (
    lower_words_of,
    generate_text,
    label_connected_components,
    make_texts_df,
)
from tests.llm.frames import make_df, with_extra_columns
from tests.support import assert_same_rows


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def fingerprint(text: str | None) -> int:
    words = lower_words_of(text)
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def cluster_by_hamming_distance(
    fingerprints: list[int], max_distance: int
) -> list[int]:
    pairs = combinations(range(len(fingerprints)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return label_connected_components(len(fingerprints), edges)


def test_groups_match_all_pairs_comparison(spark):
    texts = [
        generate_text(seed, 300) + f" edition{edition}" * edition
        for seed in range(8)
        for edition in range(4)
    ]
    texts += [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "É two",
        "é two",
        "a b c d e",
        "a\tb  c\r\nd e ",
        generate_text(9, 150_000),
    ]
    fingerprints = [fingerprint(text) for text in texts]
    labels = cluster_by_hamming_distance(fingerprints, 4)
    assert len(set(labels)) < len(set(fingerprints))
    actual_df = near_duplicates(
        with_extra_columns(
            make_texts_df(spark, list(enumerate(texts))),
            "fingerprint",
            "member",
            "group",
        )
    )
    assert_same_rows(
        actual_df, list(zip(range(len(texts)), map(signed, fingerprints), labels))
    )


@pytest.mark.parametrize("segments", [2, 3, 5])
def test_components_match_brute_force_for_any_segment_count(spark, segments):
    rng, fingerprints = random.Random(segments), set()
    for _ in range(150):
        base = rng.getrandbits(64)
        fingerprints |= {
            base,
            base
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice([3, 4, 4, 5]))),
        }
    fingerprints |= {base ^ rng.getrandbits(12) for _ in range(60)}
    fingerprints = sorted(fingerprints, key=signed)
    labels = cluster_by_hamming_distance(fingerprints, 4)

    fingerprints_df = make_df(
        spark, [(signed(bits),) for bits in fingerprints], "fingerprint long"
    )
    actual_df = fingerprint_components(
        fingerprints_df, 4, segments=segments, cell_side=8
    )
    expected = [
        (signed(bits), signed(fingerprints[label]))
        for bits, label in zip(fingerprints, labels)
        if labels.count(label) > 1
    ]
    assert_same_rows(actual_df, expected)


def test_duplicate_rows_and_null_ids_each_get_a_result(spark):
    rows = [(5, "same"), (5, "same"), (None, "same"), (None, "alone"), (5, "different")]
    actual_df = near_duplicates(make_texts_df(spark, rows)).drop("fingerprint")
    assert_same_rows(actual_df, [(5, 5), (5, 5), (None, 5), (None, None), (5, 5)])


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (7, "Same"),
        (5, "same"),
        (5, "same"),
        (None, "same"),
        (None, "alone"),
        (5, "other"),
        (8, None),
        (9, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        with_extra_columns(make_texts_df(spark, rows), "copy")
    )
    expected_df = with_extra_columns(
        make_texts_df(spark, [(5, "same"), (None, "alone"), (5, "other"), (8, None)]),
        "copy",
    )
    assert deduplicated_df.columns == expected_df.columns
    assert_same_rows(deduplicated_df, expected_df)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(make_texts_df(spark, [])).count() == 0
