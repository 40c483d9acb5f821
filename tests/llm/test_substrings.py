import random

import numpy as np
import pytest

from bestiary.llm import substrings
from bestiary.llm.substrings import remove_repeated_passages
from tests.llm.corpus import generate_text, make_texts_df, words_of
from tests.llm.frames import with_extra_columns
from tests.support import assert_same_rows


def cut_by_brute_force(rows: list[tuple], width: int) -> list[tuple]:
    def sliding_windows(doc_id, words):
        starts = range(len(words) - width + 1) if doc_id is not None else []
        return [(start, tuple(words[start : start + width])) for start in starts]

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, window in sliding_windows(doc_id, words_of(text)):
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    results = []
    for doc_id, text in rows:
        words = words_of(text)
        duplicate_starts = [
            start
            for start, window in sliding_windows(doc_id, words)
            if min_doc_ids[window] < doc_id
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        results.append(
            (
                doc_id,
                [
                    word
                    for index, word in enumerate(words)
                    if index not in removed_indices
                ],
                len(words),
                len(removed_indices),
            )
        )
    return results


def assert_cut_matches_brute_force(spark, rows, width, **options):
    trimmed_rows = remove_repeated_passages(
        make_texts_df(spark, rows), window_words=width, **options
    ).collect()
    actual = [
        (row.doc_id, words_of(row.text), row.n_words, row.n_removed)
        for row in trimmed_rows
    ]
    assert_same_rows(actual, cut_by_brute_force(rows, width))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    boilerplate = generate_text(100, 30)
    shared_words = generate_text(101, 200).split()
    texts = []
    for seed in range(90):
        start = rng.randrange(180)
        shared_passage = " ".join(
            shared_words[start : start + rng.choice([12, 13, 14, 60])]
        )
        texts.append(
            f"{generate_text(seed, 20)}\n{boilerplate * (seed % 3 == 0)}  {generate_text(seed + 200, 5)} {shared_passage}"
        )
    texts += [
        None,
        "",
        "\t",
        "too short",
        "echo " * 300,
        "echo " * 20,
        f"{generate_text(300, 60_000)} {boilerplate}",
    ]
    ids = rng.sample(range(-50, 1000), len(texts))
    return [
        *zip(ids, texts),
        (ids[0], texts[0]),
        (ids[1], texts[2]),
        (None, texts[3]),
        (2000, texts[4]),
    ]


def test_passage_removal_matches_brute_force(spark, rows):
    assert_cut_matches_brute_force(spark, rows, 13)


def test_result_is_unaffected_by_small_blocks_skewed_minimisers_bucket_overflow_and_fan_out(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(substrings, "_BLOCK_BYTES", 1000)
    short_docs = [(doc_id, text) for doc_id, text in rows if len(text or "") < 5000]
    assert_cut_matches_brute_force(
        spark, short_docs + short_docs[:3] * 5, 13, bucket_bytes=600, fan_out=8
    )


def test_windows_are_compared_by_words_when_all_hashes_collide(
    spark, rows, monkeypatch
):
    def make_zero_hashes(hashes, width):
        return np.zeros(max(len(hashes) - width + 1, 0), np.uint64)

    monkeypatch.setattr(substrings, "sequence_hashes", make_zero_hashes)
    assert_cut_matches_brute_force(spark, rows[:40], 13)


@pytest.mark.parametrize("width", [1, 3])
def test_supports_window_shorter_than_minimiser(spark, rows, width):
    assert_cut_matches_brute_force(spark, rows[:20], width)


def test_preserves_remaining_whitespace_and_extra_columns(spark):
    rows = [
        (1, "a  b c\n"),
        (2, "  x\ty\na b\nc z\n"),
        (3, "w a b c"),
        (4, "a b c"),
        (5, None),
    ]
    trimmed_df = remove_repeated_passages(
        with_extra_columns(make_texts_df(spark, rows), "spans", "N_Words"),
        window_words=3,
    )
    assert trimmed_df.columns == [
        "doc_id",
        "text",
        "spans",
        "row",
        "key",
        "count",
        "a.b `c`",
        "n_words",
        "n_removed",
    ]
    expected = [(1, "a  b c\n"), (2, "  x\ty\nz\n"), (3, "w"), (4, ""), (5, None)]
    assert_same_rows(
        trimmed_df.select("doc_id", "text", "spans"),
        [(*row, "extra") for row in expected],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "short"), (2, "")]], ids=["no rows", "no windows"]
)
def test_removes_nothing_when_input_has_no_windows(spark, rows):
    assert_cut_matches_brute_force(spark, rows, 13)
