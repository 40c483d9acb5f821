import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from bestiary.llm import ngram_model
from bestiary.llm.interpolation import fit_weights, maximise_likelihood
from bestiary.llm.ngram_model import score_texts
from bestiary.llm.parcels import ShuffleRouter
from tests.llm.corpus import lower_words_of, make_texts_df
from tests.llm.frames import with_extra_columns
from tests.support import assert_same_rows

START, END = object(), object()


def chain(seed: int, n_words: int) -> str:
    """Generate text from a second-order Markov chain in which the previous two words usually determine the next."""
    rng = random.Random(seed)
    word_ids = [rng.randrange(12), rng.randrange(12)]
    while len(word_ids) < n_words:
        word_ids.append(
            (word_ids[-1] + 5 * word_ids[-2] + 1) % 12
            if rng.random() < 0.8
            else rng.randrange(40)
        )
    return " ".join(f"W{word_id}" for word_id in word_ids)


def extract_trigrams(text: str | None) -> list[tuple]:
    tokens = [START, START, *lower_words_of(text), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def score_by_brute_force(
    rows: list[tuple], train_texts: list[str], weights: np.ndarray
) -> list[tuple]:
    train_trigrams = [gram for text in train_texts for gram in extract_trigrams(text)]
    ngram_counts = Counter(gram[-n:] for gram in train_trigrams for n in (1, 2, 3))
    context_counts = Counter(gram[-n:-1] for gram in train_trigrams for n in (1, 2, 3))
    vocab_size = len({gram[-1] for gram in train_trigrams})

    def compute_probability(gram):
        orders = [n for n in (1, 2, 3) if context_counts[gram[-n:-1]]]
        bucket_weights = weights[
            64 * orders[-1] + context_counts[gram[-orders[-1] : -1]].bit_length()
        ]
        weighted_sum = sum(
            bucket_weights[n] * ngram_counts[gram[-n:]] / context_counts[gram[-n:-1]]
            for n in orders
        )
        return bucket_weights[0] / (vocab_size + 1) + weighted_sum

    results = []
    for doc_id, text in rows:
        counts = [ngram_counts[gram[-1:]] for gram in extract_trigrams(text)]
        base_score = sum(
            math.log10((count + 0.5) / (len(train_trigrams) + 0.5 * (vocab_size + 1)))
            for count in counts
        )
        score = sum(
            math.log10(compute_probability(gram)) for gram in extract_trigrams(text)
        )
        results.append(
            (
                doc_id,
                len(counts),
                sum(map(bool, counts)),
                len(train_trigrams),
                base_score,
                score,
            )
        )
    return results


@pytest.mark.parametrize(
    "settings", [{}, {"block_bytes": 3000, "fan_out": 4}], ids=["plain", "relayed"]
)
def test_scores_match_brute_force(spark, monkeypatch, settings):
    fitted_weights = []
    monkeypatch.setattr(
        ngram_model,
        "fit_weights",
        lambda *args: fitted_weights.append(fit_weights(*args)) or fitted_weights[0],
    )
    if settings:
        monkeypatch.setattr(ngram_model, "_BATCH_BYTES", 2000)
    rows = [(seed, chain(seed, 40)) for seed in range(120)]
    rows += [
        rows[1],
        (None, chain(0, 9)),
        (201, None),
        (202, ""),
        (205, "É é w1 unknown"),
        (206, chain(7, 30_000)),
    ]
    docs_df = with_extra_columns(make_texts_df(spark, rows), "role", "score", "address")

    result_df = score_texts(docs_df, col("doc_id") % 5 != 0, **settings)
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 5]
    assert_same_rows(
        result_df, score_by_brute_force(rows, train_texts, fitted_weights[0])
    )
    assert np.allclose(fitted_weights[0].sum(axis=1), 1)


def test_weights_match_expectation_maximisation_on_exact_estimates(spark, monkeypatch):
    fitted_weights = []
    monkeypatch.setattr(
        ngram_model,
        "fit_weights",
        lambda *args: fitted_weights.append(fit_weights(*args)) or fitted_weights[0],
    )
    rows = [(seed, chain(seed, 40)) for seed in range(200)]
    score_texts(make_texts_df(spark, rows), lit(True), block_bytes=1000)

    retained, held_out = [], []
    for doc_id, text in rows:
        (
            retained if zlib.crc32(f"deleted:{doc_id}".encode()) % 10 else held_out
        ).extend(extract_trigrams(text))
    ngram_counts = Counter(gram[-n:] for gram in retained for n in (1, 2, 3))
    context_counts = Counter(gram[-n:-1] for gram in retained for n in (1, 2, 3))
    uniform_prob = 1 / (len({gram[-1] for gram in retained}) + 1)
    by_bucket = defaultdict(list)
    for gram in held_out:
        orders = [n for n in (1, 2, 3) if context_counts[gram[-n:-1]]]
        bucket = 64 * orders[-1] + context_counts[gram[-orders[-1] : -1]].bit_length()
        by_bucket[bucket].append(
            [
                uniform_prob,
                *[
                    ngram_counts[gram[-n:]] / context_counts[gram[-n:-1]]
                    for n in orders
                ],
            ]
        )

    assert len(by_bucket) > 5
    for bucket, token_probs in by_bucket.items():
        probs_by_order = np.array(token_probs)
        weights = np.ones(len(token_probs[0]))
        for _ in range(5000):
            expected_counts = (
                probs_by_order * weights / (probs_by_order @ weights)[:, None]
            ).sum(axis=0) + 1
            weights = expected_counts / expected_counts.sum()
        assert fitted_weights[0][bucket, : len(weights)] == pytest.approx(
            weights, rel=1e-9
        )


@pytest.mark.parametrize(
    "texts",
    [[None, "", " \t"], [None, "a b a", "A  b a", "c"]],
    ids=["no words", "some words"],
)
def test_scores_null_and_duplicate_ids_regardless_of_text(spark, monkeypatch, texts):
    fitted_weights = []
    monkeypatch.setattr(
        ngram_model,
        "fit_weights",
        lambda *args: fitted_weights.append(fit_weights(*args)) or fitted_weights[0],
    )
    rows = [(doc_id, text) for doc_id in (None, 1, 1, 2) for text in texts]
    result_df = score_texts(make_texts_df(spark, rows), col("doc_id") == 1)
    assert_same_rows(
        result_df, score_by_brute_force(rows, texts * 2, fitted_weights[0])
    )


def make_trigram_lookups(
    texts: list[str], router: ShuffleRouter
) -> list[pa.RecordBatch]:
    """Build trigram count requests for the training texts, with one block per text."""
    batch = pa.record_batch(
        {
            "doc_id": range(len(texts)),
            "text": texts,
            "role": [ngram_model._RETAINED] * len(texts),
        }
    )
    blocks = pa.concat_batches(list(ngram_model._pack_blocks(1, [batch])))
    addresses = pa.array(3 * blocks["serial"].to_numpy() + blocks["role"].to_numpy())
    return list(
        ngram_model._emit_count_requests(
            3, router, [blocks.append_column("address", addresses)]
        )
    )


def test_bucket_is_deserialised_once_and_returns_counts_for_shared_ngrams(monkeypatch):
    request_router = ShuffleRouter(ngram_model._COUNT_REQUEST_SCHEMA, 1)
    response_router = ShuffleRouter(ngram_model._COUNT_RESPONSE_SCHEMA, 6)
    texts = [
        "same start " + " ".join(f"{prefix}{number}" for number in range(100))
        for prefix in "xy"
    ]
    open_calls, original_open = [], ShuffleRouter.open
    monkeypatch.setattr(
        ShuffleRouter,
        "open",
        lambda router, *args: open_calls.append(router) or original_open(router, *args),
    )
    (batch,) = ngram_model._emit_count_responses(
        3, request_router, response_router, make_trigram_lookups(texts, request_router)
    )
    assert open_calls == [request_router]
    (responses,) = response_router.open(batch["parcel"].to_pylist(), 1024**2)
    # Each block gets responses for the two shared trigrams, and the bucket's first request always gets a response.
    assert responses.num_rows in (4, 5)


def test_trigram_model_outperforms_unigram_on_held_out_texts(spark):
    docs_df = make_texts_df(spark, [(seed, chain(seed, 100)) for seed in range(300)])
    totals = [
        score_texts(docs_df, col("doc_id") >= 50, order=order)
        .filter("doc_id < 50")
        .groupBy()
        .sum("score", "base_score")
        for order in (1, 3)
    ]
    (unigram_score, base_score), (trigram_score, _) = (
        total_df.first() for total_df in totals
    )
    assert unigram_score == pytest.approx(base_score, rel=0.02)
    assert trigram_score > 0.7 * base_score


def test_expectation_maximisation_recovers_mixture_weights():
    probs_by_order = np.array(
        [[0.25, 0.7, 0.0], [0.25, 0.1, 0.0], [0.25, 0.1, 1.0], [0.25, 0.1, 0.0]]
    )
    weights = np.array([0.2, 0.5, 0.3])
    assert maximise_likelihood(
        probs_by_order, 1e7 * probs_by_order @ weights
    ) == pytest.approx(weights, abs=1e-3)


def test_log_probability_is_zero_without_training_rows(spark):
    assert_same_rows(
        score_texts(make_texts_df(spark, [(1, "a b")]), lit(False)),
        [(1, 3, 0, 0, 0.0, 0.0)],
    )


def test_empty_input_returns_no_rows(spark):
    assert score_texts(make_texts_df(spark, []), lit(True)).count() == 0
