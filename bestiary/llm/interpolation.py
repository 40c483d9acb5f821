"""Mixture weights for an interpolated n-gram model, fitted by expectation-maximisation (EM).

Tokens share a bucket of weights if their longest observed context has the same length and its count
lies between the same two powers of two. Orders with an unseen context get zero weight, so the
mixture is a proper distribution for every context.

The weights are fitted on the exact probability estimates of all held-out tokens. These grow with the
corpus, so they stay distributed and each iteration is a full pass over them. Plain EM would take
hundreds of passes; Newton acceleration (Louis, 1982) converges to the same fixed point in a few.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from bestiary.llm.arrays import Batches, runs
from bestiary.sources.scratch import checkpoint_with_metrics

# ``packed`` is a compressed matrix with one row per distinct event: its probability estimates, then its token count.
EVENTS_SCHEMA = "bucket long, packed binary"

_OCTAVES = 64
_MIN_TASK_BYTES = 1024**2

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-7
# Per-token tolerance for floating-point error in the log likelihood.
_NOISE = 1e-12


@dataclass(frozen=True)
class CorpusTotals:
    """Size statistics of the corpus that the n-gram counts were computed from."""

    n_texts: int
    n_tokens: int
    n_distinct: int


def estimates(
    counts: np.ndarray, text_starts: np.ndarray, totals: CorpusTotals
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and its probability estimate for every order, starting at 0 (uniform).

    ``counts[n - 1]`` holds the count of the n-gram ending at each token. Since every text ends with an
    end-of-text marker, a context's count equals that of the (n - 1)-gram ending at the previous token.
    """
    order, n_tokens = counts.shape
    probs = np.empty((order + 1, n_tokens))
    buckets = np.zeros(n_tokens, np.int64)
    probs[0] = 1 / (totals.n_distinct + 1)
    context_counts = np.full(n_tokens, float(totals.n_tokens))
    for n in range(1, order + 1):
        probs[n] = counts[n - 1] / np.maximum(context_counts, 1)
        buckets = np.where(
            context_counts > 0, n * _OCTAVES + np.frexp(context_counts)[1], buckets
        )
        context_counts = np.roll(counts[n - 1], 1)
        context_counts[text_starts] = totals.n_texts
    return buckets, probs


def count_events(buckets: np.ndarray, probs: np.ndarray) -> pa.RecordBatch:
    """Count a block's held-out tokens by bucket and probability estimates, returning ``EVENTS_SCHEMA`` rows."""
    sort_idx = np.lexsort([*probs[1:], buckets])
    starts, n_tokens = runs(buckets[sort_idx], *probs[:, sort_idx])
    buckets = buckets[sort_idx[starts]]
    probs = probs[:, sort_idx[starts]]
    rows = []
    for start, length in zip(*runs(buckets)):
        bucket = int(buckets[start])
        bucket_slice = slice(start, start + length)
        matrix = np.column_stack(
            [*probs[: bucket // _OCTAVES + 1, bucket_slice], n_tokens[bucket_slice]]
        )
        rows.append(
            {"bucket": bucket, "packed": zstandard.compress(matrix.tobytes(), 1)}
        )
    return pa.RecordBatch.from_pylist(rows)


def fit_weights(events: DataFrame, order: int) -> np.ndarray:
    """Fit the weights by bucket and order. Empty buckets fall back to the nearest fitted bucket of the same order."""
    events, metrics = checkpoint_with_metrics(events, n_bytes=F.sum(F.length("packed")))
    events = events.coalesce((metrics["n_bytes"] or 0) // _MIN_TASK_BYTES + 1)
    fitted = _optimise_weights(events, _initial_weights(events))

    weights = np.zeros(((order + 1) * _OCTAVES, order + 1))
    for bucket in range(len(weights)):
        bucket_order = bucket // _OCTAVES
        candidates = [
            (abs(other - bucket), other)
            for other in fitted
            if other // _OCTAVES == bucket_order
        ]
        weights[bucket, : bucket_order + 1] = (
            fitted[min(candidates)[1]] if candidates else 1 / (bucket_order + 1)
        )
    return weights


def maximise_likelihood(probs: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    """Fit mixture weights by EM, where each row of ``probs`` is an event observed ``n_tokens`` times.

    Add-one smoothing of each order's expected count keeps every weight above zero.
    """
    weights = np.full(probs.shape[1], 1 / probs.shape[1])
    for _ in range(_MAX_ITERATIONS):
        expected_counts = weights * ((n_tokens / (probs @ weights)) @ probs) + 1
        weights, prev_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights


def _initial_weights(events: DataFrame) -> dict[int, np.ndarray]:
    """Initialise each bucket's weights from its largest block. The optimum is unique, so this only speeds convergence."""

    def fit_blocks(batches: Batches) -> Batches:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.record_batch(
                    {
                        "bucket": [row["bucket"]],
                        "weights": [maximise_likelihood(*_unpack_events(**row))],
                    }
                )

    largest_blocks = events.groupBy("bucket").agg(
        expr("max((length(packed), packed)).packed AS packed")
    )
    weight_rows = largest_blocks.mapInArrow(
        fit_blocks, "bucket long, weights array<double>"
    ).collect()
    return {bucket: np.array(weights) for bucket, weights in weight_rows}


def _optimise_weights(
    events: DataFrame, trial_weights: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Iterate each bucket's weights to convergence on all its events, halving any step that lowers the likelihood."""
    fitted, accepted = {}, {}
    for _ in range(_MAX_ITERATIONS):
        if not trial_weights:
            return fitted
        partial_sums = events.mapInArrow(
            partial(_expectation_step, trial_weights),
            "bucket long, likelihood double, shares array<double>",
        )
        likelihoods = {
            bucket: np.log(weights).sum() for bucket, weights in trial_weights.items()
        }
        second_moments = defaultdict(float)
        for row in partial_sums.collect():
            likelihoods[row.bucket] += row.likelihood
            second_moments[row.bucket] += np.reshape(
                row.shares, (len(trial_weights[row.bucket]), -1)
            )

        evaluated_weights, trial_weights = trial_weights, {}
        for bucket, weights in evaluated_weights.items():
            prev_weights, prev_likelihood = accepted.get(bucket, (weights, -np.inf))
            if (
                likelihoods[bucket]
                < prev_likelihood - _NOISE * second_moments[bucket].sum()
            ):
                trial_weights[bucket] = (prev_weights + weights) / 2
                continue
            accepted[bucket] = weights, likelihoods[bucket]
            step = _newton_step(weights, second_moments[bucket])
            (fitted if np.abs(step).max() < _TOLERANCE else trial_weights)[bucket] = (
                weights * (1 + step)
            )
    raise RuntimeError(
        f"the mixture weights did not converge in {_MAX_ITERATIONS} passes"
    )


def _expectation_step(weights: dict[int, np.ndarray], batches: Batches) -> Batches:
    """Sum a partition's token log likelihoods and the outer products of their responsibilities, by bucket."""
    likelihoods = defaultdict(float)
    second_moments = defaultdict(float)
    for batch in batches:
        for row in batch.to_pylist():
            if (bucket := row["bucket"]) in weights:
                probs, n_tokens = _unpack_events(**row)
                mixture_probs = probs @ weights[bucket]
                responsibilities = probs * weights[bucket] / mixture_probs[:, None]
                likelihoods[bucket] += (n_tokens * np.log(mixture_probs)).sum()
                second_moments[bucket] += (
                    responsibilities.T * n_tokens
                ) @ responsibilities
    if second_moments:
        flattened = [matrix.ravel() for matrix in second_moments.values()]
        yield pa.record_batch(
            {
                "bucket": list(second_moments),
                "likelihood": list(likelihoods.values()),
                "shares": flattened,
            }
        )


def _newton_step(weights: np.ndarray, second_moments: np.ndarray) -> np.ndarray:
    """Return the Newton step as a relative change per weight, constrained so the weights stay positive and sum to 1."""
    expected_counts = second_moments.sum(axis=1) + 1
    gradient = expected_counts - weights * expected_counts.sum()
    curvature = second_moments + np.diag(np.maximum(1 - gradient, 1))
    unconstrained_step, correction = np.linalg.solve(
        curvature, np.column_stack([gradient, weights])
    ).T
    step = unconstrained_step - correction * (weights @ unconstrained_step) / (
        weights @ correction
    )
    return step * 0.9 / max(-step.min(), 0.9)


def _unpack_events(bucket: int, packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decode an ``EVENTS_SCHEMA`` row into probability estimates by event and order, and token counts by event."""
    matrix = np.frombuffer(zstandard.decompress(packed)).reshape(
        -1, bucket // _OCTAVES + 2
    )
    return matrix[:, :-1], matrix[:, -1]
