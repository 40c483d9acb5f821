"""Remove passages duplicated from earlier documents, using super-k-mer partitioning.

Adapts the approach of k-mer counters such as KMC 2 (Deorowicz et al., Bioinformatics 2015) to
words. A window's minimiser is the minimum hash of its word n-grams, so identical windows always
share a minimiser and adjacent windows usually do. Each run of windows with the same minimiser is
shuffled to that minimiser's bucket as one string, so each word is shuffled about three times
instead of once per window. Duplicates are then found by sorting the windows in each bucket.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    desc,
    flatten,
    struct,
)

from bestiary.llm.arrays import (
    Batches,
    mix64,
    runs,
    rebatch_by_text_size,
    configure_arrow_batch_size,
    column_to_numpy,
)
from bestiary.llm.columns import WORD, wrap_row, document_key, unwrap_row
from bestiary.llm.parcels import (
    FAN_OUT,
    PAYLOAD_SCHEMA,
    ShuffleRouter,
    group_by_address,
)
from bestiary.llm.words import Words, sequence_hashes
from bestiary.settings import get_task_count
from bestiary.sources.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    eager_shuffle_cleanup,
)

MAX_HOT_MINIMISERS = 1_000_000

_BLOCK_BYTES = 4 * 1024**2
_WORD_AND_GAP = re.compile(rf"{WORD}[\x20\x09-\x0D]*".encode())

# One row per run of windows. ``words`` is empty if the map task already found the run in an earlier document.
_RUN_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "doc_id": pa.int64(),
        "checksum": pa.int32(),
        "start": pa.int32(),
        "n_words": pa.int32(),
        "words": pa.large_binary(),
    }
)


@dataclass(frozen=True)
class _WindowConfig:
    """Window size and minimiser n-gram size, both in words."""

    window: int
    minimiser: int


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window_words: int = 13,
    minimiser_words: int = 4,
    bucket_bytes: int = 8 * 1024**2,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove duplicate passages from ``text``, adding the word counts ``n_words`` (original) and ``n_removed``.

    A word and its trailing whitespace are removed if the word is in a window of ``window_words``
    words that also occurs in a document with a smaller ``doc_id``. Windows are taken from the input
    text and compared exactly; hashes are only used for routing. The other parameters affect
    performance, never the result.

    Texts that are null, empty or shorter than a window are unchanged, and long texts are not
    truncated. Duplicates within a ``doc_id`` are ignored, so duplicate rows get the same result.
    Rows with a null id are excluded from matching. Other columns pass through unless they share a
    name with an output column. Empty input returns no rows.
    """
    configure_arrow_batch_size(docs.sparkSession)
    shape = _WindowConfig(window_words, min(minimiser_words, window_words))
    texts = (
        docs.select(document_key().alias("key"), "text")
        .select("key.*", "text")
        .dropna()
    )
    n_buckets, hot = _plan_buckets(texts, shape, bucket_bytes)
    route = ShuffleRouter(_RUN_SCHEMA, n_buckets, fan_out)

    with eager_shuffle_cleanup(docs.sparkSession):
        # Sort so that a retried task builds the same blocks, and therefore the same shuffle payloads.
        sorted_texts = texts.sortWithinPartitions("doc_id", "checksum")
        payloads = route.deliver(
            sorted_texts.mapInArrow(
                partial(_emit_runs, shape, hot, route), PAYLOAD_SCHEMA
            )
        )
        spans = payloads.mapInArrow(
            partial(_find_repeated_spans, shape, route, bucket_bytes),
            "doc_id long, checksum int, start int, stop int",
        )
        by_document = spans.groupBy(struct("doc_id", "checksum").alias("key"))
        doc_spans = checkpoint(
            by_document.agg(flatten(collect_set(array("start", "stop"))).alias("spans"))
        )

    joined = wrap_row(docs, key=document_key()).join(
        doc_spans.hint("merge"), "key", "left"
    )
    remove_spans_udf = arrow_udf(
        _remove_spans_batch, "text string, n_words long, n_removed long"
    )
    result = joined.select("row", remove_spans_udf("row.text", "spans").alias("cut"))
    return unwrap_row(
        result, **{name: col("cut")[name] for name in ("text", "n_words", "n_removed")}
    )


def _plan_buckets(
    texts: DataFrame, shape: _WindowConfig, bucket_bytes: int
) -> tuple[int, np.ndarray]:
    """Return the bucket count and a sorted array of hot minimisers that would skew a bucket.

    Windows with a hot minimiser are partitioned by their own hash instead. The skew comes from
    boilerplate: windows at its boundary share a minimiser but differ between documents.
    """
    block_sizes = texts.select("text").mapInArrow(
        partial(_measure_minimiser_bytes, shape), "minimiser long, n_bytes long"
    )
    sizes = block_sizes.groupBy("minimiser").agg(F.sum("n_bytes").alias("n_bytes"))
    sizes, metrics = checkpoint_with_metrics(sizes, n_bytes=F.sum("n_bytes"))
    skewed = sizes.dropna().filter(col("n_bytes") > bucket_bytes / 16)
    hot = (
        skewed.orderBy(desc("n_bytes"), "minimiser").limit(MAX_HOT_MINIMISERS).toArrow()
    )
    n_buckets = max(
        math.ceil((metrics["n_bytes"] or 0) / bucket_bytes),
        4 * get_task_count(texts.sparkSession),
    )
    return n_buckets, np.sort(column_to_numpy(hot, "minimiser").view(np.uint64))


def _minimisers(word_hashes: np.ndarray, shape: _WindowConfig) -> np.ndarray:
    """Return the minimiser of the window starting at each word."""
    hashes = mix64(sequence_hashes(word_hashes, shape.minimiser))
    n_windows = max(len(word_hashes) - shape.window + 1, 0)
    return reduce(
        np.minimum,
        (
            hashes[step : step + n_windows]
            for step in range(shape.window - shape.minimiser + 1)
        ),
    )


def _find_runs(
    words: Words, shape: _WindowConfig, hot: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start word, word count and key of each run of windows sharing a key."""
    word_hashes, (text_indices, starts) = words.hashes(), words.windows(shape.window)
    keys = _minimisers(word_hashes, shape)[starts]
    if len(hot):
        is_hot = hot[np.searchsorted(hot[:-1], keys)] == keys
        keys[is_hot] = sequence_hashes(word_hashes, shape.window)[starts[is_hot]]
    run_starts, n_windows = runs(text_indices, keys)
    return (
        text_indices[run_starts],
        starts[run_starts],
        n_windows + shape.window - 1,
        keys[run_starts],
    )


def _measure_minimiser_bytes(shape: _WindowConfig, batches: Batches) -> Batches:
    """Yield the shuffle bytes for each frequent minimiser in a block, summing the rest under a null key."""
    for block in rebatch_by_text_size(batches, _BLOCK_BYTES):
        words = Words.of(block["text"])
        _, starts, n_words, keys = _find_runs(words, shape, hot=np.zeros(0, np.uint64))
        sizes = words.bounds[starts + n_words] - words.bounds[starts]
        unique_keys, inverse, n_runs = np.unique(
            keys.view(np.int64), return_inverse=True, return_counts=True
        )
        n_bytes = np.bincount(inverse, sizes).astype(np.int64)
        is_frequent = n_runs > 2
        yield pa.record_batch(
            {
                "minimiser": pa.array(
                    [*unique_keys[is_frequent].tolist(), None], pa.int64()
                ),
                "n_bytes": np.append(n_bytes[is_frequent], n_bytes[~is_frequent].sum()),
            }
        )


def _emit_runs(
    shape: _WindowConfig, hot: np.ndarray, route: ShuffleRouter, batches: Batches
) -> Batches:
    return map(
        partial(_emit_block_runs, shape, hot, route),
        rebatch_by_text_size(batches, _BLOCK_BYTES),
    )


def _emit_block_runs(
    shape: _WindowConfig, hot: np.ndarray, route: ShuffleRouter, block: pa.RecordBatch
) -> pa.RecordBatch:
    distinct_rows, _ = runs(
        column_to_numpy(block, "doc_id"), column_to_numpy(block, "checksum")
    )
    block = block.take(distinct_rows)
    words = Words.of(block["text"])
    text_indices, starts, n_words, keys = _find_runs(words, shape, hot)
    doc_ids = column_to_numpy(block, "doc_id")[text_indices]

    # Only a run's earliest occurrence needs comparing, so a common passage is shuffled once per block.
    is_duplicate = _has_earlier_duplicate(words, starts, n_words, keys, doc_ids)
    keys[is_duplicate] = doc_ids[is_duplicate].view(np.uint64)
    buckets = mix64(keys) % route.n_buckets
    order = np.argsort(buckets, kind="stable")
    return route.post(
        bucket=buckets[order],
        doc_id=doc_ids[order],
        checksum=column_to_numpy(block, "checksum")[text_indices[order]],
        start=(starts - words.first[text_indices])[order],
        n_words=n_words[order],
        words=words.phrases(starts[order], np.where(is_duplicate, 0, n_words)[order]),
    )


def _has_earlier_duplicate(
    words: Words,
    starts: np.ndarray,
    n_words: np.ndarray | int,
    hashes: np.ndarray,
    doc_ids: np.ndarray,
) -> np.ndarray:
    """Flag word spans that also occur in a document with a smaller id. Equal spans must have equal hashes.

    Sorts by hash to rule out unique spans, then sorts the remaining candidates by content.
    """
    order = np.argsort(hashes)
    _, hash_counts = runs(hashes[order])
    candidates = order[np.repeat(hash_counts > 1, hash_counts)]
    phrases = words.phrases(
        starts[candidates], np.broadcast_to(n_words, len(starts))[candidates]
    )
    phrase_ids = pc.rank(phrases, tiebreaker="dense").to_numpy().astype(np.int64)

    min_doc_ids = np.full(len(candidates) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, phrase_ids, doc_ids[candidates])
    is_duplicate = np.zeros(len(starts), bool)
    is_duplicate[candidates] = doc_ids[candidates] > min_doc_ids[phrase_ids]
    return is_duplicate


def _find_repeated_spans(
    shape: _WindowConfig, route: ShuffleRouter, bucket_bytes: int, batches: Batches
) -> Batches:
    """Yield the word spans to remove. For oversized buckets, only unresolved runs stay in memory."""
    for _, payloads in group_by_address(batches):
        unresolved = None
        for records in route.open(payloads, 2 * bucket_bytes):
            if unresolved is not None:
                records = _deduplicate_runs(pa.concat_batches([unresolved, records]))
            words = Words.of_phrases(records["words"])
            known_duplicates = np.flatnonzero(words.counts == 0)
            yield _build_span_batch(
                records,
                known_duplicates,
                0,
                column_to_numpy(records, "n_words")[known_duplicates],
            )

            rows, starts = words.windows(shape.window)
            hashes = sequence_hashes(words.hashes(), shape.window)[starts]
            is_duplicate = _has_earlier_duplicate(
                words,
                starts,
                shape.window,
                hashes,
                column_to_numpy(records, "doc_id")[rows],
            )
            run_starts, n_windows = runs(rows, is_duplicate)
            dup_starts = run_starts[is_duplicate[run_starts]]
            dup_lengths = n_windows[is_duplicate[run_starts]]
            yield _build_span_batch(
                records,
                rows[dup_starts],
                starts[dup_starts] - words.first[rows[dup_starts]],
                dup_lengths + shape.window - 1,
            )
            unresolved = records.filter(
                np.bincount(rows[~is_duplicate], minlength=records.num_rows) > 0
            )


def _deduplicate_runs(records: pa.RecordBatch) -> pa.RecordBatch:
    """Drop the extra copies of a run emitted by duplicate input rows."""
    key_columns = [
        column_to_numpy(records, name) for name in ("doc_id", "checksum", "start")
    ]
    key_columns.append(pc.binary_length(records["words"]).to_numpy())
    order = np.lexsort(key_columns)
    group_starts, _ = runs(*[values[order] for values in key_columns])
    return records.take(order[group_starts])


def _build_span_batch(
    records: pa.RecordBatch,
    rows: np.ndarray,
    offsets: np.ndarray | int,
    n_words: np.ndarray,
) -> pa.RecordBatch:
    starts = column_to_numpy(records, "start")[rows] + offsets
    bounds = {
        "start": starts.astype(np.int32),
        "stop": (starts + n_words).astype(np.int32),
    }
    return pa.record_batch(
        {name: column_to_numpy(records, name)[rows] for name in ("doc_id", "checksum")}
        | bounds
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def iter_results() -> Iterator[tuple[bytes | None, int, int]]:
        for text, bounds in zip(texts.cast(pa.large_binary()), spans):
            yield _remove_spans(text.as_py(), bounds.values)

    result_type = pa.struct(
        {"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
    )
    return pa.array(iter_results(), result_type, size=len(texts))


def _remove_spans(
    text: bytes | None, bounds: pa.Array | None
) -> tuple[bytes | None, int, int]:
    """Remove word spans from ``text``. ``bounds`` holds flattened ``[start, stop)`` pairs of word indices."""
    if bounds is None:
        return text, len((text or b"").split()), 0
    tokens = _WORD_AND_GAP.findall(text)
    for start, stop in bounds.to_numpy().reshape(-1, 2).tolist():
        tokens[start:stop] = [b""] * (stop - start)
    indent = text[: len(text) - len(text.lstrip())]
    cleaned = indent + b"".join(tokens)
    return cleaned if tokens[-1] else cleaned.rstrip(), len(tokens), tokens.count(b"")
