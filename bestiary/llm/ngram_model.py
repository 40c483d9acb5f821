"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

The model is as large as the corpus, so it is never collected. The texts are split into blocks. For
each order, a block sends its distinct n-grams and their local counts to hash buckets, and each
bucket sums the counts and responds to the blocks. A block sends each n-gram once, however frequent.
Blocks only need the counts from other blocks, so most higher-order n-grams need no response.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, lit, spark_partition_id, when

from bestiary.llm.arrays import (
    GOLDEN,
    Batches,
    mix64,
    lengths_to_offsets,
    rebatch_by_text_size,
    configure_arrow_batch_size,
    column_to_numpy,
)
from bestiary.llm.interpolation import (
    EVENTS_SCHEMA,
    CorpusTotals,
    count_events,
    estimates,
    fit_weights,
)
from bestiary.llm.parcels import (
    FAN_OUT,
    PAYLOAD_SCHEMA,
    BatchCodec,
    Payload,
    ShuffleRouter,
    group_by_address,
    partition_by_address,
)
from bestiary.llm.words import Words
from bestiary.settings import get_task_count
from bestiary.sources.scratch import checkpoint_with_metrics, eager_shuffle_cleanup

MAX_ORDER = 6

# Text roles: training, training but held out while fitting the weights, and scoring only.
_RETAINED, _DELETED, _UNSEEN = range(3)

_START, _END = np.uint64(1), np.uint64(2)
_GRAMS_PER_BUCKET = 1_000_000
_BATCH_BYTES = 32 * 1024**2

_TEXT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "lacks_id": pa.int8(), "text": pa.large_binary()}
)
_COUNT_REQUEST_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "block": pa.int32(),
        "slot": pa.int32(),
        "gram": pa.uint64(),
        "count": pa.int32(),
    }
)
_COUNT_RESPONSE_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "order": pa.int8(),
        "slot": pa.int32(),
        "elsewhere": pa.int64(),
        "retained": pa.int64(),
    }
)
_SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class _Block:
    """A block of texts stored as a flat array of token hashes. Text ``t`` starts at ``starts[t]``."""

    doc_ids: pa.Array
    tokens: np.ndarray
    starts: np.ndarray

    @classmethod
    def unpack(cls, parcel: Payload) -> "_Block":
        texts = BatchCodec(_TEXT_SCHEMA).unpack(parcel)
        words = Words.of_phrases(texts["text"])
        doc_ids = pa.array(
            column_to_numpy(texts, "doc_id"),
            mask=column_to_numpy(texts, "lacks_id") > 0,
        )
        return cls(
            doc_ids,
            np.insert(words.hashes(), words.first[1:], _END),
            lengths_to_offsets(words.counts + 1)[:-1],
        )

    def grams(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token. Texts are left-padded."""
        grams = self.tokens
        for _ in range(order - 1):
            contexts = np.roll(grams, 1)
            contexts[self.starts] = _START
            grams = mix64(contexts * GOLDEN + self.tokens)
        return grams


def score_texts(
    docs: DataFrame,
    is_training: Column,
    *,
    order: int = 3,
    deleted_one_in: int = 10,
    block_bytes: int = 4 * 1024**2,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, and score the ``text`` of every row.

    Tokens are the ASCII-lowercased words plus one end-of-text token. A token's probability
    interpolates the maximum-likelihood estimates of orders 1 to ``order`` with a uniform distribution
    over the vocabulary and one unknown word. The weights depend on context frequency. They are fitted
    on one in ``deleted_one_in`` training texts against the counts of the rest; scoring then uses the
    counts of both splits. Nothing is pruned. N-grams are identified by 64-bit hashes.

    The result has ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    and the text's log10 probability under an add-half unigram model (``base_score``) and under the
    interpolated model (``score``).

    A null or empty text has only the end-of-text token, and long texts are not truncated. Duplicate
    rows are each counted and scored. Null ids are scored normally, and a null ``is_training`` is
    treated as false. Without training rows all scores are 0. Other columns are ignored, and empty
    input returns no rows.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
    spark = docs.sparkSession
    configure_arrow_batch_size(spark)
    blocks, stats = _materialise_blocks(docs, is_training, deleted_one_in, block_bytes)
    n_buckets = max(
        math.ceil(stats["n_tokens"] / _GRAMS_PER_BUCKET), 2 * get_task_count(spark)
    )
    request_router = ShuffleRouter(_COUNT_REQUEST_SCHEMA, n_buckets, fan_out)
    response_router = ShuffleRouter(
        _COUNT_RESPONSE_SCHEMA, stats["n_addresses"], fan_out
    )

    responses, n_distinct = zip(
        *[
            _count_grams(blocks, n, request_router, response_router)
            for n in range(1, order + 1)
        ]
    )
    retained, trained = (
        CorpusTotals(
            stats[f"{split}_texts"], stats[f"{split}_tokens"], n_distinct[0][split] or 0
        )
        for split in ("retained", "trained")
    )
    texts = blocks.select("address", "parcel", lit(False).alias("is_answer"))
    rows = texts.union(
        response_router.relay(reduce(DataFrame.union, responses)).withColumn(
            "is_answer", lit(True)
        )
    )

    with eager_shuffle_cleanup(spark):
        held_out = partition_by_address(
            rows.filter(col("address") % 3 == _DELETED), "is_answer"
        )
        weights = fit_weights(
            held_out.mapInArrow(
                partial(_count_held_out_events, order, retained), EVENTS_SCHEMA
            ),
            order,
        )
    return partition_by_address(rows, "is_answer").mapInArrow(
        partial(_score_blocks, order, trained, weights), _SCORE_SCHEMA
    )


def _materialise_blocks(
    docs: DataFrame, is_training: Column, deleted_one_in: int, block_bytes: int
) -> tuple[DataFrame, dict[str, int]]:
    """Return checkpointed text blocks and corpus statistics. Each block has one role, its ``address`` modulo 3."""
    doc_id = col("doc_id").cast("long")
    is_held_out = crc32(concat_ws(":", lit("deleted"), doc_id)) % deleted_one_in == 0
    role = (
        when(is_training & is_held_out, _DELETED)
        .when(is_training, _RETAINED)
        .otherwise(_UNSEEN)
    )
    texts = docs.select(
        doc_id.alias("doc_id"), "text", role.alias("role")
    ).sortWithinPartitions("role")
    packed = texts.mapInArrow(
        partial(_pack_blocks, block_bytes),
        "serial long, role long, n_texts long, n_tokens long, parcel array<binary>",
    )
    split_filters = {
        "retained": col("role") == _RETAINED,
        "trained": col("role") != _UNSEEN,
    }
    split_totals = {
        f"{split}_{unit}": F.sum(when(in_split, col(f"n_{unit}")))
        for split, in_split in split_filters.items()
        for unit in ("texts", "tokens")
    }
    blocks, stats = checkpoint_with_metrics(
        packed.withColumn("task", spark_partition_id()),
        n_tasks=F.max("task") + 1,
        n_serials=F.max("serial") + 1,
        n_tokens=F.sum("n_tokens"),
        **split_totals,
    )
    stats = {name: value or 0 for name, value in stats.items()}
    stats["n_addresses"] = 3 * stats["n_tasks"] * stats["n_serials"]
    address = 3 * (col("serial") * stats["n_tasks"] + col("task")) + col("role")
    return blocks.select(address.alias("address"), "parcel"), stats


def _count_grams(
    blocks: DataFrame, order: int, there: ShuffleRouter, back: ShuffleRouter
) -> tuple[DataFrame, dict[str, int]]:
    """Return one order's checkpointed responses and its ``retained`` and ``trained`` distinct n-gram counts."""
    with eager_shuffle_cleanup(blocks.sparkSession):
        requests = there.deliver(
            blocks.mapInArrow(
                partial(_emit_count_requests, order, there), PAYLOAD_SCHEMA
            )
        )
        responses = requests.mapInArrow(
            partial(_emit_count_responses, order, there, back),
            f"{PAYLOAD_SCHEMA}, retained long, trained long",
        )
        responses, n_distinct = checkpoint_with_metrics(
            responses, retained=F.sum("retained"), trained=F.sum("trained")
        )
    return responses.select("address", "parcel"), n_distinct


def _pack_blocks(block_bytes: int, batches: Batches) -> Batches:
    codec = BatchCodec(_TEXT_SCHEMA)
    for block_index, block in enumerate(rebatch_by_text_size(batches, block_bytes)):
        roles = column_to_numpy(block, "role")
        for role in np.unique(roles).tolist():
            rows = block.filter(roles == role)
            ids = rows["doc_id"]
            words = Words.of(rows["text"], lower=True)
            texts = pa.record_batch(
                [ids.fill_null(0), ids.is_null().cast(pa.int8()), words.texts()],
                schema=_TEXT_SCHEMA,
            )
            stats = {
                "n_texts": rows.num_rows,
                "n_tokens": int(words.first[-1]) + rows.num_rows,
            }
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "serial": block_index,
                        "role": role,
                        **stats,
                        "parcel": codec.pack(texts),
                    }
                ]
            )


def _emit_count_requests(order: int, there: ShuffleRouter, batches: Batches) -> Batches:
    """Emit a request per distinct n-gram in each block. Responses use ``slot``, its sorted index, instead of the hash."""
    for address, (payload,) in group_by_address(batches):
        grams, counts = np.unique(
            _Block.unpack(payload).grams(order), return_counts=True
        )
        yield there.post(
            bucket=(((grams >> 32) * there.n_buckets) >> 32).astype(np.int32),
            block=np.full(len(grams), address, np.int32),
            slot=np.arange(len(grams), dtype=np.int32),
            gram=grams,
            count=counts.astype(np.int32) * (address % 3 != _UNSEEN),
        )


def _emit_count_responses(
    order: int, there: ShuffleRouter, back: ShuffleRouter, batches: Batches
) -> Batches:
    """Aggregate each bucket's counts and emit responses. Only buckets larger than one batch are decoded twice."""
    for _, payloads in group_by_address(batches):
        payloads = list(payloads)
        trained, retained, indexed_requests = _aggregate_bucket_counts(
            partial(there.open, payloads, _BATCH_BYTES)
        )
        n_distinct = {
            "retained": np.count_nonzero(retained),
            "trained": np.count_nonzero(trained),
        }
        for requests, gram_indices in indexed_requests:
            remote_counts = trained[gram_indices] - column_to_numpy(requests, "count")
            selected = _select_requests_to_answer(remote_counts)
            block_addresses = column_to_numpy(requests, "block")[selected]
            responses = back.post(
                bucket=block_addresses,
                order=np.full(len(block_addresses), order, np.int8),
                slot=column_to_numpy(requests, "slot")[selected],
                elsewhere=remote_counts[selected],
                retained=retained[gram_indices[selected]]
                * (block_addresses % 3 == _DELETED),
            )
            # Report each bucket's distinct n-gram counts only once, on its first row.
            is_first = np.arange(responses.num_rows) == 0
            for name in ("retained", "trained"):
                responses = responses.append_column(
                    name, pa.array(is_first * n_distinct.pop(name, 0), pa.int64())
                )
            yield responses


def _aggregate_bucket_counts(
    read: Callable[[], Batches],
) -> tuple[np.ndarray, np.ndarray, Iterable[tuple[pa.RecordBatch, np.ndarray]]]:
    """Sum the counts of a bucket's distinct n-grams over all training texts and over the retained texts.

    Also return each request batch with the indices of its n-grams in the count arrays.
    """
    grams, trained, retained = np.zeros(0, np.uint64), np.zeros(0), np.zeros(0)
    for n_batches, requests in enumerate(read(), 1):
        batch_counts = column_to_numpy(requests, "count")
        grams, gram_indices = np.unique(
            np.append(grams, column_to_numpy(requests, "gram")), return_inverse=True
        )
        trained = np.bincount(gram_indices, np.append(trained, batch_counts))
        retained = np.bincount(
            gram_indices,
            np.append(
                retained,
                batch_counts * (column_to_numpy(requests, "block") % 3 == _RETAINED),
            ),
        )
    if n_batches == 1:
        indexed_requests = [(requests, gram_indices)]
    else:
        indexed_requests = (
            (batch, np.searchsorted(grams, column_to_numpy(batch, "gram")))
            for batch in read()
        )
    return trained.astype(np.int64), retained.astype(np.int64), indexed_requests


def _select_requests_to_answer(elsewhere: np.ndarray) -> np.ndarray | slice:
    """Select requests for n-grams counted in other blocks. If most qualify, select all: contiguous slots compress better."""
    needs_response = elsewhere > 0
    # Each bucket needs at least one row to report its distinct n-gram counts.
    needs_response[0] = True
    return (
        slice(None) if needs_response.mean() > 0.5 else np.flatnonzero(needs_response)
    )


def _iter_block_counts(
    order: int, batches: Batches, *, with_deleted: bool
) -> Iterator[tuple[_Block, np.ndarray]]:
    """Yield each block with the counts, per order, of the n-gram ending at each token.

    Counts that exclude the held-out (deleted) texts are only available for held-out blocks.
    """
    codec = BatchCodec(_COUNT_RESPONSE_SCHEMA)
    for address, payloads in group_by_address(batches):
        block = _Block.unpack(next(payloads))
        counts = np.zeros((order, len(block.tokens)))
        for responses in map(codec.unpack, payloads):
            remote_counts = column_to_numpy(
                responses, "elsewhere" if with_deleted else "retained"
            )
            counts[
                column_to_numpy(responses, "order") - 1,
                column_to_numpy(responses, "slot"),
            ] = remote_counts
        for n in range(order):
            slots = np.unique(block.grams(n + 1), return_inverse=True)[1]
            if with_deleted and address % 3 != _UNSEEN:
                np.add.at(counts[n], slots, 1.0)
            counts[n] = counts[n].take(slots)
        yield block, counts


def _count_held_out_events(
    order: int, retained: CorpusTotals, batches: Batches
) -> Batches:
    for block, counts in _iter_block_counts(order, batches, with_deleted=False):
        yield count_events(*estimates(counts, block.starts, retained))


def _score_blocks(
    order: int, trained: CorpusTotals, weights: np.ndarray, batches: Batches
) -> Batches:
    for block, counts in _iter_block_counts(order, batches, with_deleted=True):
        buckets, probs_by_order = estimates(counts, block.starts, trained)
        interpolated_probs = sum(
            weights[:, n][buckets] * probs_by_order[n] for n in range(order + 1)
        )
        add_half_probs = (counts[0] + 0.5) / (
            trained.n_tokens + 0.5 * (trained.n_distinct + 1)
        )
        yield pa.record_batch(
            {
                "doc_id": block.doc_ids,
                "n_tokens": np.diff(block.starts, append=len(block.tokens)),
                "n_known": np.add.reduceat(counts[0] > 0, block.starts, dtype=np.int64),
                "train_tokens": np.full(len(block.starts), trained.n_tokens),
                "base_score": np.add.reduceat(np.log10(add_half_probs), block.starts),
                "score": np.add.reduceat(np.log10(interpolated_probs), block.starts),
            }
        )
