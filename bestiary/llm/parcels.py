"""Shuffle large numbers of small records by batching them into compressed rows.

A Spark row per word of a corpus is several times the size of the word itself. Instead, each task
sorts its records by ``bucket`` and encodes each bucket as one payload row, which Spark shuffles as
usual. With more buckets than ``fan_out``, payloads would shrink to a single record each. They are then
routed to bucket ranges and re-encoded in an intermediate stage, at the cost of an extra shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from bestiary.llm.arrays import (
    Batches,
    strings_to_buffers,
    lengths_to_offsets,
    runs,
    strings_from_buffers,
    column_to_numpy,
)
from bestiary.settings import get_task_count

PAYLOAD_SCHEMA = "address long, parcel array<binary>"
FAN_OUT = 4096

Payload = list[bytes]

_REPACK_BYTES = 32 * 1024**2


class BatchCodec:
    """Compresses record batches column by column. Columns must be integer or binary, without nulls."""

    def __init__(self, schema: pa.Schema):
        self._schema = schema
        self._compress = zstandard.ZstdCompressor(level=1).compress
        self._expand = zstandard.ZstdDecompressor().decompress

    def pack(self, records: pa.RecordBatch) -> Payload:
        """Encode records as one compressed buffer per integer column and two per binary column."""
        buffers = []
        for column in records.columns:
            if pa.types.is_integer(column.type):
                buffers.append(self._pack_integers(column.to_numpy()))
            else:
                data, offsets = strings_to_buffers(column)
                buffers += [
                    self._compress(data),
                    self._pack_integers(np.diff(offsets).astype(np.uint32)),
                ]
        return buffers

    def unpack(self, payload: Payload) -> pa.RecordBatch:
        """Decode a payload produced by ``pack``."""
        buffers, columns = iter(payload), []
        for dtype in self._schema.types:
            if pa.types.is_integer(dtype):
                columns.append(self._unpack_integers(next(buffers), dtype))
            else:
                data = self._expand(next(buffers))
                lengths = self._unpack_integers(next(buffers), pa.uint32()).to_numpy()
                columns.append(strings_from_buffers(data, lengths_to_offsets(lengths)))
        return pa.RecordBatch.from_arrays(columns, schema=self._schema)

    def _pack_integers(self, values: np.ndarray) -> bytes:
        # Byte stream split: bytes of equal significance are similar, so they compress better together.
        return self._compress(
            values.view(np.uint8).reshape(-1, values.itemsize).T.copy()
        )

    def _unpack_integers(self, buffer: bytes, dtype: pa.DataType) -> pa.Array:
        byte_planes = np.frombuffer(self._expand(buffer), np.uint8).reshape(
            dtype.byte_width, -1
        )
        return pa.Array.from_buffers(
            dtype,
            byte_planes.shape[1],
            [None, pa.py_buffer(np.stack(byte_planes, axis=1))],
        )


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records of one schema to their ``bucket``, an index below ``n_buckets``.

    Map tasks encode records with ``post``, ``deliver`` shuffles the payloads, and reduce tasks read
    them with ``group_by_address`` and ``open``. A retried map task must emit the same batches.
    """

    schema: pa.Schema
    n_buckets: int
    fan_out: int = FAN_OUT

    def post(self, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
        """Encode the given columns as ``PAYLOAD_SCHEMA`` rows."""
        return self._pack(
            pa.record_batch(columns, schema=self.schema), self._strides()[0]
        )

    def relay(self, payloads: DataFrame) -> DataFrame:
        """Shuffle and re-encode payloads until each is addressed to a single bucket."""
        strides = self._strides()
        for stride, next_stride in zip(strides, strides[1:]):
            payload_hash = xxhash64("parcel")
            repartitioned = payloads.repartition(
                "address", pmod(payload_hash, lit(stride))
            )
            payloads = repartitioned.sortWithinPartitions(
                "address", payload_hash
            ).mapInArrow(partial(self._repack, next_stride), PAYLOAD_SCHEMA)
        return payloads

    def deliver(self, payloads: DataFrame) -> DataFrame:
        """Shuffle each bucket's payloads into the same partition."""
        return partition_by_address(self.relay(payloads))

    def open(self, payloads: Iterable[Payload], batch_bytes: int) -> Batches:
        """Decode payloads into record batches of about ``batch_bytes`` each."""
        codec = BatchCodec(self.schema)
        pending = []
        n_bytes = 0
        for payload in payloads:
            pending.append(codec.unpack(payload))
            n_bytes += pending[-1].get_total_buffer_size()
            if n_bytes >= batch_bytes:
                yield _drain_batches(pending)
                n_bytes = 0
        if pending:
            yield _drain_batches(pending)

    def _strides(self) -> list[int]:
        """Return the number of buckets per address at each shuffle stage."""
        strides = [1]
        while strides[0] * self.fan_out < self.n_buckets:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def _pack(self, records: pa.RecordBatch, stride: int) -> pa.RecordBatch:
        addresses = column_to_numpy(records, "bucket") // stride
        if (addresses[1:] < addresses[:-1]).any():
            order = np.argsort(addresses, kind="stable")
            records, addresses = records.take(order), addresses[order]
        codec, (starts, lengths) = BatchCodec(self.schema), runs(addresses)
        payloads = [
            codec.pack(records.slice(start, length))
            for start, length in zip(starts, lengths)
        ]
        return pa.record_batch(
            {
                "address": addresses[starts].astype(np.int64),
                "parcel": pa.array(payloads, pa.list_(pa.binary())),
            }
        )

    def _repack(self, stride: int, batches: Batches) -> Batches:
        for _, payloads in group_by_address(batches):
            for records in self.open(payloads, _REPACK_BYTES):
                yield self._pack(records, stride)


def partition_by_address(payloads: DataFrame, *sort_columns: str) -> DataFrame:
    """Repartition by address and sort so that each address's rows are contiguous."""
    return payloads.repartition(
        get_task_count(payloads.sparkSession), "address"
    ).sortWithinPartitions("address", *sort_columns)


def group_by_address(batches: Batches) -> Iterator[tuple[int, Iterator[Payload]]]:
    """Yield each address with a lazy iterator over its payloads. Each address's rows must be contiguous."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["address"].to_pylist(), batch["parcel"])
    )
    for address, group in groupby(rows, itemgetter(0)):
        yield address, (payload.as_py() for _, payload in group)


def _drain_batches(pending: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the batches and clear the list to avoid holding two copies in memory."""
    combined = pa.concat_batches(pending)
    pending.clear()
    return combined
