"""Read web archives (ISO 28500) into rows of WARC fields, HTTP headers and payloads."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    get,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    substring,
    substring_index,
    when,
    zip_with,
)

from bestiary.llm.arrays import Batches

_BLANK_LINE = "\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,10})[ \t]*\r?$")
_BATCH_BYTES = 8 * 1024**2


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path`` and parse them with ``parse_records``.

    Each task reads one file at a time, subject to Spark's 2 GB limit. Bytes between records are skipped.
    A truncated or corrupt file yields the records before the error, followed by one all-null row.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return parse_records(files.mapInArrow(_split_files, "record binary"))


def parse_records(raw: DataFrame) -> DataFrame:
    """Parse the binary ``record`` column, which holds one WARC record per row.

    Returns ``record_id``, ``record_type``, ``url``, ``fetched_at``, ``profile``, ``refers_to`` and
    ``payload_digest``, plus ``status``, ``headers`` (ordered ``name``/``value`` pairs) and ``payload``
    for HTTP responses. For other records, the payload is the entire content block. Missing or
    malformed values are null, as is every column of a null or empty record. Each input row produces
    one output row; other input columns are dropped.
    """
    warc_head, warc_body = _split_head_and_body(col("record"))
    parsed = raw.select(
        _parse_headers(warc_head).alias("fields"), warc_body.alias("rest")
    )
    length = get_header("fields", "content-length").try_cast("int")
    parsed = parsed.select("fields", substring("rest", 1, length).alias("block"))

    http_head, http_body = _split_head_and_body(col("block"))
    status_line = substring("block", 1, 16).cast("string")
    status = regexp_extract(status_line, r"^HTTP/[\d.]+ (\d{3})", 1).try_cast("int")
    is_http = col("status").isNotNull()
    return parsed.withColumn("status", status).select(
        get_header("fields", "warc-record-id").alias("record_id"),
        get_header("fields", "warc-type").alias("record_type"),
        btrim(get_header("fields", "warc-target-uri"), lit("<>")).alias("url"),
        get_header("fields", "warc-date").try_cast("timestamp").alias("fetched_at"),
        get_header("fields", "warc-profile").alias("profile"),
        get_header("fields", "warc-refers-to").alias("refers_to"),
        get_header("fields", "warc-payload-digest").alias("payload_digest"),
        "status",
        when(is_http, _parse_headers(http_head)).alias("headers"),
        when(is_http, http_body).otherwise(col("block")).alias("payload"),
    )


def get_header(headers: Column | str, name: str) -> Column:
    """Return the value of the first header matching ``name``, which must be lowercase."""
    return get(F.filter(headers, lambda header: lower(header["name"]) == name), 0)[
        "value"
    ]


def _split_head_and_body(message: Column) -> tuple[Column, Column]:
    """Split a message at the first blank line into header text and body bytes."""
    head = substring_index(message.cast("string"), _BLANK_LINE, 1)
    return make_valid_utf8(head), substr(
        message, octet_length(head) + len(_BLANK_LINE) + 1
    )


def _parse_headers(head: Column) -> Column:
    """Parse the ``name: value`` headers after the start line, unfolding continuation lines."""
    unfolded = regexp_replace(head, r"\r\n[ \t]+", " ")
    names, values = (
        regexp_extract_all(unfolded, lit(r"\n([^:\s]+):([^\r\n]*)"), group)
        for group in (1, 2)
    )
    return zip_with(
        names,
        values,
        lambda name, value: struct(
            name.alias("name"), btrim(value, lit(" \t")).alias("value")
        ),
    )


def _split_files(batches: Batches) -> Batches:
    pending, n_bytes = [], 0
    for content in (content for batch in batches for content in batch["content"]):
        stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
        for record in _iter_records(
            gzip.open(stream) if stream.peek().startswith(_GZIP_MAGIC) else stream
        ):
            pending.append(record)
            n_bytes += len(record or b"")
            if n_bytes >= _BATCH_BYTES:
                yield pa.record_batch({"record": pa.array(pending, pa.binary())})
                pending, n_bytes = [], 0
    yield pa.record_batch({"record": pa.array(pending, pa.binary())})


def _iter_records(stream: BinaryIO) -> Iterator[bytes | None]:
    """Yield each record's bytes, delimited by Content-Length so payloads that resemble records are not split."""
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield _read_record(line, stream)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None


def _read_record(first_line: bytes, stream: BinaryIO) -> bytes:
    lines = [first_line]
    while lines[-1].strip():
        lines.append(stream.readline())
    head = b"".join(lines)
    length_match = _CONTENT_LENGTH.search(head)
    length = int(length_match[1]) if length_match else 0
    block = stream.read(length)
    if not lines[-1] or len(block) < length:
        raise EOFError("the archive ends inside a record")
    return head + block
