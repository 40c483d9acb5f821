"""Serialise JSON in the raw table's canonical format, so that equal documents compare equal as strings.

Items are separated by ``", "`` and keys are followed by ``": "``. A duplicate key keeps its first
position and its last value. Integers are preserved, other numbers use the shortest representation
of the nearest double, and only quotes, backslashes and control characters are escaped. Spark has no
such serialiser, so Python's C parser and encoder run over Arrow batches.
"""

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from bestiary.schemas import STRING

_STRING_OR_INFINITY = re.compile(r'("(?:[^"\\]|\\.)*+")|Infinity')

_CHUNK_BYTES = 1024**2


def canonical_json(text: Column) -> Column:
    """Convert JSON text to the raw table's canonical format. The input must be well-formed JSON or null.

    A Python worker holds each input batch in memory, so write large tables within
    ``settings.limit_arrow_batch_size``.
    """
    return arrow_udf(_canonicalise_batches, STRING)(text)


def _canonicalise_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Canonicalise values one at a time and yield small chunks to avoid copying a whole batch."""
    for batch in batches:
        chunk, n_bytes = [], 0
        for scalar in batch:
            text = scalar.as_py()
            canonical = text and _canonicalise_text(text)
            chunk.append(canonical)
            n_bytes += len(canonical or b"")
            if n_bytes >= _CHUNK_BYTES:
                yield pa.array(chunk, pa.string())
                chunk, n_bytes = [], 0
        if chunk:
            yield pa.array(chunk, pa.string())


def _canonicalise_text(text: str) -> bytes:
    canonical = json.dumps(json.loads(text), ensure_ascii=False, check_circular=False)
    if "Infinity" in canonical:
        # Numbers that overflow a double are serialised as Infinity, which is not valid JSON.
        canonical = _STRING_OR_INFINITY.sub(
            lambda match: match[1] or "1e+999", canonical
        )
    # Lone surrogates cannot be encoded as UTF-8, so they stay escaped.
    return canonical.encode("utf-8", "backslashreplace")
