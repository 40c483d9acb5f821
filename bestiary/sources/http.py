"""Send one GET request per row from the executors and record every attempt."""

import itertools
import logging
import random
import time
import zlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from http.client import HTTPException

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from bestiary.functions.responses import (
    MIN_ERROR_STATUS,
    MIN_SERVER_ERROR_STATUS,
    TOO_MANY_REQUESTS,
)
from bestiary.schemas import EXCHANGE_SCHEMA, LONG
from bestiary.sources.transport import TransportResponse, HttpTransport, Transport

log = logging.getLogger(__name__)

MAX_REQUESTS = 3

_TRANSPORT_ERRORS = (OSError, HTTPException, EOFError, zlib.error)
_URLS_PER_BATCH = 256


@dataclass(frozen=True)
class RequestPolicy:
    """Concurrency, timeout and retry limits for requests. ``max_concurrent`` applies cluster-wide."""

    max_concurrent: int = 32
    threads_per_task: int = 4
    timeout_seconds: float = 10.0
    max_requests: int = MAX_REQUESTS
    backoff_seconds: float = 0.5
    max_pause_seconds: float = 60.0
    requests_per_wave: int = 250_000

    def __post_init__(self) -> None:
        if (
            min(
                self.max_concurrent,
                self.threads_per_task,
                self.max_requests,
                self.requests_per_wave,
            )
            < 1
        ):
            raise ValueError(
                "concurrency, threads, and requests per key and per wave must be at least 1"
            )


def fetch(
    requests: DataFrame, policy: RequestPolicy, transport: Transport | None = None
) -> DataFrame:
    """Fetch each row's ``url``, retrying transient failures, and return one row per attempt.

    Each attempt has a unique ``exchange_no``. Concurrency is capped at the task count times the threads
    per task. Every action on the result resends the requests, so write it to storage first.
    The default transport is HTTP.
    """
    schema = StructType(
        [
            *requests.schema.fields,
            *EXCHANGE_SCHEMA.fields,
            StructField("exchange_no", LONG),
        ]
    )
    arrow_schema = to_arrow_schema(schema)
    n_threads = min(policy.threads_per_task, policy.max_concurrent)
    n_tasks = policy.max_concurrent // n_threads

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exchange_ids = itertools.count(TaskContext.get().partitionId(), n_tasks)
        with closing(HttpTransport()) as default_transport, ThreadPoolExecutor(
            n_threads
        ) as pool:
            send = partial(
                _fetch_with_retries,
                policy=policy,
                transport=transport or default_transport,
            )
            for batch in batches:
                for start in range(0, len(batch), _URLS_PER_BATCH):
                    results = pool.map(
                        send, batch.slice(start, _URLS_PER_BATCH).to_pylist()
                    )
                    rows = [
                        row | {"exchange_no": next(exchange_ids)}
                        for attempts in results
                        for row in attempts
                    ]
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return requests.repartition(n_tasks, "url").mapInArrow(fetch_partition, schema)


def _fetch_with_retries(
    request: dict, policy: RequestPolicy, transport: Transport
) -> list[dict]:
    """Send a request, retrying transient failures, and return every attempt.

    Retries wait for the longer of exponential backoff with jitter and ``Retry-After``, up to ``max_pause_seconds``.
    """
    attempts = []
    for attempt in range(1, policy.max_requests + 1):
        if attempts:
            backoff = policy.backoff_seconds * 2 ** (attempt - 2) * random.uniform(1, 2)
            time.sleep(
                min(
                    max(backoff, attempts[-1].get("retry_after_seconds", 0)),
                    policy.max_pause_seconds,
                )
            )
        exchange = _send_request(request["url"], policy.timeout_seconds, transport)
        attempts.append({**request, **exchange, "attempt": attempt})
        status = exchange.get("status")
        if (
            status is not None
            and status != TOO_MANY_REQUESTS
            and status < MIN_SERVER_ERROR_STATUS
        ):
            break
    if status is None or status >= MIN_ERROR_STATUS:
        log.warning(
            "GET %s failed at attempt %d: %s",
            request["url"],
            len(attempts),
            exchange.get("error", status),
        )
    return attempts


def _send_request(url: str, timeout_seconds: float, transport: Transport) -> dict:
    requested_at = datetime.now(timezone.utc)
    start_time = time.monotonic()
    try:
        result = TransportResponse(*transport(url, timeout_seconds))._asdict()
    except _TRANSPORT_ERRORS as error:
        result = {"error": f"{type(error).__name__}: {error}"}
    timings = {
        "requested_at": requested_at,
        "elapsed_ms": int(1000 * (time.monotonic() - start_time)),
    }
    return {**result, **timings, "landed_at": datetime.now(timezone.utc)}
