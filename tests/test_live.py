"""Tests for the live catalog source, using fake transports instead of the network."""

import gzip
import json
import logging
import time
from dataclasses import replace
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import unquote

import pytest
from pyspark import TaskContext

from bestiary.plans.listing import load_listing
from bestiary.plans.refresh import refresh
from bestiary.reports.traffic import compute_peak_concurrency
from bestiary.sources import transport
from bestiary.sources.http import RequestPolicy, fetch
from bestiary.sources.lake import DETAIL_LOG, LISTING_TABLE
from bestiary.sources.live import LiveCatalog, UnknownCatalogSizeError
from tests.support import assert_same_rows, detail_response, collect_rows

COLLECTION_URL = "https://catalog.example/creature/"
NO_BACKOFF_POLICY = RequestPolicy(
    max_concurrent=4, threads_per_task=2, backoff_seconds=0
)


def make_fake_service(names, first_page_count=None):
    def fake_transport(url, timeout_seconds):
        path, _, query = url.removeprefix(COLLECTION_URL).partition("?")
        if path:
            return (
                (404, "no such entry")
                if path == "gone"
                else (200, json.dumps({"name": unquote(path)}))
            )
        limit, offset = (int(pair.partition("=")[2]) for pair in query.split("&"))
        count = first_page_count if first_page_count and not offset else len(names)
        return 200, json.dumps(
            {
                "count": count,
                "results": [{"name": name} for name in names[offset : offset + limit]],
            }
        )

    return fake_transport


def test_fetch_retries_only_transient_errors_up_to_max_attempts(spark):
    def fake_transport(url, timeout_seconds):
        if url == "silent":
            raise TimeoutError(f"waited {timeout_seconds}")
        return int(url), "body"

    requests = spark.createDataFrame(
        [(url,) for url in ["200", "404", "429", "503", "silent"]], "url string"
    )
    attempts = fetch(requests, NO_BACKOFF_POLICY, fake_transport).select(
        "url", "attempt", "status", "error"
    )
    retried = [
        ("429", 429, None),
        ("503", 503, None),
        ("silent", None, "TimeoutError: waited 10.0"),
    ]
    expected = [
        (url, attempt, *outcome) for url, *outcome in retried for attempt in (1, 2, 3)
    ]
    assert_same_rows(
        attempts, [("200", 1, 200, None), ("404", 1, 404, None), *expected]
    )


def test_fetch_runs_requests_in_parallel_within_concurrency_limit(spark):
    def fake_transport(url, timeout_seconds):
        time.sleep(0.05)
        return 200, "{}"

    requests = spark.range(40).selectExpr("string(id) AS url")
    rows = collect_rows(
        fetch(
            requests,
            RequestPolicy(max_concurrent=5, threads_per_task=2),
            fake_transport,
        )
    )
    intervals = [(row["requested_at"], row["landed_at"]) for row in rows]
    in_flight = [
        sum(start <= sent_at < end for start, end in intervals)
        for sent_at, _ in intervals
    ]
    assert len(rows) == 40 and 2 <= max(in_flight) <= 5


def test_live_refresh_requests_each_page_and_name_once(out):
    names = ["a", "a", "b/c d?", "é", "gone", " ", None]
    catalog = LiveCatalog(
        out,
        COLLECTION_URL,
        NO_BACKOFF_POLICY,
        make_fake_service(names, first_page_count=3),
    )
    assert refresh(catalog, out, page_size=2) == {
        "listing": 7,
        "details": 4,
        "typed": 4,
    }
    assert_same_rows(out.creatures().select("name"), [(name,) for name in names[:4]])
    assert_same_rows(
        out.page_responses().select("page_offset"), [(0,), (2,), (4,), (6,)]
    )
    assert_same_rows(
        out.detail_responses().select("name"), [(name,) for name in names[1:5]]
    )


def test_each_listing_fetch_starts_new_run_with_unique_response_ids(out):
    catalog = LiveCatalog(out, COLLECTION_URL, NO_BACKOFF_POLICY, make_fake_service([]))
    catalog.page_responses(60, 0)
    second_run = catalog.page_responses(60, 200)
    assert_same_rows(
        second_run.select("run_no", "page_offset"),
        [(2, 0), (2, 60), (2, 120), (2, 180)],
    )
    assert out.page_responses().select("response_id").distinct().count() == 5


def test_large_run_is_recorded_in_batches(spark, out, caplog):
    caplog.set_level(logging.INFO, "bestiary")
    catalog = LiveCatalog(
        out,
        COLLECTION_URL,
        replace(NO_BACKOFF_POLICY, requests_per_wave=10),
        make_fake_service([]),
    )
    names = spark.range(30).selectExpr("string(id) AS name")
    responses = catalog.detail_responses(names)
    assert_same_rows(responses.select("name"), names)
    assert responses.select("response_id").distinct().count() == 30
    assert caplog.text.count("of 3 recorded") == 3


def test_task_retry_does_not_lose_or_duplicate_responses(spark, out):
    def fake_transport(url, timeout_seconds):
        attempt = TaskContext.get().attemptNumber()
        if url.endswith("/1199") and not attempt:
            raise MemoryError("made-up loss of the task")
        return 200, str(attempt)

    names = spark.range(1200, numPartitions=1).selectExpr("string(id) AS name")
    responses = LiveCatalog(
        out, COLLECTION_URL, NO_BACKOFF_POLICY, fake_transport
    ).detail_responses(names)
    assert_same_rows(responses.select("name"), names)
    assert responses.select("response_id").distinct().count() == 1200
    assert_same_rows(responses.select("body").distinct(), [("0",), ("1",)])


def test_resumed_run_requests_only_pending_names(spark, lake_of, out):
    recorded = [
        detail_response(1, "old"),
        detail_response(2, "done", run_no=2),
        detail_response(3, "gone", 404, run_no=2),
    ]
    out.store(
        DETAIL_LOG,
        lake_of(
            detail_responses=[*recorded, detail_response(4, "down", 503, run_no=2)]
        ).detail_responses(),
    )
    names = spark.createDataFrame(
        [("old",), ("done",), ("gone",), ("down",)], "name string"
    )
    responses = LiveCatalog(
        out, COLLECTION_URL, NO_BACKOFF_POLICY, make_fake_service([]), continue_run=True
    ).detail_responses(names)
    assert responses.count() == 5
    assert_same_rows(
        responses.filter("response_id > 4").select("name", "run_no"),
        [("old", 2), ("down", 2)],
    )


@pytest.mark.parametrize(
    "flaw",
    ["first page fails", "first page lacks a size", "no page has a size", "stale size"],
)
def test_pagination_reaches_last_page_without_reliable_first_page_count(out, flaw):
    healthy_service = make_fake_service([f"n{number}" for number in range(600)])

    def fake_transport(url, timeout_seconds):
        envelope = json.loads(healthy_service(url, timeout_seconds)[1])
        is_first_page = url.endswith("offset=0")
        if is_first_page and flaw == "first page fails":
            raise TimeoutError("made-up silence")
        if is_first_page or flaw == "no page has a size":
            envelope["count"] = 0 if flaw == "stale size" else None
        return 200, json.dumps(envelope)

    report = load_listing(
        LiveCatalog(out, COLLECTION_URL, NO_BACKOFF_POLICY, fake_transport),
        out.table(LISTING_TABLE),
    )
    assert (report.n_rows, report.n_failed_pages) == (
        (540, 1) if flaw == "first page fails" else (600, 0)
    )


def test_pagination_raises_when_catalog_size_cannot_be_determined(out):
    def fake_transport(url, timeout_seconds):
        return (
            (200, '{"results":[{"name":"a"}]}')
            if url.endswith("offset=0")
            else (503, "down")
        )

    with pytest.raises(UnknownCatalogSizeError):
        load_listing(
            LiveCatalog(
                out,
                COLLECTION_URL,
                NO_BACKOFF_POLICY,
                fake_transport,
                max_failed_pages=10,
            ),
            out.table(LISTING_TABLE),
        )


def test_timed_out_requests_count_toward_peak_concurrency(spark, lake_of, out):
    def fake_transport(url, timeout_seconds):
        time.sleep(0.3)
        raise TimeoutError("made-up silence")

    catalog = LiveCatalog(
        out,
        COLLECTION_URL,
        RequestPolicy(max_concurrent=2, max_requests=1),
        fake_transport,
    )
    responses = catalog.detail_responses(
        spark.range(2).selectExpr("string(id) AS name")
    )
    hourly_peaks = compute_peak_concurrency(lake_of().page_responses(), responses)
    assert tuple(
        hourly_peaks.selectExpr("sum(n_requests)", "max(peak_in_flight)").first()
    ) == (2, 2)


def test_fetch_respects_retry_after_up_to_max_pause(spark):
    policy = replace(NO_BACKOFF_POLICY, max_requests=2, max_pause_seconds=0.4)
    attempts = fetch(
        spark.range(1).selectExpr("'busy' AS url"),
        policy,
        lambda url, timeout_seconds: (429, "", 3600),
    )
    first, second = sorted(row.requested_at for row in attempts.collect())
    assert 0.4 <= (second - first).total_seconds() < 60


@pytest.fixture
def network(monkeypatch):
    """Mock HTTPS connections to replay the queued ``answers`` and record connection ``hosts`` and request ``targets``."""
    state = SimpleNamespace(answers=[], hosts=[], targets=[])

    def get_response():
        response = state.answers.pop(0)
        if isinstance(response, Exception):
            raise response
        status, headers, body = response
        return SimpleNamespace(status=status, getheader=headers.get, read=lambda: body)

    def connect(host, timeout):
        state.hosts.append(host)
        return Mock(
            request=lambda method, target, headers: state.targets.append(target),
            getresponse=get_response,
        )

    monkeypatch.setitem(transport._CONNECTION_CLASSES, "https", connect)
    return state


def test_http_transport_reuses_connection_and_reconnects_when_stale(network):
    network.answers += [
        (200, {}, b"\xef\xbb\xbf1"),
        (404, {}, b"2"),
        ConnectionResetError(),
        (200, {}, b"3"),
    ]
    get = transport.HttpTransport()
    assert [get(COLLECTION_URL, 1)[:2] for _ in range(3)] == [
        (200, "1"),
        (404, "2"),
        (200, "3"),
    ]
    assert network.hosts == ["catalog.example"] * 2
    network.answers += [ConnectionResetError(), ConnectionRefusedError()]
    with pytest.raises(ConnectionRefusedError):
        get(COLLECTION_URL, 1)


def test_http_transport_follows_redirects_and_parses_headers(network):
    throttled = (
        429,
        {"Content-Encoding": "gzip", "Retry-After": "7"},
        gzip.compress(b"{}"),
    )
    network.answers += [(301, {"Location": "a/?b=1"}, b""), throttled]
    assert transport.HttpTransport()(f"{COLLECTION_URL}a", 1) == (429, "{}", 7)
    assert network.targets == ["/creature/a", "/creature/a/?b=1"]


def test_invalid_settings_raise_value_error(out):
    with pytest.raises(ValueError):
        RequestPolicy(max_requests=0)
    with pytest.raises(ValueError):
        LiveCatalog(out, COLLECTION_URL.rstrip("/"))
