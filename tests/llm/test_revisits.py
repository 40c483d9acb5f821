"""Tests for WARC parsing and revisit resolution. All archives are synthetic, and some are deliberately corrupt."""

import gzip

import pytest

from bestiary.llm.revisits import resolve_revisits
from bestiary.llm.warc import parse_records, read_warc
from bestiary.settings import ROWS_PER_SLICE, overridden
from tests.llm.frames import make_df, with_extra_columns
from tests.support import assert_same_rows

REVISIT_PROFILE_PREFIX = "http://netpreserve.org/warc/1.1/revisit"


def record(
    kind: str,
    name: str | None,
    url: str | None,
    minute: int | None,
    block: bytes,
    **extra_fields: str,
) -> bytes:
    date = (
        None if minute is None else f"2025-01-01T{minute // 60:02}:{minute % 60:02}:00Z"
    )
    fields = {
        "Type": kind,
        "Record-ID": name,
        "Target-URI": url,
        "Date": date,
        **extra_fields,
    }
    lines = [
        f"WARC-{field.replace('_', '-')}: {value}"
        for field, value in fields.items()
        if value is not None
    ]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def http(status: int, headers: tuple[str, ...], body: bytes = b"") -> bytes:
    return "\r\n".join([f"HTTP/1.1 {status} Status", *headers, "", ""]).encode() + body


def response(
    name, url, minute, *headers, body=None, status=200, **extra_fields
) -> bytes:
    return record(
        "response",
        name,
        url,
        minute,
        http(status, headers, name.encode() if body is None else body),
        **extra_fields,
    )


def revisit(name, url, minute, *headers, **extra_fields) -> bytes:
    return record(
        "revisit",
        name,
        url,
        minute,
        http(304, headers),
        Profile=f"{REVISIT_PROFILE_PREFIX}/server-not-modified",
        **extra_fields,
    )


def resolved(spark, records):
    parsed_df = parse_records(
        make_df(spark, [(raw,) for raw in records], "record binary")
    )
    return resolve_revisits(
        with_extra_columns(parsed_df, "page", "original", "content", "outcome")
    )


def test_revisit_resolves_to_latest_prior_full_response_for_same_page(spark):
    url = "http://a.test/p"
    records = [
        revisit("too early", url, 1),
        response("first", url, 1),
        revisit("after first", "https://WWW.a.test/p/#x", 2),
        response("second a", url, 3),
        *[response("second b", url, 3)] * 2,
        response("error", url, 4, status=500),
        response("part", url, 5, status=206),
        response("elsewhere", url + "2", 6),
        *[revisit("after second", url, 7)] * 2,
        record(
            "revisit",
            "by digest",
            url,
            8,
            http(200, ()),
            Profile=f"{REVISIT_PROFILE_PREFIX}/identical-payload-digest",
        ),
        response("empty", url, 9, body=b""),
        record(
            "revisit",
            "bare",
            url,
            10,
            b"",
            Profile=f"{REVISIT_PROFILE_PREFIX}/server-not-modified",
        ),
    ]
    expected = [
        ("too early", "no_original", None, None),
        ("after first", "resolved", "first", b"first"),
        *[("after second", "resolved", "second b", b"second b")] * 2,
        ("bare", "resolved", "empty", b""),
    ]
    assert_same_rows(
        resolved(spark, records).select(
            "record_id", "outcome", "original_id", "payload"
        ),
        expected,
    )


def test_validators_and_references_must_match_original(spark):
    cases = [
        (['ETag: "1"'], ['etag:"1"'], {}, "resolved"),
        (['ETag: "1"'], ['ETag: W/"1"'], {}, "resolved"),
        (['ETag: W/"1"'], ['ETag: W/"1"'], {}, "resolved"),
        (['ETag: W/"1"'], ['ETag: "1"'], {}, "validator_mismatch"),
        (
            ['ETag: "1"', "Last-Modified: Mon"],
            ['ETag: "2"', "Last-Modified: Mon"],
            {},
            "validator_mismatch",
        ),
        ([], ['ETag: "1"'], {}, "validator_mismatch"),
        (['ETag: "1"', "Last-Modified: Mon"], ["Last-Modified: Mon"], {}, "resolved"),
        (["Last-Modified: Mon"], ["Last-Modified: Tue"], {}, "validator_mismatch"),
        ([], [], {"Refers_To": "original", "Payload_Digest": "sha1:A"}, "resolved"),
        ([], [], {"Refers_To": "lost"}, "other_original"),
        ([], [], {"Payload_Digest": "sha1:B"}, "other_original"),
    ]
    records = []
    for index, (original_headers, revisit_headers, fields, _) in enumerate(cases):
        url = f"http://a.test/{index}"
        records.append(
            response("original", url, 1, *original_headers, Payload_Digest="sha1:A")
        )
        records.append(revisit(str(index), url, 2, *revisit_headers, **fields))
    expected = [
        (str(n), case[-1], b"original" if case[-1] == "resolved" else None)
        for n, case in enumerate(cases)
    ]
    assert_same_rows(
        resolved(spark, records).select("record_id", "outcome", "payload"), expected
    )


def test_only_permitted_headers_are_updated(spark):
    original_headers = [
        "Content-Length: 1",
        "Content-Type: text/html",
        "Set-Cookie: a",
        "Set-Cookie: b",
    ]
    original_headers += ["Keep-Alive: 1", "Age: 1"]
    revisit_headers = ["content-length: 0", "set-cookie: c", "set-cookie: d"]
    revisit_headers += ["Connection: close, Age", "Age: 9", "Vary: x,\r\n y"]
    row = resolved(
        spark,
        [
            response("r", "x://a", 1, *original_headers),
            revisit("v", "x://a", 2, *revisit_headers),
        ],
    ).first()
    assert row.status == 200
    expected_headers = [
        "Content-Length: 1",
        "Content-Type: text/html",
        "Age: 1",
        "set-cookie: c",
        "set-cookie: d",
        "Vary: x, y",
    ]
    assert [": ".join(field) for field in row.headers] == expected_headers


def test_skewed_url_is_resolved_across_slices(spark):
    records = [
        (
            response(f"r{minute}", "x://a", minute)
            if minute % 40 == 0
            else revisit(str(minute), "x://a", minute)
        )
        for minute in range(150)
    ]
    with overridden(spark, {ROWS_PER_SLICE: 4}):
        actual_df = resolved(spark, records).select("record_id", "payload")
        assert_same_rows(
            actual_df,
            [(str(n), f"r{n - n % 40}".encode()) for n in range(150) if n % 40],
        )


def test_records_without_url_or_timestamp_are_unmatched(spark):
    records = [None, b"", b"junk", response("r", None, 1), response("r", "x://a", None)]
    records += [response(None, "x://b", 1, body=b"b"), revisit(None, "x://b", 2)]
    records += [
        revisit("no url", None, 2),
        revisit("no time", "x://b", None),
        revisit("a", "x://a", 2),
    ]
    expected = [("no url", None), ("no time", None), ("a", None), (None, b"b")]
    assert_same_rows(resolved(spark, records).select("record_id", "payload"), expected)


def test_empty_archive_returns_no_rows(spark):
    assert resolved(spark, []).count() == 0


@pytest.mark.parametrize("encode", [bytes, gzip.compress], ids=["plain", "gzip"])
def test_read_warc_preserves_payload_bytes_before_truncated_record(
    spark, tmp_path, encode
):
    bodies = [
        bytes(range(256)) * 4000,
        b"\r\n\r\n" + response("inner", "x://b", 1),
        b"",
        b"cut off in the middle" * 9,
    ]
    records = [
        response(str(n), "<x://é>", n, "Server: é", body=body)
        for n, body in enumerate(bodies)
    ]
    (tmp_path / "crawl.warc").write_bytes(b"".join(map(encode, records))[:-30])
    actual_df = read_warc(spark, str(tmp_path)).select("record_id", "url", "payload")
    assert_same_rows(
        actual_df,
        [(str(n), "x://é", body) for n, body in enumerate(bodies[:-1])]
        + [(None, None, None)],
    )
