"""Test streams with late data, duplicate deliveries and crash recovery."""

import json
from functools import partialmethod
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bestiary.schemas import DOCUMENT_SCHEMA
from bestiary.settings import STREAM_PARTS, overridden
from bestiary.sources.lake import DETAIL_LOG, PAGE_LOG, RAW_TABLE
from bestiary.sources.tables import Table
from bestiary.streaming.backfill import backfill
from bestiary.streaming.ingest import (
    CurrentCreatures,
    DistinctPayloads,
    ListingEntries,
    TypedRows,
)
from bestiary.streaming.monitors import FailureBursts, ListingFetches, RequestHealth
from tests import brute_force
from tests.support import assert_same_rows, at, detail_response, page, write_rows


@pytest.fixture
def deliver(tmp_path):
    """Write one input file per table, then run the stream from its checkpoint to completion."""

    def run(stream, **rows_by_table):
        for table, rows in rows_by_table.items():
            write_rows(
                tmp_path / table / f"{len(list(tmp_path.glob(f'{table}/*')))}.parquet",
                table,
                rows,
            )
        stream.watch(str(tmp_path))

    return run


@pytest.fixture
def deliver_and_crash(deliver, monkeypatch):
    """Like ``deliver``, but crash after ``after_writes`` writes, before the checkpoint is committed."""

    def run(stream, after_writes, **rows_by_table):
        writes = []

        def write_then_crash(table, write, *args, **kwargs):
            n_rows = write(table, *args, **kwargs) if after_writes else 0
            writes.append(n_rows)
            if len(writes) >= after_writes:
                raise OSError("made-up crash")
            return n_rows

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            for write in (Table.append, Table.replace_partitions):
                patch.setattr(
                    Table, write.__name__, partialmethod(write_then_crash, write)
                )
            deliver(stream, **rows_by_table)
        assert not stream.table.spark.streams.active

    return run


def test_typed_rows_are_appended_exactly_once_after_crash(
    deliver, deliver_and_crash, out
):
    table = out.table("typed")
    payloads = ['{"id":1,"cries":{"latest":"x"}}', None, '{"id":2}', '{"id":2}']
    stream = TypedRows(table)
    rows = [{"data": payload} for payload in payloads]
    deliver(stream, **{RAW_TABLE: rows[:2]})
    deliver_and_crash(stream, 1, **{RAW_TABLE: rows[2:3]})
    deliver(stream, **{RAW_TABLE: rows[3:]})
    assert table.read().schema == DOCUMENT_SCHEMA
    assert_same_rows(
        table.read(), [brute_force.decode(payload) for payload in payloads]
    )


@pytest.mark.parametrize("after_writes", [0, 1])
def test_redelivered_page_is_deduplicated_after_crash(
    deliver, deliver_and_crash, out, after_writes
):
    table = out.table("entries")
    first_page = page(1, 0, ["a", "a"])
    second_page = page(2, 0, ["a"])
    stream = ListingEntries(table)
    deliver_and_crash(stream, after_writes, **{PAGE_LOG: [first_page, first_page]})
    deliver(stream, **{PAGE_LOG: [second_page, first_page]})
    assert_same_rows(
        table.read().select("response_id", "entry_no"), [(1, 1), (1, 2), (2, 1)]
    )


def test_late_response_does_not_overwrite_newer_rows_or_restore_deleted_rows(
    deliver, out
):
    stream = CurrentCreatures(out.table("current"))
    deliver(
        stream,
        **{
            DETAIL_LOG: [
                detail_response(5, "kept"),
                detail_response(6, "gone", 404),
                detail_response(7, "back", 404),
            ]
        },
    )
    assert_same_rows(stream.read().select("requested_name", "id"), [("kept", 5)])
    late_responses = [
        detail_response(1, "kept"),
        detail_response(2, "gone"),
        detail_response(3, "kept", 404),
    ]
    deliver(
        stream,
        **{
            DETAIL_LOG: [
                *late_responses,
                detail_response(8, "back"),
                detail_response(9, "kept", 503),
            ]
        },
    )
    assert_same_rows(
        stream.read().select("requested_name", "id"), [("kept", 5), ("back", 8)]
    )
    assert stream.read().columns[3:] == DOCUMENT_SCHEMA.names


@pytest.mark.parametrize("after_writes", [1, 2])
def test_invalid_and_duplicate_responses_are_ignored_after_crash(
    deliver, deliver_and_crash, out, after_writes
):
    stream = CurrentCreatures(out.table("current"))
    # The invalid bodies are synthetic.
    invalid_responses = [
        detail_response(20 + index, "a", body=body)
        for index, body in enumerate([None, "", "{}", '{"id":'])
    ]
    invalid_responses += [
        detail_response(30, None),
        detail_response(31, " "),
        detail_response(32, None, 404),
        detail_response(33, "a", None),
    ]
    deliver(stream, **{DETAIL_LOG: invalid_responses})
    assert stream.read().count() == 0
    deliver_and_crash(
        stream,
        after_writes,
        **{
            DETAIL_LOG: [
                detail_response(1, "a"),
                detail_response(2, "b"),
                *invalid_responses,
            ]
            * 2
        },
    )
    deliver(stream, **{DETAIL_LOG: [detail_response(3, "b", 404)] * 2})
    assert_same_rows(stream.read().select("requested_name", "id"), [("a", 1)])


def test_table_keeps_one_row_per_active_name_when_partition_setting_changes(
    deliver, out
):
    stream = CurrentCreatures(out.table("current"))
    deliver(
        stream,
        **{
            DETAIL_LOG: [
                detail_response(response_id, name)
                for response_id, name in enumerate("abc")
            ]
        },
    )
    with overridden(out.spark, {STREAM_PARTS: 97}):
        deliver(
            stream,
            **{DETAIL_LOG: [detail_response(3, "a"), detail_response(4, "b", 404)]},
        )
    assert_same_rows(
        pq.read_table(stream.table.path, columns=["requested_name", "id"]),
        [("a", 3), ("c", 2)],
    )


@pytest.mark.parametrize("after_writes", [0, 1, 2, 3])
def test_each_payload_is_stored_exactly_once_after_crash(
    deliver, deliver_and_crash, out, after_writes
):
    stream = DistinctPayloads(out.table("payloads"))
    compact_json = '{"id":1}'
    spaced_json = json.dumps({"id": 1})
    rows = [
        detail_response(response_id, "a", body=body)
        for response_id, body in enumerate(
            [compact_json, compact_json, compact_json, spaced_json]
        )
    ]
    deliver_and_crash(stream, after_writes, **{DETAIL_LOG: rows[1:3]})
    deliver(stream, **{DETAIL_LOG: rows})
    assert_same_rows(
        stream.table.read().select("body"), [(compact_json,), (spaced_json,)]
    )
    assert_same_rows(
        stream.read().drop("body_sha256"),
        [("a", at(0), at(2), 3), ("a", at(3), at(3), 1)],
    )


def test_late_response_updates_its_event_time_window(deliver, out):
    stream = RequestHealth(out.table("health"))
    on_time_responses = [
        detail_response(1, "a"),
        detail_response(2, None, None, minute=6000, elapsed_ms=None),
    ]
    deliver(stream, **{DETAIL_LOG: on_time_responses})
    last_hour_row = (at(6000), 1, 0, 0, 1, None, None)
    assert_same_rows(stream.read(), [(at(0), 1, 1, 0, 0, 10.0, 10), last_hour_row])
    deliver(
        stream,
        **{
            DETAIL_LOG: [
                detail_response(3, "a", 404, elapsed_ms=30),
                on_time_responses[0],
            ]
        },
    )
    assert_same_rows(stream.read(), [(at(0), 2, 1, 1, 0, 20.0, 30), last_hour_row])


@pytest.mark.parametrize("after_writes", [0, 1, 2])
def test_response_is_counted_exactly_once_after_crash(
    deliver, deliver_and_crash, out, after_writes
):
    stream = RequestHealth(out.table("health"))
    rows = [detail_response(response_id, "a") for response_id in range(3)]
    deliver(stream, **{DETAIL_LOG: rows[:1]})
    deliver_and_crash(stream, after_writes, **{DETAIL_LOG: rows[:2] * 2})
    deliver(stream, **{DETAIL_LOG: rows})
    assert_same_rows(stream.read().select("n_responses"), [(3,)])


def test_backfill_streams_growing_table_in_place_exactly_once(spark, out):
    stream = TypedRows(out.table("typed"))
    documents_df = spark.range(9, numPartitions=9).selectExpr(
        "to_json(struct(id)) AS data"
    )
    out.table(RAW_TABLE).append(documents_df.limit(1))
    assert backfill(stream, out).count() == 1
    out.table(RAW_TABLE).append(documents_df)
    for _ in range(2):
        assert_same_rows(
            backfill(stream, out, n_batches=2).select("id"),
            [(0,), *[(n,) for n in range(9)]],
        )
    work_folder = Path(stream.table.work_folder.path)
    assert len(list(work_folder.glob("batches/*"))) > 2 and not list(
        work_folder.rglob("*.parquet")
    )


def test_single_file_backfill_processes_rows_exactly_once_after_crash(lake_of, out):
    class CrashOnSecondBatchStream(TypedRows):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            if batch_id:
                raise OSError("made-up crash")

    lake = lake_of(
        raw_details=[
            {"data": json.dumps({"id": document_id})} for document_id in range(30)
        ]
    )
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        backfill(CrashOnSecondBatchStream(out.table("typed")), lake)
    for _ in range(2):
        assert_same_rows(
            backfill(TypedRows(out.table("typed")), lake).select("id"),
            [(n,) for n in range(30)],
        )


def test_late_failure_merges_two_bursts(deliver, out):
    stream = FailureBursts(out.table("bursts"))
    failures = [
        detail_response(response_id, "a", 500, minute=minute)
        for response_id, minute in enumerate([0, 20, 30.001, 10])
    ]
    deliver(stream, **{DETAIL_LOG: [*failures[:3], detail_response(9, "a")]})
    assert stream.read().count() == 3
    deliver(stream, **{DETAIL_LOG: failures[2:]})
    assert_same_rows(
        pq.read_table(stream.table.path, columns=["name", "n_failures"]),
        [("a", 3), ("a", 1)],
    )
    assert_same_rows(
        stream.read(), [("a", at(0), at(20), 3), ("a", at(30.001), at(30.001), 1)]
    )


@pytest.mark.parametrize("after_writes", [1, 2])
def test_listing_detail_join_matches_regardless_of_arrival_order(
    deliver, deliver_and_crash, out, after_writes
):
    stream = ListingFetches(out.table("lag"))
    pages = [page(1, 0, ["a", "a"], minute=10), page(2, 0, ["b"], minute=10)]
    minutes = [9.9, 10, 48 * 60 + 9.9, 48 * 60 + 10]
    details_a = [
        detail_response(response_id, "a", minute=minute)
        for response_id, minute in enumerate(minutes)
    ]
    details_b = [detail_response(7, "b", minute=2000)]
    deliver_and_crash(
        stream, after_writes, **{PAGE_LOG: pages[:1], DETAIL_LOG: details_b}
    )
    deliver(stream, **{PAGE_LOG: pages, DETAIL_LOG: details_a + details_b})
    assert_same_rows(
        stream.read().select("page_response_id", "detail_response_id"),
        [(1, 1), (1, 2), (2, 7)],
    )
