"""Helpers for building small test data lakes and comparing results."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from bestiary import schemas
from bestiary.sources.lake import SCHEMAS

START_TIME = datetime(2025, 3, 3, tzinfo=timezone.utc)


def at(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def link(name: str | None, url: str | None = None) -> dict:
    return {"name": name, "url": url or f"/creature/{name}/"}


def response(
    response_id: int,
    body,
    status: int | None = 200,
    minute: float | None = None,
    **columns,
) -> dict:
    """Build a response log row. The request time defaults to ``response_id`` minutes after ``START_TIME``."""
    timestamp = at(response_id if minute is None else minute)
    text = json.dumps(body) if isinstance(body, dict) else body
    defaults = {
        "run_no": 1,
        "attempt": 1,
        "requested_at": timestamp,
        "landed_at": timestamp,
        "elapsed_ms": 10,
    }
    return {
        "response_id": response_id,
        "status": status,
        "body": text,
        **defaults,
        **columns,
    }


def detail_response(
    response_id: int, name: str | None, status: int | None = 200, **columns
) -> dict:
    body = columns.pop("body", {"id": response_id, "name": name})
    return response(response_id, body, status, name=name, **columns)


def page(
    response_id: int, offset: int, names=(), status: int | None = 200, **columns
) -> dict:
    body = columns.pop("body", {"results": [link(name) for name in names]})
    return response(
        response_id,
        body,
        status,
        **{"page_offset": offset, "page_limit": 60, **columns},
    )


def creature(creature_id: int | None, stats=(), moves=(), **columns) -> dict:
    return {
        "id": creature_id,
        "stats": [
            {"stat": link(name), "base_stat": value}
            for name, value in zip(schemas.STAT_NAMES, stats)
        ],
        "moves": [{"move": link(name)} for name in moves],
        **columns,
    }


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), path)


def write_lake(lake_dir: Path, **tables: list[dict]) -> str:
    for table in SCHEMAS:
        write_rows(lake_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(lake_dir)


def read_table_rows(lake_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{lake_dir}/{table}.parquet").to_pylist()


def run_sql(lake_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(lake_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table | list) -> list[dict]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table if isinstance(table, list) else table.to_pylist()


def collect_sorted_tuples(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Return rows as tuples sorted by their non-float values, with timestamps converted to UTC."""

    def to_utc(value):
        return value.astimezone(timezone.utc) if isinstance(value, datetime) else value

    rows = [
        tuple(map(to_utc, row.values() if isinstance(row, dict) else row))
        for row in collect_rows(result)
    ]
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def assert_same_rows(
    actual: DataFrame | pa.Table | list, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    expected_approx = [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in collect_sorted_tuples(expected)
    ]
    assert collect_sorted_tuples(actual) == expected_approx


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows."""

    def get_dtypes(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert get_dtypes(actual_table) == get_dtypes(expected)
    assert_same_rows(actual_table, expected)
