"""Tests that every query expressible in SQL returns the same columns and rows as its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.resources import files

import pytest

from bestiary.sources.tables import EmptyLoadError
from bestiary.sql import load_query_sql
from tests.support import assert_same_table, run_sql

JOBS_REJECTING_EMPTY_LOADS = {"listing_job", "catalog_refresh_job"}
SQL_REFERENCE_QUERIES = [
    (package, sql_file.name.removesuffix(".sql"))
    for package in ("plans", "reports", "analytics", "streaming")
    for sql_file in sorted((files("bestiary") / package / "sql").iterdir())
]


def result_of(lake, package, name):
    return getattr(import_module(f"bestiary.{package}.queries"), name)(
        lake.spark, lake.folder
    ).toArrow()


@pytest.fixture(scope="module")
def run_ahead(request):
    """Like ``result_of``, but run a lake's selected batch queries concurrently, as each spends most of its time waiting."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    batch_queries = dict.fromkeys(
        (case["package"], case["name"])
        for case in cases
        if case["package"] != "streaming"
    )
    pool, futures = ThreadPoolExecutor(4), {}

    def get_result(lake, *query):
        if lake.folder not in futures:
            futures[lake.folder] = {
                key: pool.submit(result_of, lake, *key) for key in batch_queries
            }
        return (
            futures[lake.folder][query].result()
            if query in batch_queries
            else result_of(lake, *query)
        )

    yield get_result
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("package", "name"), SQL_REFERENCE_QUERIES)
def test_query_matches_reference_sql(run_ahead, any_lake, package, name):
    expected = run_sql(any_lake.folder, load_query_sql(package, name))
    if name in JOBS_REJECTING_EMPTY_LOADS and not expected.num_rows:
        with pytest.raises(EmptyLoadError):
            run_ahead(any_lake, package, name)
    else:
        assert_same_table(run_ahead(any_lake, package, name), expected)
