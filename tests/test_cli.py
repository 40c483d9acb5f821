import re
from pathlib import Path

import pytest

from bestiary.cli import main
from bestiary.cli.commands import QUERIES
from bestiary.settings import TABLE_FORMAT
from bestiary.sources.lake import DETAIL_LOG, PAGE_LOG, RAW_TABLE
from bestiary.sources.tables import InsufficientRowsError, open_table
from tests.support import assert_same_rows, detail_response, page, write_rows

QUERY_GUIDE = Path(__file__).parents[1] / "docs" / "queries.md"
PAGES = [page(1, 0, ["a", "b"]), page(2, 60, ["c"])]
DETAILS = [detail_response(3, "a"), detail_response(4, "b"), detail_response(5, "c")]


@pytest.fixture
def lake(lake_of, out):
    logs = lake_of(page_responses=PAGES, detail_responses=DETAILS)
    out.store(PAGE_LOG, logs.page_responses())
    out.store(DETAIL_LOG, logs.detail_responses())
    return out


def run(lake, command):
    name, *options = command.split()
    main([name, lake.folder, *options])


def test_each_load_mode_accepts_tables_written_by_other_modes(lake):
    run(lake, "refresh --last-offset 0")
    assert lake.creatures().count() == 2
    for command in [
        "listing --mode merge",
        "details --mode top-up",
        "typed --mode strict",
    ]:
        run(lake, command)
    assert lake.creatures().count() == 3
    for command in [
        "listing --last-offset 0",
        "details --mode retry",
        "details",
        "typed",
        "typed --mode plain",
    ]:
        run(lake, command)
    run(lake, "refresh --last-offset 0 --resume today")
    assert lake.creatures().count() == 2
    for command in [
        "typed --mode upsert",
        "typed --mode delete-retired",
        "typed --mode upgrade",
    ]:
        run(lake, command)
    assert_same_rows(
        lake.creatures().select("id", "name"), [(3, "a"), (4, "b"), (5, "c")]
    )


def test_derived_tables_and_query_results_are_written_to_lake(lake, capsys):
    run(lake, "refresh --audit audit")
    assert lake.table("audit").read().count() == 2
    expected_counts = {
        "current_documents": 3,
        "document_history": 3,
        "exported_documents": 3,
        "exported_pages": 1,
    }
    for table, n_rows in expected_counts.items():
        run(lake, f"derive {table}")
        assert lake.table(table).read().count() == n_rows
    run(lake, "derive flat")
    assert lake.table("flat/creature").read().count() == 3
    run(lake, "derive response_archive")
    assert lake.spark.read.parquet(f"{lake.folder}/response_archive").count() == 3
    run(lake, "query run_totals --save-as totals")
    assert lake.table("totals").read().count() == 2
    run(lake, "query first_page_peek")
    assert "/creature/b/" in capsys.readouterr().out


@pytest.mark.parametrize(
    "table",
    ["typed_creatures", "listing_entries", "listing_fetches", "current_creatures"],
)
def test_stream_processes_all_available_input_files(out, tmp_path, table):
    for source, rows in {
        RAW_TABLE: [{"data": "{}"}] * 3,
        PAGE_LOG: PAGES,
        DETAIL_LOG: DETAILS,
    }.items():
        write_rows(tmp_path / "inbox" / source / "first.parquet", source, rows)
    run(out, f"stream {table} --inbox {tmp_path / 'inbox'}")
    assert out.table(table).read().count() == 3


def test_session_config_sets_table_format(spark, lake_of, out):
    pages_df = lake_of(page_responses=PAGES).page_responses()
    spark.conf.set(TABLE_FORMAT, "orc")
    try:
        out.store(PAGE_LOG, pages_df)
        run(out, "listing")
    finally:
        spark.conf.unset(TABLE_FORMAT)
    assert spark.read.orc(f"{out.folder}/catalog_listing.orc").count() == 3


def test_path_option_stores_tables_outside_lake_directory(lake, tmp_path):
    run(
        lake,
        f"refresh --path raw_details={tmp_path}/bronze/documents --path typed_creatures={tmp_path}/silver",
    )
    assert not lake.table(RAW_TABLE).exists()
    assert_same_rows(
        open_table(lake.spark, f"{tmp_path}/silver").read().select("name"),
        [("a",), ("b",), ("c",)],
    )


def test_peek_shows_first_page_and_one_document(lake, capsys):
    run(lake, "peek --name c")
    stdout = capsys.readouterr().out
    assert "/creature/b/" in stdout and "/creature/c/" not in stdout
    assert re.search(r"response_id +\| 5 ", stdout)


def test_snapshot_contains_records_fetched_before_utc_cutoff(lake):
    run(lake, "snapshot earlier --before 2025-03-03T00:05:00")
    assert_same_rows(
        lake.table("earlier").read().select("_requested_name", "id"),
        [("a", 3), ("b", 4)],
    )


def test_compaction_merges_table_files(lake):
    log_table = lake.table(DETAIL_LOG)
    log_table.overwrite(log_table.read().repartition(3))
    run(lake, f"compact {DETAIL_LOG}")
    assert len(log_table.read().inputFiles()) == 1
    assert lake.detail_responses().count() == len(DETAILS)


@pytest.mark.skipif(
    not QUERY_GUIDE.exists(), reason="the docs are not part of the installed package"
)
def test_every_query_is_documented():
    guide_text = QUERY_GUIDE.read_text("utf-8")
    assert [
        name
        for name, query in QUERIES.items()
        if f"| `{name}` | {query.__doc__} |" not in guide_text
    ] == []


def test_load_exceeding_max_loss_leaves_tables_unchanged(lake, lake_of):
    run(lake, "refresh")
    failed_page_logs = lake_of(
        page_responses=[PAGES[0], page(2, 60, status=503)], detail_responses=DETAILS
    )
    missing_detail_logs = lake_of(page_responses=PAGES, detail_responses=DETAILS[:2])
    for logs in (failed_page_logs, missing_detail_logs):
        with pytest.raises(InsufficientRowsError):
            run(lake, f"refresh --logs {logs.folder} --max-loss 0.3")
        assert (lake.listing().count(), lake.raw().count()) == (3, 3)
    run(lake, f"details --logs {missing_detail_logs.folder} --max-loss 0.34")
    assert lake.raw().count() == 2
