"""Run a full lake refresh: load the listing, raw and typed tables in dependency order."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bestiary.functions.urls import PAGE_SIZE
from bestiary.operators.literals import create_literal_df
from bestiary.plans.audit import CapturingCatalog, page_audit
from bestiary.plans.details import load_details
from bestiary.plans.listing import load_listing
from bestiary.plans.typed import load_typed
from bestiary.schemas import INT, LONG, STRING, struct
from bestiary.sources.catalog import Catalog
from bestiary.sources.lake import (
    LISTING_TABLE,
    PAGE_REPORT_TABLE,
    RAW_TABLE,
    TYPED_TABLE,
    Lake,
)
from bestiary.sources.tables import InsufficientRowsError, Table

log = logging.getLogger(__name__)

JOURNAL_TABLE = "refresh_journal"

# One row per completed stage, plus a row with a null stage marking the start of each attempt.
_JOURNAL_SCHEMA = struct(refresh_id=STRING, start_no=INT, stage=STRING, n_rows=LONG)


def refresh(
    catalog: Catalog,
    lake: Lake,
    *,
    page_size: int = PAGE_SIZE,
    last_offset: int | None = None,
    max_loss: float = 1,
    audit: Table | None = None,
) -> dict[str, int]:
    """Run the three loads in order and return each stage's row count.

    Raises if an extraction is empty or its loss ratio exceeds ``max_loss``. This stops the pipeline and
    leaves that stage's table and all downstream tables unchanged. Whether or not these checks pass, the
    lake's page report records each page's result, and ``audit``, if provided, is overwritten with
    per-page counts of the entries that reached the downstream tables.
    """
    capturing_catalog = CapturingCatalog(catalog)

    def write_audit() -> None:
        if audit:
            audit.overwrite(
                page_audit(
                    capturing_catalog.pages, capturing_catalog.details, page_size
                ),
                allow_empty=True,
            )

    try:
        row_counts = {
            stage: run()
            for stage, run in _build_stages(
                capturing_catalog, lake, page_size, last_offset, max_loss
            ).items()
        }
    except InsufficientRowsError:
        write_audit()
        raise
    write_audit()
    return row_counts


def run_resumable_refresh(
    catalog: Catalog,
    lake: Lake,
    refresh_id: str,
    *,
    page_size: int = PAGE_SIZE,
    last_offset: int | None = None,
    max_loss: float = 1,
) -> DataFrame:
    """Refresh the lake, skipping stages completed by an earlier attempt with the same ``refresh_id``.

    A stage is recorded in the journal only after its table is written. If the job stops between the two
    writes, the stage reruns and overwrites its table, so no rows are lost or duplicated. Returns each
    ``stage`` with ``finished_in_start`` and ``n_rows``.
    """
    journal = lake.table(JOURNAL_TABLE)

    def append_journal_entry(stage: str | None, n_rows: int | None) -> None:
        row = dict(zip(_JOURNAL_SCHEMA.names, (refresh_id, attempt_no, stage, n_rows)))
        journal.append(create_literal_df(lake.spark, [row], _JOURNAL_SCHEMA))

    def read_journal() -> DataFrame:
        return journal.read(_JOURNAL_SCHEMA).filter(col("refresh_id") == refresh_id)

    previous_entries = read_journal().collect() if journal.exists() else []
    attempt_no = max((row.start_no for row in previous_entries), default=0) + 1
    append_journal_entry(None, None)
    for stage, run in _build_stages(
        catalog, lake, page_size, last_offset, max_loss
    ).items():
        if any(row.stage == stage for row in previous_entries):
            log.info(
                "%s: finished by an earlier start of refresh %s", stage, refresh_id
            )
        else:
            append_journal_entry(stage, run())
    completed_stages = read_journal().filter(col("stage").isNotNull())
    return completed_stages.select(
        "stage", col("start_no").alias("finished_in_start"), "n_rows"
    )


def _build_stages(
    catalog: Catalog,
    lake: Lake,
    page_size: int,
    last_offset: int | None,
    max_loss: float,
) -> dict[str, Callable[[], int]]:
    listing_table = lake.table(LISTING_TABLE)
    raw_table = lake.table(RAW_TABLE)
    typed_table = lake.table(TYPED_TABLE)
    listing_options = {
        "page_size": page_size,
        "last_offset": last_offset,
        "page_report": lake.table(PAGE_REPORT_TABLE),
    }
    return {
        "listing": lambda: load_listing(
            catalog, listing_table, max_loss=max_loss, **listing_options
        ).n_rows,
        "details": lambda: load_details(
            listing_table, catalog, raw_table, max_loss=max_loss
        ).n_rows,
        "typed": lambda: load_typed(raw_table, typed_table),
    }
