"""Jobs that maintain the listing table, which holds the catalog's names and URLs."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    isnull,
    lit,
    max_by,
    when,
    zeroifnull,
)

from bestiary.functions.responses import page_problem
from bestiary.functions.text import is_non_blank
from bestiary.functions.urls import PAGE_SIZE
from bestiary.operators.answers import latest
from bestiary.operators.literals import create_literal_df
from bestiary.operators.pages import (
    entries,
    get_latest_pages,
    parse_pages,
    fill_missing_pages,
)
from bestiary.schemas import (
    BOOLEAN,
    INT,
    LISTING_SCHEMA,
    LONG,
    STRING,
    TIMESTAMP,
    struct,
)
from bestiary.sources.catalog import Catalog
from bestiary.sources.scratch import checkpoint_with_metrics, staged
from bestiary.sources.tables import EmptyLoadError, InsufficientRowsError, Table

log = logging.getLogger(__name__)

MAX_LOGGED_PAGES = 100

_REPLAY_RESULT_SCHEMA = struct(
    run_no=INT, rows_offered=LONG, written=BOOLEAN, rows_after=LONG, names_after=LONG
)
_MERGED_LISTING_SCHEMA = struct(
    name=STRING,
    url=STRING,
    _first_seen_at=TIMESTAMP,
    _last_seen_at=TIMESTAMP,
    _named_by=struct(requested_at=TIMESTAMP, response_id=LONG, entry_no=INT),
)


@dataclass(frozen=True)
class ListingReport:
    """Page and row counts for a listing load."""

    n_pages: int
    n_failed_pages: int
    n_rows: int


def fetch_latest_pages(
    catalog: Catalog, page_size: int = PAGE_SIZE, last_offset: int | None = None
) -> DataFrame:
    """Fetch and parse the latest response for each page offset. A failed page does not stop pagination."""
    if page_size < 1:
        raise ValueError("the page size must be at least 1")
    return get_latest_pages(catalog.page_responses(page_size, last_offset))


def load_listing(
    catalog: Catalog,
    destination: Table,
    *,
    page_size: int = PAGE_SIZE,
    last_offset: int | None = None,
    max_loss: float = 1,
    page_report: Table | None = None,
) -> ListingReport:
    """Overwrite the listing with the entries from all pages, or from those up to ``last_offset``.

    Failed and unrecorded pages are logged and skipped. Raises ``EmptyLoadError`` if no entries remain,
    or ``InsufficientRowsError`` if the fraction of skipped pages exceeds ``max_loss``. In both cases
    the destination is left unchanged. Every page gets a row in ``page_report``, which defaults to the
    destination's side table of that name. Up to ``MAX_LOGGED_PAGES`` pages are also logged, failures first.
    """
    latest_pages = fetch_latest_pages(catalog, page_size, last_offset).withColumn(
        "problem", page_problem()
    )
    pages, metrics = checkpoint_with_metrics(
        latest_pages.select(
            "page_offset", "status", "error", "problem", "n_entries", "results"
        ),
        last_offset=F.max("page_offset"),
        n_loaded=count("results"),
        n_rows=zeroifnull(F.sum("n_entries")),
    )
    n_pages = (
        0 if metrics["last_offset"] is None else metrics["last_offset"] // page_size + 1
    )
    report = ListingReport(n_pages, n_pages - metrics["n_loaded"], metrics["n_rows"])
    outcomes = fill_missing_pages(
        pages.drop("results"), page_size, metrics["last_offset"]
    )
    _report_pages(outcomes, page_report or destination.side_table("page_report"))
    log.info(
        "listing: %d pages, %d failed, %d rows",
        report.n_pages,
        report.n_failed_pages,
        report.n_rows,
    )
    if not report.n_rows:
        raise EmptyLoadError(
            f"{report.n_pages} pages gave no entries; {destination.path} is kept"
        )
    if report.n_failed_pages / report.n_pages > max_loss:
        raise InsufficientRowsError(
            f"{report.n_failed_pages} of {report.n_pages} pages failed; {destination.path} is kept"
        )
    destination.overwrite(pages.select(inline("results")))
    return report


def _report_pages(outcomes: DataFrame, page_report: Table) -> None:
    problem = when(isnull("n_entries"), "unrecorded").otherwise(col("problem"))
    outcomes = outcomes.withColumn("problem", problem).fillna({"n_entries": 0})
    page_report.overwrite(outcomes, allow_empty=True, allow_new_schema=True)
    sorted_pages = page_report.read(outcomes.schema).orderBy(
        isnull("problem"), "page_offset"
    )
    for page in sorted_pages.limit(MAX_LOGGED_PAGES).collect():
        if page.problem:
            log.warning(
                "page %d failed: %s (%s)",
                page.page_offset,
                page.problem,
                page.error or page.status,
            )
        else:
            log.info("page %d gave %d rows", page.page_offset, page.n_entries)


def replay_listing_runs(responses: DataFrame, table: Table) -> DataFrame:
    """Replay the recorded runs in order as table overwrites and report the result of each.

    The table's own validation rejects the empty load from a run that failed entirely. Returns one row
    per ``run_no`` with ``rows_offered``, ``written``, and the table's resulting row count
    (``rows_after``) and distinct name count (``names_after``).
    """
    pages = parse_pages(latest(responses, ["run_no", "page_offset"], "status", "body"))
    run_results = []
    with staged(
        pages.select("run_no", "results"), partition_by=["run_no"]
    ) as staged_pages:
        for (run_no,) in sorted(staged_pages.select("run_no").distinct().collect()):
            try:
                n_rows = table.overwrite(
                    staged_pages.filter(col("run_no") == run_no).select(
                        inline("results")
                    )
                )
            except EmptyLoadError as exc:
                log.warning("run %d: %s", run_no, exc)
                n_rows = 0
            table_counts = (
                table.read(LISTING_SCHEMA)
                .agg(count("*"), count_distinct("name"))
                .first()
            )
            run_results.append(
                dict(
                    zip(
                        _REPLAY_RESULT_SCHEMA.names,
                        (run_no, n_rows, n_rows > 0, *table_counts),
                    )
                )
            )
    return create_literal_df(table.spark, run_results, _REPLAY_RESULT_SCHEMA)


def merge_listing(responses: DataFrame, table: Table) -> int:
    """Upsert entries from all valid pages by URL, so a failed page never removes existing entries.

    Each URL takes its most recent non-blank name. The source entry for that name is tracked in
    ``_named_by``, so pages can be merged repeatedly or out of order. The merge also adds
    ``_first_seen_at``, ``_last_seen_at`` and ``_action`` (inserted, updated or kept by this merge).
    """
    records = entries(responses, "requested_at", "response_id").select(
        "name",
        "url",
        col("requested_at").alias("_first_seen_at"),
        col("requested_at").alias("_last_seen_at"),
        when(
            is_non_blank("name"), F.struct("requested_at", "response_id", "entry_no")
        ).alias("_named_by"),
        lit(False).alias("is_stored"),
    )
    if table.exists():
        records = records.unionByName(
            table.read(_MERGED_LISTING_SCHEMA).withColumn("is_stored", lit(True))
        )
    by_url = records.dropna(subset="url").groupBy("url")
    merged = by_url.agg(
        max_by("name", "_named_by").alias("sighted_name"),
        F.min(when(col("is_stored"), col("name"))).alias("stored_name"),
        F.min("_first_seen_at").alias("_first_seen_at"),
        F.max("_last_seen_at").alias("_last_seen_at"),
        F.max("_named_by").alias("_named_by"),
        bool_or("is_stored").alias("is_stored"),
    ).withColumn("name", coalesce("sighted_name", "stored_name"))
    action = (
        when(~col("is_stored"), "inserted")
        .when(col("name").eqNullSafe(col("stored_name")), "kept")
        .otherwise("updated")
    )
    return table.overwrite(
        merged.select(*_MERGED_LISTING_SCHEMA.names, action.alias("_action")),
        allow_empty=True,
    )
