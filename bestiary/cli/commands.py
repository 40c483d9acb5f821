"""CLI command handlers. Each takes a lake and the parsed options."""

import inspect
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bestiary.analytics import queries as analytics_queries
from bestiary.functions.json_text import decode, decode_plainly
from bestiary.functions.urls import PAGE_SIZE
from bestiary.plans import (
    archive,
    details,
    exports,
    history,
    listing,
    migration,
    refresh,
    typed,
    upgrade,
)
from bestiary.plans import queries as job_queries
from bestiary.reports import lookups
from bestiary.reports import queries as report_queries
from bestiary.schemas import with_upgraded_fields
from bestiary.sources.catalog import Catalog, RecordedCatalog
from bestiary.sources.http import RequestPolicy
from bestiary.sources.lake import (
    LISTING_TABLE,
    PAGE_REPORT_TABLE,
    RAW_TABLE,
    TYPED_TABLE,
    Lake,
)
from bestiary.sources.live import LiveCatalog
from bestiary.sources.tables import open_table
from bestiary.streaming import ingest, monitors
from bestiary.streaming import queries as stream_queries
from bestiary.streaming.base import Stream

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (job_queries, report_queries, analytics_queries, stream_queries)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

STREAMS: dict[str, type[Stream]] = {
    TYPED_TABLE: ingest.TypedRows,
    "listing_entries": ingest.ListingEntries,
    "current_creatures": ingest.CurrentCreatures,
    "payloads": ingest.DistinctPayloads,
    "request_health": monitors.RequestHealth,
    "failure_bursts": monitors.FailureBursts,
    "listing_fetches": monitors.ListingFetches,
}

DERIVED_TABLES = [
    "current_documents",
    "document_history",
    "exported_documents",
    "exported_pages",
    "flat",
    "response_archive",
]


def peek(lake: Lake, options: Namespace) -> None:
    """Show the catalog's first page, to check the source before a load."""
    catalog = _catalog(lake, options)
    lookups.fetch_first_page(catalog).show(PAGE_SIZE, truncate=80)
    if options.name:
        name_df = lake.spark.range(1).select(lit(options.name).alias("name"))
        lookups.get_current_document(
            catalog.detail_responses(name_df), options.name
        ).show(vertical=True, truncate=False)


def refresh_all(lake: Lake, options: Namespace) -> None:
    """Load the listing, the raw documents and the typed table in order."""
    catalog = _catalog(lake, options)
    if options.resume:
        refresh.run_resumable_refresh(
            catalog,
            lake,
            options.resume,
            max_loss=options.max_loss,
            **_pagination_kwargs(options),
        )
    else:
        audit_table = lake.table(options.audit) if options.audit else None
        refresh.refresh(
            catalog,
            lake,
            max_loss=options.max_loss,
            audit=audit_table,
            **_pagination_kwargs(options),
        )


def load_listing(lake: Lake, options: Namespace) -> None:
    """Load the listing from the catalog's pages."""
    catalog = _catalog(lake, options)
    table = lake.table(LISTING_TABLE)
    if options.mode == "merge":
        listing.merge_listing(
            catalog.page_responses(**_pagination_kwargs(options)), table
        )
    else:
        page_report = lake.table(PAGE_REPORT_TABLE)
        listing.load_listing(
            catalog,
            table,
            max_loss=options.max_loss,
            page_report=page_report,
            **_pagination_kwargs(options),
        )


def load_details(lake: Lake, options: Namespace) -> None:
    """Load one raw document per listed name."""
    listing_table = lake.table(LISTING_TABLE)
    catalog = _catalog(lake, options)
    raw_table = lake.table(RAW_TABLE)
    if options.mode == "top-up":
        details.append_missing_details(listing_table, catalog, raw_table)
    elif options.mode == "retry":
        details.load_details_with_retries(
            listing_table,
            catalog,
            raw_table,
            lake.table("dead_letters"),
            options.max_requests,
        )
    else:
        details.load_details(
            listing_table, catalog, raw_table, max_loss=options.max_loss
        )


def load_typed(lake: Lake, options: Namespace) -> None:
    """Load the typed table from the raw documents, or bring it up to date from the detail log."""
    table = lake.table(TYPED_TABLE)
    if options.mode == "strict":
        typed.load_typed_strictly(
            lake.table(RAW_TABLE), table, lake.table("quarantine")
        )
    elif options.mode == "upsert":
        typed.upsert_typed(lake.detail_responses(), table)
    elif options.mode == "delete-retired":
        typed.delete_retired(lake.detail_responses(), table, lake.table("tombstones"))
    elif options.mode == "upgrade":
        upgrade.upgrade_schema(
            table, lake.detail_responses(), with_upgraded_fields(table.read().schema)
        )
    else:
        typed.load_typed(
            lake.table(RAW_TABLE),
            table,
            decode_plainly if options.mode == "plain" else decode,
        )


def migrate(lake: Lake, options: Namespace) -> None:
    """Copy the listing, the raw documents and the typed table to another format, and verify the copies."""
    target_format = options.format or migration.get_preferred_format(lake.spark)
    paths = {
        name: f"{options.destination}/{name}.{target_format}"
        for name in (LISTING_TABLE, RAW_TABLE, TYPED_TABLE)
    }
    migration.migrate(
        {
            lake.table(name): open_table(lake.spark, path, target_format)
            for name, path in paths.items()
        }
    )


def derive(lake: Lake, options: Namespace) -> None:
    """Write a further table from the lake's own."""
    match options.table:
        case "current_documents":
            history.write_current_documents(
                lake.detail_responses(), lake.table(options.table)
            )
        case "document_history":
            history.write_document_history(
                lake.detail_responses(), lake.table(options.table)
            )
        case "exported_documents":
            exports.export_documents(lake.creatures(), lake.table(options.table))
        case "exported_pages":
            exports.export_pages(lake.listing(), lake.table(options.table))
        case "flat":
            exports.normalize(
                lake.creatures(), Lake(lake.spark, f"{lake.folder}/{options.table}")
            )
        case "response_archive":
            archive.ResponseArchive(lake, options.table).add(lake.detail_responses())


def snapshot(lake: Lake, options: Namespace) -> None:
    """Rebuild the typed rows as they stood at an earlier time, from the detail log."""
    responses = lake.detail_responses()
    cutoff = options.before or history.get_last_run_start(responses)
    history.write_snapshot(responses, cutoff, lake.table(options.table))


def stream(lake: Lake, options: Namespace) -> None:
    """Keep a table current from the files that arrive in an inbox."""
    STREAMS[options.table](lake.table(options.table)).watch(
        options.inbox, options.every
    )


def compact(lake: Lake, options: Namespace) -> None:
    """Gather a table's small files into large ones."""
    lake.table(options.table).compact()


def query(lake: Lake, options: Namespace) -> None:
    """Run a named query, and show its first rows or store all of them."""
    if set(lake.paths) - {options.save_as}:
        raise SystemExit(
            "a query reads all of its tables from the lake's folder; --path applies to --save-as only"
        )
    result = QUERIES[options.name](lake.spark, lake.folder)
    if options.save_as:
        lake.store(options.save_as, result)
    else:
        result.show(options.rows, truncate=80)


def _catalog(lake: Lake, options: Namespace) -> Catalog:
    if not options.url:
        return RecordedCatalog(Lake(lake.spark, options.logs) if options.logs else lake)
    policy = RequestPolicy(
        options.concurrency,
        timeout_seconds=options.timeout,
        max_requests=options.max_requests,
    )
    return LiveCatalog(lake, options.url, policy, continue_run=options.continue_run)


def _pagination_kwargs(options: Namespace) -> dict:
    return {"page_size": options.page_size, "last_offset": options.last_offset}
