"""Report entry points taking ``(spark, lake_dir)``. Auxiliary tables go to the shared checkpoint directory."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.functions.urls import PAGE_SIZE
from bestiary.operators.pages import get_listing_page
from bestiary.plans.history import write_document_history
from bestiary.reports import changes, crawl, flatten, lookups, quality, traffic, upkeep
from bestiary.sources.catalog import RecordedCatalog
from bestiary.sources.lake import Lake


def first_page_peek(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Preview the catalog's first page to check the source before a load."""
    return lookups.fetch_first_page(RecordedCatalog(Lake(spark, lake_dir)))


def point_lookup(
    spark: SparkSession, lake_dir: str, name: str = "zorvanth"
) -> DataFrame:
    """Return the current document for a name. Defaults to the name polled by the availability check."""
    return lookups.get_current_document(Lake(spark, lake_dir).detail_responses(), name)


def page_slice(
    spark: SparkSession, lake_dir: str, offset: int = 30, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of the stored listing, sorted by name, using offset and limit."""
    return get_listing_page(Lake(spark, lake_dir).listing(), offset, limit)


def lookup_join(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Enrich the listing from the typed table by name, without calling the service."""
    lake = Lake(spark, lake_dir)
    return lookups.enrich_listing(lake.listing(), lake.creatures())


def entries_as_of(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Join each listed name to its latest document as of the time it was listed."""
    lake = Lake(spark, lake_dir)
    return lookups.join_documents_as_of(lake.page_responses(), lake.detail_responses())


def listing_freshness(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Report each listed name's document age and failure count since its last valid fetch."""
    lake = Lake(spark, lake_dir)
    return lookups.compute_freshness(lake.listing(), lake.detail_responses())


def page_request_plan(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the page requests that cover the full catalog, flagging those to send or retry."""
    return crawl.plan_page_requests(Lake(spark, lake_dir).page_responses())


def detail_request_urls(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the distinct detail requests for the stored listing, with percent-encoded URLs."""
    return crawl.plan_detail_requests(Lake(spark, lake_dir).listing())


def page_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count rows per page in each listing run, with a running total, to detect short pages."""
    return crawl.count_rows_per_page(Lake(spark, lake_dir).page_responses())


def run_totals(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Summarize requests, collected rows and silent data loss per extraction run."""
    lake = Lake(spark, lake_dir)
    return crawl.summarize_runs(lake.page_responses(), lake.detail_responses())


def page_rejects(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return failed listing requests and write them to an auxiliary table with their body and error."""
    rejects = crawl.find_rejected_pages(Lake(spark, lake_dir).page_responses())
    stored = Lake.scratch(spark).store("page_rejects", rejects).read()
    return stored.select(
        "response_id", "run_no", "page_offset", "status", "reason", "recovered"
    )


def lookup_rejects(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return listed names that yield no document and write them to an auxiliary table with the reason."""
    lake = Lake(spark, lake_dir)
    rejects = crawl.find_rejected_lookups(lake.listing(), lake.detail_responses())
    return Lake.scratch(spark).store("lookup_rejects", rejects).read()


def listing_page_overlaps(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find entries duplicated by offset pagination within a run."""
    return crawl.find_page_overlaps(Lake(spark, lake_dir).page_responses())


def page_link_chains(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Report where a load that paginates by ``next`` links would terminate or enter a cycle."""
    return crawl.trace_next_links(Lake(spark, lake_dir).page_responses())


def outage_windows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Detect service outage windows to identify which loads to rerun."""
    lake = Lake(spark, lake_dir)
    return traffic.detect_outages(lake.page_responses(), lake.detail_responses())


def approx_crawl_coverage(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Estimate the number of distinct names fetched per day and over the trailing week."""
    return traffic.estimate_crawl_coverage(Lake(spark, lake_dir).detail_responses())


def approx_response_quantiles(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Estimate daily latency and payload size percentiles, for setting timeouts and sizing loads."""
    return traffic.estimate_response_quantiles(Lake(spark, lake_dir).detail_responses())


def approx_hot_names(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find names that account for at least 1% of all lookups and are candidates for caching."""
    return traffic.find_hot_names(Lake(spark, lake_dir).detail_responses())


def retry_yield(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Summarize the outcomes of first, second and third attempts, for tuning the retry limit."""
    lake = Lake(spark, lake_dir)
    return traffic.summarize_attempts(lake.page_responses(), lake.detail_responses())


def landing_delays(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Report log completeness a minute, an hour or days after a request, for scheduling loads."""
    lake = Lake(spark, lake_dir)
    return traffic.compute_landing_delays(
        lake.page_responses(), lake.detail_responses()
    )


def request_concurrency(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute peak concurrent requests per hour, to check against the limit agreed with the service."""
    lake = Lake(spark, lake_dir)
    return traffic.compute_peak_concurrency(
        lake.page_responses(), lake.detail_responses()
    )


def decode_abilities(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Flatten the raw documents' abilities into one row per creature and ability."""
    return flatten.abilities(Lake(spark, lake_dir).raw())


def decode_move_details(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Flatten the raw documents' moves into a fact table of how each move is learned."""
    return flatten.explode_move_details(Lake(spark, lake_dir).raw())


def decode_stats_wide(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Pivot the raw documents' stats into one column per stat, with totals."""
    return flatten.pivot_stats(Lake(spark, lake_dir).raw())


def decode_media_manifest(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Build a download manifest of the image and audio URLs in the raw documents."""
    return flatten.build_media_manifest(Lake(spark, lake_dir).raw())


def resource_frontier(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the crawl frontier: every resource that the raw documents link to."""
    return flatten.extract_linked_resources(Lake(spark, lake_dir).raw())


def decode_misfit_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count the values that permissive decoding silently sets to null, per field."""
    return quality.count_type_mismatches(Lake(spark, lake_dir).raw())


def schema_drift(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Report response keys that are missing from the schema, and when they appeared."""
    return quality.find_dropped_keys(Lake(spark, lake_dir).detail_responses())


def payload_schema_discovery(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Infer the raw documents' structure from a full scan, for declaring or extending a schema."""
    return quality.discover_schema(Lake(spark, lake_dir).raw())


def field_completeness(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Profile the completeness of the typed table's 70 leaf fields, to show which are reliable for analysis."""
    return quality.compute_completeness(Lake(spark, lake_dir).creatures())


def typed_key_conflicts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find duplicate ids in the typed table, whether their rows are identical or conflicting."""
    return quality.find_key_conflicts(Lake(spark, lake_dir).creatures())


def typed_rule_violations(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Report typed rows that match the schema but fail validation, e.g. a missing stat or negative weight."""
    return quality.find_rule_violations(Lake(spark, lake_dir).creatures())


def dangling_references(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find links in the typed table that do not match the service's resource index."""
    lake = Lake(spark, lake_dir)
    return quality.find_broken_links(lake.creatures(), lake.resources())


def layer_reconciliation(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find names whose row counts differ across the listing, raw and typed tables."""
    lake = Lake(spark, lake_dir)
    return quality.find_unreconciled_names(lake.listing(), lake.raw(), lake.creatures())


def listing_changes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the entries added, removed or renamed between consecutive listing runs."""
    return changes.diff_listing_runs(Lake(spark, lake_dir).page_responses())


def listing_gaps(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find entries that a listing run missed while they were still in the catalog, with the cause."""
    return changes.find_missed_entries(Lake(spark, lake_dir).page_responses())


def document_changes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Build a change feed of the fields modified in each new document version."""
    history = Lake.scratch(spark).table("document_history")
    write_document_history(Lake(spark, lake_dir).detail_responses(), history)
    return changes.find_changed_fields(history.read())


def reload_diff(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Dry-run a typed table reload from the raw documents and return the diff, including move changes."""
    lake = Lake(spark, lake_dir)
    return changes.preview_reload(lake.creatures(), lake.raw())


def identity_clusters(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Cluster all names that belong to the same entry, across any chain of renames and id changes."""
    lake = Lake(spark, lake_dir)
    return changes.cluster_names_by_url(lake.listing(), lake.page_responses())


def recrawl_priorities(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Estimate the probability that each listed name's document is stale, to allocate a limited request budget."""
    lake = Lake(spark, lake_dir)
    return upkeep.estimate_staleness(lake.listing(), lake.detail_responses())


def name_repairs(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find listed names that fail lookup only due to whitespace, case or Unicode form, with the corrected spelling."""
    lake = Lake(spark, lake_dir)
    return upkeep.find_misspelled_names(lake.listing(), lake.detail_responses())
