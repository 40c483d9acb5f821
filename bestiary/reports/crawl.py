"""Reports on extraction runs: requests, responses and silent data loss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    when,
    zeroifnull,
)

from bestiary.functions.responses import is_valid_response, lookup_problem, page_problem
from bestiary.functions.text import regexp_extract_or_null, is_non_blank
from bestiary.functions.urls import COLLECTION_URL, PAGE_SIZE, detail_url, page_url
from bestiary.operators.answers import latest
from bestiary.operators.chains import follow_links
from bestiary.operators.joins import lookup
from bestiary.operators.pages import entries, get_listed_names, parse_pages
from bestiary.operators.running import with_running_sum
from bestiary.sources.scratch import checkpoint, checkpoint_with_metrics

_PAGE_KEY = ["run_no", "page_offset"]
_NEXT_OFFSET_PATTERN = r"offset=([0-9]{1,18})\z"


def plan_page_requests(
    responses: DataFrame,
    page_size: int = PAGE_SIZE,
    collection_url: str = COLLECTION_URL,
) -> DataFrame:
    """Return the page requests covering the largest reported catalog size, flagging those to send or retry.

    A page needs fetching unless its latest response is valid and has entries.
    """
    last_good_at = F.max(when(col("good"), col("requested_at")))
    latest_pages = latest(
        parse_pages(responses),
        ["page_offset"],
        "n_entries",
        last_good_at=last_good_at,
        n=F.max("count"),
    )
    pages, metrics = checkpoint_with_metrics(latest_pages, size=zeroifnull(F.max("n")))
    offsets = responses.sparkSession.range(0, metrics["size"], page_size).toDF(
        "page_offset"
    )
    return offsets.join(pages, "page_offset", "left").select(
        "page_offset",
        page_url(collection_url, page_size, col("page_offset")).alias("request_url"),
        "last_good_at",
        (zeroifnull("n_entries") == 0).alias("needs_fetch"),
    )


def plan_detail_requests(
    listing: DataFrame, collection_url: str = COLLECTION_URL
) -> DataFrame:
    """Return one request per valid listed name, with its plain and percent-encoded URLs."""
    return get_listed_names(listing).withColumns(
        {
            "plain_url": concat(lit(collection_url), "name"),
            "encoded_url": detail_url(collection_url, col("name")),
        }
    )


def count_rows_per_page(responses: DataFrame) -> DataFrame:
    """Return the request count and latest entry count per run and offset, with each run's running total."""
    deduped = (
        parse_pages(responses)
        .select(*_PAGE_KEY, "requested_at", "response_id", "n_entries", "page_limit")
        .distinct()
    )
    pages = latest(deduped, _PAGE_KEY, "n_entries", "page_limit", n_requests=count("*"))
    page_counts = pages.selectExpr(
        *_PAGE_KEY, "n_requests", "n_entries", "n_entries < page_limit AS is_short"
    )
    return with_running_sum(
        page_counts, "n_entries", "entries_so_far", by=["run_no"], order=["page_offset"]
    )


def summarize_runs(page_responses: DataFrame, detail_responses: DataFrame) -> DataFrame:
    """Count requests, keys, keys whose latest response is invalid, and collected rows per job and run."""
    named = detail_responses.filter(is_non_blank("name"))
    documents = named.withColumn("n_rows", when(is_valid_response(), 1))
    pages = parse_pages(page_responses).withColumn(
        "n_rows", when(col("good"), col("n_entries"))
    )
    return _summarize_job_runs("listing", pages, "page_offset").union(
        _summarize_job_runs("details", documents, "name")
    )


def _summarize_job_runs(job: str, responses: DataFrame, key: str) -> DataFrame:
    """Aggregate one job's responses by run. ``n_rows`` is a response's row count, or null if it is invalid."""
    run_responses = responses.filter(col("run_no").isNotNull())
    deduped = run_responses.select(
        "run_no", key, "requested_at", "response_id", "n_rows"
    ).distinct()
    latest_responses = latest(deduped, ["run_no", key], "n_rows", n_requests=count("*"))
    return latest_responses.groupBy(lit(job).alias("job"), "run_no").agg(
        F.sum("n_requests").alias("n_requests"),
        count("*").alias("n_keys"),
        count_if(col("n_rows").isNull()).alias("n_lost"),
        zeroifnull(F.sum("n_rows")).alias("n_collected"),
    )


def find_rejected_pages(responses: DataFrame) -> DataFrame:
    """Return page responses with no results array, with the reason and whether the run recovered the page."""
    parsed = parse_pages(responses).withColumn("reason", page_problem())
    is_rejected = col("reason").isNotNull()
    diagnostic_cols = [
        "status",
        "reason",
        "error",
        when(is_rejected, col("body")).alias("body"),
    ]
    classified = checkpoint(
        parsed.select("response_id", *_PAGE_KEY, *diagnostic_cols).distinct()
    )
    recovery_status = classified.groupBy(*_PAGE_KEY).agg(
        bool_or(~is_rejected).alias("recovered")
    )
    return lookup(classified.filter(is_rejected), recovery_status, _PAGE_KEY)


def find_rejected_lookups(listing: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the listing rows for which a details load produces no document, with the reason."""
    classified = responses.filter(is_non_blank("name")).withColumn(
        "problem", lookup_problem()
    )
    latest_responses = latest(classified, ["name"], "response_id", "status", "problem")
    reason = (
        when(~is_non_blank("name"), "bad_name")
        .when(col("response_id").isNull(), "never_asked")
        .otherwise(col("problem"))
    )
    joined = lookup(listing, latest_responses, ["name"], "left")
    return joined.select(
        "name", "url", reason.alias("reason"), "response_id", "status"
    ).dropna(subset="reason")


def find_page_overlaps(responses: DataFrame) -> DataFrame:
    """Return the URLs duplicated within a run, as happens when the catalog shifts during pagination."""
    listed = entries(latest(responses, _PAGE_KEY, "status", "body"), *_PAGE_KEY).dropna(
        subset="url"
    )
    url_counts = listed.groupBy("run_no", "url").agg(
        count("*").alias("n_entries"),
        count_distinct("page_offset").alias("n_pages"),
        F.min("page_offset").alias("first_offset"),
        F.max("page_offset").alias("last_offset"),
    )
    return url_counts.filter(col("n_entries") > 1)


def trace_next_links(responses: DataFrame) -> DataFrame:
    """Follow ``next`` links from each valid page of each run, reporting the final offset or a cycle."""
    pages = parse_pages(latest(responses, _PAGE_KEY, "status", "body")).filter("good")
    links = pages.select(
        *_PAGE_KEY, regexp_extract_or_null("next", _NEXT_OFFSET_PATTERN).cast("long")
    )
    return follow_links(links.toDF("graph", "node", "link")).toDF(
        *_PAGE_KEY, "end_offset", "n_hops", "loops"
    )
