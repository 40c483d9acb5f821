"""Parse listing page responses into entries, and paginate entries back into pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    col,
    collect_list,
    count,
    expr,
    from_json,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)

from bestiary.functions.json_text import expand_struct
from bestiary.functions.responses import decode_valid_body
from bestiary.functions.text import is_non_blank
from bestiary.functions.urls import page_url
from bestiary.operators.answers import latest
from bestiary.operators.copies import repeat_rows
from bestiary.operators.running import with_running_sum
from bestiary.schemas import ENVELOPE_SCHEMA, prune_schema
from bestiary.sources.scratch import checkpoint_with_metrics


def parse_pages(responses: DataFrame) -> DataFrame:
    """Add the ``good`` validity flag, the envelope fields (null if invalid) and ``n_entries`` to page responses."""
    parsed = responses.select(
        "*", expand_struct(struct(decode_valid_body(ENVELOPE_SCHEMA).alias("envelope")))
    )
    n_entries = zeroifnull(array_size("envelope.results")).alias("n_entries")
    return parsed.select(
        *responses.columns, isnotnull("envelope").alias("good"), "envelope.*", n_entries
    )


def get_latest_pages(responses: DataFrame) -> DataFrame:
    """Parse the latest response for each page offset."""
    return parse_pages(latest(responses, ["page_offset"], "status", "error", "body"))


def fill_missing_pages(
    pages: DataFrame, page_size: int, last_offset: int | None
) -> DataFrame:
    """Return pages up to ``last_offset``, filling missing offsets with nulls. Empty if ``last_offset`` is None."""
    offsets = pages.sparkSession.range(
        0, 0 if last_offset is None else last_offset + 1, page_size
    )
    return offsets.toDF("page_offset").join(pages, "page_offset", "left")


def parse_page_results() -> Column:
    """Parse a page response's ``results`` array, returning null if it is missing or the response is invalid."""
    return decode_valid_body(prune_schema(ENVELOPE_SCHEMA, "results"))["results"]


def explode_entries(pages: DataFrame, results: Column, *keep_cols: str) -> DataFrame:
    """Explode ``results`` into rows of ``keep_cols``, ``entry_no`` (1-based), ``name`` and ``url``."""
    exploded = pages.select(*keep_cols, posexplode(results).alias("index", "entry"))
    return exploded.select(
        *keep_cols, (col("index") + 1).alias("entry_no"), "entry.name", "entry.url"
    )


def entries(responses: DataFrame, *keep_cols: str) -> DataFrame:
    """Return the entries of all valid page responses, including nulls and duplicates."""
    return explode_entries(responses, parse_page_results(), *keep_cols)


def sightings(responses: DataFrame) -> DataFrame:
    """Return non-blank names from valid pages with their response ID and request time, keeping duplicates."""
    named_entries = entries(responses, "response_id", "requested_at").filter(
        is_non_blank("name")
    )
    return named_entries.select("response_id", "requested_at", "name")


def get_listed_names(listing: DataFrame) -> DataFrame:
    """Return each distinct non-blank name with ``n_listed``, its row count in the listing.

    Blank names are excluded along with nulls because their URL would point to the listing itself.
    """
    return (
        listing.filter(is_non_blank("name"))
        .groupBy("name")
        .agg(count("*").alias("n_listed"))
    )


def get_listing_page(listing: DataFrame, offset: int, limit: int) -> DataFrame:
    """Return one page of the listing sorted by name, with each row's 1-based listing position as ``row_no``.

    This runs a top-k query for ``offset + limit`` rows. Use :func:`to_envelopes` to paginate a whole listing.
    """
    page = listing.orderBy(*_name_sort_order()).offset(offset).limit(limit)
    sorted_page = page.coalesce(1).sortWithinPartitions(*_name_sort_order())
    return sorted_page.select(
        (monotonically_increasing_id() + offset + 1).alias("row_no"), "name", "url"
    )


def to_envelopes(listing: DataFrame, page_size: int, collection_url: str) -> DataFrame:
    """Paginate the listing in name order, returning ``page_offset`` and the JSON envelope as ``body``."""
    entry_counts = listing.groupBy("name", "url").agg(count("*").alias("n_copies"))
    running_counts = with_running_sum(
        entry_counts, "n_copies", "places_taken", order=_name_sort_order()
    )
    running_counts, metrics = checkpoint_with_metrics(
        running_counts, n_rows=F.sum("n_copies")
    )
    n_rows = metrics["n_rows"] or 0
    numbered = repeat_rows(running_counts, "n_copies").selectExpr(
        "places_taken - n_copies + copy_no AS place", "struct(name, url) AS entry"
    )
    pages = numbered.groupBy(
        expr(f"(place div {page_size}) * {page_size}").alias("page_offset")
    ).agg(sort_array(collect_list(struct("place", "entry")))["entry"].alias("results"))
    next_offset = col("page_offset") + page_size
    prev_offset = col("page_offset") - page_size
    envelope = struct(
        lit(n_rows).alias("count"),
        when(
            next_offset < n_rows, page_url(collection_url, page_size, next_offset)
        ).alias("next"),
        when(prev_offset >= 0, page_url(collection_url, page_size, prev_offset)).alias(
            "previous"
        ),
        "results",
    )
    return pages.select(
        "page_offset", to_json(envelope, {"ignoreNullFields": "false"}).alias("body")
    )


def from_envelopes(pages: DataFrame) -> DataFrame:
    """Parse the output of :func:`to_envelopes` into entries with their ``page_offset`` and ``entry_no``."""
    return explode_entries(
        pages, from_json("body", ENVELOPE_SCHEMA)["results"], "page_offset"
    )


def _name_sort_order() -> list[Column]:
    return [asc_nulls_last("name"), asc_nulls_last("url")]
