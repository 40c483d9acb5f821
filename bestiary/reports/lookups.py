"""Look up names in ingested data without calling the service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, zeroifnull

from bestiary.functions.responses import is_valid_response, is_success, request_order
from bestiary.functions.text import is_non_blank
from bestiary.functions.time import whole_hours
from bestiary.functions.urls import PAGE_SIZE
from bestiary.operators.answers import failures_since_last_valid
from bestiary.operators.documents import (
    decode_documents,
    decode_valid_documents,
    array_lengths,
    species_name,
)
from bestiary.operators.joins import match
from bestiary.operators.pages import entries, get_listed_names, sightings
from bestiary.operators.running import with_preceding_max
from bestiary.sources.catalog import Catalog

_INITIAL_CANDIDATE_LIMIT = 10


def fetch_first_page(catalog: Catalog, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return the entries of the latest response for offset 0, or no rows if that response is invalid."""
    responses = catalog.page_responses(page_size, last_offset=0).filter(
        col("page_limit") == page_size
    )
    return entries(_take_latest(responses))


def get_current_document(responses: DataFrame, name: str) -> DataFrame:
    """Return the main fields of the name's latest valid response, or no rows if there is none.

    A polled name has bodies in every log file. To avoid scanning them all, its latest responses are
    selected using narrow columns and validated first. All its bodies are read only if none of those is valid.
    """
    successful = responses.filter((col("name") == name) & is_success())
    candidate_ids = [
        row.response_id
        for row in _take_latest(successful, _INITIAL_CANDIDATE_LIMIT)
        .select("response_id")
        .collect()
    ]
    latest_valid = _take_latest(
        successful.filter(col("response_id").isin(candidate_ids) & is_valid_response())
    )
    if not latest_valid.select("response_id").collect():
        latest_valid = _take_latest(successful.filter(is_valid_response()))
    scalar_cols = ["id", "name", "base_experience", "height", "weight"]
    meta_cols = ["response_id", "requested_at"]
    decoded = decode_documents(
        latest_valid,
        *scalar_cols,
        "species.name",
        "moves.move.name",
        text="body",
        keep=meta_cols
    )
    return decoded.select(
        *meta_cols, *scalar_cols, species_name(), *array_lengths("moves")
    )


def _take_latest(responses: DataFrame, n: int = 1) -> DataFrame:
    """Return the n latest responses. Spark takes the top n per partition before merging."""
    return responses.orderBy(request_order().desc()).limit(n)


def enrich_listing(listing: DataFrame, creatures: DataFrame) -> DataFrame:
    """Join each listing row to all typed rows with exactly the same name. Null and blank names never match."""
    attributes = creatures.select(
        "name", "id", "height", "weight", "is_default", species_name()
    )
    return match(listing.filter(is_non_blank("name")), attributes, ["name"])


def join_documents_as_of(
    page_responses: DataFrame, detail_responses: DataFrame
) -> DataFrame:
    """Join each name on each valid page to its latest document as of the page's request time.

    The as-of join is a single ordered pass over the union of both sides, where each listing entry takes
    the latest preceding fetch. This avoids a Cartesian product of a name's entries and fetches.
    """
    named = detail_responses.filter(is_non_blank("name"))
    decoded = decode_valid_documents(
        named, "id", "weight", keep=["name", "requested_at", "response_id"]
    )
    fetches = decoded.selectExpr(
        "name", "requested_at", "struct(requested_at, response_id, id, weight) AS fetch"
    )
    listed = sightings(page_responses).withColumnRenamed(
        "response_id", "page_response_id"
    )
    timeline = listed.unionByName(fetches, allowMissingColumns=True).distinct()

    # On timestamp ties, fetches sort first because their page_response_id is null.
    order_cols = [
        "requested_at",
        asc_nulls_first("page_response_id"),
        "fetch.response_id",
    ]
    forward_filled = with_preceding_max(
        timeline, "fetch", "known", by=["name"], order=order_cols
    )
    return forward_filled.dropna(subset="page_response_id").selectExpr(
        "page_response_id",
        "name",
        "requested_at AS listed_at",
        "known.response_id AS detail_response_id",
        "known.requested_at AS fetched_at",
        "known.id",
        "known.weight",
    )


def compute_freshness(listing: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each listed name's last valid fetch time, its age at the end of the log, and the failure count since."""
    log_end = responses.agg(F.max("requested_at")).scalar()
    failure_stats = get_listed_names(listing).join(
        failures_since_last_valid(responses), "name", "left"
    )
    return failure_stats.select(
        "name",
        "last_good_at",
        whole_hours("last_good_at", log_end).alias("age_hours"),
        zeroifnull("n_failed_since").alias("n_failed_since"),
    )
