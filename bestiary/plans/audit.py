"""Audit a refresh by page: how many entries each page returned and how many resolved to documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, isnotnull, isnull, lit, when

from bestiary.functions.responses import is_success
from bestiary.functions.text import is_non_blank
from bestiary.operators.answers import latest, with_bodies
from bestiary.operators.documents import decode_valid_documents
from bestiary.operators.joins import lookup
from bestiary.operators.pages import get_latest_pages, fill_missing_pages
from bestiary.sources.catalog import Catalog
from bestiary.sources.scratch import checkpoint, checkpoint_with_metrics

_COUNT_COLUMNS = ["n_entries", "n_bad_names", "n_documents", "n_lost", "n_without_id"]


class CapturingCatalog:
    """Catalog wrapper that captures responses so the audit does not have to repeat the requests."""

    def __init__(self, catalog: Catalog):
        self._catalog = catalog
        self.pages: DataFrame | None = None
        self.details: DataFrame | None = None

    def page_responses(self, page_size: int, last_offset: int | None) -> DataFrame:
        self.pages = self._catalog.page_responses(page_size, last_offset)
        return self.pages

    def detail_responses(self, names: DataFrame) -> DataFrame:
        self.details = self._catalog.detail_responses(names)
        return self.details


def page_audit(
    page_responses: DataFrame, detail_responses: DataFrame | None, page_size: int
) -> DataFrame:
    """Return the ``outcome`` and counts for each ``page_offset`` up to the highest recorded offset.

    The outcome is unrecorded, failed, empty or loaded. ``n_entries`` breaks down into ``n_bad_names``
    (invalid names), ``n_documents`` (successful lookups) and ``n_lost`` (no document returned).
    ``n_without_id`` counts documents with no id. If there are no detail responses, e.g. because the
    listing load was rejected, every valid name counts as lost.
    """
    pages, metrics = checkpoint_with_metrics(
        get_latest_pages(page_responses).select(
            "page_offset", "good", "n_entries", col("results.name").alias("names")
        ),
        last_offset=F.max("page_offset"),
    )
    listed_names = pages.select("page_offset", explode("names").alias("name")).filter(
        is_non_blank("name")
    )
    if detail_responses is None:
        lookup_results = listed_names.withColumn("has_id", lit(None).cast("boolean"))
    else:
        successful_responses = latest(
            detail_responses, ["name"], "response_id", "status"
        ).filter(is_success())
        documents = decode_valid_documents(
            with_bodies(checkpoint(successful_responses), detail_responses),
            "id",
            keep=["name"],
        )
        lookup_results = lookup(
            listed_names,
            documents.select("name", isnotnull("id").alias("has_id")),
            ["name"],
            "left",
        )
    counts = lookup_results.groupBy("page_offset").agg(
        expr("count(has_id) AS n_documents"),
        expr("count_if(has_id IS NULL) AS n_lost"),
        expr("count_if(NOT has_id) AS n_without_id"),
    )

    all_pages = fill_missing_pages(
        pages.drop("names"), page_size, metrics["last_offset"]
    )
    pages_with_counts = all_pages.join(counts, "page_offset", "left").fillna(0)
    return pages_with_counts.withColumn(
        "n_bad_names", expr("n_entries - n_documents - n_lost")
    ).select(
        "page_offset",
        when(isnull("good"), "unrecorded")
        .when(~col("good"), "failed")
        .when(col("n_entries") == 0, "empty")
        .otherwise("loaded")
        .alias("outcome"),
        *[col(name).cast("long") for name in _COUNT_COLUMNS],
    )
