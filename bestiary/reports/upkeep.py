"""Maintenance reports that identify stale documents to refetch and misspelled names to correct."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, max_by, struct, zeroifnull

from bestiary.functions.responses import is_valid_response
from bestiary.functions.text import WHITE_SPACE, is_non_blank
from bestiary.functions.time import days_between
from bestiary.operators.joins import lookup
from bestiary.operators.pages import get_listed_names
from bestiary.operators.versions import build_document_versions
from bestiary.schemas import STRING
from bestiary.sources.scratch import checkpoint, checkpoint_with_metrics


def estimate_staleness(listing: DataFrame, responses: DataFrame) -> DataFrame:
    """Estimate the probability that each listed name's document has changed since its last fetch.

    When the request budget does not cover a full load, fetch the names with the highest
    ``stale_chance`` first. It is 1 for a name that was never fetched.

    Changes are modeled as a Poisson process with a constant rate per document. A few fetches give a poor
    estimate of that rate, so each name starts from a gamma prior of one change per catalog-wide mean
    change interval, updated with its own ``n_changes`` and observation time.
    """
    versions_by_name = build_document_versions(responses).groupBy("name")
    fetch_stats, catalog_metrics = checkpoint_with_metrics(
        versions_by_name.agg(
            F.sum("n_responses").alias("n_fetches"),
            count("valid_to").alias("n_changes"),
            F.max("last_seen_at").alias("last_good_at"),
            days_between(F.min("valid_from"), F.max("last_seen_at")).alias(
                "days_watched"
            ),
        ),
        days_per_change=(zeroifnull(F.sum("days_watched")) + 1)
        / (zeroifnull(F.sum("n_changes")) + 1),
    )
    smoothed_changes = col("n_changes") + 1
    smoothed_days = col("days_watched") + catalog_metrics["days_per_change"]
    age_days = days_between(
        "last_good_at", responses.agg(F.max("requested_at")).scalar()
    )
    names = get_listed_names(listing).join(fetch_stats, "name", "left")
    return names.select(
        "name",
        zeroifnull("n_fetches").alias("n_fetches"),
        zeroifnull("n_changes").alias("n_changes"),
        "last_good_at",
        (smoothed_changes / smoothed_days).alias("changes_per_day"),
        (
            1
            - zeroifnull(
                F.pow(smoothed_days / (smoothed_days + age_days), smoothed_changes)
            )
        ).alias("stale_chance"),
    )


def find_misspelled_names(listing: DataFrame, responses: DataFrame) -> DataFrame:
    """Find listed names that never returned a document but have an alternative spelling that did.

    The service matches names exactly, so differences in padding, case or Unicode form fail the lookup.
    Returns ``name``, ``n_listed`` and ``repaired_name``, the most recently fetched valid spelling.
    """
    valid_responses = responses.filter(is_non_blank("name") & is_valid_response())
    fetched_names = checkpoint(
        valid_responses.groupBy("name").agg(F.max("requested_at").alias("last_good_at"))
    )
    latest_name = max_by("name", struct("last_good_at", "name")).alias("repaired_name")
    corrections = (
        fetched_names.select("*", _normalize_name("name"))
        .groupBy("spelling")
        .agg(latest_name)
    )
    unmatched_names = (
        get_listed_names(listing)
        .join(fetched_names, "name", "anti")
        .select("*", _normalize_name("name"))
    )
    return lookup(checkpoint(unmatched_names), corrections, ["spelling"]).select(
        "name", "n_listed", "repaired_name"
    )


def _normalize_name(column: str) -> Column:
    """Trim, lowercase and NFD-normalize a name column. Uses a UDF because Spark lacks Unicode normalization."""

    def normalize(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(pc.utf8_lower(pc.utf8_trim(names, WHITE_SPACE)), "NFD")

    return arrow_udf(normalize, STRING)(column).alias("spelling")
