"""Jobs that maintain the raw table, which holds one JSON document per listed name.

Names are never collected to the driver. They are deduplicated before lookup, and duplicates in the
listing are restored afterwards.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from bestiary.functions.canonical import canonical_json
from bestiary.functions.responses import (
    LOOKUP_PROBLEMS,
    is_retryable,
    is_success,
    lookup_problem,
)
from bestiary.functions.text import is_non_blank
from bestiary.operators.answers import final_retry_responses, latest, with_bodies
from bestiary.operators.copies import explode_first_slice, explode_remaining_slices
from bestiary.operators.documents import decode_documents
from bestiary.operators.joins import prefilter
from bestiary.operators.pages import get_listed_names
from bestiary.schemas import STRING, struct
from bestiary.settings import get_rows_per_slice, limit_arrow_batch_size
from bestiary.sources.catalog import Catalog
from bestiary.sources.http import MAX_REQUESTS
from bestiary.sources.scratch import checkpoint, checkpoint_with_metrics, staged
from bestiary.sources.tables import EmptyLoadError, Table

log = logging.getLogger(__name__)

_NAME_SCHEMA = struct(name=STRING)
_INCREMENTAL_RAW_SCHEMA = struct(data=STRING, _requested_name=STRING)


@dataclass(frozen=True)
class DetailsReport:
    """Counts of listing rows read and documents written by a details load."""

    n_names: int
    n_rows: int


def load_details(
    listing: Table, catalog: Catalog, destination: Table, *, max_loss: float = 1
) -> DetailsReport:
    """Overwrite the raw table with one document per listing row.

    Names whose latest response is invalid are logged and skipped. Raises ``EmptyLoadError`` if no
    documents remain, or ``InsufficientRowsError`` if the fraction of listing rows without a document
    exceeds ``max_loss``. In both cases the destination is left unchanged. Responses are selected
    before their bodies are joined in, so the selected documents are shuffled once and written once.
    """
    is_hot_key = is_non_blank("name") & (
        col("n_listed") > get_rows_per_slice(listing.spark)
    )
    name_counts, metrics = checkpoint_with_metrics(
        listing.read(_NAME_SCHEMA).groupBy("name").agg(count("*").alias("n_listed")),
        n_rows=zeroifnull(F.sum("n_listed")),
        n_hot_names=count_if(is_hot_key),
    )
    valid_names = name_counts.filter(is_non_blank("name"))
    responses = catalog.detail_responses(valid_names)

    with (
        limit_arrow_batch_size(listing.spark),
        _log_failed_lookups(_get_latest_responses(valid_names, responses)) as lookups,
    ):
        documents = explode_first_slice(_select_valid_documents(lookups), "n_listed")
        if metrics["n_hot_names"]:
            # Handle skew: resolve the few hot keys again to spread their duplicates across partitions.
            hot_keys = name_counts.filter(is_hot_key)
            hot_lookups = _get_latest_responses(
                hot_keys, prefilter(responses, hot_keys.select("name"))
            )
            documents = documents.unionByName(
                explode_remaining_slices(
                    _select_valid_documents(hot_lookups), "n_listed"
                )
            )
        n_names = metrics["n_rows"]
        n_rows = destination.overwrite(
            documents.select("data"), min_rows=n_names - int(max_loss * n_names)
        )
    log.info("details: %d names read, %d documents collected", n_names, n_rows)
    return DetailsReport(n_names, n_rows)


def append_missing_details(
    listing: Table, catalog: Catalog, raw_table: Table
) -> DataFrame:
    """Append one document for each listed name that is missing from the raw table.

    A document's name can differ from the requested name, so appended rows store the requested name
    in an extra column that does not affect readers of ``data``. Both columns are written atomically,
    which makes reruns idempotent regardless of where the previous run stopped.

    Returns each listed name's ``action``: present, appended (with ``response_id`` and ``id``) or failed.
    """
    existing_documents = decode_documents(
        raw_table.read(_INCREMENTAL_RAW_SCHEMA), "name", keep=["_requested_name"]
    )
    existing_names = existing_documents.select(
        explode(array("name", "_requested_name")).alias("name")
    ).distinct()
    listed_names = get_listed_names(listing.read(_NAME_SCHEMA)).select("name")
    names = checkpoint(
        listed_names.join(
            existing_names.withColumn("action", lit("present")), "name", "left"
        )
    )

    missing_names = names.filter(isnull("action")).select("name")
    responses = prefilter(catalog.detail_responses(missing_names), missing_names)
    with (
        limit_arrow_batch_size(listing.spark),
        _log_failed_lookups(
            _get_latest_responses(missing_names, responses)
        ) as observed_lookups,
        staged(_with_data(observed_lookups)) as lookups,
    ):
        is_valid = isnull("problem")
        n_rows = raw_table.append(
            lookups.filter(is_valid).select(
                "data", col("name").alias("_requested_name")
            )
        )
        action = when(is_valid, "appended").otherwise("failed").alias("action")
        response_id = when(is_valid, col("response_id")).alias("response_id")
        outcomes = checkpoint(
            decode_documents(lookups, "id", keep=["name", action, response_id])
        )
    log.info("details: %d documents appended", n_rows)
    return outcomes.unionByName(
        names.filter(isnotnull("action")), allowMissingColumns=True
    )


def load_details_with_retries(
    listing: Table,
    catalog: Catalog,
    destination: Table,
    dead_letters: Table,
    max_requests: int = MAX_REQUESTS,
) -> DataFrame:
    """Overwrite the raw table with one document per name, retrying transient failures.

    Names without a document go to ``dead_letters``. If no lookup succeeds, the dead letters are still
    written, the destination is left unchanged, and ``EmptyLoadError`` is raised. Returns each listed
    name's ``n_requests``, last ``response_id`` and ``outcome``: landed, gave_up (only retryable
    failures), rejected (a non-retryable response without a document) or unanswered.
    """
    names = get_listed_names(listing.read(_NAME_SCHEMA)).select("name")
    responses = catalog.detail_responses(names)
    final_responses = names.join(
        final_retry_responses(responses, max_requests), "name", "left"
    ).fillna({"n_requests": 0})

    is_valid = isnull("problem")
    outcome = (
        when(is_valid, "landed")
        .when(isnull("response_id"), "unanswered")
        .when(is_retryable(), "gave_up")
        .otherwise("rejected")
    )
    with (
        limit_arrow_batch_size(listing.spark),
        _log_failed_lookups(
            _classify_responses(final_responses, responses)
        ) as observed_lookups,
        staged(_with_data(observed_lookups)) as lookups,
    ):
        outcomes = checkpoint(
            lookups.select(
                "name", "n_requests", "response_id", outcome.alias("outcome")
            )
        )
        dead_letters.overwrite(
            outcomes.filter(col("outcome") != "landed"), allow_empty=True
        )
        destination.overwrite(lookups.filter(is_valid).select("data"))
    return outcomes


def _get_latest_responses(names: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each name with its latest response, if any, and the failure reason in ``problem``."""
    return _classify_responses(
        names.join(
            latest(responses, ["name"], "response_id", "status"), "name", "left"
        ),
        responses,
    )


def _classify_responses(answers: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the ``problem`` column, and join in ``body`` for responses with a success status."""
    answers = checkpoint(answers)
    successful_responses = with_bodies(answers.filter(is_success()), responses)
    combined_responses = successful_responses.unionByName(
        answers.filter(~is_success()), allowMissingColumns=True
    )
    return combined_responses.withColumn("problem", lookup_problem())


def _with_data(answers: DataFrame) -> DataFrame:
    """Replace ``body`` with ``data``: the canonical JSON for the raw table, or null if the lookup failed."""
    return answers.withColumn(
        "data", canonical_json(when(isnull("problem"), col("body")))
    ).drop("body")


def _select_valid_documents(answers: DataFrame) -> DataFrame:
    return _with_data(answers.filter(isnull("problem"))).select("data", "n_listed")


@contextmanager
def _log_failed_lookups(answers: DataFrame) -> Iterator[DataFrame]:
    """Count failed lookups during the write and log one warning per failure reason.

    Large loads have too many failures to log individually; the ``lookup_rejects`` report lists them all.
    """
    observation, metrics = Observation(), []
    for problem in LOOKUP_PROBLEMS:
        failed_name = when(col("problem") == problem, col("name"))
        metrics.append(
            F.struct(
                F.min(failed_name).alias("first_name"),
                count(failed_name).alias("n_names"),
            ).alias(problem)
        )

    def log_failures() -> None:
        for problem, (first_name, n_names) in observation.get.items():
            if n_names:
                log.warning(
                    "lookup of %r failed: %s (as did %d more)",
                    first_name,
                    problem,
                    n_names - 1,
                )

    try:
        yield answers.observe(observation, *metrics)
    except EmptyLoadError:
        log_failures()
        raise
    log_failures()
