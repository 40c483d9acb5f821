"""Preserve data that full overwrites discard: latest valid documents, version history and snapshots."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by

from bestiary.functions.responses import is_valid_response, is_not_found
from bestiary.functions.text import is_non_blank
from bestiary.operators.answers import latest, latest_definitive_responses, with_bodies
from bestiary.operators.documents import TypedLayout, decode_documents
from bestiary.operators.versions import build_document_versions
from bestiary.sources.scratch import checkpoint
from bestiary.sources.tables import Table


def write_current_documents(responses: DataFrame, destination: Table) -> int:
    """Compact the detail log to each name's latest valid response and valid response count (``n_good``)."""
    valid_df = (
        responses.filter(is_non_blank("name") & is_valid_response())
        .select("name", "requested_at", "response_id")
        .distinct()
    )
    latest_df = checkpoint(
        latest(valid_df, ["name"], "response_id", "requested_at", n_good=count("*"))
    )
    documents = with_bodies(latest_df, responses).select(
        "name", "response_id", "requested_at", "body", "n_good"
    )
    return destination.overwrite(documents, allow_empty=True)


def write_document_history(responses: DataFrame, destination: Table) -> int:
    """Write every version of each name's document with its validity period (SCD Type 2).

    Rows contain ``requested_name``, ``version_no``, ``valid_from``, ``valid_to`` (null for the current
    version), ``n_responses`` and the 19 document fields.
    """
    versions = with_bodies(checkpoint(build_document_versions(responses)), responses)
    version_columns = [
        col("name").alias("requested_name"),
        "version_no",
        "valid_from",
        "valid_to",
        "n_responses",
    ]
    return destination.overwrite(
        decode_documents(versions, text="body", keep=version_columns), allow_empty=True
    )


def write_snapshot(
    responses: DataFrame, cutoff: datetime | Column, destination: Table
) -> int:
    """Rebuild the typed table from requests made before ``cutoff``, e.g. to roll back a bad run.

    Each name gets the document from its latest valid response, unless a 404 followed it. The destination
    may be the typed table itself, in either layout. In addition to the 19 document fields, rows include
    the lineage columns ``_requested_name``, ``_response_id`` and ``_requested_at``.
    """
    active_df = checkpoint(
        latest_definitive_responses(
            responses.filter(col("requested_at") < cutoff)
        ).filter(~is_not_found())
    )
    lineage_renames = {
        "name": "_requested_name",
        "response_id": "_response_id",
        "requested_at": "_requested_at",
    }
    bodies = with_bodies(active_df, responses).withColumnsRenamed(lineage_renames)
    documents = TypedLayout.of(destination).decode(
        bodies, "body", keep=list(lineage_renames.values())
    )
    return destination.overwrite(documents, allow_empty=True)


def get_last_run_start(responses: DataFrame) -> Column:
    """Return the last run's first request time as a scalar subquery (null if the log has no runs)."""
    run_starts = responses.groupBy("run_no").agg(F.min("requested_at").alias("start"))
    return run_starts.agg(max_by("start", "run_no")).scalar()
