"""Build the version history (SCD Type 2) of each name's document from the detail log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, sha2, struct, to_json, unhex

from bestiary.functions.json_text import expand_struct
from bestiary.functions.responses import decode_valid_body
from bestiary.functions.text import is_non_blank
from bestiary.operators.running import with_preceding_max, with_running_sum
from bestiary.schemas import DOCUMENT_SCHEMA

_VERSION_WINDOW_ARGS = {"by": ["name"], "order": ["requested_at", "response_id"]}


def build_document_versions(responses: DataFrame) -> DataFrame:
    """Collapse each name's consecutive valid responses with the same decoded document into one version row.

    Reverting to an earlier state starts a new version. Returns ``name``, ``version_no`` (1-based),
    ``valid_from``, ``valid_to`` (null for the current version), ``last_seen_at``, ``n_responses``, and
    the ``response_id`` that started the version. Sorting uses document hashes rather than full documents.
    """
    hashed = _hash_documents(responses).withColumn(
        "timed_state", struct("requested_at", "response_id", "state")
    )
    with_previous = with_preceding_max(
        hashed, "timed_state", "previous", **_VERSION_WINDOW_ARGS
    )
    change_flags = with_previous.selectExpr(
        "name",
        "requested_at",
        "response_id",
        "int(state IS DISTINCT FROM previous.state) AS begins",
    )
    versioned = with_running_sum(
        change_flags, "begins", "version_no", **_VERSION_WINDOW_ARGS
    )

    # A response that starts a version also closes the previous one, so emit a row for each.
    close_flags = expr("if(begins = 1 AND version_no > 1, array(0, 1), array(0))")
    exploded = versioned.withColumn("closes", explode(close_flags))
    return exploded.groupBy("name", expr("int(version_no - closes) AS version_no")).agg(
        expr("min(requested_at) AS valid_from"),
        expr("min(requested_at) FILTER (WHERE closes = 1) AS valid_to"),
        expr("max(requested_at) FILTER (WHERE closes = 0) AS last_seen_at"),
        expr("count_if(closes = 0) AS n_responses"),
        expr(
            "min(response_id) FILTER (WHERE begins = 1 AND closes = 0) AS response_id"
        ),
    )


def _hash_documents(responses: DataFrame) -> DataFrame:
    """Return distinct valid responses with the decoded document's hash as ``state``. Bodies are never shuffled."""
    document_hash = unhex(sha2(to_json(decode_valid_body(DOCUMENT_SCHEMA)), 256)).alias(
        "state"
    )
    named_responses = responses.filter(is_non_blank("name"))
    hashed = named_responses.select(
        "name", "requested_at", "response_id", expand_struct(struct(document_hash))
    )
    return hashed.dropna(subset="state").distinct()
