"""Rules for classifying logged responses, shared by all jobs so that they treat each row consistently."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, isnull, struct, when
from pyspark.sql.types import StructType

from bestiary.functions.json_text import decode_well_formed, is_json_object
from bestiary.functions.text import is_non_blank

MIN_ERROR_STATUS = 400
NOT_FOUND = 404
TOO_MANY_REQUESTS = 429
MIN_SERVER_ERROR_STATUS = 500

LOOKUP_PROBLEMS = ("never_asked", "no_answer", "not_found", "http_error", "bad_body")


def request_order() -> Column:
    """Return the sort key for responses: request time, then response ID. Arrival order is ignored."""
    return struct("requested_at", "response_id")


def is_success() -> Column:
    """Check whether the service returned a status below 400, regardless of the body. Never null."""
    return isnotnull("status") & (col("status") < MIN_ERROR_STATUS)


def is_valid_response() -> Column:
    """Check whether the status is below 400 and the body is a non-empty JSON object. Never null."""
    return is_success() & is_json_object("body", non_empty=True)


def decode_valid_body(schema: StructType) -> Column:
    """Validate and decode the body in a single parse. Return null if the response is invalid."""
    return when(is_success(), decode_well_formed("body", schema))


def is_not_found() -> Column:
    """Check whether the service returned 404 Not Found. Never null."""
    return col("status").eqNullSafe(NOT_FOUND)


def is_retryable() -> Column:
    """Check for a retryable failure: no response, rate limiting or a server error. Never null."""
    status = col("status")
    return (
        status.isNull()
        | (status == TOO_MANY_REQUESTS)
        | (status >= MIN_SERVER_ERROR_STATUS)
    )


def page_problem() -> Column:
    """Return the failure reason for a parsed page, or null if it has a ``results`` array."""
    status = col("status")
    return when(
        col("results").isNull(),
        when(status.isNull(), "no_answer")
        .when(status >= MIN_ERROR_STATUS, "http_error")
        .when(~is_non_blank("body"), "empty_body")
        .when(~is_json_object("body"), "malformed")
        .otherwise("no_results"),
    )


def lookup_problem() -> Column:
    """Return the failure reason for a name lookup, or null if the response is valid.

    A null ``response_id`` means the name was never requested.
    """
    status = col("status")
    return (
        when(isnull("response_id"), "never_asked")
        .when(status.isNull(), "no_answer")
        .when(status == NOT_FOUND, "not_found")
        .when(status >= MIN_ERROR_STATUS, "http_error")
        .when(~is_valid_response(), "bad_body")
    )
