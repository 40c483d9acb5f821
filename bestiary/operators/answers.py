"""Select responses per key from a response log.

Every selection runs map-side first, so a frequently polled name shuffles only a few rows per task
rather than all of its rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    max_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from bestiary.functions.responses import (
    is_retryable,
    is_valid_response,
    is_not_found,
    request_order,
)
from bestiary.functions.text import is_non_blank
from bestiary.operators.documents import decode_valid_documents
from bestiary.operators.joins import lookup, prefilter
from bestiary.sources.scratch import checkpoint


def latest(
    responses: DataFrame, keys: Sequence[str], *columns: str, **aggregates: Column
) -> DataFrame:
    """Return one row per key with ``columns`` from its latest response and ``aggregates`` over all its responses."""
    grouped = responses.groupBy(*keys).agg(
        max_by(struct(*columns), request_order()).alias("_latest"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    return grouped.select(*keys, "_latest.*", *aggregates)


def latest_definitive_responses(responses: DataFrame) -> DataFrame:
    """Return the latest valid or 404 response per non-blank name, without its body. Others are inconclusive."""
    definitive = responses.filter(
        is_non_blank("name") & (is_not_found() | is_valid_response())
    )
    return latest(definitive, ["name"], "response_id", "requested_at", "status")


def latest_by_id(responses: DataFrame) -> DataFrame:
    """Return each document ``id`` with the ``response_id`` of its latest valid response."""
    documents = decode_valid_documents(
        responses, "id", keep=["requested_at", "response_id"]
    ).dropna(subset="id")
    return latest(documents, ["id"], "response_id")


def with_bodies(selected: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``body`` to ``selected``, which must be materialised and unique by ``response_id``.

    Unselected bodies are filtered out at the scan, so shuffle size scales with the selection rather
    than the full log.
    """
    bodies = prefilter(
        responses.select("response_id", "body"), selected.select("response_id")
    )
    # Force a sort-merge join: JSON compresses so well that Spark could underestimate a large side and broadcast it.
    return selected.join(
        bodies.dropDuplicates(["response_id"]).hint("merge"), "response_id"
    )


def final_retry_responses(responses: DataFrame, max_requests: int) -> DataFrame:
    """Return the response at which a retrying client would stop in each name's latest run.

    The output has ``name``, ``n_requests``, and that response's ``response_id`` and ``status``.
    """
    run_responses = responses.filter(col("run_no").isNotNull())
    distinct = run_responses.select(
        "name", "run_no", "requested_at", "response_id", "status"
    ).distinct()
    # Spark applies the row_number limit before the shuffle, so a hot key shuffles few rows.
    newest_run_first = Window.partitionBy("name").orderBy(
        desc("run_no"), "requested_at", "response_id"
    )
    numbered = distinct.withColumn("n_requests", row_number().over(newest_run_first))
    attempts = numbered.filter(col("n_requests") <= max_requests)

    # Retries stop at the first non-retryable response, or otherwise at the last attempt.
    n_requests = col("n_requests")
    priority = struct(
        "run_no",
        ~is_retryable(),
        when(is_retryable(), n_requests).otherwise(-n_requests),
    )
    final = max_by(struct("n_requests", "response_id", "status"), priority)
    return attempts.groupBy("name").agg(final.alias("final")).select("name", "final.*")


def failures_since_last_valid(responses: DataFrame) -> DataFrame:
    """Summarise each requested name's failures since its last valid response, at ``last_good_at``.

    ``n_failed_since`` counts the subsequent responses and ``gone_since`` is the time of the first 404
    among them. If a name has no valid response, all of its responses are counted.
    """
    named = responses.filter(col("name").isNotNull())
    flagged = checkpoint(
        named.select(
            "name",
            request_order().alias("order"),
            "status",
            is_valid_response().alias("good"),
        )
    )
    last_valid = flagged.groupBy("name").agg(
        F.max(when(col("good"), col("order"))).alias("last_good")
    )
    failures = lookup(flagged.filter(~col("good")), last_valid, ["name"])
    recent_failures = failures.filter(
        col("last_good").isNull() | (col("order") > col("last_good"))
    )
    failure_stats = recent_failures.groupBy("name").agg(
        count_distinct("order.response_id").alias("n_failed_since"),
        F.min(when(is_not_found(), col("order.requested_at"))).alias("gone_since"),
    )
    return last_valid.join(failure_stats, "name", "left").select(
        "name",
        col("last_good.requested_at").alias("last_good_at"),
        zeroifnull("n_failed_since").alias("n_failed_since"),
        "gone_since",
    )
