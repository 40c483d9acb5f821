"""Resolve "not modified" revisit records to their original responses, as an HTTP cache would (RFC 9111)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    lit,
    lower,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from bestiary.llm.urls import canonical_url
from bestiary.llm.warc import get_header
from bestiary.operators.joins import fetch, prefilter
from bestiary.operators.running import with_preceding_max
from bestiary.sources.scratch import checkpoint

RESOLVED = "resolved"

# Connection-specific headers, which are not part of a stored response.
_HOP_BY_HOP_HEADERS = [
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "upgrade",
]

# Headers that describe the stored payload, which a response without a body must not update.
_PAYLOAD_HEADERS = [
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "transfer-encoding",
]


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve each not-modified revisit in the output of ``parse_records`` to its original response.

    The original is the latest strictly earlier response for the same canonical URL with status 200
    and a payload. The ``outcome`` is ``resolved`` if an original exists, the revisit refers to no
    other record or digest, and the validators match. In that case ``status``, ``payload`` and
    ``headers`` come from the original, with the revisit's allowed header updates applied. Otherwise all
    three are null, and the outcome is ``no_original``, ``other_original`` or ``validator_mismatch``.
    The other columns are ``record_id``, ``url``, ``fetched_at``, ``original_id`` and ``original_at``.

    The as-of join sorts narrow rows and splits frequently fetched URLs into time ranges. Only the
    required payloads are shuffled, and only once.

    Revisits and responses with a null or invalid URL or timestamp never match. Null headers are
    treated as empty. Empty payloads are valid, and long ones are not truncated. Timestamp ties go to
    the response with the highest id. Duplicate revisits each produce a row; duplicate responses count
    once. Other columns are ignored, and empty input returns no rows.
    """
    headers = coalesce("headers", array().cast(records.schema["headers"].dataType))
    is_full_response = (
        (col("record_type") == "response")
        & (col("status") == 200)
        & col("payload").isNotNull()
    )
    is_not_modified = col("profile").endswith("/server-not-modified") | (
        col("status") == 304
    )
    is_revisit = (col("record_type") == "revisit") & is_not_modified

    # Include the payload hash in the join key so that responses with null or duplicate ids match the right payload.
    response_key = struct(
        "fetched_at", "record_id", xxhash64("payload").alias("hash")
    ).alias("identity")
    response = struct(
        response_key, "payload_digest", "status", headers.alias("headers")
    )
    revisit = struct(
        "record_id", "url", "refers_to", "payload_digest", headers.alias("headers")
    )
    events = records.filter(is_full_response | is_revisit).select(
        canonical_url("url").alias("page"),
        "fetched_at",
        when(is_full_response & col("fetched_at").isNotNull(), response).alias(
            "response"
        ),
        when(is_revisit, revisit).alias("revisit"),
    )
    # Sort revisits first on timestamp ties so that they only match strictly earlier responses.
    order = [
        "fetched_at",
        col("revisit").isNull(),
        coalesce("revisit.record_id", "response.identity.record_id"),
    ]
    matched = with_preceding_max(
        events, "response", "original", order=order, by=["page"]
    ).dropna(subset=["revisit"])
    matched = matched.withColumn(
        "original", when(col("page").isNotNull(), col("original"))
    )

    is_resolved = col("outcome") == RESOLVED
    matched = matched.withColumn(
        "outcome", _resolution_outcome(col("revisit"), col("original"))
    )
    outcomes = _with_merged_headers(matched).select(
        "revisit.record_id",
        "revisit.url",
        "fetched_at",
        "outcome",
        col("original.identity.record_id").alias("original_id"),
        col("original.identity.fetched_at").alias("original_at"),
        when(is_resolved, col("original.status")).alias("status"),
        when(is_resolved, col("merged")).alias("headers"),
        "original.identity",
    )
    outcomes = checkpoint(outcomes)
    resolved = outcomes.filter(is_resolved)
    with_payloads = fetch(
        resolved,
        prefilter(records.select(response_key, "payload"), resolved.select("identity")),
        "identity",
    )
    return with_payloads.unionByName(
        outcomes.filter(~is_resolved), allowMissingColumns=True
    ).drop("identity")


def _resolution_outcome(revisit: Column, original: Column) -> Column:
    record_mismatch = revisit["refers_to"] != original["identity"]["record_id"]
    digest_mismatch = revisit["payload_digest"] != original["payload_digest"]
    return (
        when(original.isNull(), "no_original")
        .when(record_mismatch | digest_mismatch, "other_original")
        .when(_validators_agree(original["headers"], revisit["headers"]), RESOLVED)
        .otherwise("validator_mismatch")
    )


def _validators_agree(stored_headers: Column, revisit_headers: Column) -> Column:
    """Compare ``ETag`` if the revisit has one, otherwise ``Last-Modified``. A revisit with neither always matches.

    A strong ETag must equal the stored one; a weak ETag matches its stored weak or strong form.
    """
    etag = get_header(revisit_headers, "etag")
    stored_etag = get_header(stored_headers, "etag")
    last_modified = get_header(revisit_headers, "last-modified")
    return (
        when(etag.isNotNull(), etag.isin(stored_etag, concat(lit("W/"), stored_etag)))
        .when(
            last_modified.isNotNull(),
            last_modified == get_header(stored_headers, "last-modified"),
        )
        .otherwise(True)
    )


def _with_merged_headers(matched: DataFrame) -> DataFrame:
    """Add ``merged``: the original headers that are not overridden, followed by the revisit's updates."""
    non_updatable_names = concat(
        _hop_by_hop_names("revisit.headers"), lit(_PAYLOAD_HEADERS)
    )
    with_updates = matched.withColumn(
        "updates", _drop_headers("revisit.headers", non_updatable_names)
    )
    names_to_drop = concat(
        _hop_by_hop_names("original.headers"),
        transform("updates.name", lambda name: lower(name)),
    )
    return with_updates.withColumn(
        "merged", concat(_drop_headers("original.headers", names_to_drop), "updates")
    )


def _hop_by_hop_names(headers: str) -> Column:
    """Return the hop-by-hop header names, including those listed in ``Connection``."""
    connection_options = split(
        lower(coalesce(get_header(headers, "connection"), lit(""))), r"\s*,\s*"
    )
    return concat(lit(_HOP_BY_HOP_HEADERS), connection_options)


def _drop_headers(headers: str, names: Column) -> Column:
    def filter_headers(excluded_names: Column) -> Column:
        return F.filter(
            headers, lambda field: ~array_contains(excluded_names, lower(field["name"]))
        )

    # Bind the names to a lambda argument so that they are evaluated once rather than per header.
    return transform(array(names), filter_headers)[0]
