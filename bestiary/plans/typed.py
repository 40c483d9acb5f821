"""Jobs that maintain the typed table, which stores documents as 19 nested columns."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.types import StructType

from bestiary.functions.json_text import (
    decode,
    decode_lossless,
    expand_non_null_struct,
    expand_struct,
    is_lossless,
)
from bestiary.functions.responses import is_not_found
from bestiary.functions.text import is_non_blank
from bestiary.operators.answers import (
    failures_since_last_valid,
    latest_by_id,
    with_bodies,
)
from bestiary.operators.documents import TypedLayout
from bestiary.operators.joins import lookup, prefilter
from bestiary.schemas import DOCUMENT_SCHEMA, RAW_SCHEMA, prune_schema
from bestiary.sources.scratch import checkpoint, checkpoint_with_count
from bestiary.sources.tables import Table, overwrite_all

log = logging.getLogger(__name__)


def load_typed(
    raw: Table,
    destination: Table,
    decoder: Callable[[str, StructType], Column] = decode,
) -> int:
    """Overwrite the typed table with one row per raw row, in a single stage without a shuffle.

    Decoding is permissive, so no rows are dropped. An empty raw table produces an empty typed table.
    With ``decode_plainly`` as the decoder, type mismatches lose the same data as a plain ``from_json``.
    """
    layout = TypedLayout.of(destination)
    documents = layout.stored(
        raw.read(RAW_SCHEMA).select(expand_struct(decoder("data", layout.schema)))
    )
    n_rows = destination.overwrite(documents, allow_empty=True)
    log.info("typed: %d rows", n_rows)
    return n_rows


def load_typed_strictly(
    raw: Table, destination: Table, quarantine: Table
) -> tuple[int, int]:
    """Load only the documents that decode losslessly, and return the valid and rejected row counts.

    Rejected rows go to ``quarantine`` with their raw text and a ``reason``: empty, malformed or misfit.
    The raw text is scanned once per output, which is cheaper than materializing the nested rows.
    """
    layout = TypedLayout.of(destination)
    raw_df = raw.read(RAW_SCHEMA)
    valid = layout.stored(
        raw_df.select(expand_non_null_struct(decode_lossless("data", layout.schema)))
    )
    invalid = raw_df.filter(~is_lossless("data", layout.schema))
    reason = (
        when(~is_non_blank("data"), "empty")
        .when(isnull("document"), "malformed")
        .otherwise("misfit")
    )
    with_keys = invalid.withColumn(
        "document", decode("data", prune_schema(DOCUMENT_SCHEMA, "id", "name"))
    )
    rejected = with_keys.select(
        "data", reason.alias("reason"), "document.id", "document.name"
    )
    n_valid, n_rejected = overwrite_all({destination: valid, quarantine: rejected})
    log.info("typed: %d clean rows, %d in quarantine", n_valid, n_rejected)
    return n_valid, n_rejected


def upsert_typed(responses: DataFrame, table: Table) -> DataFrame:
    """Upsert each creature's latest valid document into the table, matching on id.

    The table's column names and types are preserved. Returns the ``id``, ``action`` (updated or
    inserted) and ``response_id`` of each upserted document.
    """
    existing = table.read()
    existing_ids = existing.select("id").distinct().withColumn("action", lit("updated"))
    latest_responses = latest_by_id(responses).withColumn(
        "id", col("id").cast(existing.schema["id"].dataType)
    )
    upserts = checkpoint(
        latest_responses.join(existing_ids, "id", "left").fillna({"action": "inserted"})
    )
    unchanged = lookup(existing, upserts.select("id"), ["id"], "anti").select(
        existing.columns
    )
    incoming = TypedLayout.of(table).decode(with_bodies(upserts, responses), "body")
    n_rows = table.overwrite(
        unchanged.unionByName(incoming, allowMissingColumns=True), allow_empty=True
    )
    log.info("typed: %d rows after the upsert", n_rows)
    return upserts.select("id", "action", "response_id")


def delete_retired(responses: DataFrame, table: Table, tombstones: Table) -> int:
    """Delete rows whose name returned a 404 after its last valid response, and return the count.

    Other errors and malformed bodies are ignored, so an outage deletes nothing. One tombstone
    per row is appended before the delete; a run that fails between the two writes is safe to retry.
    """
    # Only names with a 404 can be retired, so skip body validation for all other names.
    candidates = responses.filter(is_not_found()).select("name").distinct()
    failure_stats = failures_since_last_valid(prefilter(responses, candidates))
    retired = failure_stats.select("name", "last_good_at", "gone_since").dropna(
        subset="gone_since"
    )
    existing = table.read()
    flagged = lookup(existing, retired, ["name"], "left")

    to_delete = flagged.dropna(subset="gone_since").select(
        "id", "name", "last_good_at", "gone_since"
    )
    new_tombstones, n_deleted = checkpoint_with_count(to_delete)
    if tombstones.exists():
        join_keys = ["name", "gone_since"]
        new_tombstones = lookup(
            new_tombstones,
            tombstones.read().select(join_keys).distinct(),
            join_keys,
            "anti",
        )
    tombstones.append(new_tombstones.select(to_delete.columns))
    if n_deleted:
        table.overwrite(
            flagged.filter(isnull("gone_since")).select(existing.columns),
            allow_empty=True,
        )
    log.info("typed: %d retired rows deleted", n_deleted)
    return n_deleted
