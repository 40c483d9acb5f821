"""Streams that ingest documents, listing entries, current creatures and distinct payloads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from bestiary.functions.responses import is_valid_response, is_not_found, is_success
from bestiary.functions.text import is_non_blank
from bestiary.operators.answers import latest_definitive_responses, with_bodies
from bestiary.operators.documents import TypedLayout, decode_documents
from bestiary.operators.joins import prefilter
from bestiary.operators.pages import entries
from bestiary.sources.lake import DETAIL_LOG, PAGE_LOG, RAW_TABLE
from bestiary.streaming.base import Stream
from bestiary.streaming.batches import (
    cached,
    deduplicate_across_batches,
    filter_new_keys,
    upsert,
    read_upserted_rows,
    build_id_range_filter,
)

_PAYLOAD_KEY = ["name", "body_sha256"]


class TypedRows(Stream):
    """Decode each incoming raw document into a row of the typed table, with all 19 columns."""

    sources = (RAW_TABLE,)

    def prepare(self, raw_documents: DataFrame) -> DataFrame:
        return TypedLayout.of(self.table).decode(raw_documents)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(batch, batch_id=batch_id)


class ListingEntries(Stream):
    """Append the entries of each valid incoming page, with its ``response_id``. Redelivered pages are dropped."""

    sources = (PAGE_LOG,)

    def prepare(self, responses: DataFrame) -> DataFrame:
        return responses.filter(is_success()).select(
            "response_id", "run_no", "page_offset", "status", "body"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_pages = filter_new_keys(
            self.table, batch, ["response_id"], among=build_id_range_filter(batch)
        )
        self.table.append(
            entries(new_pages, "response_id", "run_no", "page_offset"),
            batch_id=batch_id,
        )


class CurrentCreatures(Stream):
    """Maintain one typed row per active requested name: a valid response upserts it and a 404 deletes it.

    Responses are ordered by request time, not arrival time. The ``deletions`` side table stores each 404
    as a tombstone, so an older, late-arriving response cannot restore a deleted name. Duplicates have no effect.
    """

    sources = (DETAIL_LOG,)

    def prepare(self, responses: DataFrame) -> DataFrame:
        return responses.select("name", "response_id", "requested_at", "status", "body")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the latest responses. Deduplicate first, so a frequently polled name is decoded once per batch."""
        deletions_table = self.table.side_table("deletions")
        metadata_columns = ["requested_name", "response_id", "requested_at"]
        with cached(
            latest_definitive_responses(batch).withColumnRenamed(
                "name", "requested_name"
            )
        ) as latest:
            deletions_table.append(
                latest.filter(is_not_found()).select(metadata_columns),
                batch_id=batch_id,
            )
            tombstones = prefilter(
                deletions_table.read(), latest.select("requested_name")
            ).withColumn("is_gone", lit(True))
            decoded = decode_documents(
                with_bodies(latest.filter(~is_not_found()), batch),
                text="body",
                keep=metadata_columns,
            )
            changes = decoded.unionByName(tombstones, allowMissingColumns=True)
            upsert(
                self.table,
                changes,
                col("requested_name"),
                _get_latest_active_rows,
                batch_id,
                changed_keys=latest,
            )

    def read(self) -> DataFrame:
        """Return ``requested_name``, ``response_id``, ``requested_at`` and the 19 fields of each active name."""
        return read_upserted_rows(self.table)


def _get_latest_active_rows(rows: DataFrame) -> DataFrame:
    recency_window = Window.partitionBy("requested_name").orderBy(
        desc("requested_at"), desc("response_id")
    )
    ranked = rows.withColumn("age", row_number().over(recency_window))
    return ranked.filter("age = 1 AND is_gone IS NULL").drop("age", "is_gone")


class DistinctPayloads(Stream):
    """Store each distinct response body once per name, keyed by ``name`` and ``body_sha256``.

    The ``sightings`` side table tracks when and how often each was seen. A body is validated and hashed
    once, and is shuffled only if it is new.
    """

    sources = (DETAIL_LOG,)

    def prepare(self, responses: DataFrame) -> DataFrame:
        successful_responses = responses.filter(is_non_blank("name") & is_success())
        return successful_responses.select(
            "response_id", "name", "requested_at", "status", "body"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        events = batch.filter(is_valid_response()).selectExpr(
            "response_id",
            "name",
            "sha2(body, 256) AS body_sha256",
            "requested_at AS first_seen_at",
            "requested_at AS last_seen_at",
            "1L AS n_responses",
        )
        sightings = deduplicate_across_batches(
            self.table.side_table("seen"), events, batch_id
        )
        payloads = sightings.groupBy(*_PAYLOAD_KEY).agg(
            F.min("response_id").alias("response_id")
        )
        with cached(
            filter_new_keys(self.table, payloads, _PAYLOAD_KEY)
        ) as new_payloads:
            self.table.append(
                with_bodies(new_payloads, batch).drop("response_id"), batch_id=batch_id
            )
        sightings_table = self.table.side_table("sightings")
        upsert(
            sightings_table,
            sightings.drop("response_id"),
            col("name"),
            _aggregate_sightings,
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return ``first_seen_at``, ``last_seen_at`` and ``n_responses`` per ``name`` and ``body_sha256``."""
        return read_upserted_rows(self.table.side_table("sightings"))


def _aggregate_sightings(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*_PAYLOAD_KEY).agg(
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
        F.sum("n_responses").alias("n_responses"),
    )
