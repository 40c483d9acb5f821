"""Query functions that expose each stream with the signature ``(spark, lake_dir)``.

Each query backfills its stream from the full lake tables in several batches. The stream writes to a new
table in the shared checkpoint folder, which the query then reads.
"""

from pyspark.sql import DataFrame, SparkSession

from bestiary.operators.documents import array_lengths, species_name
from bestiary.sources.lake import Lake
from bestiary.streaming.backfill import backfill
from bestiary.streaming.base import Stream
from bestiary.streaming.ingest import (
    CurrentCreatures,
    DistinctPayloads,
    ListingEntries,
    TypedRows,
)
from bestiary.streaming.monitors import FailureBursts, ListingFetches, RequestHealth


def stream_typed_ingest(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load incoming raw document files into the typed table, exactly once across restarts."""
    scalar_columns = ["id", "name", "base_experience", "height", "weight", "is_default"]
    return _run_backfill(TypedRows, spark, lake_dir).select(
        *scalar_columns, species_name(), *array_lengths("moves")
    )


def stream_listing_ingest(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Extract listing entries from incoming page responses, deduplicating redelivered pages."""
    listing_entries = _run_backfill(ListingEntries, spark, lake_dir)
    return listing_entries.select(
        "response_id", "entry_no", "run_no", "page_offset", "name", "url"
    )


def stream_current_creatures(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Maintain each name's current document from incoming responses, handling deletes and late rows."""
    return _run_backfill(CurrentCreatures, spark, lake_dir).selectExpr(
        "requested_name AS name",
        "response_id",
        "requested_at",
        "id",
        "base_experience",
        "weight",
    )


def stream_distinct_payloads(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Store each distinct payload once per name, and track when and how often it was seen."""
    return _run_backfill(DistinctPayloads, spark, lake_dir)


def stream_request_health(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Track hourly volume, failures and latency of detail requests, including late responses."""
    return _run_backfill(RequestHealth, spark, lake_dir)


def stream_failure_bursts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Group each name's failed lookups into bursts as responses arrive, so that a burst raises one alert."""
    return _run_backfill(FailureBursts, spark, lake_dir)


def stream_listing_detail_join(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Join incoming listing entries to the documents fetched within the following 48 hours."""
    return _run_backfill(ListingFetches, spark, lake_dir)


def _run_backfill(kind: type[Stream], spark: SparkSession, lake_dir: str) -> DataFrame:
    return backfill(kind(Lake.scratch(spark).table("result")), Lake(spark, lake_dir))
