"""Streams that monitor requests: hourly health metrics, failure bursts, and the lag between jobs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    timestamp_seconds,
    try_divide,
    unix_seconds,
)

from bestiary.functions.responses import is_retryable, is_valid_response, is_not_found
from bestiary.functions.text import is_non_blank
from bestiary.functions.time import HOUR, MINUTE, period_no, utc_day, utc_hour
from bestiary.operators.joins import match
from bestiary.operators.pages import sightings
from bestiary.sources.lake import DETAIL_LOG, PAGE_LOG
from bestiary.sources.tables import Table
from bestiary.streaming.base import Stream
from bestiary.streaming.batches import (
    cached,
    deduplicate_across_batches,
    filter_new_keys,
    upsert,
    read_upserted_rows,
)

_HOURLY_COUNT_COLUMNS = ["n_responses", "n_good", "n_not_found", "n_faults"]


class RequestHealth(Stream):
    """Aggregate volume, failures and latency by UTC request hour. Late rows update their event-time hour."""

    sources = (DETAIL_LOG,)

    def prepare(self, responses: DataFrame) -> DataFrame:
        return responses.select(
            "response_id",
            utc_hour("requested_at").alias("window_start"),
            lit(1).alias("n_responses"),
            is_valid_response().cast("int").alias("n_good"),
            is_not_found().cast("int").alias("n_not_found"),
            is_retryable().cast("int").alias("n_faults"),
            isnotnull("elapsed_ms").cast("int").alias("n_timed"),
            col("elapsed_ms").alias("total_elapsed_ms"),
            col("elapsed_ms").alias("max_elapsed_ms"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        metrics = deduplicate_across_batches(
            self.table.side_table("seen"), batch, batch_id
        ).drop("response_id")
        upsert(
            self.table,
            metrics,
            utc_day("window_start"),
            _aggregate_hourly_metrics,
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return one row per hour that has responses, including the current partial hour."""
        return self.table.read().select(
            "window_start", *_HOURLY_COUNT_COLUMNS, "mean_elapsed_ms", "max_elapsed_ms"
        )


def _aggregate_hourly_metrics(figures: DataFrame) -> DataFrame:
    sums = [
        F.sum(name).alias(name)
        for name in [*_HOURLY_COUNT_COLUMNS, "n_timed", "total_elapsed_ms"]
    ]
    hourly_metrics = figures.groupBy("window_start").agg(
        *sums, F.max("max_elapsed_ms").alias("max_elapsed_ms")
    )
    return hourly_metrics.withColumn(
        "mean_elapsed_ms", try_divide("total_elapsed_ms", "n_timed")
    )


class FailureBursts(Stream):
    """Sessionize each name's failed lookups into bursts, with at most ``gap_seconds`` between consecutive failures.

    Bursts are stored as intervals and never finalized, so a late failure can extend one or merge two.
    """

    sources = (DETAIL_LOG,)

    def __init__(self, table: Table, gap_seconds: int = 10 * MINUTE):
        super().__init__(table)
        self._gap_seconds = gap_seconds

    def prepare(self, responses: DataFrame) -> DataFrame:
        return responses.filter(isnotnull("name") & ~is_valid_response()).selectExpr(
            "response_id",
            "name",
            "requested_at AS burst_start",
            "requested_at AS burst_end",
            "1L AS n_failures",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        failures = deduplicate_across_batches(
            self.table.side_table("seen"), batch, batch_id
        ).drop("response_id")
        upsert(self.table, failures, col("name"), self._merge, batch_id)

    def read(self) -> DataFrame:
        """Return ``name``, ``burst_start``, ``burst_end`` and ``n_failures`` for every burst so far."""
        return read_upserted_rows(self.table)

    def _merge(self, bursts: DataFrame) -> DataFrame:
        """Merge intervals that are at most ``gap_seconds`` apart.

        Intervals that start in the same gap-sized time bucket always belong to one burst, so they are
        pre-aggregated map-side. The window then sees at most one row per name and bucket, even for hot keys.
        """
        burst_aggs = [
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("n_failures").alias("n_failures"),
        ]
        buckets = bursts.groupBy(
            "name", period_no("burst_start", self._gap_seconds)
        ).agg(*burst_aggs)
        window = Window.partitionBy("name").orderBy("burst_start")
        previous_max_end = F.max("burst_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_burst = col("burst_start") > previous_max_end + expr(
            f"INTERVAL {self._gap_seconds} SECONDS"
        )
        numbered = buckets.withColumn("is_apart", is_new_burst).withColumn(
            "burst_no", count_if("is_apart").over(window)
        )
        return numbered.groupBy("name", "burst_no").agg(*burst_aggs).drop("burst_no")


class ListingFetches(Stream):
    """Join each listed name to the documents fetched for it within ``window_seconds`` after its page.

    Either side may arrive first and arbitrarily late. Spark's built-in stream-stream join would keep all
    fetches of a polled name under one state key. Instead, both sides are stored as narrow events in a side
    table, and each batch is joined to the stored events in the surrounding time range.

    The output columns are ``page_response_id``, ``detail_response_id``, ``name``, ``listed_at`` and ``fetched_at``.
    """

    sources = (PAGE_LOG, DETAIL_LOG)

    def __init__(self, table: Table, window_seconds: int = 48 * HOUR):
        super().__init__(table)
        self._events = table.side_table("events")
        self._window_seconds = window_seconds

    def prepare(
        self, page_responses: DataFrame, detail_responses: DataFrame
    ) -> DataFrame:
        listings = sightings(page_responses)
        fetches = detail_responses.filter(
            is_non_blank("name") & is_valid_response()
        ).select(listings.columns)
        return listings.withColumn("is_fetch", lit(False)).union(
            fetches.withColumn("is_fetch", lit(True))
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            in_time_range = self._within_reach_of(batch)
            new_events = filter_new_keys(
                self._events, batch, batch.columns, among=in_time_range
            )
            self._events.append(
                new_events.withColumn("batch_id", lit(batch_id).cast("long")),
                batch_id=batch_id,
            )
        events = (
            self._events.read()
            .filter(in_time_range)
            .withColumn("is_new", col("batch_id") == batch_id)
        )
        self.table.append(self._new_matches(events), batch_id=batch_id)

    def _within_reach_of(self, batch: DataFrame) -> Column:
        epoch_seconds = unix_seconds("requested_at")
        margin_seconds = self._window_seconds + 1
        bounds = batch.agg(
            F.min(epoch_seconds) - margin_seconds, F.max(epoch_seconds) + margin_seconds
        ).first()
        start_time, end_time = (
            timestamp_seconds(lit(bound).cast("long")) for bound in bounds
        )
        return col("requested_at").between(start_time, end_time)

    def _new_matches(self, events: DataFrame) -> DataFrame:
        """Range join using window-sized time buckets; a listing can match fetches in its own bucket or the next."""
        bucketed = events.withColumn(
            "period", period_no("requested_at", self._window_seconds)
        )
        fetches = bucketed.filter("is_fetch").selectExpr(
            "name",
            "period",
            "is_new AS fetch_is_new",
            "response_id AS detail_response_id",
            "requested_at AS fetched_at",
        )
        listings = bucketed.filter("NOT is_fetch").selectExpr(
            "name",
            "explode(array(period, period + 1)) AS period",
            "is_new",
            "response_id AS page_response_id",
            "requested_at AS listed_at",
        )
        # Skip pairs of old events, which an earlier batch already joined.
        listings = listings.withColumn(
            "fetch_is_new", expr("explode(if(is_new, array(true, false), array(true)))")
        )
        in_window = f"fetched_at >= listed_at AND fetched_at < listed_at + INTERVAL {self._window_seconds} SECONDS"
        matches = match(listings, fetches, ["name", "period", "fetch_is_new"]).filter(
            in_window
        )
        return matches.select(
            "page_response_id", "detail_response_id", "name", "listed_at", "fetched_at"
        )
