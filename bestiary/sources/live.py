"""The live catalog service as a source for the load jobs."""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from bestiary.functions.responses import is_retryable
from bestiary.functions.urls import detail_url, page_url
from bestiary.operators.pages import parse_pages
from bestiary.sources.http import RequestPolicy, Transport, fetch
from bestiary.sources.lake import DETAIL_LOG, PAGE_LOG, SCHEMAS, Lake
from bestiary.sources.scratch import staged

log = logging.getLogger(__name__)


class UnknownCatalogSizeError(RuntimeError):
    """Raised when pagination cannot determine where the catalog ends."""


@dataclass(frozen=True)
class LiveCatalog:
    """Calls the service from the executors and appends every response to the lake's response logs.

    Each call is logged as one run. Jobs receive the logged rows rather than the lazy requests,
    so downstream actions never call the service again. A run is sent and logged in bounded batches
    (waves), so losing an executor repeats only its share of one wave.

    With ``continue_run``, detail requests resume the log's latest run and skip names that already have
    a non-retryable response in it. Use this to complete a run that was interrupted or hit an outage.
    """

    lake: Lake
    collection_url: str
    policy: RequestPolicy = RequestPolicy()
    transport: Transport | None = None
    continue_run: bool = False
    max_failed_pages: int = 100

    def __post_init__(self) -> None:
        if not self.collection_url.endswith("/"):
            raise ValueError(
                f"the collection's URL must end in a slash: {self.collection_url}"
            )

    def page_responses(self, page_size: int, last_offset: int | None) -> DataFrame:
        """Fetch pages up to ``last_offset`` or, if it is None, the largest catalog size that any page reports.

        While no page reports a size, pagination continues in growing waves until a page is empty. Raises
        ``UnknownCatalogSizeError`` if ``max_failed_pages`` consecutive pages fail first.
        """
        run_no = self._greatest(PAGE_LOG, "run_no") + 1
        offsets = range(0, (last_offset or 0) + 1, page_size)
        while True:
            requests = self.lake.spark.range(
                offsets.start, offsets.stop, page_size
            ).select(
                col("id").alias("page_offset"),
                lit(page_size).alias("page_limit"),
                page_url(self.collection_url, page_size, col("id")).alias("url"),
            )
            self._record(requests, len(offsets), PAGE_LOG, run_no)
            responses = self._recorded(PAGE_LOG, run_no)
            if last_offset is not None:
                return responses
            next_offset = offsets[-1] + page_size
            offsets = range(
                next_offset,
                self._end_of_next_wave(parse_pages(responses), next_offset, page_size),
                page_size,
            )
            if not offsets:
                return responses

    def detail_responses(self, names: DataFrame) -> DataFrame:
        run_no = self._greatest(DETAIL_LOG, "run_no")
        if self.continue_run and run_no:
            completed_names = (
                self._recorded(DETAIL_LOG, run_no)
                .filter(~is_retryable())
                .select("name")
                .distinct()
            )
            names = names.join(completed_names, "name", "anti")
        else:
            run_no += 1
        requests = names.select(
            "name", detail_url(self.collection_url, col("name")).alias("url")
        )
        self._record(requests, requests.count(), DETAIL_LOG, run_no)
        return self._recorded(DETAIL_LOG, run_no)

    def send(self, requests: DataFrame) -> DataFrame:
        """Fetch one wave of requests and return them with their responses, one row per attempt."""
        return fetch(requests, self.policy, self.transport)

    def _end_of_next_wave(
        self, pages: DataFrame, next_offset: int, page_size: int
    ) -> int:
        """Return the next wave's exclusive end offset. All offsets before ``next_offset`` have been requested."""
        reported_size, min_size, last_empty_offset = pages.selectExpr(
            "coalesce(max(count), -1)",
            "coalesce(max(page_offset) FILTER (WHERE n_entries > 0) + 1, 0)",
            "coalesce(max(page_offset) FILTER (WHERE size(results) = 0), -1)",
        ).first()
        if reported_size >= min_size:
            return reported_size
        if last_empty_offset >= min_size:
            return next_offset
        if next_offset - min_size >= self.max_failed_pages * page_size:
            raise UnknownCatalogSizeError(
                f"no page before offset {next_offset} tells where {self.collection_url} ends"
            )
        return 4 * next_offset

    def _record(
        self, requests: DataFrame, n_requests: int, log_name: str, run_no: int
    ) -> None:
        last_id = self._greatest(log_name, "response_id")
        n_waves = math.ceil(n_requests / self.policy.requests_per_wave)
        if n_waves <= 1:
            self._record_wave(requests, log_name, run_no, last_id)
            return
        partitioned_requests = requests.withColumn(
            "wave", pmod(xxhash64("url"), n_waves)
        ).repartition("wave")
        with staged(partitioned_requests, partition_by=["wave"]) as staged_requests:
            for wave in range(n_waves):
                last_id = self._record_wave(
                    staged_requests.filter(col("wave") == wave),
                    log_name,
                    run_no,
                    last_id,
                )
                log.info("%s: wave %d of %d recorded", log_name, wave + 1, n_waves)

    def _record_wave(
        self, requests: DataFrame, log_name: str, run_no: int, last_id: int
    ) -> int:
        """Send the requests, append the responses to the log with ids above ``last_id``, and return the new last id."""
        id_columns = {
            "response_id": col("exchange_no") + last_id + 1,
            "run_no": lit(run_no),
        }
        responses = (
            self.send(requests).withColumns(id_columns).select(SCHEMAS[log_name].names)
        )
        observation = Observation()
        self.lake.table(log_name).append(
            responses.observe(observation, F.max("response_id").alias("last_id"))
        )
        return observation.get["last_id"] or last_id

    def _recorded(self, log_name: str, run_no: int) -> DataFrame:
        return self.lake.read(log_name).filter(col("run_no") == run_no)

    def _greatest(self, log_name: str, column: str) -> int:
        if not self.lake.table(log_name).exists():
            return 0
        return self.lake.read(log_name).agg(F.max(column)).first()[0] or 0
