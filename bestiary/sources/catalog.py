"""The catalog interface used by the load jobs, and an implementation that replays the response logs."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, mode

from bestiary.sources.lake import Lake


class Catalog(Protocol):
    """A source of responses that follow the page and detail log schemas.

    A key may have multiple responses or none, and ``detail_responses`` may include names that were not
    requested. The jobs are responsible for selecting the relevant responses.
    """

    def page_responses(self, page_size: int, last_offset: int | None) -> DataFrame:
        """Return responses for offsets 0, ``page_size``, ... up to ``last_offset``, or to the end if it is None."""

    def detail_responses(self, names: DataFrame) -> DataFrame:
        """Return responses for the distinct values of the ``name`` column."""


@dataclass(frozen=True)
class RecordedCatalog:
    """Replays a lake's response logs so that loads can be rebuilt without calling the service."""

    lake: Lake

    def page_responses(self, page_size: int, last_offset: int | None) -> DataFrame:
        """Return the logged responses for the requested offsets.

        Raises ``ValueError`` if ``page_size`` differs from the log's most common page size, because a
        mismatch would skip or duplicate entries.
        """
        responses = self.lake.page_responses()
        offset = col("page_offset")
        recorded_size = responses.agg(mode("page_limit", deterministic=True)).first()[0]
        if recorded_size not in (None, page_size):
            raise ValueError(
                f"the log holds pages of {recorded_size} entries, not of {page_size}"
            )
        aligned_responses = responses.filter((offset >= 0) & (offset % page_size == 0))
        return (
            aligned_responses
            if last_offset is None
            else aligned_responses.filter(offset <= last_offset)
        )

    def detail_responses(self, names: DataFrame) -> DataFrame:
        return self.lake.detail_responses()
