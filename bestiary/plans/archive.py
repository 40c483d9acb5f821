"""Long-term archive of the detail log, partitioned by day."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    octet_length,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DateType, StructField, StructType

from bestiary.functions.time import utc_day
from bestiary.operators.joins import find_hot_keys, lookup, prefilter
from bestiary.schemas import DETAIL_RESPONSE_SCHEMA
from bestiary.sources.files import Folder, create_file_writer
from bestiary.sources.lake import Lake

_DAY_COLUMN = "request_day"
_ARCHIVE_SCHEMA = StructType(
    [*DETAIL_RESPONSE_SCHEMA.fields, StructField(_DAY_COLUMN, DateType())]
)


class ResponseArchive:
    """Plain Parquet dataset of deduplicated responses, partitioned by UTC request date."""

    def __init__(self, lake: Lake, name: str = "response_archive"):
        self.path = f"{lake.folder}/{name}"
        self._folder = Folder(lake.spark, self.path)

    def read(self) -> DataFrame:
        """Read all archived responses, including the ``request_day`` partition column."""
        return self._folder.spark.read.schema(_ARCHIVE_SCHEMA).parquet(self.path)

    def add(self, responses: DataFrame) -> None:
        """Append the responses that are not already archived.

        Late-arriving rows are added to their partition as new files, so existing files are never rewritten.
        Rerunning an interrupted job adds only missing rows. Only IDs in the input's date range are read.
        """
        if self._folder.exists():
            day = utc_day("requested_at")
            min_day, max_day = responses.agg(F.min(day), F.max(day)).first()
            archived_ids = (
                self.read()
                .filter(col(_DAY_COLUMN).between(min_day, max_day))
                .select("response_id")
            )
            candidate_ids = prefilter(archived_ids, responses.select("response_id"))
            responses = lookup(responses, candidate_ids, ["response_id"], "anti")
        self._write(_deduplicate_and_partition_by_day(responses), "append")

    def rewrite_day(self, day: date, responses: DataFrame) -> None:
        """Overwrite one day's partition with that day's responses, if any. Other partitions are unchanged.

        Pass the archive's own rows to compact the small files created by late-arriving data.
        """
        self._write(
            _deduplicate_and_partition_by_day(
                responses.filter(utc_day("requested_at") == day)
            ),
            "overwrite",
        )

    def _write(self, df: DataFrame, mode: str) -> None:
        create_file_writer(df).option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode, partitionBy=_DAY_COLUMN
        )


def summarize_by_day(archived: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return daily totals of archived responses, dropped duplicates, late-arriving rows and body bytes."""
    archive_stats = archived.groupBy(_DAY_COLUMN).agg(
        count("*").alias("n_responses"),
        count_if(utc_day("landed_at") > col(_DAY_COLUMN)).alias("n_late"),
        zeroifnull(F.sum(octet_length("body"))).alias("body_bytes"),
    )
    incoming_counts = incoming.groupBy(
        utc_day("requested_at").alias(_DAY_COLUMN)
    ).count()
    n_duplicates = (col("count") - col("n_responses")).alias("n_copies")
    return archive_stats.join(incoming_counts, _DAY_COLUMN).select(
        _DAY_COLUMN, "n_responses", n_duplicates, "n_late", "body_bytes"
    )


def _deduplicate_and_partition_by_day(responses: DataFrame) -> DataFrame:
    """Deduplicate responses and range-partition them by day and ID.

    Each task then writes to few date partitions, and the file count scales with data volume. A single shuffle
    both orders the days and co-locates duplicates. Only hot keys are deduplicated beforehand, to avoid skew.
    """
    if hot_keys := find_hot_keys(responses, ["response_id"]):
        is_hot = xxhash64("response_id").isin(*hot_keys)
        responses = responses.filter(~is_hot).union(
            responses.filter(is_hot).dropDuplicates(["response_id"])
        )
    with_day = responses.withColumn(_DAY_COLUMN, utc_day("requested_at"))
    return with_day.repartitionByRange(_DAY_COLUMN, "response_id").dropDuplicates(
        [_DAY_COLUMN, "response_id"]
    )
