"""Base class and file source for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from bestiary.sources.lake import SCHEMAS
from bestiary.sources.tables import Table

MAX_BYTES_PER_BATCH = 256 * 1024**3


class Stream(ABC):
    """A streaming job that maintains one table. Its checkpoint is stored in that table's work folder."""

    # Names of the source lake tables, in the order of the arguments of `prepare`.
    sources: tuple[str, ...]

    def __init__(self, table: Table):
        self.table = table

    @abstractmethod
    def prepare(self, *source_dfs: DataFrame) -> DataFrame:
        """Transform one streaming DataFrame per source into the input for ``apply``."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. The last batch may be replayed after a restart."""

    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""
        return self.table.read()

    def watch(self, input_dir: str, every: str | None = None) -> None:
        """Run the stream on Parquet files that arrive anywhere under ``<input_dir>/<source>``."""
        self.run(
            *[
                read_file_stream(self.table.spark, f"{input_dir}/{name}", name)
                for name in self.sources
            ],
            every=every,
        )

    def run(self, *source_dfs: DataFrame, every: str | None = None) -> None:
        """Run from the checkpoint until caught up, or indefinitely at a trigger interval such as ``1 minute``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*source_dfs)
            .writeStream.foreachBatch(self.apply)
            .trigger(**trigger)
        )
        query = writer.start(
            checkpointLocation=(self.table.work_folder / "progress").path
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def read_file_stream(
    spark: SparkSession,
    folder: str,
    source: str,
    file_format: str = "parquet",
    max_batch_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream a folder recursively using the source table's declared schema. Files are never split across batches."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes
    )
    return reader.load(folder, file_format, SCHEMAS[source])
