"""Backfill a stream from existing lake tables in resumable batches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from bestiary.sources.files import Folder, create_file_writer
from bestiary.sources.lake import SCHEMAS, Lake
from bestiary.sources.scratch import ScratchFolder
from bestiary.streaming.base import MAX_BYTES_PER_BATCH, Stream, read_file_stream


def backfill(
    stream: Stream,
    lake: Lake,
    n_batches: int = 3,
    max_batch_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Run the stream on all unprocessed source rows and return its result.

    Table files are streamed in place, so a second call only processes newly appended files. Batches
    contain whole files, up to ``max_batch_bytes``; the limit is lowered to target ``n_batches`` batches.
    """
    stream.run(
        *[
            _read_source_stream(stream, lake, source, n_batches, max_batch_bytes)
            for source in stream.sources
        ]
    )
    return stream.read()


def _read_source_stream(
    stream: Stream, lake: Lake, source: str, n_batches: int, max_batch_bytes: int
) -> DataFrame:
    table = lake.table(source)
    folder = (
        _ensure_split_files(stream, lake, source, n_batches)
        if table.folder.is_file()
        else table.folder
    )
    max_batch_bytes = min(max_batch_bytes, folder.n_bytes() // n_batches + 1)
    if table.format == "delta":
        return lake.spark.readStream.load(
            table.path, "delta", maxBytesPerTrigger=max_batch_bytes
        ).to(SCHEMAS[source])
    return read_file_stream(
        lake.spark, folder.path, source, table.format, max_batch_bytes
    )


def _ensure_split_files(
    stream: Stream, lake: Lake, source: str, n_splits: int
) -> Folder:
    """Split a single-file table into a folder kept next to the checkpoint, since Spark can only stream folders.

    Rows are hash-partitioned without a shuffle. None of these streams depend on arrival order.
    """
    input_folder = stream.table.work_folder / f"inbox/{source}"
    if not input_folder.exists():
        source_df = lake.read(source)
        file_format = lake.table(source).format
        staging_folder = ScratchFolder(stream.table.work_folder, "staged")
        try:
            split_df = source_df.withColumn("piece", pmod(xxhash64("*"), lit(n_splits)))
            create_file_writer(split_df).save(
                staging_folder.path, file_format, partitionBy="piece"
            )
            if not any(name.startswith("piece=") for name in staging_folder.names()):
                # Without an input file no batch would run, and the stream would never create its table.
                source_df.write.save((staging_folder / "piece=0").path, file_format)
            staging_folder.move_to(input_folder)
        finally:
            staging_folder.discard()
    return input_folder
