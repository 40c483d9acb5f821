"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from bestiary.settings import overridden
from bestiary.sources.files import Folder, create_file_writer

CHECKPOINT_DIR = "spark.checkpoint.dir"


class ScratchFolder(Folder):
    """A temporary folder with a unique random name. It holds only this run's files, so it is safe to delete."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def discard(self) -> None:
        """Delete the folder and its contents."""
        self._storage.delete(self._handle, True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a session in a single process may leave it unset. It gets a new folder that lasts as long as that process.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="bestiary-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, prefix: str) -> ScratchFolder:
    """Return a new scratch folder under the shared checkpoint directory."""
    return ScratchFolder(Folder(spark, get_checkpoint_dir(spark)), prefix)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage so that it can be reused reliably."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the DataFrame and return it with aggregate metrics observed during the write."""
    observation = Observation()
    checkpointed = checkpoint(
        frame.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return checkpointed, observation.get


def checkpoint_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the DataFrame and return it with its row count."""
    checkpointed, metrics = checkpoint_with_metrics(frame, n_rows=count("*"))
    return checkpointed, metrics["n_rows"]


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within a ``with`` block, delete each query's shuffle files as soon as the query finishes."""
    return overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


@contextmanager
def staged(
    frame: DataFrame, partition_by: list[str] | None = None
) -> Iterator[DataFrame]:
    """Stage the DataFrame as temporary Parquet files for the duration of a ``with`` block.

    Unlike a checkpoint, Parquet supports column pruning, so reads can skip the document text.
    """
    folder = create_scratch_folder(frame.sparkSession, "staged")
    try:
        create_file_writer(frame).parquet(folder.path, partitionBy=partition_by)
        yield frame.sparkSession.read.schema(frame.schema).parquet(folder.path)
    finally:
        folder.discard()
