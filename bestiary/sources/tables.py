"""Path-based tables that are protected against bad loads and readable by any reader of their format."""

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, count
from pyspark.sql.types import StructType

from bestiary.sources.files import Folder, create_file_writer
from bestiary.sources.scratch import ScratchFolder, checkpoint_with_count

log = logging.getLogger(__name__)

_MAX_CONCURRENT_WRITES = 4


class InsufficientRowsError(RuntimeError):
    """Raised when an overwrite has fewer rows than the required minimum."""


class EmptyLoadError(InsufficientRowsError):
    """Raised when an overwrite unexpectedly has no rows."""


class SchemaMismatchError(RuntimeError):
    """Raised when the incoming schema does not match the table's schema."""


class Table(ABC):
    """A single-writer table. A failed write raises and leaves the existing rows intact.

    Overwrites and appends return the number of rows written. Columns prefixed with an underscore are
    job metadata and are exempt from schema validation; all others must match. Auxiliary data for table
    ``NAME``, such as a streaming checkpoint, is stored in its ``work_folder``, the sibling ``_NAME``.
    """

    def __init__(self, spark: SparkSession, path: str, table_format: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.format = table_format
        self.work_folder = self.folder.sibling(f"_{self.folder.name}")

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table has at least one committed write."""

    @abstractmethod
    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the table. If a schema is given, return only its columns, filling missing ones with null."""

    @abstractmethod
    def compact(self) -> None:
        """Compact the small files left by repeated appends without changing the data."""

    @abstractmethod
    def _overwrite(self, df: DataFrame, min_rows: int) -> int:
        """Overwrite the table if ``df`` has at least ``min_rows`` rows."""

    @abstractmethod
    def _append(self, df: DataFrame, batch_id: int | None) -> int:
        """Append the rows unless their batch is already committed."""

    @abstractmethod
    def _replace_partitions(
        self, df: DataFrame, partition_column: str, values: Collection[int]
    ) -> None:
        """Overwrite the given partitions."""

    def overwrite(
        self,
        df: DataFrame,
        *,
        allow_empty: bool = False,
        allow_new_schema: bool = False,
        min_rows: int = 0,
    ) -> int:
        """Replace all rows. ``df`` may be derived from the table itself.

        Empty input or a schema change usually indicates an upstream failure, so both are rejected unless
        explicitly allowed. Input below ``min_rows`` is also rejected. A rejected write changes nothing.
        """
        if not allow_new_schema:
            self._require_same_columns(df)
        n_rows = self._overwrite(df, min_rows if allow_empty else max(min_rows, 1))
        log.info("%s: replaced with %d rows", self.path, n_rows)
        return n_rows

    def append(self, df: DataFrame, *, batch_id: int | None = None) -> int:
        """Append rows that match the table's schema. Passing a streaming ``batch_id`` makes replays idempotent."""
        self._require_same_columns(df)
        n_rows = self._append(df, batch_id)
        log.info("%s: %d rows appended", self.path, n_rows)
        return n_rows

    def replace_partitions(
        self, df: DataFrame, partition_column: str, values: Collection[int]
    ) -> None:
        """Overwrite the partitions for the given ``values`` of ``partition_column`` with ``df``."""
        self._require_same_columns(df)
        self._replace_partitions(df, partition_column, values)

    def side_table(self, name: str) -> "Table":
        """Return an auxiliary table stored in this table's work folder."""
        return open_table(self.spark, (self.work_folder / name).path, self.format)

    def _require_rows(self, n_rows: int, min_rows: int) -> None:
        if n_rows < min_rows:
            error_class = InsufficientRowsError if n_rows else EmptyLoadError
            raise error_class(
                f"refusing to replace {self.path} with {n_rows} rows; it takes at least {min_rows}"
            )

    def _require_same_columns(self, df: DataFrame) -> None:
        if self.exists():
            expected = _get_public_columns(self.read())
            actual = _get_public_columns(df)
            if expected != actual:
                raise SchemaMismatchError(f"{self.path} holds {expected}, not {actual}")


def _get_public_columns(df: DataFrame) -> list[tuple[str, str]]:
    return [
        (name, data_type) for name, data_type in df.dtypes if not name.startswith("_")
    ]


class FileTable(Table):
    """A folder of plain Parquet or ORC files.

    Spark's built-in overwrite deletes the old files before writing the new ones, so a failed write
    would lose the table. Instead, data is staged next to the table, validated, and renamed into place.
    The previous version is archived under ``replaced`` in the work folder; this class never deletes it.
    """

    def exists(self) -> bool:
        self._finish_swap()
        return any(not name.startswith(("_", ".")) for name in self.folder.names())

    def read(self, schema: StructType | None = None) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"no finished load at {self.path}")
        return self.spark.read.load(self.path, self.format, schema)

    def compact(self) -> None:
        if any("=" in name for name in self.folder.names()):
            raise ValueError(
                f"{self.path} is partitioned, and its partitions are written whole"
            )
        self._overwrite(
            self.spark.read.load(self.path, self.format, mergeSchema=True).hint(
                "rebalance"
            ),
            min_rows=0,
        )

    def _overwrite(self, df: DataFrame, min_rows: int) -> int:
        with self._staged(df) as (staging_folder, n_rows):
            self._require_rows(n_rows, min_rows)
            self._set_aside(self.work_folder / "next")
            staging_folder.move_to(self.work_folder / "next")
        self._set_aside(self.folder)
        self._finish_swap()
        return n_rows

    def _append(self, df: DataFrame, batch_id: int | None) -> int:
        if batch_id is None:
            with self._staged(df) as (staging_folder, n_rows):
                self._take_files_of(staging_folder)
            return n_rows

        # The batch folder is retained as a marker, so a replay only moves any remaining files.
        batch_folder = self.work_folder / f"batches/{batch_id}"
        n_rows = 0
        if not batch_folder.exists():
            with self._staged(df) as (staging_folder, n_rows):
                staging_folder.move_to(batch_folder)
        self._take_files_of(batch_folder)
        return n_rows

    def _replace_partitions(
        self, df: DataFrame, partition_column: str, values: Collection[int]
    ) -> None:
        observation = Observation()
        writer = create_file_writer(
            df.observe(observation, collect_set(partition_column).alias("filled"))
        )
        writer.save(
            self.path,
            self.format,
            "overwrite",
            partition_column,
            partitionOverwriteMode="dynamic",
        )
        for empty_partition in set(values).difference(observation.get["filled"]):
            df.drop(partition_column).limit(0).write.save(
                f"{self.path}/{partition_column}={empty_partition}",
                self.format,
                "overwrite",
            )

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[tuple[Folder, int]]:
        """Write ``df`` to a staging folder and yield the folder and row count. Delete any leftovers on exit."""
        if self.folder.is_file():
            raise NotADirectoryError(
                f"{self.path} can only be read; to write to it, put it in a folder of that name"
            )
        staging_folder = ScratchFolder(self.work_folder, "staged")
        observation = Observation()
        try:
            create_file_writer(
                df.observe(observation, count("*").alias("n_rows"))
            ).save(staging_folder.path, self.format)
            yield staging_folder, observation.get["n_rows"]
        finally:
            staging_folder.discard()

    def _take_files_of(self, source_folder: Folder) -> None:
        for name in source_folder.names():
            if name.startswith("part-"):
                (source_folder / name).move_to(self.folder / name)

    def _set_aside(self, folder: Folder) -> None:
        if folder.exists():
            folder.move_to(
                self.work_folder
                / f"replaced/{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
            )

    def _finish_swap(self) -> None:
        """Rename validated data into place. Also recovers a run interrupted after archiving the old version."""
        if not self.folder.exists() and (self.work_folder / "next").exists():
            (self.work_folder / "next").move_to(self.folder)


class DeltaTable(Table):
    """A Delta Lake table, whose transaction log makes writes atomic. Requires a Delta-enabled session."""

    def exists(self) -> bool:
        return any(
            name.endswith(".json") for name in (self.folder / "_delta_log").names()
        )

    def read(self, schema: StructType | None = None) -> DataFrame:
        df = self.spark.read.load(self.path, "delta")
        return df if schema is None else df.to(schema)

    def compact(self) -> None:
        self.spark.sql(f"OPTIMIZE delta.`{self.path}`")

    def _overwrite(self, df: DataFrame, min_rows: int) -> int:
        df, n_rows = checkpoint_with_count(df)
        self._require_rows(n_rows, min_rows)
        df.write.save(self.path, "delta", "overwrite", overwriteSchema=True)
        return n_rows

    def _append(self, df: DataFrame, batch_id: int | None) -> int:
        df, n_rows = checkpoint_with_count(df)
        txn_options = (
            {} if batch_id is None else {"txnAppId": self.path, "txnVersion": batch_id}
        )
        df.write.save(self.path, "delta", "append", mergeSchema=True, **txn_options)
        return n_rows

    def _replace_partitions(
        self, df: DataFrame, partition_column: str, values: Collection[int]
    ) -> None:
        values_sql = ", ".join(map(str, sorted(values)))
        df.write.save(
            self.path,
            "delta",
            "overwrite",
            partitionBy=partition_column,
            replaceWhere=f"{partition_column} IN ({values_sql})",
        )


def open_table(spark: SparkSession, path: str, table_format: str = "parquet") -> Table:
    """Return the table at ``path``. Supported formats are ``parquet``, ``orc`` and ``delta``."""
    table_class = DeltaTable if table_format == "delta" else FileTable
    return table_class(spark, path, table_format)


def overwrite_all(dfs_by_table: dict[Table, DataFrame]) -> list[int]:
    """Overwrite several tables concurrently, so that small writes do not leave cores idle.

    Inputs may be empty. Each table is overwritten independently; the first error is raised after all writes finish.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(table.spark)(table.overwrite),
                df,
                allow_empty=True,
            )
            for table, df in dfs_by_table.items()
        ]
    return [future.result() for future in futures]
