"""File system helpers for any Hadoop-compatible storage."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"

# Spark splits a scan by bytes and row groups, but JSON costs far more to parse than to read. Use small
# row groups and disable dictionary encoding, which would store duplicate documents in almost no bytes.
_JSON_COLUMNS = {"data", "body"}
_JSON_OPTIONS = {
    "parquet.block.size": 16 * 1024**2,
    **{f"parquet.enable.dictionary#{column}": False for column in _JSON_COLUMNS},
}


def create_file_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer configured so that later scans of JSON columns split into balanced tasks."""
    return (
        df.write.options(**_JSON_OPTIONS)
        if _JSON_COLUMNS.intersection(df.columns)
        else df.write
    )


class Folder:
    """A path on a Hadoop-compatible file system, such as ``s3a://lake/listing``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._handle = getattr(spark._jvm, _HADOOP_PATH_CLASS)(self.path)
        self._storage = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._handle.getName()

    def sibling(self, name: str) -> "Folder":
        """Return the path with the given name in the same parent folder."""
        return Folder(self.spark, self.path.removesuffix(self.name) + name)

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._storage.exists(self._handle)

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a folder."""
        return self._storage.isFile(self._handle)

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or the path's own name if it is a file."""
        children = self._storage.listStatus(self._handle) if self.exists() else []
        return sorted(child.getPath().getName() for child in children)

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files under the path."""
        return self._storage.getContentSummary(self._handle).getLength()

    def make(self) -> None:
        """Create the folder and its parents."""
        self._storage.mkdirs(self._handle)

    def move_to(self, target: "Folder") -> None:
        """Rename the file or folder, creating the target's parents as needed. The target must not exist."""
        self._storage.mkdirs(target._handle.getParent())
        if not self._storage.rename(self._handle, target._handle):
            raise OSError(f"could not move {self.path} to {target.path}")
