"""Migrate tables to another storage format and verify that a standard reader returns the same data."""

import logging
from collections.abc import Mapping
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnull,
    lit,
    posexplode,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from bestiary.sources.tables import Table, overwrite_all

log = logging.getLogger(__name__)


class MigrationError(RuntimeError):
    """Raised when a migrated table does not match its source."""


def get_preferred_format(spark: SparkSession) -> str:
    """Return ``delta`` if Delta Lake is on the session's classpath, otherwise ``orc``."""
    class_loader = spark._jvm.java.lang.Thread.currentThread().getContextClassLoader()
    try:
        class_loader.loadClass("io.delta.sql.DeltaSparkSessionExtension")
    except Py4JJavaError:
        return "orc"
    return "delta"


def migrate(destinations: Mapping[Table, Table]) -> None:
    """Overwrite each destination with its source's rows, using the destination's format.

    Sources are not modified. Each destination is then read back directly from its path, and
    ``MigrationError`` is raised if its columns, types or rows differ from the source.
    """
    if {source.path for source in destinations} & {
        destination.path for destination in destinations.values()
    }:
        raise ValueError("a source cannot also be a destination")
    overwrite_all(
        {destination: source.read() for source, destination in destinations.items()}
    )
    for source, destination in destinations.items():
        verify_copy(source.read(), read_by_path(destination))
        log.info(
            "%s: written as %s and verified against %s",
            destination.path,
            destination.format,
            source.path,
        )


def read_by_path(table: Table) -> DataFrame:
    """Read the table directly from its path with the standard Spark reader for its format."""
    return table.spark.read.load(table.path, table.format)


def verify_copy(source_df: DataFrame, copy_df: DataFrame) -> None:
    """Raise ``MigrationError`` unless schemas and rows match, including duplicates. Only row hashes are shuffled."""
    if source_df.dtypes != copy_df.dtypes:
        raise MigrationError(
            f"the copy has the columns {copy_df.dtypes}, not {source_df.dtypes}"
        )
    hashed_dfs = [
        df.select(_hash_columns("*"), lit(sign).alias("sign"))
        for df, sign in [(source_df, 1), (copy_df, -1)]
    ]
    n_mismatched = (
        reduce(DataFrame.union, hashed_dfs)
        .groupBy("digest")
        .sum("sign")
        .filter("`sum(sign)` != 0")
        .count()
    )
    if n_mismatched:
        raise MigrationError(
            f"{n_mismatched} distinct rows are missing from the copy or too many in it"
        )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return ``n_rows``, ``n_null`` and ``n_distinct`` (by deep equality) for each top-level ``column_name``."""
    digests = array(
        *[when(df[name].isNotNull(), _hash_columns(name)) for name in df.columns]
    )
    value_counts = (
        df.select(posexplode(digests).alias("column_no", "digest"))
        .groupBy("column_no", "digest")
        .count()
    )
    profile = value_counts.groupBy("column_no").agg(
        F.sum("count").alias("n_rows"),
        F.sum(when(isnull("digest"), col("count"))).alias("n_null"),
        count("digest").alias("n_distinct"),
    )
    column_names = df.sparkSession.range(1).select(
        posexplode(lit(df.columns)).alias("column_no", "column_name")
    )
    return column_names.join(profile, "column_no", "left").drop("column_no").fillna(0)


def _hash_columns(columns: str) -> Column:
    """Return the SHA-256 of the values serialized as JSON, distinguishing null, empty and all-null containers."""
    return unhex(
        sha2(to_json(struct(columns), {"ignoreNullFields": "false"}), 256)
    ).alias("digest")
