"""Helpers for building DataFrames and inspecting their query plans."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_df(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame with at most two partitions from rows and a DDL schema."""
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema).coalesce(2)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus several likely to expose name collisions or quoting bugs."""
    return df.select(
        "*",
        *[
            lit("extra").alias(name)
            for name in (*names, "row", "key", "count", "a.b `c`")
        ]
    )


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
