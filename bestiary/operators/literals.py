"""Create small DataFrames from rows on the driver."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: list[dict], schema: StructType
) -> DataFrame:
    """Embed the rows in the query plan as one literal, so executors can read them without a Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(json.dumps(rows)), ArrayType(schema)))
    )
