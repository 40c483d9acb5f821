"""Access to the data lake: a folder containing the two response logs and the tables derived from them."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce
from pyspark.sql.types import StructType

from bestiary import schemas
from bestiary.settings import get_table_format
from bestiary.sources.scratch import create_scratch_folder
from bestiary.sources.tables import Table, open_table

PAGE_LOG = "page_responses"
DETAIL_LOG = "detail_responses"
LISTING_TABLE = "catalog_listing"
RAW_TABLE = "raw_details"
TYPED_TABLE = "typed_creatures"
RESOURCES_TABLE = "named_resources"
PAGE_REPORT_TABLE = "page_report"

SCHEMAS = {
    PAGE_LOG: schemas.PAGE_RESPONSE_SCHEMA,
    DETAIL_LOG: schemas.DETAIL_RESPONSE_SCHEMA,
    LISTING_TABLE: schemas.LISTING_SCHEMA,
    RAW_TABLE: schemas.RAW_SCHEMA,
    TYPED_TABLE: schemas.CREATURE_SCHEMA,
    RESOURCES_TABLE: schemas.RESOURCE_SCHEMA,
}


@dataclass(frozen=True)
class Lake:
    """Tables stored at ``<folder>/<name>.<format>``. ``paths`` overrides locations by table name."""

    spark: SparkSession
    folder: str
    paths: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the shared checkpoint directory for testing a job in isolation."""
        return cls(spark, create_scratch_folder(spark, "lake").path)

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        table_format = get_table_format(self.spark)
        return open_table(
            self.spark,
            self.paths.get(name, f"{self.folder}/{name}.{table_format}"),
            table_format,
        )

    def read(self, name: str) -> DataFrame:
        """Read one of the standard tables with its declared schema."""
        return self.table(name).read(SCHEMAS[name])

    def store(self, name: str, df: DataFrame) -> Table:
        """Overwrite the named table with ``df``, which may be empty."""
        table = self.table(name)
        table.overwrite(df, allow_empty=True)
        return table

    def page_responses(self) -> DataFrame:
        """Read the page log, one row per listing page request. Rows sharing a ``response_id`` are duplicates."""
        return self.read(PAGE_LOG)

    def detail_responses(self) -> DataFrame:
        """Read the detail log, one row per document request. Rows sharing a ``response_id`` are duplicates."""
        return self.read(DETAIL_LOG)

    def listing(self) -> DataFrame:
        """Read the catalog's names and URLs."""
        return self.read(LISTING_TABLE)

    def raw(self) -> DataFrame:
        """Read the raw documents as JSON strings in a single ``data`` column."""
        return self.read(RAW_TABLE)

    def creatures(self, *paths: str) -> DataFrame:
        """Read the typed table with the analyst-facing schema, whether it stores ``order`` or ``sort_order``.

        Spark prunes nested fields automatically, but not inside an exploded array. Pass dotted paths
        such as ``moves.move.name`` to restrict the scan to those fields.
        """
        read_schema = (
            schemas.prune_schema(schemas.CREATURE_SCHEMA, *paths)
            if paths
            else schemas.CREATURE_SCHEMA
        )
        if "sort_order" not in read_schema.names:
            return self.table(TYPED_TABLE).read(read_schema)
        df = self.table(TYPED_TABLE).read(
            StructType([*read_schema.fields, schemas.DOCUMENT_SCHEMA["order"]])
        )
        return df.withColumn("sort_order", coalesce("sort_order", "order")).drop(
            "order"
        )

    def resources(self) -> DataFrame:
        """Read the service's index of link targets, unique by ``url``."""
        return self.read(RESOURCES_TABLE)
