"""Convert between JSON documents and typed rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, to_json
from pyspark.sql.types import StructType

from bestiary.functions.canonical import canonical_json
from bestiary.functions.json_text import decode, expand_non_null_struct, expand_struct
from bestiary.functions.responses import decode_valid_body
from bestiary.schemas import DOCUMENT_SCHEMA, INT, prune_schema, struct
from bestiary.sources.tables import Table


def decode_documents(
    df: DataFrame, *paths: str, text: str = "data", keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the ``keep`` columns followed by the document fields selected by ``paths`` (all 19 by default).

    Produces one row per input row, without a shuffle. Text that is not a JSON object yields nulls.
    """
    return df.select(*keep, expand_struct(decode(text, _schema(paths))))


def decode_valid_documents(
    responses: DataFrame, *paths: str, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Decode detail response bodies like :func:`decode_documents`, dropping invalid responses."""
    return responses.select(
        *keep, expand_non_null_struct(decode_valid_body(_schema(paths)))
    )


@dataclass(frozen=True)
class TypedLayout:
    """A typed table's layout: the ``schema`` for decoding documents, and whether it uses the analyst format."""

    schema: StructType
    for_analysts: bool

    @classmethod
    def of(cls, table: Table) -> "TypedLayout":
        """Infer a table's layout, including fields added by schema upgrades. New tables use the declared schema."""
        column_types = (
            {field.name: field.dataType for field in table.read().schema}
            if table.exists()
            else {}
        )
        fields = {
            "order" if name == "sort_order" else name: dtype
            for name, dtype in column_types.items()
            if name[0] != "_"
        }
        is_typed_table = fields.keys() >= set(DOCUMENT_SCHEMA.names)
        return cls(
            struct(**fields | {"id": INT}) if is_typed_table else DOCUMENT_SCHEMA,
            "sort_order" in column_types,
        )

    def stored(self, decoded: DataFrame) -> DataFrame:
        """Convert documents decoded with ``schema`` to the table's column names and types."""
        if not self.for_analysts:
            return decoded
        return decoded.withColumnRenamed("order", "sort_order").withColumn(
            "id", col("id").cast("long")
        )

    def decode(
        self, df: DataFrame, text: str = "data", keep: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Return the ``keep`` columns followed by ``text`` decoded into the table's columns."""
        return self.stored(df.select(*keep, expand_struct(decode(text, self.schema))))


def document_json(typed: DataFrame) -> Column:
    """Serialise a typed row to the raw table's JSON format, including every declared field even if null."""
    column_mapping = {"order": "sort_order"} if "sort_order" in typed.columns else {}
    document = F.struct(
        *[
            col(column_mapping.get(name, name)).alias(name)
            for name in DOCUMENT_SCHEMA.names
        ]
    )
    return canonical_json(to_json(document, {"ignoreNullFields": "false"}))


def species_name() -> Column:
    """Extract ``species_name`` from a typed row."""
    return col("species.name").alias("species_name")


def array_lengths(*columns: str) -> list[Column]:
    """Return each array column's length as ``n_<column>``, counting null elements. Null arrays yield null."""
    return [array_size(column).alias(f"n_{column}") for column in columns]


def _schema(paths: Sequence[str]) -> StructType:
    return prune_schema(DOCUMENT_SCHEMA, *paths) if paths else DOCUMENT_SCHEMA
