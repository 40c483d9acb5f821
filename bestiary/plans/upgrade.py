"""Add previously dropped fields to the typed table's schema and backfill them from the detail log."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, struct, transform, when
from pyspark.sql.types import ArrayType, DataType, StructType

from bestiary.functions.json_text import decode
from bestiary.functions.nested import nested_fields
from bestiary.operators.answers import latest_by_id, with_bodies
from bestiary.operators.joins import lookup
from bestiary.schemas import prune_schema
from bestiary.sources.scratch import checkpoint
from bestiary.sources.tables import SchemaMismatchError, Table

log = logging.getLogger(__name__)

UPGRADE_SOURCE_COLUMN = "_upgraded_from"


def upgrade_schema(
    table: Table, responses: DataFrame, schema: StructType, element_key: str = "slot"
) -> int:
    """Rewrite the table with a schema that adds fields at any depth, and return the row count.

    New fields are backfilled from the latest valid response with a matching document id, whose
    ``response_id`` is recorded in ``_upgraded_from``. Array elements are backfilled from the first
    source element with the same ``element_key``. New fields are null if there is no source or match.
    Existing values are preserved, including null structs, arrays and elements, and a rerun is a no-op.
    Raises ``SchemaMismatchError`` before writing if the schema drops a field or changes its type.
    """
    existing = table.read()
    meta_cols = [name for name in existing.columns if name.startswith("_")]
    old_schema = existing.drop(*meta_cols).schema
    paths = _get_paths_to_decode(old_schema, schema, element_key)
    if not paths:
        return existing.count()

    bodies = with_bodies(checkpoint(latest_by_id(responses)), responses)
    source_id = col("id").cast(old_schema["id"].dataType)
    document = decode("body", prune_schema(schema, *paths))
    sources = bodies.select(
        source_id,
        col("response_id").alias(UPGRADE_SOURCE_COLUMN),
        document.alias("source"),
    )
    joined = lookup(
        existing.select("id", struct("*").alias("row")), sources, ["id"], "left"
    )
    fields = _widen_fields(col("row"), old_schema, col("source"), schema, element_key)
    upgraded = joined.select(
        *fields,
        *[
            col("row")[name].alias(name)
            for name in meta_cols
            if name != UPGRADE_SOURCE_COLUMN
        ],
        UPGRADE_SOURCE_COLUMN,
    )
    n_rows = table.overwrite(upgraded, allow_empty=True, allow_new_schema=True)
    log.info("typed: %d rows upgraded", n_rows)
    return n_rows


def _get_paths_to_decode(
    old_schema: StructType, new_schema: StructType, element_key: str
) -> list[str]:
    """Return the dotted paths of the new fields and the element keys of existing arrays containing them."""
    old_types, new_types = (
        {field.path: field.data_type.typeName() for field in nested_fields(schema)}
        for schema in (old_schema, new_schema)
    )
    if incompatible := [
        path
        for path, type_name in old_types.items()
        if new_types.get(path) != type_name
    ]:
        raise SchemaMismatchError(
            f"the new schema drops or retypes {', '.join(incompatible)}"
        )
    added_paths = [path for path in new_types if path not in old_types]
    element_paths = [
        path
        for path in old_types
        if path.endswith("[]") and any(added.startswith(path) for added in added_paths)
    ]
    key_paths = [f"{path}.{element_key}" for path in element_paths]
    if missing := [key for key in key_paths if key not in old_types]:
        raise SchemaMismatchError(
            f"elements cannot be matched without {', '.join(missing)}"
        )
    return [path.replace("[]", "") for path in added_paths + key_paths]


def _widen_fields(
    existing: Column,
    old_schema: StructType,
    source: Column,
    new_schema: StructType,
    key: str,
) -> list[Column]:
    def build_field(name: str) -> Column:
        if name not in old_schema.names:
            return source[name]
        return _widen_column(
            existing[name],
            old_schema[name].dataType,
            source[name],
            new_schema[name].dataType,
            key,
        )

    return [build_field(name).alias(name) for name in new_schema.names]


def _widen_column(
    existing: Column, old_type: DataType, source: Column, new_type: DataType, key: str
) -> Column:
    if old_type.simpleString() == new_type.simpleString():
        return existing
    if not isinstance(new_type, ArrayType):
        return when(
            existing.isNotNull(),
            struct(*_widen_fields(existing, old_type, source, new_type, key)),
        )

    def widen_element(element: Column) -> Column:
        match = get(
            F.filter(source, lambda candidate: candidate[key] == element[key]), 0
        )
        return _widen_column(
            element, old_type.elementType, match, new_type.elementType, key
        )

    return transform(existing, widen_element)
