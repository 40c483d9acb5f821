"""Export the lake's tables in the formats required by downstream systems."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, col, inline, inline_outer
from pyspark.sql.types import ArrayType, StructType

from bestiary.functions.urls import COLLECTION_URL, PAGE_SIZE
from bestiary.operators.documents import document_json
from bestiary.operators.pages import to_envelopes
from bestiary.settings import limit_arrow_batch_size
from bestiary.sources.lake import Lake
from bestiary.sources.scratch import staged
from bestiary.sources.tables import Table, overwrite_all

PARENT_TABLE = "creature"


def export_documents(typed_df: DataFrame, destination: Table) -> int:
    """Write each typed row as a JSON document to a table that the typed load can read back."""
    with limit_arrow_batch_size(typed_df.sparkSession):
        return destination.overwrite(
            typed_df.select(document_json(typed_df).alias("data")), allow_empty=True
        )


def export_pages(
    listing_df: DataFrame,
    destination: Table,
    page_size: int = PAGE_SIZE,
    collection_url: str = COLLECTION_URL,
) -> int:
    """Write the listing in the API's format: one JSON envelope with pagination links per offset."""
    return destination.overwrite(
        to_envelopes(listing_df, page_size, collection_url), allow_empty=True
    )


def normalize(typed_df: DataFrame, lake: Lake) -> dict[str, Table]:
    """Split the nested table into a flat parent table and one flat child table per array.

    Exact duplicates are dropped, as are rows with a null id, since id is the join key. The
    deduplicated rows are staged so that each flat table reads only the columns it needs.
    """
    with staged(typed_df.filter(col("id").isNotNull()).distinct()) as creatures:
        flat_dfs = {PARENT_TABLE: creatures.select(*_flatten_columns(creatures.schema))}
        flat_dfs |= {
            array_col: _explode_child_rows(creatures, array_col)
            for array_col in _get_array_column_names(creatures.schema)
        }
        tables = {name: lake.table(name) for name in flat_dfs}
        overwrite_all({tables[name]: df for name, df in flat_dfs.items()})
    return tables


def _explode_child_rows(creatures: DataFrame, array_col: str) -> DataFrame:
    """Explode an array into one row per non-null element, or per nested array element where present."""
    element_type = creatures.schema[array_col].dataType.elementType
    child_df = creatures.select("id", inline(array_compact(array_col)))
    for nested_col in _get_array_column_names(element_type):
        child_df = child_df.select("*", inline_outer(array_compact(nested_col)))
    return child_df.select(*_flatten_columns(child_df.schema))


def _get_array_column_names(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, ArrayType)]


def _flatten_columns(schema: StructType, *parent_path: str) -> Iterator[Column]:
    """Yield each leaf column aliased to its underscore-separated path, skipping arrays."""
    for field in schema:
        path = (*parent_path, field.name)
        if isinstance(field.dataType, StructType):
            yield from _flatten_columns(field.dataType, *path)
        elif not isinstance(field.dataType, ArrayType):
            yield col(".".join(path)).alias("_".join(path).replace("-", "_"))
