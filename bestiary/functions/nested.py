"""Helpers for traversing nested schemas without hard-coding field paths."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, transform
from pyspark.sql.types import ArrayType, DataType, StructType

from bestiary.schemas import LINK_SCHEMA, STAT_NAMES


@dataclass(frozen=True)
class NestedField:
    """A place in a nested schema, such as ``moves[].move.name``."""

    path: str
    data_type: DataType
    sql: str

    @property
    def repeated(self) -> bool:
        """Whether the field is inside an array, in which case ``sql`` evaluates to an array of its values."""
        return "[]" in self.path

    @property
    def values_sql(self) -> str:
        """SQL for the array of a row's values at this path, with one item per enclosing element."""
        return (
            f"coalesce({self.sql}, array())" if self.repeated else f"array({self.sql})"
        )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), func)[0]


def nested_fields(schema: StructType) -> Iterator[NestedField]:
    """Yield all fields and array elements of the schema, parents before their children."""
    for field in schema:
        yield from _walk_fields(
            NestedField(field.name, field.dataType, f"`{field.name}`")
        )


def leaf_fields(schema: StructType) -> list[NestedField]:
    """Return the scalar fields of the schema, at any depth."""
    container_types = (ArrayType, StructType)
    return [
        field
        for field in nested_fields(schema)
        if not isinstance(field.data_type, container_types)
    ]


def link_paths(schema: StructType) -> list[str]:
    """Return the dotted paths of the schema's link fields, at any depth."""
    return [field.path.replace("[]", "") for field in _link_fields(schema)]


def all_links(schema: StructType) -> Column:
    """Return an array of all links in a row, at any depth, including null links."""
    return expr(
        f"concat({', '.join(field.values_sql for field in _link_fields(schema))})"
    )


def stat_values() -> list[Column]:
    """Return one column per stat with its maximum value in the row's ``stats`` array, or null if missing."""
    max_stat_sql = "array_max(zip_with(stats.stat.name, stats.base_stat, (n, v) -> if(n = '{}', v, null)))"
    return [expr(max_stat_sql.format(stat)).alias(stat) for stat in STAT_NAMES]


def stat_total() -> Column:
    """Return the sum of the six stat columns as a bigint, or null if any is null."""
    return expr(" + ".join(f"bigint({stat})" for stat in STAT_NAMES))


def _link_fields(schema: StructType) -> list[NestedField]:
    return [field for field in nested_fields(schema) if field.data_type == LINK_SCHEMA]


def _walk_fields(parent: NestedField) -> Iterator[NestedField]:
    yield parent
    if isinstance(parent.data_type, ArrayType):
        sql = f"flatten(array_compact({parent.sql}))" if parent.repeated else parent.sql
        yield from _walk_fields(
            NestedField(f"{parent.path}[]", parent.data_type.elementType, sql)
        )
    elif isinstance(parent.data_type, StructType):
        for field in parent.data_type:
            path = f"{parent.path}.{field.name}"
            sql = f"{parent.sql}.`{field.name}`"
            yield from _walk_fields(NestedField(path, field.dataType, sql))
