"""Fallback decoding for JSON objects in which Spark's parser found a type mismatch.

On a mismatch, Spark drops a whole array for one bad element and keeps an earlier value of a
duplicate key. To avoid this, the object is parsed one level at a time. Values are read as strings,
which makes ``"1"`` indistinguishable from ``1``, so their JSON types are read from a *skeleton*: a
copy of the text in which every string value is empty. The expressions use SQL, which is faster to build.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, DataType, StructType

from bestiary.schemas import STRING

# By default, Spark's parser rejects strings longer than 20 million characters.
MAX_STRING_LENGTH = str(2**31 - 1)

_STRING = r"""(?:"(?:[^"\\]++|\\.)*+"|\x27(?:[^\x27\\]++|\\.)*+\x27)"""
_KEY_OR_STRING = rf"""({_STRING}\s*+:)|(?=(["\x27])){_STRING}"""

# Maps the first character of a value's skeleton (a space if it is empty) to its JSON type.
_JSON_TYPES_BY_PREFIX = "' ', 'string', '{', 'object', '[', 'array', 't', 'boolean', 'f', 'boolean', 'number'"


def decode(text: str, schema: StructType) -> Column:
    """Decode the JSON object in the named column, setting only the mismatched values to null."""
    return expr(
        _let(
            _outline(text),
            "_outline",
            _decode_object_sql(f"`{text}`", "_outline", schema),
        )
    )


def find_type_mismatches(text: str, schema: StructType) -> Column:
    """Return ``TYPE PATH`` for each type mismatch in the named column, where ``TYPE`` is the actual JSON type."""
    mismatches_sql = _nested_mismatches_sql(_outline(text), schema, "")
    return expr(
        f"transform({mismatches_sql}, _found -> decode(left(_found, 1), {_JSON_TYPES_BY_PREFIX}) || substr(_found, 2))"
    )


def _outline(text: str) -> str:
    return f"regexp_replace(`{text}`, r'{_KEY_OR_STRING}', '$1$2$2')"


def _matches_type_sql(skeleton: str, data_type: DataType) -> str:
    """Build a SQL type check on a value's skeleton, which is empty for a string and JSON for any other value."""
    if isinstance(data_type, (StructType, ArrayType)):
        bracket = "{" if isinstance(data_type, StructType) else "["
        return f"startswith({skeleton}, '{bracket}')"
    if data_type.typeName() == "boolean":
        return f"{skeleton} IN ('true', 'false')"
    return f"try_cast({skeleton} AS {data_type.simpleString()}) IS NOT NULL"


def _decode_object_sql(text: str, skeleton: str, schema: StructType) -> str:
    if not _type_checked_schema(schema):
        return _open(text, schema)
    field_exprs = [
        f"'{field.name}', {_decode_value_sql(f'_level.text.`{field.name}`', f'_level.outline.`{field.name}`', field.dataType)}"
        for field in schema
    ]
    level_sql = f"named_struct('text', {_open(text, schema)}, 'outline', {_open(skeleton, _type_checked_schema(schema))})"
    return _let(level_sql, "_level", f"named_struct({', '.join(field_exprs)})")


def _decode_value_sql(text: str, skeleton: str, data_type: DataType) -> str:
    if data_type == STRING:
        return text
    if isinstance(data_type, StructType):
        value_sql = _decode_object_sql(text, skeleton, data_type)
    elif isinstance(data_type, ArrayType):
        element_sql = _decode_value_sql("_text", "_outline", data_type.elementType)
        value_sql = f"zip_with({_open(text, data_type)}, {_open(skeleton, data_type)}, (_text, _outline) -> {element_sql})"
    else:
        value_sql = f"try_cast({text} AS {data_type.simpleString()})"
    return f"if({_matches_type_sql(skeleton, data_type)}, {value_sql}, null)"


def _mismatches_sql(skeleton: str, data_type: DataType, path: str) -> str:
    mismatch_sql = f"array(rpad({skeleton}, 1) || ' {path}')"
    nested_sql = _nested_mismatches_sql(skeleton, data_type, path)
    return f"CASE WHEN {skeleton} IS NULL THEN array() WHEN {_matches_type_sql(skeleton, data_type)} THEN {nested_sql} ELSE {mismatch_sql} END"


def _nested_mismatches_sql(skeleton: str, data_type: DataType, path: str) -> str:
    if isinstance(data_type, ArrayType):
        child_sql = _mismatches_sql("_outline", data_type.elementType, f"{path}[]")
        return (
            f"flatten(transform({_open(skeleton, data_type)}, _outline -> {child_sql}))"
        )
    if isinstance(data_type, StructType) and (
        checked_schema := _type_checked_schema(data_type)
    ):
        prefix = f"{path}." if path else ""
        child_sql = [
            _mismatches_sql(
                f"_level.`{field.name}`", field.dataType, prefix + field.name
            )
            for field in checked_schema
        ]
        return _let(
            _open(skeleton, checked_schema), "_level", f"concat({', '.join(child_sql)})"
        )
    return "array()"


def _type_checked_schema(schema: StructType) -> StructType:
    """Return the non-string fields, the only ones that can have a type mismatch."""
    return StructType([field for field in schema if field.dataType != STRING])


def _open(text: str, container_type: StructType | ArrayType) -> str:
    """Build SQL that parses one level of an object or array, reading every value as a string."""
    # Use a DDL schema: Spark only tries to read a schema as JSON after failing to parse it as DDL.
    if isinstance(container_type, ArrayType):
        schema = "array<string>"
    else:
        schema = (
            f"struct<{', '.join(f'`{name}`: string' for name in container_type.names)}>"
        )
    return f"from_json({text}, '{schema}', map('maxStringLen', '{MAX_STRING_LENGTH}'))"


def _let(value: str, name: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"
