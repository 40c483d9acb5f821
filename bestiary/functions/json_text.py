"""Validate and decode JSON text with Spark's built-in parser.

Decoding is lenient. Keys are case-sensitive, undeclared keys are dropped, duplicate keys take the
last value, and text that is not a JSON object decodes to null. A value of the wrong type (a type
mismatch) becomes null, while its siblings and any enclosing array are preserved.

Parsing is the main cost of nearly every job, so each function parses valid text only once. Only
corrupt records are parsed again. All functions take the *name* of the column that holds the text.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    from_json,
    get,
    inline,
    isnotnull,
    lit,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from bestiary.functions import damaged_json
from bestiary.functions.nested import let
from bestiary.schemas import STRING, struct

_CORRUPT_RECORD = "_damaged_text"
_ITEMS = "_wrapped_items"
_END_MARKER = "_end_of_text"

_PERMISSIVE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD,
    "maxStringLen": damaged_json.MAX_STRING_LENGTH,
}
_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_OBJECT_START_PATTERN = r"\A\s*\{"
_FIRST_KEY_PATTERN = r'\A\s*\{\s*"'


def is_json_object(text: str, *, non_empty: bool = False) -> Column:
    """Check whether the entire text is a single, strictly well-formed JSON object. Never null.

    The schema declares none of the object's fields, so the parser validates it without building any values.
    """
    items = from_json(
        _wrap_with_end_marker(text),
        f"array<struct<{_END_MARKER}:string>>",
        _STRICT_OPTIONS,
    )
    starts_as_object = col(text).rlike(
        _FIRST_KEY_PATTERN if non_empty else _OBJECT_START_PATTERN
    )
    return isnotnull(text) & starts_as_object & _ends_at_marker(text, items)


def decode(text: str, schema: StructType) -> Column:
    """Decode the text into a struct with the given schema, or null if it is not a JSON object."""

    def resolve_result(parsed: Column) -> Column:
        clean = when(
            parsed[_CORRUPT_RECORD].isNull(), parsed.dropFields(_CORRUPT_RECORD)
        )
        return clean.when(_parses_as_object(text), damaged_json.decode(text, schema))

    return let(_parse(col(text), schema), resolve_result)


def decode_plainly(text: str, schema: StructType) -> Column:
    """Like :func:`decode`, but handle type mismatches as plain ``from_json`` does.

    One mismatched element makes the whole array null, and a duplicate key takes the last
    value of the expected type.
    """

    def resolve_result(parsed: Column) -> Column:
        return when(
            parsed[_CORRUPT_RECORD].isNull() | _parses_as_object(text),
            parsed.dropFields(_CORRUPT_RECORD),
        )

    return let(_parse(col(text), schema), resolve_result)


def decode_lossless(text: str, schema: StructType) -> Column:
    """Like :func:`decode`, but return null if the text has any type mismatch."""
    parsed = _parse(col(text), schema)
    return let(
        parsed,
        lambda value: when(
            _parsed_losslessly(text, value, schema), value.dropFields(_CORRUPT_RECORD)
        ),
    )


def is_lossless(text: str, schema: StructType) -> Column:
    """Check whether the text is a JSON object with no type mismatches. Never null.

    String fields accept any value, so they are skipped, which halves the cost.
    """
    return let(
        _parse(col(text), _drop_string_fields(schema)),
        lambda parsed: _parsed_losslessly(text, parsed, schema),
    )


def misfits(text: str, schema: StructType) -> Column:
    """Return ``TYPE PATH`` for each type mismatch.

    The result is null if the text parses cleanly or is not a strictly well-formed object.
    """
    is_corrupt = _parse(col(text), _drop_string_fields(schema))[
        _CORRUPT_RECORD
    ].isNotNull()
    return when(
        is_corrupt & is_json_object(text),
        damaged_json.find_type_mismatches(text, schema),
    )


def decode_well_formed(text: str, schema: StructType) -> Column:
    """Like :func:`decode`, but return null unless the text is a strictly well-formed, non-empty object.

    This combines :func:`is_json_object` and :func:`decode` in a single pass.
    """
    wrapped = concat(lit(f'{{"{_ITEMS}":'), _wrap_with_end_marker(text), lit("}"))
    wrapper_schema = struct(
        **{_ITEMS: ArrayType(_add_string_field(schema, _END_MARKER))}
    )

    def unwrap(parsed: Column) -> Column:
        clean = when(
            _ends_at_marker(text, parsed[_ITEMS]),
            parsed[_ITEMS][0].dropFields(_END_MARKER),
        )
        return when(parsed[_CORRUPT_RECORD].isNull(), clean).when(
            is_json_object(text), damaged_json.decode(text, schema)
        )

    return when(
        col(text).rlike(_FIRST_KEY_PATTERN),
        let(_parse(wrapped, wrapper_schema, **_STRICT_OPTIONS), unwrap),
    )


def expand_struct(decoded: Column) -> Column:
    """Expand a decoded struct into one column per field, for use in ``select``. Preserves the row count.

    This is a generator rather than a projection because Catalyst pushes later filters below a
    projection, and each of them would parse the text again.
    """
    return inline(array(decoded))


def expand_non_null_struct(decoded: Column) -> Column:
    """Like :func:`expand_struct`, but drop rows where the struct is null."""
    return inline(array_compact(array(decoded)))


def _wrap_with_end_marker(text: str) -> Column:
    """Wrap the text in a JSON array with an end marker, which holds the text's hash so the input cannot spoof it.

    Spark's parser ignores anything after an object's closing brace. In an array, such trailing text
    either causes a syntax error or displaces the marker.
    """
    return concat(
        lit("["),
        text,
        lit(f',{{"{_END_MARKER}":"'),
        xxhash64(text).cast("string"),
        lit('"}]'),
    )


def _ends_at_marker(text: str, items: Column) -> Column:
    return get(items, 1)[_END_MARKER].eqNullSafe(xxhash64(text).cast("string"))


def _add_string_field(schema: StructType, name: str) -> StructType:
    return StructType([*schema.fields, StructField(name, STRING)])


def _drop_string_fields(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_drop_string_fields(data_type.elementType))
    if isinstance(data_type, StructType):
        non_string_fields = [field for field in data_type if field.dataType != STRING]
        return struct(
            **{
                field.name: _drop_string_fields(field.dataType)
                for field in non_string_fields
            }
        )
    return data_type


def _parse(text: Column, schema: StructType, **options: str) -> Column:
    """Parse with ``from_json``, adding a corrupt record field that is set on any syntax or type error."""
    return from_json(
        text, _add_string_field(schema, _CORRUPT_RECORD), _PERMISSIVE_OPTIONS | options
    )


def _parses_as_object(text: str) -> Column:
    """Check only the syntax of a corrupt record, since Spark returns partial results for some malformed JSON."""
    return _parse(col(text), struct())[_CORRUPT_RECORD].isNull()


def _parsed_losslessly(text: str, parsed: Column, schema: StructType) -> Column:
    """Check whether parsing lost no values.

    A corrupt record still qualifies if every mismatch is overridden by a later duplicate key with a valid value.
    """
    mismatches_overridden = _parses_as_object(text) & (
        size(damaged_json.find_type_mismatches(text, schema)) == 0
    )
    return parsed.isNotNull() & (
        parsed[_CORRUPT_RECORD].isNull() | mismatches_overridden
    )
