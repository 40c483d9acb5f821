"""Schema definitions for the catalog's JSON and the lake's tables. Every field is nullable."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _struct_array(**fields: DataType) -> ArrayType:
    return ArrayType(struct(**fields))


# The six stat names used in documents.
STAT_NAMES = ("vigor", "might", "guard", "focus", "ward", "pace")

# Schemas of the service's JSON payloads.
LINK_SCHEMA = struct(name=STRING, url=STRING)
ENVELOPE_SCHEMA = struct(count=INT, next=STRING, results=ArrayType(LINK_SCHEMA))
_FRONT_SPRITE_FIELDS = dict.fromkeys(
    ["front_default", "front_shiny", "front_female", "front_shiny_female"], STRING
)
_BACK_SPRITE_FIELDS = dict.fromkeys(
    ["back_default", "back_shiny", "back_female", "back_shiny_female"], STRING
)
_SPRITE_STYLE_FIELDS = dict.fromkeys(
    ["dream_world", "home", "official-artwork", "showdown"],
    struct(**_FRONT_SPRITE_FIELDS),
)
_TYPE_SLOTS = _struct_array(slot=INT, type=LINK_SCHEMA)
DOCUMENT_SCHEMA = struct(
    id=INT,
    name=STRING,
    base_experience=INT,
    height=INT,
    weight=INT,
    order=INT,
    is_default=BOOLEAN,
    location_area_encounters=STRING,
    abilities=_struct_array(is_hidden=BOOLEAN, slot=INT, ability=LINK_SCHEMA),
    forms=ArrayType(LINK_SCHEMA),
    game_indices=_struct_array(game_index=INT, version=LINK_SCHEMA),
    held_items=_struct_array(
        item=LINK_SCHEMA, version_details=_struct_array(version=LINK_SCHEMA, rarity=INT)
    ),
    moves=_struct_array(
        move=LINK_SCHEMA,
        version_group_details=_struct_array(
            move_learn_method=LINK_SCHEMA,
            version_group=LINK_SCHEMA,
            level_learned_at=INT,
            order=INT,
        ),
    ),
    stats=_struct_array(stat=LINK_SCHEMA, effort=INT, base_stat=INT),
    types=_TYPE_SLOTS,
    past_types=_struct_array(generation=LINK_SCHEMA, types=_TYPE_SLOTS),
    species=LINK_SCHEMA,
    sprites=struct(
        **_FRONT_SPRITE_FIELDS,
        **_BACK_SPRITE_FIELDS,
        other=struct(**_SPRITE_STYLE_FIELDS)
    ),
    cries=struct(latest=STRING, legacy=STRING),
)

# Nested field paths for how a creature learns its moves and which items it holds.
MOVE_LEARNING_PATHS = (
    "id",
    "moves.move.name",
    "moves.version_group_details.move_learn_method.name",
    "moves.version_group_details.version_group.name",
    "moves.version_group_details.level_learned_at",
    "moves.version_group_details.order",
)
HELD_ITEM_PATHS = (
    "id",
    "held_items.item.name",
    "held_items.version_details.version.name",
    "held_items.version_details.rarity",
)

# Analyst-facing document schema: `id` is widened to long, and `order` is renamed to avoid the SQL keyword.
_CREATURE_FIELD_OVERRIDES = {
    "id": StructField("id", LONG),
    "order": StructField("sort_order", INT),
}
CREATURE_SCHEMA = StructType(
    [_CREATURE_FIELD_OVERRIDES.get(field.name, field) for field in DOCUMENT_SCHEMA]
)

# Top-level fields that were added or extended when the service's schema evolved.
_UPGRADED_FIELDS = {
    "types": _struct_array(slot=INT, type=LINK_SCHEMA, is_innate=BOOLEAN),
    "sprites": struct(
        **_FRONT_SPRITE_FIELDS,
        **_BACK_SPRITE_FIELDS,
        other=struct(**_SPRITE_STYLE_FIELDS),
        thumbnail=STRING
    ),
    "lore": STRING,
    "habitat": struct(zone=STRING, depths=ArrayType(DoubleType())),
}

LISTING_SCHEMA = LINK_SCHEMA
RAW_SCHEMA = struct(data=STRING)
RESOURCE_SCHEMA = struct(url=STRING, kind=STRING, name=STRING)

_EXCHANGE_FIELDS = dict(
    attempt=INT,
    requested_at=TIMESTAMP,
    landed_at=TIMESTAMP,
    elapsed_ms=INT,
    status=INT,
    error=STRING,
    body=STRING,
)
EXCHANGE_SCHEMA = struct(**_EXCHANGE_FIELDS)
PAGE_RESPONSE_SCHEMA = struct(
    response_id=LONG, run_no=INT, page_offset=LONG, page_limit=INT, **_EXCHANGE_FIELDS
)
DETAIL_RESPONSE_SCHEMA = struct(
    response_id=LONG, run_no=INT, name=STRING, **_EXCHANGE_FIELDS
)


def with_upgraded_fields(schema: StructType) -> StructType:
    """Add the lore, habitat, thumbnail and innate type fields to a typed table's schema, in either layout."""
    return struct(
        **{
            field.name: field.dataType
            for field in schema
            if not field.name.startswith("_")
        }
        | _UPGRADED_FIELDS
    )


def prune_schema(schema: StructType, *paths: str) -> StructType:
    """Prune a schema to dotted field paths such as ``moves.move.name``, in the given order.

    Reading with the pruned schema lets the JSON parser or the Parquet scan skip all other fields.
    """
    subpaths_by_field: dict[str, list[str]] = {}
    for path in paths:
        name, _, subpath = path.partition(".")
        subpaths_by_field.setdefault(name, []).append(subpath)
    return struct(
        **{
            name: _prune_data_type(schema[name].dataType, subpaths)
            for name, subpaths in subpaths_by_field.items()
        }
    )


def _prune_data_type(data_type: DataType, paths: list[str]) -> DataType:
    if "" in paths:
        return data_type
    if isinstance(data_type, ArrayType):
        return ArrayType(prune_schema(data_type.elementType, *paths))
    return prune_schema(data_type, *paths)
