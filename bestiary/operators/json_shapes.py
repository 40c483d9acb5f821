"""Profile raw JSON documents to detect schema drift that parsing with a declared schema would hide.

Each document is parsed once as a variant and traversed within its row. The scan emits only paths and
uses no Python UDFs. Text that is not a strictly well-formed JSON object yields no results. The traversal
functions take the *name* of the JSON column and must be evaluated inside ``allow_duplicate_json_keys``.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    expr,
    flatten,
    lit,
    map_entries,
    posexplode,
    schema_of_variant,
    sequence,
    size,
    split,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from bestiary.functions.json_text import is_json_object
from bestiary.functions.nested import let
from bestiary.settings import overridden

_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"

# Spark's parser treats JSON nested deeper than this as malformed.
_MAX_PARSER_DEPTH = 1000


def allow_duplicate_json_keys(spark: SparkSession) -> AbstractContextManager[None]:
    """Allow duplicate object keys within a ``with`` block. Spark's variant parser otherwise rejects them."""
    return overridden(spark, {"spark.sql.variant.allowDuplicateKeys": "true"})


def extract_value_shapes(json_col: str) -> Column:
    """Return a ``KIND PATH`` string for every value below the root, at any depth, in breadth-first order."""
    top_level_nodes = _get_member_nodes(try_parse_json(json_col), lambda key: key)
    initial_state = struct(
        top_level_nodes.alias("nodes"), array().cast("array<string>").alias("shapes")
    )
    return when(is_json_object(json_col), _traverse_levels(initial_state))


def find_undeclared_keys(json_col: str, schema: StructType) -> Column:
    """Return the distinct key paths missing from the schema, descending only into values of the declared type."""
    undeclared = array_distinct(
        expr(_build_undeclared_paths_sql(f"try_parse_json(`{json_col}`)", schema, ""))
    )
    return let(
        undeclared,
        lambda paths: when((size(paths) > 0) & is_json_object(json_col), paths),
    )


def count_shapes(df: DataFrame, shapes: Column) -> DataFrame:
    """Aggregate ``KIND PATH`` arrays into ``n_values`` and ``n_documents`` counts per ``path`` and ``kind``."""
    all_and_distinct = let(shapes, lambda values: array(values, array_distinct(values)))
    exploded = df.select(
        posexplode(all_and_distinct).alias("is_once", "shapes")
    ).selectExpr("is_once", "explode(shapes) shape")
    counts = exploded.groupBy("shape").agg(
        expr("sum(1 - is_once) AS n_values"), expr("sum(is_once) AS n_documents")
    )
    kind_and_path = split("shape", " ", 2)
    return counts.select(
        kind_and_path[1].alias("path"),
        kind_and_path[0].alias("kind"),
        "n_values",
        "n_documents",
    )


def _traverse_levels(walk: Column, n_levels: int = 10) -> Column:
    """Traverse until no ``nodes`` remain and return the accumulated ``shapes``.

    ``aggregate`` cannot exit early, and even a no-op step copies all accumulated shapes. Levels are therefore
    processed in batches, each ten times larger than the last and run only if the document is nested deeper.
    """

    def finish(state: Column) -> Column:
        if n_levels >= _MAX_PARSER_DEPTH:
            return state["shapes"]
        return when(
            size(state["nodes"]) > 0, _traverse_levels(state, 10 * n_levels)
        ).otherwise(state["shapes"])

    return aggregate(sequence(lit(1), lit(n_levels)), walk, _expand_next_level, finish)


def _expand_next_level(walk: Column, _: Column) -> Column:
    shapes = transform(
        walk["nodes"], lambda node: concat_ws(" ", node["kind"], node["path"])
    )
    containers = F.filter(
        walk["nodes"], lambda node: node["kind"].isin("object", "array")
    )
    children = flatten(transform(containers, _get_child_nodes))
    next_state = struct(
        children.alias("nodes"), concat(walk["shapes"], shapes).alias("shapes")
    )
    return when(size(walk["nodes"]) > 0, next_state).otherwise(walk)


def _cast_variant_or_null(value: Column, data_type: str) -> Column:
    """Cast a variant, returning null on a type mismatch without the exception ``try_cast`` throws and catches."""
    return try_variant_get(value, "$", data_type)


def _get_member_nodes(value: Column, build_path: Callable[[Column], Column]) -> Column:
    entries = map_entries(_cast_variant_or_null(value, _OBJECT))
    return transform(
        entries, lambda entry: _make_node(build_path(entry["key"]), entry["value"])
    )


def _get_child_nodes(node: Column) -> Column:
    members = _get_member_nodes(
        node["value"], lambda key: concat(node["path"], lit("."), key)
    )
    item_path = concat(node["path"], lit("[]"))
    elements = transform(
        _cast_variant_or_null(node["value"], _ARRAY),
        lambda item: _make_node(item_path, item),
    )
    return when(node["kind"] == "object", members).otherwise(elements)


def _make_node(path: Column, value: Column) -> Column:
    # Detect containers by casting, since inferring their schema would traverse all of their contents.
    scalar_kinds = expr("map('STRING', 'string', 'VOID', 'null', 'BOOLEAN', 'boolean')")
    kind = (
        when(_cast_variant_or_null(value, "struct<>").isNotNull(), "object")
        .when(_cast_variant_or_null(value, "array<struct<>>").isNotNull(), "array")
        .otherwise(coalesce(scalar_kinds[schema_of_variant(value)], lit("number")))
    )
    return struct(path.alias("path"), kind.alias("kind"), value.alias("value"))


def _build_undeclared_paths_sql(value: str, data_type: DataType, path: str) -> str:
    """Build SQL that recursively lists a variant's undeclared paths. A type mismatch yields an empty array."""
    if isinstance(data_type, ArrayType):
        item_sql = _build_undeclared_paths_sql(
            "_item", data_type.elementType, f"{path}[]"
        )
        return f"coalesce(flatten(transform(try_variant_get({value}, '$', '{_ARRAY}'), _item -> {item_sql})), array())"
    if not isinstance(data_type, StructType):
        return "array()"
    prefix = f"{path}." if path else ""
    declared = ", ".join(f"'{name}'" for name in data_type.names)
    exprs = [
        f"transform(filter(map_keys(_object), _key -> _key NOT IN ({declared})), _key -> '{prefix}' || _key)"
    ]
    exprs += [
        _build_undeclared_paths_sql(
            f"_object['{field.name}']", field.dataType, prefix + field.name
        )
        for field in data_type
        if isinstance(field.dataType, (ArrayType, StructType))
    ]
    paths_sql = f"transform(array(try_variant_get({value}, '$', '{_OBJECT}')), _object -> concat({', '.join(exprs)}))[0]"
    return f"coalesce({paths_sql}, array())"
