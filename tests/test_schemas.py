from pyspark.sql.types import ArrayType

from bestiary.functions.nested import leaf_fields, link_paths
from bestiary.schemas import CREATURE_SCHEMA, DOCUMENT_SCHEMA, prune_schema


def test_document_schema_has_19_fields_8_arrays_and_70_leaves():
    paths = [leaf.path for leaf in leaf_fields(DOCUMENT_SCHEMA)]
    assert len(DOCUMENT_SCHEMA) == 19
    assert sum(isinstance(field.dataType, ArrayType) for field in DOCUMENT_SCHEMA) == 8
    assert len(set(paths)) == len(paths) == 70
    assert {
        "sprites.other.official-artwork.front_default",
        "moves[].version_group_details[].order",
    } < set(paths)
    assert len(link_paths(DOCUMENT_SCHEMA)) == 13


def test_creature_schema_matches_stored_typed_table(spark, sample_dir):
    assert (
        spark.read.parquet(f"{sample_dir}/typed_creatures.parquet").schema
        == CREATURE_SCHEMA
    )


def test_prune_schema_keeps_only_selected_paths():
    pruned_schema = prune_schema(
        DOCUMENT_SCHEMA, "id", "types.slot", "types.type.name", "cries", "cries.latest"
    )
    assert pruned_schema.simpleString() == (
        "struct<id:int,types:array<struct<slot:int,type:struct<name:string>>>,"
        "cries:struct<latest:string,legacy:string>>"
    )
