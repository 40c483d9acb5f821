"""Test table format migration and schema evolution."""

from operator import itemgetter

import pytest

from bestiary.cli import main
from bestiary.plans import queries
from bestiary.plans.migration import MigrationError, migrate, verify_copy
from bestiary.plans.refresh import refresh
from bestiary.plans.typed import load_typed, upsert_typed
from bestiary.plans.upgrade import upgrade_schema
from bestiary.schemas import (
    CREATURE_SCHEMA,
    DOCUMENT_SCHEMA,
    prune_schema,
    with_upgraded_fields,
)
from bestiary.settings import TABLE_FORMAT
from bestiary.sources.catalog import RecordedCatalog
from bestiary.sources.lake import DETAIL_LOG, RAW_TABLE, TYPED_TABLE, Lake
from bestiary.sources.tables import SchemaMismatchError
from tests import brute_force
from tests.support import (
    assert_same_rows,
    detail_response,
    link,
    page,
    collect_rows,
    read_table_rows,
)

EVOLVED_SCHEMA = with_upgraded_fields(CREATURE_SCHEMA)


def test_refresh_runs_on_migrated_lake(spark, lake_of, tmp_path):
    typed_rows = [
        {},
        {},
        {"forms": []},
        {"forms": [None]},
        {"forms": [{}], "cries": {}},
    ]
    logs = {
        "page_responses": [page(1, 0, ["a"])],
        "detail_responses": [detail_response(1, "a")],
    }
    source_lake = lake_of(
        catalog_listing=[link("old")], typed_creatures=typed_rows, **logs
    )
    main(["migrate", source_lake.folder, str(tmp_path), "--format", "orc"])

    target_lake = Lake(spark.newSession(), str(tmp_path))
    target_lake.spark.conf.set(TABLE_FORMAT, "orc")
    assert_same_rows(target_lake.creatures(), source_lake.creatures())
    for log_name in logs:
        target_lake.store(
            log_name, target_lake.spark.read.parquet(source_lake.table(log_name).path)
        )
    assert refresh(RecordedCatalog(target_lake), target_lake) == {
        "listing": 1,
        "details": 1,
        "typed": 1,
    }
    assert_same_rows(
        spark.read.orc(f"{tmp_path}/{TYPED_TABLE}.orc").select("name"), [("a",)]
    )


@pytest.mark.parametrize(
    "copy", [[{}], [{}, {"forms": []}], [{}, {"cries": {}}], [{}] * 3]
)
def test_verify_copy_rejects_mismatched_rows(lake_of, copy):
    with pytest.raises(MigrationError):
        verify_copy(
            lake_of(typed_creatures=[{}, {}]).creatures(),
            lake_of(typed_creatures=copy).creatures(),
        )


def test_migration_rejects_type_mismatch_or_same_source_and_target(spark, lake_of):
    with pytest.raises(MigrationError):
        verify_copy(spark.range(1), spark.range(1).selectExpr("int(id) AS id"))
    table = lake_of().table(RAW_TABLE)
    with pytest.raises(ValueError):
        migrate({table: table})


def test_schema_upgrade_matches_brute_force(any_lake, out):
    documents_by_id = {}
    for row in sorted(
        read_table_rows(any_lake.folder, DETAIL_LOG),
        key=itemgetter("requested_at", "response_id"),
    ):
        if brute_force.is_good(row):
            document = brute_force.fit(
                brute_force.parse_json_object(row["body"]),
                with_upgraded_fields(DOCUMENT_SCHEMA),
            )
            documents_by_id[document["id"]] = document | {
                "response_id": row["response_id"]
            }
    documents_by_id.pop(None, None)

    expected = read_table_rows(any_lake.folder, TYPED_TABLE)
    for row in expected:
        source = documents_by_id.get(row["id"], {})
        is_innate_by_slot = {
            item["slot"]: item["is_innate"]
            for item in reversed(source.get("types") or [])
            if item
        }
        for element in filter(None, row["types"] or []):
            element["is_innate"] = (
                None
                if element["slot"] is None
                else is_innate_by_slot.get(element["slot"])
            )
        if row["sprites"]:
            row["sprites"]["thumbnail"] = (source.get("sprites") or {}).get("thumbnail")
        row |= {name: source.get(name) for name in ("lore", "habitat", "response_id")}
    table = out.store(TYPED_TABLE, Lake(out.spark, any_lake.folder).creatures())
    upgrade_schema(
        Lake(any_lake.spark, out.folder).table(TYPED_TABLE),
        any_lake.detail_responses(),
        EVOLVED_SCHEMA,
    )
    assert_same_rows(table.read(), expected)


def test_schema_upgrade_backfills_new_fields_and_nulls_type_mismatches(lake_of):
    body = {
        "id": 1,
        "weight": 99,
        "lore": "old",
        "habitat": {"zone": "sea", "depths": [1, "2", 2.5, None]},
        "sprites": {"thumbnail": "t"},
        "types": [
            {"slot": 2, "is_innate": True},
            {"slot": 2, "is_innate": False},
            {"is_innate": True},
        ],
    }
    rows = [
        {"id": 1, "weight": 5, "sprites": {}, "types": [{"slot": 2}, None, {}]},
        {"id": 1},
        {},
    ]
    lake = lake_of(
        typed_creatures=rows, detail_responses=[detail_response(7, "a", body=body)]
    )
    expected = [
        (1, None, 5, "old", "sea", 2.5, "t", 1, 7),
        (1, None, None, "old", "sea", 2.5, None, 0, 7),
    ]
    assert_same_rows(
        queries.typed_schema_upgrade(lake.spark, lake.folder),
        [*expected, (*[None] * 7, 0, None)],
    )


def test_schema_upgrade_is_idempotent_and_later_loads_populate_new_fields(lake_of, out):
    responses = [
        detail_response(response_id, "a", body={"id": 1, "lore": lore})
        for response_id, lore in enumerate(["first", "later"])
    ]
    lake = lake_of(
        typed_creatures=[{"id": 1}],
        detail_responses=responses,
        raw_details=[{"data": '{"lore":"raw"}'}],
    )
    table = out.store(TYPED_TABLE, lake.creatures())
    for predicate in ("response_id = 0", "true"):
        upgrade_schema(table, lake.detail_responses().filter(predicate), EVOLVED_SCHEMA)
        assert_same_rows(table.read().select("lore"), [("first",)])
    upsert_typed(lake.detail_responses(), table)
    assert_same_rows(table.read().select("lore"), [("later",)])
    load_typed(lake.table(RAW_TABLE), table)
    assert_same_rows(table.read().select("lore"), [("raw",)])


@pytest.mark.parametrize(
    "schema",
    [
        DOCUMENT_SCHEMA,
        prune_schema(EVOLVED_SCHEMA, *EVOLVED_SCHEMA.names[1:]),
        prune_schema(EVOLVED_SCHEMA, *CREATURE_SCHEMA.names[:-1], "cries.latest"),
    ],
)
def test_schema_upgrade_rejects_dropped_fields_and_type_changes(lake_of, out, schema):
    lake = lake_of(typed_creatures=[{"id": 1}])
    table = out.store(TYPED_TABLE, lake.creatures())
    with pytest.raises(SchemaMismatchError):
        upgrade_schema(table, lake.detail_responses(), schema)
    assert collect_rows(table.read()) == collect_rows(lake.creatures())
