"""Expose each job as a query function that takes ``(spark, lake_dir)``.

Each query runs its job end to end, replaying the lake's response logs instead of calling the API.
It writes to a scratch lake in the shared checkpoint directory, never to ``lake_dir``, and returns a
flattened view of the job's output.
"""

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, explode, from_json, lit
from pyspark.sql.types import ArrayType

from bestiary import schemas
from bestiary.functions.json_text import decode_plainly
from bestiary.functions.urls import PAGE_SIZE, TRIAL_LAST_OFFSET
from bestiary.operators.documents import array_lengths, species_name
from bestiary.operators.joins import lookup
from bestiary.operators.pages import explode_entries, from_envelopes
from bestiary.plans import (
    archive,
    details,
    exports,
    history,
    listing,
    migration,
    refresh,
    typed,
    upgrade,
)
from bestiary.sources.catalog import RecordedCatalog
from bestiary.sources.lake import (
    LISTING_TABLE,
    PAGE_REPORT_TABLE,
    RAW_TABLE,
    TYPED_TABLE,
    Lake,
)
from bestiary.sources.tables import EmptyLoadError, open_table


def listing_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load all catalog pages into a table of names and URLs, overwriting the previous load."""
    catalog = RecordedCatalog(Lake(spark, lake_dir))
    output_lake = Lake.scratch(spark)
    listing.load_listing(
        catalog,
        output_lake.table(LISTING_TABLE),
        page_report=output_lake.table(PAGE_REPORT_TABLE),
    )
    return output_lake.listing()


def listing_bounded_range(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the entries from a small trial load with a page size of 60, up to offset 200."""
    pages = listing.fetch_latest_pages(
        RecordedCatalog(Lake(spark, lake_dir)), PAGE_SIZE, TRIAL_LAST_OFFSET
    )
    return explode_entries(pages, col("results"), "page_offset")


def listing_guarded_overwrite(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Replay every listing run against a copy of the listing, rejecting empty overwrites from fully failed runs."""
    lake = Lake(spark, lake_dir)
    listing_copy = Lake.scratch(spark).store(LISTING_TABLE, lake.listing())
    return listing.replay_listing_runs(lake.page_responses(), listing_copy)


def listing_merge(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Upsert all valid pages into a copy of the listing by URL, so a failed page never removes existing entries."""
    lake = Lake(spark, lake_dir)
    listing_copy = Lake.scratch(spark).store(LISTING_TABLE, lake.listing())
    listing.merge_listing(lake.page_responses(), listing_copy)
    metadata_columns = [
        col(f"_{name}").alias(name)
        for name in ("first_seen_at", "last_seen_at", "action")
    ]
    return listing_copy.read().select("url", "name", *metadata_columns)


def listing_to_pages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Export the listing as a static API mirror with 60 entries per JSON page and return the entries read back."""
    pages_table = Lake.scratch(spark).table("pages")
    exports.export_pages(Lake(spark, lake_dir).listing(), pages_table)
    return from_envelopes(pages_table.read())


def details_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load one raw JSON document per listing row, overwriting the previous load and skipping failed lookups."""
    lake = Lake(spark, lake_dir)
    output_lake = Lake.scratch(spark)
    details.load_details(
        lake.table(LISTING_TABLE), RecordedCatalog(lake), output_lake.table(RAW_TABLE)
    )
    return output_lake.raw()


def details_job_incremental(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Append documents for missing listed names to a copy of the raw table, avoiding a full reload."""
    lake = Lake(spark, lake_dir)
    raw_copy = Lake.scratch(spark).store(RAW_TABLE, lake.raw())
    return details.append_missing_details(
        lake.table(LISTING_TABLE), RecordedCatalog(lake), raw_copy
    )


def details_job_retry(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load documents with up to three attempts per name and write failed names to a dead-letter table."""
    lake = Lake(spark, lake_dir)
    output_lake = Lake.scratch(spark)
    catalog = RecordedCatalog(lake)
    dead_letters = output_lake.table("dead_letters")
    try:
        return details.load_details_with_retries(
            lake.table(LISTING_TABLE),
            catalog,
            output_lake.table(RAW_TABLE),
            dead_letters,
        )
    except EmptyLoadError:
        return dead_letters.read()


def typed_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Decode raw documents into the typed table's 19-column nested schema and return scalars and array lengths."""
    table = Lake.scratch(spark).table(TYPED_TABLE)
    typed.load_typed(Lake(spark, lake_dir).table(RAW_TABLE), table, decode_plainly)
    return table.read(schemas.DOCUMENT_SCHEMA).select(
        "id",
        "name",
        "base_experience",
        "height",
        "weight",
        col("order").alias("sort_order"),
        "is_default",
        "location_area_encounters",
        species_name(),
        col("sprites.other.`official-artwork`.front_default").alias("artwork_url"),
        col("cries.latest").alias("cry_url"),
        *array_lengths(
            *[
                field.name
                for field in schemas.DOCUMENT_SCHEMA
                if isinstance(field.dataType, ArrayType)
            ]
        ),
    )


def typed_job_quarantine(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load the typed table without silent data loss and return quarantined documents with their rejection reasons."""
    output_lake = Lake.scratch(spark)
    quarantine = output_lake.table("quarantine")
    typed.load_typed_strictly(
        Lake(spark, lake_dir).table(RAW_TABLE),
        output_lake.table(TYPED_TABLE),
        quarantine,
    )
    return quarantine.read()


def typed_upsert(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Upsert each creature's latest document into a copy of the typed table, avoiding a full reload."""
    lake = Lake(spark, lake_dir)
    output_lake = Lake.scratch(spark)
    upsert_results = typed.upsert_typed(
        lake.detail_responses(), output_lake.store(TYPED_TABLE, lake.creatures())
    )
    creatures = output_lake.creatures().select(
        "id", "name", "base_experience", "weight", "sort_order", *array_lengths("moves")
    )
    return lookup(creatures, upsert_results, ["id"], "left").fillna({"action": "kept"})


def typed_delete_retired(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Delete creatures that no longer exist upstream from a copy of the typed table and return their tombstones."""
    lake = Lake(spark, lake_dir)
    output_lake = Lake.scratch(spark)
    tombstones = output_lake.table("tombstones")
    typed.delete_retired(
        lake.detail_responses(),
        output_lake.store(TYPED_TABLE, lake.creatures()),
        tombstones,
    )
    return tombstones.read()


def typed_to_json(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Export typed rows as JSON for replay or downstream systems and return each document with its id."""
    output_lake = Lake.scratch(spark)
    exports.export_documents(
        Lake(spark, lake_dir).creatures(), output_lake.table(RAW_TABLE)
    )
    return output_lake.raw().select(
        from_json("data", "id bigint")["id"].alias("id"), "data"
    )


def catalog_refresh_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Refresh the listing, raw and typed tables in a single run and return the typed rows."""
    output_lake = Lake.scratch(spark)
    refresh.refresh(RecordedCatalog(Lake(spark, lake_dir)), output_lake)
    scalar_columns = ["id", "name", "base_experience", "height", "weight", "is_default"]
    typed_df = output_lake.table(TYPED_TABLE).read(schemas.DOCUMENT_SCHEMA)
    return typed_df.select(
        *scalar_columns, species_name(), *array_lengths("abilities", "moves")
    )


def refresh_page_audit(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Refresh the lake and return a per-page audit of entries listed and documents loaded."""
    output_lake = Lake.scratch(spark)
    audit = output_lake.table("page_audit")
    with suppress(EmptyLoadError):
        refresh.refresh(
            RecordedCatalog(Lake(spark, lake_dir)), output_lake, audit=audit
        )
    return audit.read()


def typed_schema_upgrade(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Add four fields dropped during decoding to a copy of the typed table and backfill them from the detail log."""
    lake = Lake(spark, lake_dir)
    typed_copy = Lake.scratch(spark).store(TYPED_TABLE, lake.creatures())
    upgrade.upgrade_schema(
        typed_copy,
        lake.detail_responses(),
        schemas.with_upgraded_fields(schemas.CREATURE_SCHEMA),
    )
    return typed_copy.read().selectExpr(
        "id",
        "name",
        "weight",
        "lore",
        "habitat.zone AS habitat_zone",
        "array_max(habitat.depths) AS max_depth",
        "sprites.thumbnail",
        "zeroifnull(array_size(filter(types, element -> element.is_innate))) AS n_innate",
        f"{upgrade.UPGRADE_SOURCE_COLUMN} AS response_id",
    )


def lake_format_migration(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Migrate the three tables twice to Delta (ORC if unavailable) and profile their columns using a standard reader."""
    lake = Lake(spark, lake_dir)
    output_dir = Lake.scratch(spark).folder
    fmt = migration.get_preferred_format(spark)
    destinations = {
        name: open_table(spark, f"{output_dir}/{name}.{fmt}", fmt)
        for name in (LISTING_TABLE, RAW_TABLE, TYPED_TABLE)
    }
    for _ in range(2):
        migration.migrate(
            {
                lake.table(name): destination
                for name, destination in destinations.items()
            }
        )
    profiles = [
        migration.profile_columns(migration.read_by_path(destination)).select(
            lit(name).alias("table_name"), "*"
        )
        for name, destination in destinations.items()
    ]
    return reduce(DataFrame.union, profiles)


def latest_documents(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compact the detail log to the latest valid document per name, so later failures cause no data loss."""
    table = Lake.scratch(spark).table("current_documents")
    history.write_current_documents(Lake(spark, lake_dir).detail_responses(), table)
    return table.read()


def document_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write each name's document versions with validity periods, preserving history that overwrites discard."""
    table = Lake.scratch(spark).table("document_history")
    history.write_document_history(Lake(spark, lake_dir).detail_responses(), table)
    version_columns = ["version_no", "valid_from", "valid_to", "n_responses"]
    return table.read().select(
        col("requested_name").alias("name"),
        *version_columns,
        "id",
        "base_experience",
        "weight",
    )


def typed_snapshot(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rebuild the typed table as it was before the last detail run started, e.g. to roll back that run."""
    responses = Lake(spark, lake_dir).detail_responses()
    table = Lake.scratch(spark).table(TYPED_TABLE)
    history.write_snapshot(responses, history.get_last_run_start(responses), table)
    lineage_renames = {
        "_requested_name": "name",
        "_response_id": "response_id",
        "_requested_at": "requested_at",
    }
    snapshot_df = table.read().select(
        *lineage_renames, "id", "base_experience", "weight", *array_lengths("moves")
    )
    return snapshot_df.withColumnsRenamed(lineage_renames)


def normalize_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Normalize the typed table into nine flat tables for SQL users and return row and creature counts per table."""
    tables = exports.normalize(Lake(spark, lake_dir).creatures(), Lake.scratch(spark))
    table_names = spark.range(1).select(
        explode(lit(list(tables))).alias("table_name"), lit(None).alias("id")
    )
    id_dfs = [
        table.read(schemas.struct(id=schemas.LONG)).select(lit(name), "id")
        for name, table in tables.items()
    ]
    by_table = reduce(DataFrame.union, id_dfs, table_names).groupBy("table_name")
    return by_table.agg(
        count("id").alias("n_rows"), count_distinct("id").alias("n_creatures")
    )


def response_log_archive(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Archive deduplicated detail responses by request date and return a daily summary."""
    responses = Lake(spark, lake_dir).detail_responses()
    response_archive = archive.ResponseArchive(Lake.scratch(spark))
    response_archive.add(responses)
    return archive.summarize_by_day(response_archive.read(), responses)
