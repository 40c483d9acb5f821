"""Creature type history by generation, and held item summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    min_by,
    sort_array,
    struct,
    transform,
)

from bestiary.functions.text import regexp_extract_or_null

_GENERATION_URL = r"\A/generation/([0-9]{1,9})/\z"


def generation_types(typed: DataFrame, resources: DataFrame) -> DataFrame:
    """Return each creature's types as of each generation in the resource index.

    A ``past_types`` entry is valid up to and including its generation, and the current types apply
    after the last entry. An id with conflicting rows yields multiple rows per generation. The
    generation list shared by all tasks is bounded by the number of output rows for one creature.
    """
    generations = resources.filter(col("kind") == "generation").agg(
        collect_set(_parse_generation_no(col("url")))
    )

    def build_history_entry(past: Column, index: Column) -> Column:
        valid_to = _parse_generation_no(past["generation"]["url"])
        return struct(
            valid_to.alias("until"),
            index.alias("index"),
            _format_type_names(past["types"]).alias("names"),
        )

    type_history = typed.dropna(subset="id").select(
        "id",
        _format_type_names(col("types")).alias("current"),
        sort_array(transform("past_types", build_history_entry)).alias("eras"),
    )
    by_generation = type_history.withColumn(
        "generation_no", explode(generations.scalar())
    )
    past_names = expr("get(filter(eras, era -> era.until >= generation_no), 0).names")
    resolved = by_generation.withColumn("past_names", past_names).selectExpr(
        "id",
        "generation_no",
        "coalesce(past_names, current) AS type_names",
        "past_names IS NOT NULL AS is_past",
    )
    return resolved.distinct()


def _parse_generation_no(url: Column) -> Column:
    return regexp_extract_or_null(url, _GENERATION_URL).cast("int")


def _format_type_names(types: Column) -> Column:
    """Join the non-null type names with slashes, ordered by slot with null slots last."""

    def sort_key(element: Column) -> Column:
        return struct(
            element["slot"].isNull(),
            element["slot"],
            element["type"]["name"].alias("name"),
        )

    return concat_ws("/", sort_array(transform(types, sort_key))["name"])


def summarise_item_sources(typed: DataFrame) -> DataFrame:
    """Return the holder count, mean rarity and holder with the highest rarity value per item and version."""
    details = typed.select("id", inline("held_items")).select(
        "id", "item", inline("version_details")
    )
    held_items = details.selectExpr(
        "item.name AS item_name", "version.name AS version_name", "id", "rarity"
    ).dropna()
    holders = held_items.groupBy("item_name", "version_name", "id").agg(
        F.max("rarity").alias("rarity")
    )
    return holders.groupBy("item_name", "version_name").agg(
        count("*").alias("n_holders"),
        avg("rarity").alias("mean_rarity"),
        F.max("rarity").alias("best_rarity"),
        min_by("id", struct(-col("rarity").cast("long"), "id")).alias("best_id"),
    )
