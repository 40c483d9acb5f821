"""Flattened views of the raw documents. Each view decodes only the fields it needs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    count,
    count_distinct,
    expr,
    inline,
    inline_outer,
    posexplode,
)

from bestiary.functions.nested import (
    all_links,
    leaf_fields,
    link_paths,
    stat_total,
    stat_values,
)
from bestiary.functions.text import regexp_extract_or_null, is_non_blank
from bestiary.functions.urls import RESOURCE_URL
from bestiary.operators.documents import decode_documents
from bestiary.schemas import (
    DOCUMENT_SCHEMA,
    MOVE_LEARNING_PATHS,
    STAT_NAMES,
    prune_schema,
)

_MEDIA_FIELDS = ("sprites", "cries")


def abilities(raw: DataFrame) -> DataFrame:
    """Return one row per document and non-null ability, with its 1-based array position."""
    exploded = decode_documents(raw, "id", "name", "abilities").select(
        "id", "name", posexplode("abilities")
    )
    return exploded.filter("col IS NOT NULL").selectExpr(
        "id",
        "name",
        "pos + 1 AS element_no",
        "col.slot",
        "col.is_hidden",
        "col.ability.name AS ability_name",
        "col.ability.url AS ability_url",
    )


def explode_move_details(raw: DataFrame) -> DataFrame:
    """Return one row per move and version group detail. A move with no details yields one row with nulls."""
    moves = decode_documents(raw, *MOVE_LEARNING_PATHS).select(
        "id", inline(array_compact("moves"))
    )
    move_details = moves.select(
        "id", "move", inline_outer(array_compact("version_group_details"))
    )
    return move_details.selectExpr(
        "id",
        "move.name AS move_name",
        "move_learn_method.name AS learn_method",
        "version_group.name AS version_group",
        "level_learned_at",
        "`order` AS learn_order",
    )


def pivot_stats(raw: DataFrame) -> DataFrame:
    """Pivot each document's stats into columns and add stat and effort totals, without a shuffle."""
    effort_total = expr(
        "aggregate(stats.effort, bigint(null), (total, e) -> coalesce(total + e, total, e))"
    )
    documents = decode_documents(
        raw, "id", "name", "stats.stat.name", "stats.effort", "stats.base_stat"
    )
    pivoted = documents.select(
        "id", "name", *stat_values(), effort_total.alias("effort_total")
    )
    return pivoted.select(
        "id", "name", *STAT_NAMES, stat_total().alias("stat_total"), "effort_total"
    )


def build_media_manifest(raw: DataFrame) -> DataFrame:
    """Return the distinct image and audio URLs per id, with each URL's source field in ``slot_path``."""
    map_args = ", ".join(
        f"'{leaf.path}', {leaf.sql}"
        for leaf in leaf_fields(prune_schema(DOCUMENT_SCHEMA, *_MEDIA_FIELDS))
    )
    links = decode_documents(raw, "id", *_MEDIA_FIELDS).selectExpr(
        "id", f"explode(map({map_args})) AS (slot_path, url)"
    )
    return links.filter(is_non_blank("url")).distinct()


def extract_linked_resources(raw: DataFrame) -> DataFrame:
    """Return each URL the documents link to, with its resource kind, number, name and reference counts."""
    documents = decode_documents(raw, "id", *link_paths(DOCUMENT_SCHEMA))
    references = documents.select("id", inline(all_links(DOCUMENT_SCHEMA))).dropna(
        subset="url"
    )
    resources = references.groupBy("url").agg(
        F.min("name").alias("name"),
        count("*").alias("n_uses"),
        count_distinct("id").alias("n_creatures"),
    )
    kind = regexp_extract_or_null("url", RESOURCE_URL, 1).alias("kind")
    resource_no = (
        regexp_extract_or_null("url", RESOURCE_URL, 2).cast("long").alias("resource_no")
    )
    return resources.select("url", kind, resource_no, "name", "n_uses", "n_creatures")
